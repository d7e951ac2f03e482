"""Extract the visible text of web pages, laid out as a browser would render it.

No boilerplate removal is applied: menus and footers are visible, so they are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.html_layout import TextFlow, TableGrid
from shoptrail.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
    tag_set,
)

# Lists, blockquotes and tables nested deeper than this are rendered as plain blocks.
MAX_NESTING = 16

# Rendering defaults from the browser's user-agent stylesheet.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption option tr")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd li")
_MAX_SPAN = 1000

_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, overwriting any columns with those names.

    Blocks start on a new line, and paragraphs, headings, lists and tables are surrounded by blank
    lines. List items get a bullet or number, and table cells are padded into columns. Scripts,
    comments, closed dialogs and the bodies of closed details are omitted, as is anything hidden by
    the ``hidden`` attribute, an inline style or a CSS rule for a single tag, class or id.

    Malformed and truncated markup is parsed on a best-effort basis, at any length or depth. Null
    HTML gives empty text, and a missing title is null. Rows are processed independently with no
    shuffle, so null or duplicate ids, duplicate rows and empty input need no special handling.
    """

    @F.arrow_udf("title string, text string")
    def render_pages(sources: pa.Array) -> pa.Array:
        results = [render_page(source.as_py() or "") for source in sources]
        return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

    rendered = pages.withColumn("text", render_pages(html_col))
    return rendered.withColumns(
        {name: F.col("text")[name] for name in ("title", "text")}
    )


def render_page(source: str) -> tuple[str | None, str]:
    """Return the title and visible text of one HTML page."""
    page, flow = Page(source), TextFlow()
    rules = _parse_style_rules(page.style_sheets)
    # Each element is a generator that yields its children, which avoids recursion on deep trees.
    stack = [_render_children(page.root, _RenderContext(flow))]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(_render_element(*child, rules))
    return page.title, "\n".join(flow.finish())


@dataclass(frozen=True)
class _RenderContext:
    """Rendering state inherited by an element. ``numbering`` holds a list's next number and step."""

    flow: TextFlow
    visible: bool = True
    preformatted: bool = False
    nesting: int = 0
    numbering: list[int] = field(default_factory=list)
    grid: TableGrid | None = None


_Children = Iterator[tuple[Element, _RenderContext]]
_StyleRules = dict[str, dict[str, str]]


def _render_element(
    element: Element, parent_ctx: _RenderContext, rules: _StyleRules
) -> _Children:
    tag = element.tag
    attributes = element.attributes
    style = _compute_style(element, rules)
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = style.get(
        "display",
        "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline",
    )
    if display == "none" or tag in _HIDDEN_TAGS:
        return
    flow = parent_ctx.flow
    ctx = _inherit_context(element, style, parent_ctx)
    is_block = not display.startswith(("inline", "contents"))
    margin = int(tag in _MARGIN_TAGS and not (tag in LIST_TAGS and parent_ctx.nesting))
    if is_block:
        flow.end_block(margin)
    if tag == "br":
        flow.break_line()
    elif tag == "input" and attributes.get("type", "").lower() in (
        "button",
        "submit",
        "reset",
    ):
        flow.write(f" {attributes.get('value', '')} " * ctx.visible)
    elif not is_block or parent_ctx.nesting >= MAX_NESTING:
        yield from _render_children(element, ctx)
    elif tag == "table":
        grid = TableGrid()
        yield from _render_children(element, replace(ctx, grid=grid))
        flow.end_block()
        flow.add_lines(grid.finish())
    elif tag in _INDENTED_TAGS or tag in CELL_TAGS and parent_ctx.grid:
        nested_ctx = replace(
            ctx, flow=TextFlow(), nesting=parent_ctx.nesting + 1, grid=None
        )
        yield from _render_children(element, nested_ctx)
        if tag in CELL_TAGS:
            spans = (
                min(max(_get_int_attribute(element, n, 1), 1), _MAX_SPAN)
                for n in ("colspan", "rowspan")
            )
            align = style.get("text-align", attributes.get("align", "").lower())
            parent_ctx.grid.add_cell(nested_ctx.flow.finish(), *spans, align)
        else:
            flow.add_lines(
                nested_ctx.flow.finish(),
                _next_list_marker(element, parent_ctx.numbering),
            )
    else:
        if tag == "tr" and parent_ctx.grid:
            parent_ctx.grid.start_row()
        yield from _render_children(element, ctx)
    if is_block:
        flow.end_block(margin)


def _render_children(element: Element, ctx: _RenderContext) -> _Children:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    for index, child in enumerate(children):
        if not isinstance(child, str):
            yield child, ctx
        elif ctx.visible:
            strip_leading_newline = index == 0 and element.tag in _PREFORMATTED_TAGS
            ctx.flow.write(
                child.removeprefix("\n" * strip_leading_newline), ctx.preformatted
            )


def _inherit_context(
    element: Element, style: dict[str, str], parent_ctx: _RenderContext
) -> _RenderContext:
    overrides = {}
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        overrides["visible"] = style["visibility"] == "visible"
    if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
        overrides["preformatted"] = style.get("white-space", "pre").startswith(
            ("pre", "break")
        )
    if element.tag == "ol" and "reversed" in element.attributes:
        n_items = sum(getattr(child, "tag", "") == "li" for child in element.children)
        overrides["numbering"] = [_get_int_attribute(element, "start", n_items), -1]
    elif element.tag in LIST_TAGS:
        overrides["numbering"] = (
            [_get_int_attribute(element, "start", 1), 1] if element.tag == "ol" else []
        )
    return replace(parent_ctx, **overrides) if overrides else parent_ctx


def _next_list_marker(element: Element, numbering: list[int]) -> str:
    if element.tag != "li":
        return "    "
    if not numbering:
        return "* "
    number = _get_int_attribute(element, "value", numbering[0])
    numbering[0] = number + numbering[1]
    return f"{number}. "


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _compute_style(element: Element, rules: _StyleRules) -> dict[str, str]:
    """Resolve the CSS declarations that affect text, with more specific ones taking precedence."""
    attributes, style = element.attributes, {}
    if rules:
        classes = (f".{name}" for name in attributes.get("class", "").split())
        for selector in (element.tag, *classes, f"#{attributes.get('id', '')}"):
            style |= rules.get(selector, {})
    return style | dict(_CSS_DECLARATION.findall(attributes.get("style", "").lower()))


def _parse_style_rules(stylesheets: list[str]) -> _StyleRules:
    """Parse CSS declarations by selector, skipping nested rules such as those in media queries."""
    rules: _StyleRules = {}
    for stylesheet in stylesheets:
        parts = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
        depth, selectors = 0, ""
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
                continue
            depth = max(depth - 1, 0)
            if selectors and (
                declarations := dict(_CSS_DECLARATION.findall(text.lower()))
            ):
                for selector in selectors.split(","):
                    rules.setdefault(selector.strip(), {}).update(declarations)
    return rules
