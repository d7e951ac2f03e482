"""Parse HTML into an element tree, inferring the tags that HTML allows authors to omit."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories defined by the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("ul ol menu dir")
CELL_TAGS = tag_set("td th")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp"""
    )
)
_ROW_GROUP_TAGS = tag_set("thead tbody tfoot caption colgroup")
_TABLE_PART_TAGS = _ROW_GROUP_TAGS | CELL_TAGS | {"tr"}
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("script style iframe noembed noframes noscript xmp")
_RCDATA_TAGS = tag_set("title textarea")
_FOREIGN_TAGS = tag_set("svg math")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("caption object marquee applet")

# Each start tag maps to (tags to close, scope) rules, applied in order. A rule closes the innermost
# matching open element, unless a scope element is open inside it.
_PARAGRAPH_END = ({"p"}, _SCOPE | {"button"})
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tag_set("address div p")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, [_PARAGRAPH_END]),
    **dict.fromkeys(
        HEADING_TAGS, [_PARAGRAPH_END, (HEADING_TAGS, _SCOPE | BLOCK_TAGS)]
    ),
    **dict.fromkeys(("dd", "dt"), [({"dd", "dt"}, _ITEM_SCOPE), _PARAGRAPH_END]),
    **dict.fromkeys(CELL_TAGS, [(CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)]),
    **dict.fromkeys(
        _ROW_GROUP_TAGS, [({"tr"}, _TABLE_SCOPE), (_ROW_GROUP_TAGS, _TABLE_SCOPE)]
    ),
    **dict.fromkeys(("rp", "rt"), [({"rp", "rt"}, {"ruby"})]),
    "li": [({"li"}, _ITEM_SCOPE), _PARAGRAPH_END],
    "tr": [({"tr", "caption", "colgroup"}, _TABLE_SCOPE)],
    "table": [({"table"}, _SCOPE), _PARAGRAPH_END],
    "option": [({"option"}, {"select"})],
    "optgroup": [({"option"}, {"select"}), ({"optgroup"}, {"select"})],
    "a": [({"a"}, _SCOPE | BLOCK_TAGS)],
}

# Each alternative also matches unterminated markup at the end of the input, to avoid rescanning.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Page:
    """A parsed page with its ``root``, ``title`` and ``style_sheets``. Accepts any input text."""

    def __init__(self, source: str):
        self.root = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.root]
        # Stack positions of the open elements by tag name, so that lookups never scan the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parse(
            re.sub("\r\n?", "\n", source).replace("\0", "").removeprefix("\ufeff")
        )

    def _parse(self, source: str) -> None:
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(_unescape(source[position : match.start()]))
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if match["slash"]:
                self._end(tag)
                continue
            self._start(tag, match["rest"])
            if self._open[-1].tag == tag and (
                tag in _RAW_TEXT_TAGS or tag in _RCDATA_TAGS
            ):
                end_tag = re.compile(rf"(?i)</{tag}(?=[\s/>])|\Z").search(
                    source, position
                )
                self._add_content(tag, source[position : end_tag.start()])
                position = end_tag.start()
        self._add_text(_unescape(source[position:]))

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _add_content(self, tag: str, text: str) -> None:
        """Add the content of a raw text or RCDATA element, which is not parsed as markup."""
        text = _unescape(text) if tag in _RCDATA_TAGS else text
        if tag == "style" and "print" not in self._open[-1].attributes.get("media", ""):
            self.style_sheets.append(text)
        elif tag == "title" and self.title is None and not self._nearest(_FOREIGN_TAGS):
            self.title = " ".join(text.split())
        self._add_text(text)

    def _start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._nearest(_TABLE_SCOPE):
            return
        for tags_to_close, scope in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(tags_to_close, scope)
        if tag in CELL_TAGS and self._nearest({"tr"}) < self._nearest(_TABLE_SCOPE):
            self._start("tr")
        attrs = reversed(_ATTRIBUTE.findall(raw_attrs))
        element = Element(
            tag, {name.lower(): _unescape("".join(value)) for name, *value in attrs}
        )
        self._open[-1].children.append(element)
        is_self_closing = raw_attrs.endswith("/") and (
            tag in _FOREIGN_TAGS or self._nearest(_FOREIGN_TAGS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template" or tag == self._open[-1].tag:
            self._close({tag}, ())
        elif tag == "li":
            self._close({tag}, _SCOPE | LIST_TAGS)
        elif tag not in BLOCK_TAGS and tag not in _SCOPE | _FOREIGN_TAGS | {
            "button",
            "select",
        }:
            self._end_inline(tag)
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE)
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p"))

    def _end_inline(self, tag: str) -> None:
        """Close an inline element, keeping the innermost unclosed block inside it open."""
        inline_depth = self._nearest({tag})
        block_depth = self._nearest(BLOCK_TAGS)
        open_block = self._open[block_depth]
        if self._close({tag}, _SCOPE) and block_depth > inline_depth:
            self._depths[open_block.tag].append(len(self._open))
            self._open.append(open_block)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(scope):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )
