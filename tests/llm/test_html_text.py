"""Test HTML-to-text extraction. The malformed markup is synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.html_text import extract_text, render_page
from shoptrail.llm.tables import read_table
from tests.support import assert_same_rows, make_df, collect_rows

TAGS = "p div b a ul ol li table tr td th tbody caption pre h1 h2 dl dd br select option".split()
HTML_TO_TEXT_CASES = {
    "<h1>A  title</h1><p>one\n <b>two</b>, <i> three</i><p>four": (
        "A title\n\none two, three\n\nfour"
    ),
    "<div>a<div>b</div>c</div>d<br>e<br><br>f": "a\nb\nc\nd\ne\n\nf",
    "<p><b>open<br><p>next</p>after</p>stray": "open\n\nnext\n\nafter\n\nstray",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<pre>\n  x  y\n\n z</pre>w": "  x  y\n\n z\n\nw",
    "a &amp b&nbsp;&nbsp;&lt;c&gt; &#x1F33F; &bogus; 1 < 2": "a & b  <c> 🌿 &bogus; 1 < 2",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q</blockquote>": (
        "term\n    meaning\nnext\n\n    q"
    ),
    "<table><caption>Cap<tr><th>Name<th>Qty<tr><td>Lamp shade<td align=right>7</table>": (
        "Cap\nName        Qty\nLamp shade    7"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>日本<td>x<br>y<td>z": (
        "a     b  c\n      wide one\n日本  x  z\n      y"
    ),
    "<table>loose<tr><td><table><td>a<td>b</table><td>c</table>": "loose\na  b  c",
    "<td>a<td>b": "ab",
    '<head><title>t</title><script>"</p><b>"</script>a<!-- <p>b -->c<template><p>d</template>': (
        "ac"
    ),
    '<p hidden>a<p style="color:red; DISPLAY: none">b<p title="x>y">c': "c",
    '<div style="visibility:hidden">a <b style="visibility:visible">b</b></div>': "b",
    '<p class="x ad">a<p id=y>b<p>c<style>.ad, #y {display: none}</style>': "c",
    "<style>@media print{.z{display:none}}</style><p class=z>c": "c",
    "<details><summary>s</summary>a</details><details open>b</details><dialog>c</dialog>": "s\nb",
    "<svg><title/><text>a</text></svg> <input type=hidden value=b><input type=submit value=Go>": (
        "a Go"
    ),
    'cut <a href="x': "cut",
    "cut <!-- here": "cut",
}


@pytest.mark.parametrize("source", HTML_TO_TEXT_CASES)
def test_renders_html_as_text(source):
    assert render_page(source)[1] == HTML_TO_TEXT_CASES[source]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<%s>", "</%s>"]), st.sampled_from(TAGS)),
        max_size=30,
    )
)
def test_preserves_words_for_any_tag_sequence(markup):
    source = "".join(
        f"{template % tag} w{i} " for i, (template, tag) in enumerate(markup)
    )
    words = re.findall(r"w\d+", render_page(source)[1])
    assert sorted(words) == sorted(f"w{i}" for i in range(len(markup)))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<p>x", "x<a b='"]
)
def test_renders_deeply_nested_and_long_pages(unit):
    rendered_count = render_page(unit * 20_000)[1].count("x")
    assert rendered_count == (1 if "'" in unit else 20_000)


def test_strips_only_markup_from_sample_pages(spark, sample_dir):
    markup_pattern = re.compile(r"<head>.*?</head>|<!--.*?-->|<[^>]*>?", re.DOTALL)
    html_by_id = dict(
        collect_rows(read_table(spark, sample_dir, "pages"), "page_id", "html")
    )
    text_by_id = dict(
        collect_rows(queries.page_texts(spark, sample_dir), "page_id", "text")
    )
    assert text_by_id.keys() == html_by_id.keys()
    for page_id, text in text_by_id.items():
        expected = html.unescape(markup_pattern.sub(" ", html_by_id[page_id]))
        assert re.sub(r"(?m)^\* ", "", text).split() == expected.split()


def test_extracts_text_from_edge_case_rows(spark):
    rows = [
        (None, None, 1, 2),
        (1, "", 1, 2),
        *[(2, "<title> a &amp;\nb</title>c", 1, 2)] * 2,
    ]
    schema = "page_id bigint, html string, text int, title int"
    assert_same_rows(
        collect_rows(
            extract_text(make_df(spark, rows, schema)), "page_id", "title", "text"
        ),
        [(None, None, ""), (1, None, ""), *[(2, "a & b", "c")] * 2],
    )
    assert extract_text(make_df(spark, [], schema)).isEmpty()
