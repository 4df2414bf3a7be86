"""Tests for extracting visible text from HTML pages."""

import time
from collections import Counter
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.markup.extract import extract_text
from pricetide.llm.markup.render import render
from pricetide.llm.markup.tree import Page
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    with_extra_columns,
)

CASES = {
    "blocks": (
        "<h1>A</h1><div>b</div><div><p>c<p></p><p>d</div>e",
        "A\n\nb\n\nc\n\nd\n\ne",
    ),
    "inline": (
        "  a<b>b </b>\n <i> c</i>&nbsp;&nbsp;d<br>e<br><br>f<br>",
        "ab c  d\ne\n\nf",
    ),
    "entities": ("&lt;p&gt; &copy &#x41; a < b &bogus;", "<p> © A a < b &bogus;"),
    "huge reference": (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    "raw text": (
        '<title>t</title><script>"</p>"</SCRIPT >a<style>p{}</style><!-- <p> -->b',
        "ab",
    ),
    "attributes": (
        """<a title="x > y" b='>' c=d>e</a><img alt=f><input value="&lt;">""",
        "e <",
    ),
    "preformatted": ("a<pre>\n b\n\n  <i>c</i>\n</pre>d", "a\n\n b\n\n  c\n\nd"),
    "hidden": (
        'a<p hidden>b<p>c<i style="DISPLAY : none">d</i><i aria-hidden=true>e',
        "a\n\nce",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "style sheet": (
        "<i class='x y'>a</i><i id=z class=y>b</i><u>c</u>"
        "<style>#z{display:block} .y,p a{display:none} @media print{u{display:none}}</style>",
        "b\nc",
    ),
    "compound selector": (
        "<style>I.x.y{display:none}</style><i class='y x'>a</i><i class=x>b</i><b class='x y'>c",
        "bc",
    ),
    "ancestor and parent": (
        "<style>html .x i, .x > u, b + u, u:hover{display:none}</style>"
        "<a class=x><b><i>a</i><u>b</u></b><u>c</u></a><i>d</i><u>e</u>",
        "bde",
    ),
    "cascade": (
        "<style>b i{display:none} i{display:inline} .x{display:none !important}</style>"
        "<b><i>a</i></b><i hidden>b</i><u class=x style=display:inline>c</u>"
        "<b><i style=display:inline>d",
        "bd",
    ),
    "hidden until a script runs": (
        "<style>html,body{display:none !important}</style>a",
        "a",
    ),
    "widgets": (
        "<details>a<summary>b</summary></details><details open>c</details><dialog>d</dialog>"
        "<template><p>e</template><svg><title>f</title><path/><text>g</text></svg>",
        "b\nc\ng",
    ),
    "lists": (
        "<ul><li>a<li><p>b<br>c<ol start=9><li>d<li hidden>x<li>e</ol><li></ul>f",
        "- a\n- b\n  c\n\n  9. d\n  10. e\n\nf",
    ),
    "numbering": (
        "<ol reversed type=I><li>a<li value=14>b<li>c</ol>",
        "III. a\nXIV. b\nXIII. c",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d", "a\n  b\nc\n\n  d"),
    "table": (
        "<table><caption>T<tfoot><td>z</tfoot><tr><th>name<th>n<tr><td>日本<td>1<br>2<tr><td><td>3",
        "T\nname  n\n日本  1\n      2\n      3\nz",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
        "a  wide cell  b\n   c  d       e",
    ),
    "misplaced": ("<table>a<tr><td>b</td>c</table><td>d</p>e", "ac\n\nb\n\nd\n\ne"),
    "layout table": (
        "<table><td>a<td><table><td>b<td>c</table>d</table>",
        "a\n\nb  c\n\nd",
    ),
    "misnested": ("<b><p>a</b>b</p>c<h1>d<h2>e</h1>f", "ab\n\nc\n\nd\n\ne\n\nf"),
    "cut off": ("a<p class='b", "a"),
}
TAGS = "a b br caption dd div h1 li ol option p pre select svg table tbody td th tr ul".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_renders_visible_text(html, text):
    assert render(Page(html)) == text


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP + [""] * 20), min_size=20))
def test_nested_visible_tags_never_drop_or_duplicate_text(parts):
    html = "".join(part or f"[{i}]" for i, part in enumerate(parts))
    text = render(Page(html))
    assert all(text.count(f"[{i}]") == 1 for i, part in enumerate(parts) if not part)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*TAGS, *"<<<<>>>>/='\"& !-", "template", "script", " hidden"])
    )
)
def test_arbitrary_input_renders_without_error(parts):
    render(Page("".join(parts)))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<b>x</i>",
        "x<td>",
        "x<!--<p>-->",
        "<p a=b>x",
    ],
)
def test_deep_and_long_pages_render_in_linear_time_and_space(piece):
    start = time.process_time()
    text = render(Page("<table><td>" + piece * 20_000))
    assert text.count("x") == 20_000 and len(text) < 20_000 * 50
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("rules", "end_tag"), [(20_000, "</b>"), (10, "")], ids=["wide", "deep"]
)
def test_selector_matching_scales_to_many_rules_or_deep_nesting(rules, end_tag):
    start = time.process_time()
    stylesheet = "".join(f".c{i} > .d{i} i{{display:none}}" for i in range(rules))
    visible_html = "".join(f"<b class=c{i}><i>x</i>{end_tag}" for i in range(20_000))
    hidden_html = "<b class=c0><b class=d0><i>y"
    assert (
        render(Page(f"<style>{stylesheet}</style>{visible_html}{hidden_html}"))
        == "x" * 20_000
    )
    assert time.process_time() - start < 10


def test_extracts_text_for_every_row(spark):
    plain_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if doc_id not in (902, 907)
    ]
    pages = [
        (doc_id, text and f"<title>A\n&amp;</title><p>{escape(text)}")
        for doc_id, text in plain_rows
    ]
    df = documents(spark, pages).withColumnRenamed("text", "html")
    result = extract_text(
        with_extra_columns(df, ["new_fields", "text", "Title"])
    ).toArrow()
    expected = [
        (doc_id, "A &" if text else None, " ".join((text or "").split()))
        for doc_id, text in plain_rows
    ]
    assert to_row_multiset(result, "doc_id", "title", "text") == Counter(expected)
    assert extra_columns_preserved(result, ["new_fields"])
    assert not extract_text(df.limit(0)).collect()
