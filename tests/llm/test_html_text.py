"""Test that HTML text extraction follows browser layout and never fails on malformed markup."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_sorted
from voltwarden.llm.html_text import extract_text, render
from voltwarden.llm.html_tree import parse
from voltwarden.llm.queries import page_texts, read_table

BLOCK_CASES = {
    "<h1>A</h1><p>b  <b>c</b>d\n e<p>f<div>g</div><div>h</div>": "A\n\nb cd e\n\nf\n\ng\nh",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p><b>a<br><p>b</p>c": "a\n\nb\n\nc",
    "<b>a<div>b</b>c</div>d": "a\nbc\nd",
    "x<pre>\n  a\n\n   b  c</pre>y": "x\n\n  a\n\n   b  c\n\ny",
    "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
    '<span style="display:block">a</span><p style="display: inline">b</p>c': "a\nbc",
    '<div style="display:flex"><span>a<b>b</b></span><span>c</span></div>': "ab\nc",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><p>f</ul>": "- a\n- b\n  9. c\n  10. d\n      e\n- f",
    "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<ul><li></li><li><ul><li>a</ul></ul>": "- - a",
    "<ol type=a start=0><li>x<li>x<li value=26>x<li>x</ol>": "0. x\na. x\nz. x\naa. x",
    "<ol type=I start=4><li>x<li value=1999>x<li value=4000>x</ol>": "IV. x\nMCMXCIX. x\n4000. x",
    "<style>li {display:inline}</style><ul><li>Home<li>News</ul>": "Home News",
}
TABLES = {
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td align=right>7<tr><td>bb<td>100</table>": (
        "T\nname  n\na       7\nbb    100"
    ),
    "<table><td colspan=2>a wide cell<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>": (
        "a wide cell  z\na  b         c\n   d         e"
    ),
    "<table><tr><td>电池<td>x<tr><td>a<br>b<td>y</table>": "电池  x\na     y\nb",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<table>stray<tfoot><tr><td>z<tbody><tr hidden><td>x<tr><td>a</table><td>b": "stray\na\nz\n\nb",
}
VISIBILITY_CASES = {
    '<title>t</title><script>a="</p>"</script><!-- <p>c --><template><p>d</template><noscript>n</noscript>e': "e",
    '<p hidden>a<p style="color:red; DISPLAY: none">b<p aria-hidden=true>c': "c",
    '<div style="visibility:hidden">a<i style="visibility:visible">b</i></div>': "b",
    "<style>.ad, #x {display:none} @media print {p {display:none}}</style><p class='big ad'>a<p id=x>b<p>c": "c",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details><dialog>e": "a\nc\nd",
    "<input placeholder=Find><input type=hidden value=x><input type=SUBMIT value=Go>": "Find Go",
    "<svg><title/><desc>a</desc><text>b</text></svg>": "b",
}
MALFORMED_CASES = {
    "a < b &amp; c&nbsp;d &#x41;&copy &bogus; <a title='x>y' href=/z>e</a>": "a < b & c d A© &bogus; e",
    "a<div class='cut": "a",
    "a<!-- cut": "a",
    "a<script>cut": "a",
    "a&#" + "9" * 5000 + ";": "a�",
}
CASES = BLOCK_CASES | LIST_CASES | TABLES | VISIBILITY_CASES | MALFORMED_CASES


@pytest.mark.parametrize("html", CASES, ids=lambda html: html[:40])
def test_layout(html):
    assert render(parse(html)) == CASES[html]


STYLED_HTML = "<div id=top class='box wide'><p class='on tab'>a<p class=tab lang=de>b</p><section><p>c</section></div><p>d"
VISIBLE_TEXT_BY_CSS = {
    ".tab {display:none} .on {display:block}": "acd",
    ".on {display:block} .tab {display:none}": "cd",
    ".tab.on {display:block} .tab {display:none}": "acd",
    "#top P {display:block} .tab.on, p {display:none}": "abc",
    "p {display:none ! important} #top .on {display:block}": "",
    "html body .box.wide p {display:none}": "d",
    ".box > p {display:none}": "cd",
    ".on + * {display:none}": "acd",
    ".on~* {display:none}": "ad",
    ".tab:not(.on) {display:none}": "acd",
    "[lang='de'], [title] {display:none}": "acd",
    "p:first-child {display:none}": "bd",
    "div > :last-child {display:none}": "abd",
    "div {visibility:hidden} div section {visibility:visible}": "cd",
    "p:hover, p::before, [lang^=d], :is(h1, p, h2) b, .box.narrow p, p > {display:none}": "abcd",
    "html, body {display:none}": "abcd",
}


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_CSS)
def test_css_cascade_respects_importance_specificity_and_order(sheet):
    assert (
        "".join(render(parse(f"<style>{sheet}</style>{STYLED_HTML}")).split())
        == VISIBLE_TEXT_BY_CSS[sheet]
    )


def test_only_important_rules_override_inline_styles():
    sheet = "<style>#a {display:none} #b {display:none !important}</style>"
    assert (
        render(
            parse(
                f"{sheet}<p id=a style='display:block'>a<p id=b style='display:block'>b"
            )
        )
        == "a"
    )


def test_long_selector_on_deep_tree_does_not_backtrack():
    assert (
        render(
            parse(f"<style>nav {'div ' * 60} {{display:none}}</style>{'<div>' * 120}x")
        )
        == "x"
    )


TAGS = "a b br caption colgroup dd div h1 li ol p pre select option table tbody td th thead tr ul".split()
MARKUP = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<td colspan=2 rowspan=2>",
]


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    html = "".join(f"{tag}w{index}w" for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(parse(html))))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_deep_nesting_preserves_text(opening):
    assert render(parse(f"{opening}x " * 3_000)).count("x") == 3_000


def test_misnested_elements_respect_depth_limit():
    assert render(parse(("<b>" * 60 + "<div>x" + "</b>" * 60) * 50)).count("x") == 50


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        "<title> A &amp;\nB </title>x",
        "<title> A &amp;\nB </title>x",
        "<p>word" * 200_000,
    ]
    df = spark.createDataFrame(enumerate(pages), "page_id long, html string")
    df = df.selectExpr("*", "1 AS text", "2 AS title")
    assert [
        (row.title, row.text) for row in collect_sorted(extract_text(df), "page_id")
    ] == [
        *[(None, "")] * 2,
        *[("A & B", "x")] * 2,
        (None, "\n\n".join(["word"] * 200_000)),
    ]
    assert extract_text(df.limit(0)).collect() == []


class ReferenceTextParser(HTMLParser):
    """Collect all character data outside scripts, styles and titles, adding a dash for each list item."""

    text, inside = "", None

    def handle_starttag(self, tag, attrs):
        self.text, self.inside = self.text + "-" * (tag == "li"), tag

    def handle_endtag(self, tag):
        self.inside = None

    def handle_data(self, data):
        self.text += data * (self.inside not in ("script", "style", "title"))


def test_sample_pages_preserve_all_visible_text(spark, small_dir):
    pages = collect_sorted(read_table(spark, small_dir, "pages"), "page_id")
    for row, page in zip(
        collect_sorted(page_texts(spark, small_dir), "page_id"), pages, strict=True
    ):
        reference_parser = ReferenceTextParser()
        reference_parser.feed(page.html)
        reference_parser.close()
        assert "".join(row.text.split()) == "".join(reference_parser.text.split())
