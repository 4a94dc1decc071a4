import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.html import extract_text
from cupel.llm.html.layout import render
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    get_physical_plan,
    read_source_rows,
    with_conflicting_columns,
)

# Synthetic HTML pages, many deliberately malformed, mapped to their expected rendered text.
SPACING_CASES = {
    "<p>one  two\n three</p><p>four": "one two three\n\nfour",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "<h1>Title<h2>Part</h2>text": "Title\n\nPart\n\ntext",
    "a<br>b<br><br>c</br>d<br>": "a\nb\n\nc\nd",
    "<p>a<br><p></p><p>b": "a\n\nb",
    "un<b>bro</b>ken <i> and </i> apart": "unbroken and apart",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "<p>code:<pre>\n  x = 1\n\n\ty</pre>end": "code:\n\n  x = 1\n\n        y\n\nend",
    "<div style='white-space: pre-line'>a  b\nc</div>": "a b\nc",
    "a&nbsp;&nbsp;b &lt;&amp;&copy; &#x41;&#0066;": "a  b <&© AB",
    "said<blockquote><p>a<p>b</blockquote><q>so</q>": "said\n\n  a\n\n  b\n\n“so”",
    "<span style=display:block>a</span><div style=display:inline>b</div>c": "a\nbc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "1 < 2 <a title='a>b'>link</a> <b class=\"cut": "1 < 2 link",
}
LIST_CASES = {
    "<ul><li>a<li>b</ul>": "- a\n- b",
    "<ul><li>a<ol><li>b<li>c</ol><li>d</ul>after": "- a\n  1. b\n  2. c\n- d\n\nafter",
    "<ol start=9><li>a<li>b<br>c<li value=3>d<li>e": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed type=I><li>a<li>b<li>c<li>d</ol>": "IV. a\nIII. b\nII. c\nI. d",
    "<ol type=a start=26><li>a<li hidden>no<li>b</ol>": "z. a\naa. b",
    "<ul style='list-style-type: none'><li>a<li><p>b<p>c</ul>": "a\nb\n\nc",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Fig<td>12</table>": "Name  Qty\nFig   12",
    "<table><td>a<td>b<tr><td><td>c</table>": "a  b\n   c",
    "<table><tr><td>x<td align=right>5<tr><td>y<td>1200": "x     5\ny  1200",
    "<table><tr><td colspan=2>both cells<td>z<tr><td>a<td>b<td>c": "both cells  z\na  b        c",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d": "tall  a\n      b\nc     d",
    "<table><tr><td>a<br>b<td>c<tr><td>日本<td>d": "a     c\nb\n日本  d",
    "<table><tfoot><td>sum<tbody><td>row<thead><td>head</table>": "head\nrow\nsum",
    "<table>stray<caption>Prices</caption><tr><td>a</td>too</tr></table>": "stray\nPrices\ntoo\na",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f": "a  b   c  f\n   dd  e",
    "<table><tr hidden><td>no<tr><td>a<td hidden>no<td>b</table>": "a  b",
    "<div><table><td>a</div>b</table>c</div><td>d": "ab\n\nc\nd",
    f"<table><td>menu<br>links<td>{'wide' * 70}": f"menu\nlinks\n{'wide' * 70}",
}
VISIBILITY_CASES = {
    "<head><title>t</title><meta charset=x><style>p{margin:0}</style>shown": "shown",
    "a<script>if (1<2) write('</p>')</script>b<!-- <p>no -->c<!-->d<![CDATA[x]]>": "abcd",
    "a<template><p>no</template><noscript>no</noscript><video>no</video>b": "ab",
    "a<p hidden>no<p style='color:red; DISPLAY : none'>no<p>b": "a\n\nb",
    "a<i style=visibility:hidden>no<b style=visibility:visible>b</b></i>": "a b",
    "<style>/* } */ .x, #y{display:none} b.x{display:inline}</style>"
    "<i class='w x'>no</i><i id=y>no</i><b class=x>a</b>": "a",
    "<style>.x{display:none !important}</style><p class=x style=display:block>no</p>a": "a",
    "<style>@media print{p{display:none}} p:hover, nav p{display:none}</style><p>a": "a",
    "<style>.tab{display:none} .tabs .tab.on{display:block}</style>"
    "<p class='tab on'>no<div class=tabs><p class=tab>no<p class='tab on'>a": "a",
    "<style>nav p, main > b{display:none}</style><nav><div><p>no</nav>"
    "<main><b>no</b><i><b>a</b></i><p>b": "a\n\nb",
    "<style>i + b, u ~ s{display:none}</style><s>a</s><i></i><b>no</b><b>b</b><u></u><b></b><s>no": "ab",
    "<style>html.x body#y .z, :root > p{display:none}</style><html class=x><body id=y>"
    "<p class=z>no<p>a": "a",
    "<style>[aria-hidden='true'], [Data-Off], .md\\:x{display:none}</style><p aria-hidden=true>no"
    "<p data-off>no<p class=md:x>no<p aria-hidden=false>a": "a",
    "<style>li ul{display:none} li:hover ul{display:block}</style><li>a<ul><li>no": "- a",
    "<style>p::after, p:not(b, p, i), p[id^=x], p >, p!{display:none}</style><p>a": "a",
    "<style>p{display:none} p:first-child{display:block}</style><p>a": "a",
    "<style>@media screen{b{display:none}} @media screen and (max-width:9em){i{display:none}}"
    "</style><b>no</b><i>a": "a",
    "<style>body{display:none}</style><body hidden>a": "a",
    "<details><summary>a</summary>no</details><details open>b</details><dialog>no": "a\nb",
    "<select><option>no<option selected>a</select><input value=b>": "a b",
    "<input type=hidden value=no>a": "a",
    "<svg><title>no</title><defs/><text>a</text></svg><script>never closed": "a",
    "<span aria-hidden=true data-style='display:none'>a</span>": "a",
}


@pytest.mark.parametrize(
    ("markup", "text"),
    (SPACING_CASES | LIST_CASES | TABLE_CASES | VISIBILITY_CASES).items(),
)
def test_renders_visible_text_with_expected_layout(markup, text):
    assert render(markup)[1] == text


TAGS = "p div b a ul ol li table tr td caption h1 pre dl dd blockquote br body span button".split()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_nested_visible_tags_never_drop_or_duplicate_text(tags):
    markup = "".join(
        f"{prefix}{tag}>w{index};" for index, (prefix, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+);", render(markup)[1]))) == list(
        range(len(tags))
    )


@settings(deadline=None, database=None)
@given(st.text("<>/!-='\"&#; \nptdr{}1", max_size=60))
def test_renders_arbitrary_markup_without_error(markup):
    render(markup)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b>",
        "<p>",
        "<ul><li>",
        "<table><td>",
        "<td rowspan=999>",
        "</i>",
        "<a b='>",
    ],
)
def test_deep_nesting_preserves_text_in_bounded_time(piece):
    start_time = time.process_time()
    text = render("<table><td>" + f"{piece}x" * 20_000)[1]
    assert text.count("x") == (10_000 if "'" in piece else 20_000)
    assert time.process_time() - start_time < 10


def test_long_selectors_on_deep_pages_take_bounded_time():
    start_time = time.process_time()
    stylesheet = f"{'div > div ' * 40} p, {'div ' * 200} b {{display:none}}" * 2000
    assert render(
        f"<style>{stylesheet}</style>{'<div>' * 100}<p>no</p>{'<b>x</b>' * 5000}"
    )[1] == ("x" * 5000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(st.text("p.#*>+~:[]()=',\\@{} ", max_size=30))
def test_handles_arbitrary_css_selectors(selector):
    assert render(f"<style>{selector}{{display:none}}</style>a<p>b")[1] in (
        "a",
        "a\n\nb",
    )


def test_unclosed_formatting_tags_preserve_subsequent_structure():
    markup = "<font>" * 500 + "<div hidden><p>no</div><ul><li>a<ul><li>b"
    assert render(markup)[1] == "- a\n  - b"


def test_handles_oversized_and_invalid_numeric_values():
    markup = f"&#{'9' * 5000};<table><td colspan={'9' * 5000}>a<td>b</table><ol start=x><li>c"
    assert render(markup)[1] == "\N{REPLACEMENT CHARACTER}\n\na  b\n\n1. c"


def test_extract_text_handles_edge_cases_without_shuffle(spark):
    long_html = "<p>word " * 300_000
    titled_html = "<title> A &amp; B </title>x"
    pages = [
        (1, None),
        (2, ""),
        (None, titled_html),
        (3, "y"),
        (3, "y"),
        (4, long_html),
    ]
    rendered_df = extract_text(
        create_literal_df(spark, pages, "page_id long, html string")
    ).drop("html")
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A & B", "x"),
        (3, None, "y"),
        (3, None, "y"),
    ]
    assert_rows(rendered_df, [*expected, (4, None, "\n\n".join(["word"] * 300_000))])
    assert "Exchange" not in get_physical_plan(rendered_df)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert extract_text(create_literal_df(spark, [], "html string")).collect() == []
    pages_df = create_literal_df(spark, [("<p>new", 7)], "html string, text int")
    rendered_df = extract_text(with_conflicting_columns(pages_df))
    assert_columns_preserved(rendered_df)
    assert rendered_df.first().text == "new"


def test_query_preserves_all_body_words(spark, source_dir):
    html_by_page_id = dict(read_source_rows(source_dir, "pages", "page_id", "html"))
    rendered_rows = queries.page_texts(spark, source_dir).collect()
    assert sorted(row.page_id for row in rendered_rows) == sorted(html_by_page_id)
    for row in rendered_rows:
        body = (
            (html_by_page_id[row.page_id] or "")
            .partition("<body>")[2]
            .replace("<li>", " - ")
        )
        assert row.text.split() == unescape(re.sub("<[^>]*>", " ", body)).split()
