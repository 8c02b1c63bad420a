"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.html_text import extract_text, render_page
from skyledger.operators.frames import create_local_df
from tests.llm.corpus import with_clashing_columns

HTML_TAGS = "a b br caption dd div h1 li ol p pre select table td thead tr ul".split()
RENDERING_CASES = {
    "blocks": (
        "<h1>A</h1><p>b <b>c</b>d</p><div>e</div><div>f</div>",
        "A\n\nb cd\n\ne\nf",
    ),
    "white space": ("<p> a \n\t b </p>\n<p>c<br>d<br><br>e", "a b\n\nc\nd\n\ne"),
    "entities": ("a &amp; b &lt;i&gt; &#233;&nbsp;1 < 2", "a & b <i> é\xa01 < 2"),
    "long numbers": (f"&#{'0' * 5000}97;&#{'9' * 5000};", "a\ufffd"),
    "preformatted": ("a<pre>\n x  y\n\n  z</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "implied ends": (
        "<p hidden>a<p>b<ul><li hidden>c<li>d</ul>e</p>f",
        "b\n\n- d\n\ne\n\nf",
    ),
    "nested lists": (
        "<ol start=9><li>a<ul><li>b<br>c</ul><li>d<li value=1>e</ol>",
        "9. a\n   - b\n     c\n10. d\n1. e",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d", "a\n    b\nc\n\n    d"),
    "table": (
        "<table><tr><th>Name<th>n<tr><td>a<td>10<tr><td>漢字<br>b<td>2</table>",
        "Name  n\na     10\n漢字  2\nb",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>longer<td>f</table>",
        "a  b    c\n   d    e\nlonger  f",
    ),
    "table parts": (
        "<table>stray<tfoot><td>z<caption>c</caption><thead><td>a<tbody><td><td>m</table>",
        "stray\nc\na\n   m\nz",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<tr><td>c</table><td>d</table>",
        "a  b  d\n   c",
    ),
    "unseen": (
        "<script>'</p>'</script><style>p{}</style><!-- <p>x --><template><p>x</template>"
        "<noscript>x</noscript><img alt=x><svg><title>x</title><path/></svg>a",
        "a",
    ),
    "hidden": (
        '<div style="color:red; DISPLAY : none">x<p>x</div><dialog>x</dialog>a',
        "a",
    ),
    "visibility": (
        "<i style='visibility:hidden'>x<b style='visibility:visible'>a</b>x</i>",
        "a",
    ),
    "style sheet": (
        "<style>.ad, #b{display:none} @media print{.c{display:none}}</style>"
        "<p class='big ad'>x<p id=b>x<p class=c>a<p class=ad style='display:block'>b",
        "a\n\nb",
    ),
    "details": (
        "<details><summary>a</summary>x<p>x</details><details open>b</details>",
        "a\nb",
    ),
    "attributes": (
        "<a title='>' href=\"x>y\" data-hidden>a</a><p title='hidden'>b",
        "a\n\nb",
    ),
    "misnested": ("<b><p>a</b>b</p></div></td>c<p", "ab\n\nc"),
}


@pytest.mark.parametrize(
    ("html", "text"), RENDERING_CASES.values(), ids=RENDERING_CASES
)
def test_renders_visible_text_with_layout(html, text):
    assert render_page(html) == (None, text)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*HTML_TAGS, *(f"/{tag}" for tag in HTML_TAGS)])))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    words = [f"w{i}" for i in range(len(tags))]
    _, text = render_page("".join(f"<{tag}> {word} " for tag, word in zip(tags, words)))
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(words)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<a href='x>"]
)
def test_deep_nesting_preserves_text_order(opening):
    words = [f"w{i}" for i in range(3000)]
    _, text = render_page("".join(f"{opening}' >{word} " for word in words))
    assert [word.lstrip(">") for word in text.split() if "w" in word] == words


def test_extract_text_handles_edge_case_rows(spark):
    pages = [None, "", "<title> A &amp;\nB </title>c", *["<p>long" * 100_000] * 2]
    pages_df = create_local_df(
        spark, [{"html": html} for html in pages], "html string, text int"
    )
    actual = (
        extract_text(with_clashing_columns(pages_df)).select("title", "text").collect()
    )
    long_row = (None, "\n\n".join(["long"] * 100_000))
    assert actual == [(None, ""), (None, ""), ("A & B", "c"), long_row, long_row]
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_query_strips_markup_from_every_page(spark, corpus_dir):
    texts = queries.page_texts(spark, corpus_dir).collect()
    assert len(texts) == queries.read_table(spark, corpus_dir, "pages").count()
    for row in texts:
        assert row.title and row.text.startswith("- ") and "©" in row.text
        assert not any(
            markup in row.text for markup in ("</", "track(", "margin:", "&copy;")
        )
