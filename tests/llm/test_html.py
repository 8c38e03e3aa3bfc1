"""Laid-out page text: small pages with known results, and all words of the given pages."""

from __future__ import annotations

import html
import re

import pytest

from ledgerflow.llm.html import extract_text, page_text, page_texts


@pytest.mark.parametrize("source, text", [
    ("", ""),
    (None, ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one\n two<p>three<br>four", "one two\n\nthree\nfour"),
    ("<div>a</div><div>b <b>c</b>d</div>", "a\nb cd"),
    ("<ul><li>x<li>y<ol><li>deep</ol></ul>end", "- x\n- y\n  1. deep\n\nend"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>7</table>", "name       n\nlong name  7"),
    ("<table><tbody><tr><td colspan=2>wide</td><td>z</td></tr><tr><td>a<td>b<td>c</table>", "wide  z\na  b  c"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=1000>a<td>b<tr><td>c<td>d</table>", "a     b\nc  d"),
    (f"<table><tr><td colspan={'9' * 5000}>a<td rowspan=x>b</table>", "a  b"),
    (f"<table><tr><td>{'long words ' * 7}<td>b<tr><td>c<td>d</table>",
     f"{'long words ' * 5}long  b\nwords long words\nc{' ' * 60}d"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>", "yes"),
    ("<p>seen<span hidden>not</span><i style='display: none'>nor</i> too</p><script>x('<p>')</script>", "seen too"),
    ("<title>t</title><style>p{}</style><body><h1>Head</h1>text", "Head\n\ntext"),
    ("<head><title>t</title><p>text", "text"),
    ("<html><head>\n<meta charset=utf-8><style>p{}</style>\nbare <b>text</b>", "bare text"),
    ("<p>before <svg/>after</p><svg><g/><text>drawn</text></svg>end", "before after\n\nend"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("</p></div><td>stray</b>", "stray"),
    ("<table><tr><td>out<table><tr><td>in<td>ner</table></table>", "out\n\nin  ner"),
    ("<div>" * 20000 + "deep", "deep"),
])
def test_layout(source, text):
    assert page_text(source) == text


def test_given_pages_keep_every_visible_word(spark, tables_dir):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    rows = page_texts(spark, tables_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        bare = re.sub(r"(?is)<!--.*?-->|<(script|style|title)\b.*?</\1>", "", pages[r["page_id"]] or "")
        bare = re.sub(r"</?(?:b|i|em|strong|a|span)\b[^>]*>", "", bare)
        words = html.unescape(re.sub(r"<!?/?[a-zA-Z][^>]*>", " ", bare)).split()
        marks = re.compile(r"-|\d+\.")
        assert [w for w in r["text"].split() if not marks.fullmatch(w)] == [w for w in words if not marks.fullmatch(w)]


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a", "x"), (None, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == ["", "", "a"]
    assert extract_text(pages.limit(0)).count() == 0
