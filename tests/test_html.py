"""Link and text extraction from hand-built pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.functions.html import _read_tag, _skip_tag, html_links, html_text, tokenize, unescape

CASES = [
    ("<A HREF=/x>hi</A>", ["/x"], "hi "),
    ('<a href="/x">a</a> <a href="/x">b</a>', ["/x", "/x"], "a  b "),
    ('<a href="/x?a=1&amp;b=2">', ["/x?a=1&b=2"], ""),
    ('<a href="/x"/>', [], ""),
    ("<a href=/x/>", [], ""),
    ("<a href>", [""], ""),
    ('<link href="/s"><img src="/i"><!-- <a href="/c"> -->', [], ""),
    ('<script>t="<a href=/s>"</script>', [], 't="<a href=/s>" '),
    ("<p>a < b &amp; c</p>", [], "a < b & c "),
    ("<a href='/q' title=x HREF=/r>", ["/q", "/r"], ""),
    ("<a title='x>y' href=/t>", ["/t"], ""),
    ("<title>a &amp; <b></title><a href=q>", ["q"], "a & <b> "),
    ("<style>a{} <a href=/s></style>", [], "a{} <a href=/s> "),
    ('<a href="x" ', [], ""),
    ("text<", [], "text< "),
    ("<!DOCTYPE html><p>hi", [], "hi "),
    ("<textarea>&lt;a href=/t&gt;</textarea>", [], "<a href=/t> "),
    ("<a href=\"/é\"> x　</a>", ["/é"], "x "),
    ("<?xml version='1'?><a href=/p>", ["/p"], ""),
    ("</ p><a href=/e>", ["/e"], ""),
]


@pytest.mark.parametrize("html,links,text", CASES)
def test_tokenize(html, links, text):
    assert tokenize(html) == (links, text)


def test_attribute_references():
    assert unescape("&copy=2", attribute=True) == "&copy=2"
    assert unescape("&copy=2") == "©=2"
    assert unescape("&notit;") == "¬it;"
    assert unescape("&#x80;") == "€"
    assert unescape("a&#9x") == "a\tx"
    assert unescape("&#0;&#xD800;&#x81;&#" + "9" * 5000) == "\ufffd\ufffd\x81\ufffd"
    assert unescape("&copyx &amp;= &#; &", attribute=True) == "&copyx &= &#; &"
    assert unescape("&#12;") == "\x0c"


_pieces = st.sampled_from(["a", "p", "href", "=", " ", "\n", "\t", "\r", "/", ">", '"', "'", "x", "<", "&amp;",
                           "==", "!", "-", "?", "#"])


@settings(max_examples=3000, deadline=None)
@given(st.lists(_pieces, max_size=14).map("".join))
def test_tag_skip_matches_full_reader(rest):
    html = "<" + "t" + rest
    full = _read_tag(html, 1)
    fast = _skip_tag(html, 1)
    assert fast == (None if full is None else (full[0], full[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<a href=x>", "<A HREF='y'>", "<a/>", '<p class="q>r">', "<script>",
                                 "</script>", "<!--", "-->", "text", "<b>", "&amp;", "<a", " href=z ", ">"]),
                max_size=12).map("".join))
def test_links_and_text_modes_agree(html):
    links, _ = tokenize(html, want_links=True, want_text=False)
    _, text = tokenize(html, want_links=False, want_text=True)
    assert tokenize(html) == (links, text)


def test_pages_reach_the_parser_in_small_batches(spark):
    """Many bodies do not stand in a Python worker's memory at once, as they would in Arrow batches."""
    pages = spark.createDataFrame([(b"<a href='/x'>\xff a &amp; b</a>",), (b"",), (None,)], "body binary")
    parsed = pages.select(html_links(pages["body"]).alias("links"), html_text(pages["body"]).alias("text"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert [tuple(r) for r in parsed.collect()] == [(["/x"], "� a & b "), ([], ""), (None, None)]
