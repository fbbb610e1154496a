"""Rendering of pages: implied tags, visibility, spacing, lists, tables, and broken input."""

from __future__ import annotations

import re
import time

import pytest

from tunestar.llm.html_text import extract_pages, page_text, visible_text

CASES = {
    "paragraphs": ("<p>One<p>Two <b>bold</b> word.<div>Three</div>Four", "One\n\nTwo bold word.\n\nThree\nFour"),
    "spaces": ("<p>  a \n  b</p>  <span>c</span> <i> d</i>", "a b\n\nc d"),
    "breaks": ("a<br>b<br><br>c", "a\nb\n\nc"),
    "entities": ("<p>Tom &amp; Eva &lt;3 &#233; &copy;</p>", "Tom & Eva <3 é ©"),
    "hidden": (
        "<head><title>T</title><style>p{}</style></head><body><script>var t='</p>';</script><p hidden>x</p>"
        "<p style='display: none'>y</p><!-- z --><noscript>n</noscript><p>seen</p>", "seen",
    ),
    "implied body": ("<head><meta charset=utf-8><title>T</title><p>seen", "seen"),
    "lists": ("<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>f", "- a\n- b\n  1. c\n  2. d\n- e\n\nf"),
    "table": (
        "x<table><tr><th>Name<th>Age<tr><td>Anna<td>7<tr><td>Bo<td>31</table>y",
        "x\n\nName  Age\nAnna  7\nBo    31\n\ny",
    ),
    "spanned cells": ("<table><tr><td colspan=2>Whole line<td>z<tr><td>a<td>b<td>c</table>", "Whole line  z\na  b        c"),
    "nested table": ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
    "preformatted": ("<pre>if x:\n    y</pre>", "if x:\n    y"),
    "unclosed": ("<p>a <b>b", "a b"),
    "stray end tags": ("</div></p>a</td>b", "ab"),
    "stray end tags in cells": ("<table><tr><td>a</div><td>b</span></p><tr><td>ccc</ul><td>d</table>", "a    b\nccc  d"),
    "end tags of an outer table": ("<table><tr><td>a<table><tr><td>b</table></td><td>c</table>", "a  c\n\nb"),
    "cells over several rows": ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    "formulas, drawings and choices": (
        "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> <svg><title>t</title><text>label</text></svg>"
        "<select><option>one<option>two</select>", "x=2 label\none\ntwo",
    ),
    "visible within hidden": ("a <p style='visibility:hidden'>b <i style='visibility: visible'>c</i> d</p>", "a\n\nc"),
    "unfinished tag": ("a &amp; b > c &lt; <a href='x", "a & b > c <"),
    "plain": ("just text < 3", "just text < 3"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_rendering(name):
    html, want = CASES[name]
    assert page_text(html) == want


def test_deep_and_long_pages():
    assert page_text("<div>" * 50_000 + "x") == "x"
    assert page_text("<a" * 20_000) is not None
    assert len(page_text("<p>word</p>" * 50_000).split()) == 50_000


BROKEN = {
    "unfinished tags": "<a " * 300_000,
    "cells after open blocks": "<div>" * 50_000 + "<td>" * 50_000,
    "end tags without a start": "<p>" + "<table><td>" * 20_000 + "</p></div>" * 50_000,
    "comments without an end": "<!-- a>" * 100_000,
    "sections without an end": "<![CDATA[ a>" * 50_000,
    "a long cell above many rows": "<table><tr><td>" + "x" * 200_000 + "<td>y" + "<tr><td>a<td>b" * 20_000,
}


@pytest.mark.parametrize("name", BROKEN)
def test_broken_pages_take_time_in_proportion_to_their_length(name):
    start = time.process_time()
    text = page_text(BROKEN[name])
    assert time.process_time() - start < 10
    assert len(text) < 100 * len(BROKEN[name])


def test_no_word_is_lost(spark, sf0001):
    """Every word outside of tags, scripts, styles and the head is in the rendered text, in order."""
    found = {r.page_id: r.text for r in extract_pages(spark, sf0001).collect()}
    for page in spark.read.parquet(sf0001 + "/pages.parquet").collect():
        body = re.sub(r"(?s)<head>.*?</head>|<script.*?</script>|<!--.*?-->", " ", page.html)
        words = re.sub(r"<[^>]*>", " ", body)
        for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&copy;", "©"), ("&middot;", "·"), ("&nbsp;", "\u00a0"), ("&amp;", "&")):
            words = words.replace(name, char)
        plain = lambda text: re.sub(r"\s|(?m:^\s*(?:-|\d+\.) )", "", text)
        assert plain(found[page.page_id]) == plain(words), page.page_id


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a"), (3, "<p>a")], "page_id long, html string")
    assert sorted((r.page_id, r.t) for r in pages.select("page_id", visible_text("html").alias("t")).collect()) == [
        (1, ""), (2, ""), (3, "a"), (3, "a"),
    ]
