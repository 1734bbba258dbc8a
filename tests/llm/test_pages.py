"""Main text of web pages that are made up for these tests."""

import pytest

from claimflow.llm import pages

STORY = "<h1>Story {0} &amp; more</h1><p>First  of\n{0}.<p>Then <b>bold{0}</b><br>words about {0} and its long, long tale.</p>"


def texts(spark, rows) -> dict:
    return {r.page_id: r.text for r in pages.page_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def story(i: int) -> str:
    return f"Story {i} & more\nFirst of {i}.\nThen bold{i} words about {i} and its long, long tale."


def test_articles_without_their_surroundings(spark):
    page = (
        "<!DOCTYPE html><html><head><title>Story {0}</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header>Site</header>"
        "<nav><ul><li><a href='/x'>Menu {0}</a></ul></nav><!-- no text --><div class='ad'>Buy {0}!</div><article>" + STORY + "<section id='comments'><p>I disagree {0}"
        "</p></section></article><form>Your name {0}<input></form><footer>&copy; {0}</footer>"
    )
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(15)]
    rows += [(15, "https://b.example/", page.format(15)), (16, None, None), (17, "", ""), (18, "x", "plain &lt;text&gt; &am"), (19, "https://a.example/n", "<p>other layout")]
    assert texts(spark, rows) == {i: story(i) for i in range(16)} | {16: "", 17: "", 18: "plain <text> &am", 19: "other layout"}


def test_texts_of_the_template_go(spark):
    """Nothing but the other pages of the host tells that the first and last blocks are no article."""
    page = "<title>{0}</title><body><div class=x1>Welcome to our site</div><div class=text>" + STORY + "</div><div class=end>All rights reserved</div>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    assert texts(spark, rows) == {i: story(i) for i in range(12)}


def test_copies_and_shared_passages_stay(spark):
    page = "<title>{0}</title><body><article>" + STORY + "<p>A licence that many articles share.</article>"
    rows = [(i, "https://a.example/", page.format(1)) for i in range(30)] + [(30 + i, "https://a.example/", page.format(30 + i)) for i in range(12)]
    shared = "\nA licence that many articles share."
    assert texts(spark, rows) == {i: story(1 if i < 30 else i) + shared for i in range(42)}


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(1, "https://a.example/", "<p>a", "old", 5, "h"), (1, "https://a.example/", "<p>a", "old", 5, "h")], "page_id long, url string, html string, text string, title long, host string")
    found = pages.main_text(rows)
    assert sorted(found.columns) == ["host", "n_chars", "page_id", "text", "title", "url"]
    assert [(r.text, r.n_chars, r.title, r.host) for r in found.collect()] == [("a", 1, 5, "h")] * 2
    assert pages.main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("html", ["<div>" * 3000 + "deep", "<p" * 50, "</article></div>x<!-- open", "<li>a<li>b<table><tr><td>c<td>d", "<a>x<script>", "<br/><hr/>&#0;&#x110000;&nbsp;"])
def test_broken_pages(html):
    assert pages.parsed(html)["tokens"] is not None
