"""Main text of small pages made up for the test."""

import time

import pytest

from reelstar.llm.page_text import page_text, with_page_text

PARTS = [
    "Rivers carry sand &amp; silt to the sea, and the slower they run, the more of it they leave behind on the way.",
    "Over the centuries the banks grow\n\t until a flood breaks through them and the river takes <b>a new</b> bed<i>,</i> often miles away.",
    "Dykes hold it in place, but behind them the land sinks, so that the river finally runs above the fields it once built.",
]
TEXT = "How rivers move " + " ".join(PARTS).replace("&amp;", "&").replace("\n\t ", " ").replace("<b>", "").replace("</b>", "").replace("<i>", "").replace("</i>", "")
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in PARTS)
MENU = "<ul>" + "".join(f'<li><a href="/{k}">Section {k}</a></li>' for k in range(12)) + "</ul>"
COMMENTS = "".join(f'<article class="comment-body"><p>I live near a river myself and have never seen anything like that in {k} years, but who knows.</p></article>' for k in range(9))
NOTICE = '<div class="cookieConsent"><p>We and our partners store information on your device, and by reading on you agree to that in full.</p></div>'
FOOT = "<footer><p>&copy; A publisher of long legal notes, which say at length that nothing on this page is meant in any way.</p></footer>"

PAGES = {
    "article": f"<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>The Daily</h1>{MENU}</header>{NOTICE}<main><article class='post comments-open'><header><h1>How rivers move</h1></header>{PARAGRAPHS}</article>"
    f"<div id=comments>{COMMENTS}</div></main><aside><p>{PARTS[0]}</p></aside>{FOOT}</body></html>",
    "blocks without an article": f"<body class='has-sidebar'><div class=top>{MENU}</div><div class=text><h1>How rivers move</h1>{PARAGRAPHS}</div><div class='sidebar'>{PARTS[1]}</div>{FOOT}",
    "page within a form": f"<body><form id=aspnetForm><nav>{MENU}</nav><div><h1>How rivers move</h1>{PARAGRAPHS}<form><input name=q> Search <button>Go</button></form></div></form>",
    "end tags left out": f"<nav>{MENU}</nav><article><h1>How rivers move</h1><p><b>{PARAGRAPHS.replace('</p>', '')}<script>if (a</script><!-- no > end </article> {FOOT}",
    "line breaks only": f"<table><tr><td>{MENU}<td><h1>How rivers move</h1>{'<br><br>'.join(PARTS)}</table>",
}


@pytest.mark.parametrize("name", PAGES)
def test_the_article_alone_is_left(name):
    assert page_text(PAGES[name]) == TEXT


def test_odd_pages():
    for empty in (None, "", " \n ", "<p>", f"<nav>{MENU}</nav>{FOOT}", "<script>x = '<p>no text</p>'", "<!-- <p>x</p>"):
        assert page_text(empty) == ""
    assert page_text("plain text, 1 < 2 &lt;b&gt;") == "plain text, 1 < 2 <b>"
    assert page_text('<article title="a > b"><p>caf&eacute;&#33;</p><p>x</p></article>') == "café! x"


@pytest.mark.parametrize("part", ["<script>", "<a ", "<a b='", "<!--", "</p><div>", "<li><ul><div>", "<p><b>x", "<b><div></b>"])
def test_time_follows_the_length_of_broken_pages(part):
    start = time.perf_counter()
    page_text(part * 60_000)
    assert time.perf_counter() - start < 20  # seconds; quadratic time would take minutes


def test_all_pages_and_columns(spark):
    rows = [(1, "u", PAGES["article"], 5), (1, "u", PAGES["article"], 5), (2, None, None, 5), (None, "v", "<p>" + "long " * 300_000, 5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, TEXT int")
    found = with_page_text(pages).collect()
    assert sorted((r.page_id or 0, r.url or "", len(r.text), r.n_chars) for r in found) == [(0, "v", 1_499_999, 1_499_999), (1, "u", len(TEXT), len(TEXT)), (1, "u", len(TEXT), len(TEXT)), (2, "", 0, 0)]
    assert with_page_text(pages.limit(0)).count() == 0
