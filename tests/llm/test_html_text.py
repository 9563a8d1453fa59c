"""Article text of made-up pages with the layouts that sites use."""

import random
import time

import pytest

from panelkit.llm.html_text import extract, main_text

LONG = "A paragraph of the usual length, with commas, words and an end; it goes on for a while, as they do. " * 3
PARAGRAPH = f"<p>{LONG}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPH}<p>Short one.</p>{PARAGRAPH}"
TEXT = f"Title\n{LONG.strip()}\nShort one.\n{LONG.strip()}"


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><article>{BODY}</article><div class="sidebar">Other news, and more of it.</div></div>',
    f'<div class="no-sidebar">{BODY}</div>',
    f"<form id=aspnetForm method=post><div>{BODY}</div></form>",
    f'<div class="header">Site name</div><div class="main">{BODY}</div><div class="site-footer">All rights, reserved.</div>',
    f'<article><div class="post-header"><h1>Title</h1></div>{PARAGRAPH}<p class="side-effects">Short one.</p>{PARAGRAPH}</article>',
    f'<article><header><h1>Title</h1></header>{PARAGRAPH}<p class="share-price">Short one.</p>{PARAGRAPH}</article>',
    f'<article>{BODY}<form class=signup><p>Your mail, please.</p></form></article>',
    f'<div role="banner">Site, since 1999.</div><div>{BODY}<div class="shareButtons">Share it!</div></div><div id="cookie-notice"><p>{LONG}</p></div>',
    f'<main>{BODY}</main><section id="comments"><ol class="comment-list"><li><article><p>{LONG * 9}</p></article></li></ol></section>',
    f'<div class=post>{BODY}</div><aside><p>{LONG}</p></aside><div class="related-posts"><p>{LONG}</p></div>',
    f'<div><!-- <p>no</p> -->{BODY}<script>if (a < b) "</p>"</script><style>p {{ }}</style></div>',
    f'<div title="a > b">{BODY}</div><nav><ul><li><a href=x>Home</a></ul></nav>',
])
def test_layouts(page):
    assert main_text(f"<!DOCTYPE html><html><head><title>Title</title></head><body class='page'>{page}</body></html>") == TEXT


def test_an_advert_longer_than_the_article():
    assert main_text("<div class=ad>Buy this, and that, and much more of it.</div><article><h1>Hi.</h1><p>Bye.</article>") == "Hi.\nBye."


def test_nested_lists_and_characters():
    page = f"<article>{PARAGRAPH}<ul><li>One<ul><li>Inner &lt;b&gt;</li><li>a &amp; b</ul><li>1 < 2</ul><blockquote>He said<br>so.</blockquote></article>"
    assert main_text(page).split("\n")[1:] == ["One", "Inner <b>", "a & b", "1 < 2", "He said so."]


@pytest.mark.parametrize("part", ["<a ", "<a href='", '<a b="c', "<div>", "<", "</p>", "<!-- ", "<script>", "<div></section>", "<p class=x", '<i a="b>'])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.process_time()
    text = main_text(BODY + part * (1_000_000 // len(part)) + "</div>" * 1000)
    assert time.process_time() - start < 10 and text.startswith("Title\nA paragraph")


def test_any_text_is_accepted():
    rng = random.Random(2)
    parts = ["<", ">", "</", "<p", "<div class='", "'", '"', "=", " ", "text, ", "<!--", "-->", "&amp", "<script", "</script>", "<td>", "</td", "<form>", "é"]
    for _ in range(2000):
        main_text("".join(rng.choice(parts) for _ in range(rng.randrange(40))))


def test_tables(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", BODY), (3, "u", BODY)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract(pages).collect()) == [(1, "", 0), (2, "", 0), (3, TEXT, len(TEXT)), (3, TEXT, len(TEXT))]
    assert extract(pages.where("false")).count() == 0
