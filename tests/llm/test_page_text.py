"""Main text of small invented pages."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tablewarden.llm.page_text import main_text, main_text_column

LINE = "This is the first line of an article that is long enough to be seen as one."


def test_parts_around_the_article_are_left_out():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy this, it is the best of all the things that you can buy in a shop.</div>
    <article><header><h1>Head</h1></header><p>{LINE}<script>var a = "</p>";</script><p>Fish &amp; <b>chips</b>&#33;
    <br>Yes.</article><aside>{LINE}</aside><section class="comments"><p>{LINE}</p></section><footer>End</footer>"""
    assert main_text(page) == f"Head {LINE} Fish & chips! Yes."


def test_short_blocks_follow_their_neighbours():
    page = f'<ul id="menu"><li><a href=a>One</a></ul><h1>Head</h1><p>{LINE}</p><p>Short.</p><p>{LINE}</p><p><a href=b>Read more of this</a></p>'
    assert main_text(page) == f"Head {LINE} Short. {LINE}"


def test_pages_without_article_markup():
    """Invented texts: in languages with and without known stop words, and of short lines only."""
    russian = "Вчера в городе открыли новый мост, и по нему уже поехали первые автобусы, как и обещали."
    polish = "Wczoraj w mieście otwarto nowy most i od rana jadą po nim autobusy, jak to było w planie."
    finnish = "Eilen kaupungissa avattiin uusi silta, jota pitkin ensimmäiset linja-autot ajoivat heti aamulla."
    japanese = "昨日、町に新しい橋が開通しました。朝から最初のバスが橋を渡っています。" * 3
    menu, end = '<div class="menu">Start</div><div><a href=a>Other pages</a></div>', "<div><a href=b>More</a></div><footer>End</footer>"
    for text in (russian, polish, finnish, japanese, "A short line."):
        assert main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div>{end}") == f"{text} {text}"
    assert main_text(f"{menu}<p>{finnish}</p><p>{finnish}</p><p>{LINE}</p>{end}") == f"{finnish} {finnish} {LINE}"
    assert main_text(f"{menu}<div>Outside</div><main><p>Short.</p><a href=c>Link</a></main>{end}") == "Short."


def test_the_article_is_never_taken_for_something_else():
    """Names that only contain a marked word, wrappers around the whole page, and ends that are left out."""
    text = f"{LINE} {LINE}"
    article = f"<p>{LINE}</p><p>{LINE}</p>"
    assert main_text(f'<article class="post comments-open">{article}</article>') == text
    assert main_text(f'<div class="site no-sidebar"><nav><a href=a>Home</a></nav>{article}</div>') == text
    assert main_text(f'<form id="aspnet"><div class="menu">Start</div>{article}<div class="site-footer">End</div></form>') == text
    assert main_text(f'<p class="ad">Buy it now.<p>{LINE}</p><ul><li class="ad">Buy<li>{LINE}</ul>') == text
    inside = f'<h2 id="search">Search</h2><section id="social-policy"><p>{LINE}</p></section><p><a href=b>{LINE}</a></p><section id="share"><p>{LINE}</p></section>'
    assert main_text(f"<article><p>{LINE}</p>{inside}</article>") == f"{LINE} Search {text} {LINE}"
    assert main_text(f'<nav><a href=a>Home</a><article>{article}</article><div class="comment-list"><p>{LINE}</p></div>') == text
    assert main_text(f'<article>{article}<article class="comment"><p>{LINE}</p></article></article>') == text


def test_broken_pages_take_no_longer():
    for piece in ("<a ", "<p class='", '<div id="', "<!", "<script ", "<b>", "<li>", "</i>", "<ul><li>", "&", "<form>", "<"):
        start = time.process_time()
        main_text(f"<p>{LINE}</p>" + piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 30, piece


def test_odd_pages():
    assert [main_text(p) for p in ("", " ", "<", "<p", "<!-- open", "<script>x", "<p></p>", "</div></nav>")][:1] == [""]
    assert main_text("<script>x") == main_text("<!-- open") == main_text("<p></p>") == ""
    assert main_text("<article>" + f"<p>{LINE}</p>" * 3000 + "</article>").count("first line") == 3000


def test_column(spark):
    pages = spark.createDataFrame([(f"<article><p>{LINE}</article>",), (None,)], "html string")
    assert sorted(row[0] for row in pages.select(main_text_column(F.col("html"))).collect()) == ["", LINE]
