"""Main text of pages. All pages are made up for these tests."""

import pytest

from tessera.llm.page_text import extract_text, main_text

LONG = "It was the first of the days on which they had to go to the sea and it rained."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul>"


@pytest.mark.parametrize("html,want", [
    ("", ""),
    ("just words", "just words"),
    ("a < b &amp;lt; &eacute;&nbsp;&#8364;", "a < b &lt; é €"),
    ("<p>un<b>bel</b>ievable\n \t story<br>of one line", "unbelievable story of one line"),
    (f"<script>var t = '</p>';</script><style>p{{}}</style><!-- <p>no</p> --><p>{LONG}</p><script>never ends", LONG),
    # What an article holds stays, however short or odd; what lies around it goes.
    (f"<nav>{MENU}</nav><div class='ad'>{LONG}</div><article><header><h1>Title</h1></header><p>{LONG}<p>Ok.<p>%% ## 12"
     f"<p><a href='#'>all linked</a><aside>{LONG}</aside></article><footer>&copy; {LONG}</footer>", f"Title\n{LONG}\nOk.\n%% ## 12\nall linked"),
    ("<div class='ad'>Buy it of the best.</div><article><h1>Be.</h1></article>", "Be."),
    # Without an article the blocks speak for themselves and for their neighbours.
    (f"<title>T</title>{MENU}<div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>© 2020 all of the rights</div>",
     f"Title\n{LONG}\nShort.\n{LONG}"),
    (f"<p>{LONG}</p><div id='comments'><div><p>{LONG}</p></div></div><div class='cookie-notice'>{LONG}</div><form><p>{LONG}</p></form>"
     f"<div class='content has-sidebar'><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    # Markup that is wrong: quotes and tags that never end, ends without a start.
    (f"</div><p title='a > b'>{LONG}</p></nav><b id=\"x>one</b> <p>two</p>", f"{LONG}\none\ntwo"),
    (f"<p>{LONG}</p><p class=", LONG),
    ("<p>Это длинный текст на языке, слов которого здесь никто не знает, но он всё же остаётся.</p>",
     "Это длинный текст на языке, слов которого здесь никто не знает, но он всё же остаётся."),
])
def test_main_text(html, want):
    assert main_text(html) == want


def test_very_long_and_hostile_pages_end():
    assert main_text(f"<p>{'word ' * 400_000}</p>").count("word") == 400_000
    assert main_text("<a " * 200_000) == main_text("<a '" * 200_000 + ">") == ""
    assert main_text("<div>" * 50_000 + "x") == "x"


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, "u", f"<p>{LONG}", "old", 7), (1, "u", f"<p>{LONG}", "old", 7), (2, None, None, None, None), (None, "", "😀", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, blocks int")
    got = sorted(extract_text(pages).collect(), key=str)
    assert [(r.page_id, r.url, r.blocks, r.text, r.n_chars) for r in got] == sorted(
        [(1, "u", 7, LONG, len(LONG)), (1, "u", 7, LONG, len(LONG)), (2, None, None, "", 0), (None, "", 0, "😀", 1)], key=lambda r: str(got[0].__class__) + str(r))
    assert extract_text(pages.where("false")).count() == 0
