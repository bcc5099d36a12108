"""The main text of web pages, found block by block in two passes.

The first pass decides on blocks that speak for themselves: long text with many function words is
content; link lists, copyright lines and whatever its element names as menu, advert, form or
comment are not. The second pass settles the rest, headings and short paragraphs mostly: such a block
is what the nearest decided block is. An article's border separates neighbours, so a headline does not
follow the advert above it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he his in is it not of on or she that the they this to was were with you
au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se son sur un une
als auch auf das dem den der die ein eine er es für ich im ist mit nicht sich sie und von war wie zu
al como con del el las lo los más no para pero por su una y
""".split())
#: Words that a block needs to be content or not by its function words alone.
LONG = 10
#: Share of function words from which long text is content, and below which it is not.
FLUENT, HALTING = 0.15, 0.02
#: Share of linked characters above which a block is a menu.
LINKED = 1 / 3

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose start and end are followed; what is in them can't end up outside.
_HOLDERS = frozenset("article aside blockquote details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements whose content is no text of the page.
_SILENT = frozenset("button canvas iframe noembed noframes noscript object script select style svg template textarea title xmp".split())
_NOT_MAIN = frozenset("aside dialog footer form header menu nav".split())
#: Parts of class, id and role names that mark what isn't main text.
_NOT_MAIN_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo
related share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split())

_TAG = r"<(/?)([a-zA-Z][^\s/>]*+)"
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|{_TAG}((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|{_TAG}([^>]*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT_NAME = re.compile(r"(?:has|no|with|without)-\w+|[^a-z]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    article: int  # number of the article or main element that it is in, 0 outside
    not_main: bool  # by its elements' names
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    words: int = 0
    stop_words: int = 0


def _names_no_main_text(tag: str, attributes: str, article: int) -> bool:
    if tag in ("html", "body", "main"):
        return False
    names = {part for found in _NAMES.findall(attributes) for part in _SPLIT_NAME.split("".join(found).lower())}
    marked = (tag in _NOT_MAIN) | bool(names & _NOT_MAIN_NAMES)
    # An article's own header has its headline.
    return marked and not (article and tag != "nav" and (tag == "header" or names & _NOT_MAIN_NAMES == {"header"}))


def page_blocks(html: str) -> list[Block]:
    """The page's blocks in order, those without text left out."""
    end = html.rfind(">") + 1
    tail = re.split(r"<[a-zA-Z/!?]", html[end:], maxsplit=1)[0]  # a tag that never ends is no text
    open_elements: list[tuple[str, int, bool]] = []
    found, articles, link, at = [Block(0, False)], 0, None, 0

    def say(raw: str) -> None:
        text = unescape(raw)
        found[-1].pieces.append(text)
        if link is not None:
            found[-1].linked += len(text) - text.count(" ")

    while at < end:
        markup = _MARKUP.search(html, at, end)
        say(html[at:markup.start() if markup else end])
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup.group(1, 2, 3) if markup[2] else markup.group(4, 5, 6)
        tag = (tag or "").lower()
        if tag in _SILENT and not closing:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag == "a":
            link = None if closing else len(open_elements)
        elif tag == "br":
            found[-1].pieces.append(" ")
        elif tag in _BLOCKS:
            _, article, not_main = open_elements[-1] if open_elements else ("", 0, False)
            own = not closing and _names_no_main_text(tag, attributes, article)
            if tag in _HOLDERS and not closing:
                if tag in ("article", "main"):
                    articles += 1
                    article = articles
                open_elements.append((tag, article, not_main or own))
            elif tag in _HOLDERS:
                depth = next((k for k in reversed(range(len(open_elements))) if open_elements[k][0] == tag), len(open_elements))
                del open_elements[depth:]
                _, article, not_main = open_elements[-1] if open_elements else ("", 0, False)
                if link is not None and link > len(open_elements):
                    link = None
            found.append(Block(article, not_main or own))
    if at <= end:
        say(tail)
    for block in found:
        block.text = " ".join("".join(block.pieces).split())
        words = _WORD.findall(block.text.lower())
        block.words, block.stop_words = len(words), sum(map(STOP_WORDS.__contains__, words))
    return [block for block in found if block.text]


def _decided(block: Block, fluent_page: bool) -> bool | None:
    """First pass: whether a block is main text, or None where it can't be told from itself."""
    if block.not_main:
        return False
    fluency = block.stop_words / max(1, block.words)
    linked = block.linked > LINKED * len(block.text.replace(" ", ""))
    if not linked and block.words >= LONG and fluency >= FLUENT:
        return True
    if block.article:
        return None
    if linked or "©" in block.text or (fluent_page and block.words >= LONG and fluency < HALTING):
        return False
    return None


def main_text(html: str) -> str:
    """Main text of a page: its blocks, one a line, with single spaces inside."""
    blocks = page_blocks(html)
    # On a page in another language function words tell nothing.
    fluent_page = any(block.stop_words for block in blocks)
    decided = [_decided(block, fluent_page) for block in blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]  # distance and label of the nearest on either side
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        last: dict[int, tuple[int, bool]] = {}
        for k in order:
            if decided[k] is not None:
                if not (blocks[k].article and blocks[k].not_main):  # an advert inside an article says nothing of it
                    last[blocks[k].article] = (k, decided[k])
            elif blocks[k].article in last:
                place, label = last[blocks[k].article]
                near[k].append((abs(place - k), label))
    # With nothing to go by a block stays; so does one between two that differ.
    kept = [min(n, key=lambda x: (x[0], not x[1]))[1] if d is None and n else d is not False for d, n in zip(decided, near)]
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its characters.

    A null page counts as empty and gives an empty text. Columns of these names are replaced; all
    others are kept. Every row is read by itself, whole.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "") for page in html], dtype=object)

    return pages.drop("text", "n_chars").withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html")).drop("html")
