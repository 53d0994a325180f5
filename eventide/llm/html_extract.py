"""Main text of web pages by consensus over the pages of a host.

Pages of one site share a template. Every page votes for the container of its text, a container being named by its
generalised path of tags and classes; the votes are summed per host; and the page is read again from the path
that won. A page without that path uses its own container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: A tag that is never closed ends where the next one begins, so each character is read once.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<)|\Z)"""
                  r"""|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
_RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand in a line of text; all others begin and end a block.
_INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label map mark meter output picture q
    ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr br
    math semantics mrow mi mn mo ms mtext mspace mstyle msup msub msubsup mfrac msqrt mroot munder mover munderover""".split())
#: Elements that a new one of the same set ends.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: Elements, roles and class or id words of what stands around an article.
_AROUND = set("nav header footer aside button select datalist dialog menu noscript template svg canvas audio video object annotation".split())
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
_NAMES = set("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar
    navigation menu breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice notices popup modal overlay
    newsletter subscribe subscription share sharing social related recommended comment comments disqus replies pager pagination
    toolbar widget""".split())
#: Words that may follow one of ``_NAMES`` in a class or id; after any other word it means something else ("related-work").
_PLACES = set("""area bar block body box btn button buttons container content form group icon icons inner items label link links list panel
    posts row section slot stories top unit wrap wrapper zone""".split())
_TALK = {"comment", "comments", "disqus", "reply", "replies"}

#: Share of a page's unlinked text that its container holds at least.
NEARLY_ALL = 0.9
#: A page whose own container has this many characters and ten times what the host's has is laid out unlike the others.
LONG = 500
#: Elements nested deeper than this count as lying at this depth.
DEEPEST = 512
#: Doubtful elements around a text that may turn out to wrap the whole page.
WRAPPERS = 16


class Block(NamedTuple):
    """A run of text between block elements: where it stands, its text, its characters inside links and the doubtful elements around it."""

    path: str
    text: str
    linked: int
    doubtful: tuple[int, ...] = ()


def _names_surroundings(name: str) -> bool:
    """Whether a class or id is named for something around an article, such as ``site-footer`` or ``ad-slot-2``."""
    words = [w.lower() for w in _WORD.findall(name)]
    while len(words) > 1 and words[-1] in _PLACES:
        words.pop()
    return bool(words) and words[-1] in _NAMES


def _step(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's generalised name (digits dropped from its classes), whether it stands around an article, and whether it may.

    Forms and class or id words are only a hint, as they are also found on elements that wrap the whole page.
    """
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    classes = unescape(found.get("class", ""))
    names = f"{classes} {unescape(found.get('id', ''))}".split()
    if tag in ("article", "main"):
        around, doubtful = False, any(_TALK.intersection(w.lower() for w in _WORD.findall(name)) for name in names)
    else:
        around = tag in _AROUND or found.get("role", "").lower() in _ROLES
        doubtful = tag == "form" or any(map(_names_surroundings, names))
    hidden = "hidden" in found or found.get("aria-hidden") == "true" \
        or "display:none" in found.get("style", "").replace(" ", "").lower()
    name = ".".join([tag, *sorted({re.sub(r"[\d/]+", "", c) for c in classes.split()} - {""})])
    return name, around or hidden, doubtful


def _without_surroundings(blocks: list[Block]) -> list[Block]:
    """Blocks outside doubtful elements. One that holds most of the text, or of the articles, is no surroundings if little is left without it."""
    wrappers: set[int] = set()

    def sizes(some: list[Block]) -> dict[tuple[int, ...], int]:
        found: dict[tuple[int, ...], int] = defaultdict(int)
        for block in some:
            found[block.doubtful] += max(0, len(block.text) - 2 * block.linked)
        return found

    def kept(some: dict[tuple[int, ...], int]) -> int:
        return sum(own for doubtful, own in some.items() if wrappers.issuperset(doubtful))

    whole, articles = sizes(blocks), sizes([b for b in blocks if _article(b.path)])
    for some in (articles, whole):
        size = sum(some.values())
        if some is articles and kept(whole) >= size:
            continue
        while kept(some) < (1 - NEARLY_ALL) * size:
            held: dict[int, int] = defaultdict(int)
            for doubtful, own in some.items():
                for element in doubtful:
                    held[element] += own
            most = [e for e, own in held.items() if e not in wrappers and 2 * own > size]
            if not most:
                break
            wrappers.add(min(most))  # the outermost, as elements are numbered in page order
    return [b for b in blocks if wrappers.issuperset(b.doubtful)]


class _Open(NamedTuple):
    """An open element, with what it takes over from those around it."""

    tag: str = ""
    path: str = ""
    left_out: bool = False
    aside: bool = False  # inside an inline element that is named for surroundings
    link: bool = False
    doubtful: tuple[int, ...] = ()


def text_blocks(html: str | None) -> list[Block]:
    """Blocks of text in page order, without what stands around the article, scripts, styles and comments in the markup.

    An inline element named for surroundings is left out if it is a block of its own, and stays where it is part of a sentence.
    """
    html, blocks = html or "", []
    open_ = [_Open()]
    parts: list[str] = []
    linked = at = 0
    spoken = False  # whether the block has text outside such inline elements

    def flush():
        nonlocal linked, spoken
        text = " ".join("".join(parts).split()) if spoken else ""
        if text:
            blocks.append(Block(open_[-1].path, text, linked, open_[-1].doubtful))
        parts.clear()
        linked, spoken = 0, False

    def add(text: str):
        nonlocal linked, spoken
        if text and not open_[-1].left_out:
            text = unescape(text)
            parts.append(text)
            linked += len(text) * open_[-1].link
            spoken = spoken or not (open_[-1].aside or text.isspace())

    def close(index: int):
        if any(element.tag not in _INLINE for element in open_[index:]):
            flush()
        del open_[index:]

    while match := _TAG.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if match[1] or match[4]:
            index = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
            if index is not None:
                close(index)
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in _VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
            if tag == "hr":
                flush()
        else:
            inline = tag in _INLINE
            if not inline:
                # a block element ends an open paragraph, and a list item or cell the one before it
                group = next((g for g in _SIBLINGS if tag in g), set())
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i].tag == "p" or open_[i].tag in group:
                        close(i)
                        break
                    if open_[i].tag not in _INLINE:
                        break
                flush()
            if len(open_) > DEEPEST:
                continue
            name, left_out, doubtful = _step(tag, match[3] or match[6] or "")
            outer = open_[-1]
            open_.append(_Open(
                tag, outer.path if inline else f"{outer.path}/{name}".lstrip("/"), left_out or outer.left_out, (doubtful and inline) or outer.aside,
                tag == "a" or outer.link, (*outer.doubtful, match.end()) if doubtful and not inline and len(outer.doubtful) < WRAPPERS else outer.doubtful))
    add(html[at:])
    flush()
    return _without_surroundings(blocks)


@lru_cache(maxsize=4096)
def _article(path: str) -> str | None:
    """The outermost article on a path, else the outermost main element."""
    steps = path.split("/")
    for tag in ("article", "main"):
        for i, name in enumerate(steps):
            if name.split(".", 1)[0] == tag:
                return "/".join(steps[:i + 1])
    return None


def own_container(blocks: list[Block]) -> str | None:
    """The container of a page's text: the article with most of it, or else the smallest that holds nearly all.

    A smallest container without the page's heading gives way to the one that holds both, unless only the page itself does.
    """
    articles: dict[str, int] = defaultdict(int)
    holders: dict[str, int] = defaultdict(int)
    sizes: dict[str, int] = defaultdict(int)
    for block in blocks:
        sizes[block.path] += max(0, len(block.text) - 2 * block.linked)
    total, headings = sum(sizes.values()), []
    for held, own in sizes.items():
        if article := _article(held):
            articles[article] += own
        steps = held.split("/")
        around = ["/".join(steps[:i]) for i in range(len(steps))]
        for path in around:
            holders[path] += own
        if steps[-1].split(".", 1)[0] == "h1":
            headings.append(set(around))
    if not total:
        return None
    best = max(articles, key=lambda p: (articles[p], p), default=None)
    if best is not None and 2 * articles[best] >= total:
        return best
    large = [p for p, own in holders.items() if own >= NEARLY_ALL * total]
    with_heading = [p for p in large if p and headings and p in headings[0]]
    return max(with_heading or large, key=lambda p: (p.count("/") + bool(p), p))


def main_text(html: str | None, container: str | None) -> str:
    """Text of ``container``, one block per line; of the page's own one if the page has no text there, or just a teaser."""
    blocks = text_blocks(html)

    def inside(path: str | None) -> str:
        within = {held: path is not None and (not path or f"{held}/".startswith(f"{path}/")) for held in {b.path for b in blocks}}
        return "\n".join(b.text for b in blocks if within[b.path])

    agreed, own = inside(container), own_container(blocks)
    if agreed and own == container:
        return agreed
    alone = inside(own)
    return alone if not agreed or len(alone) >= max(LONG, 10 * len(agreed)) else agreed


def _votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, html in zip(frame["host"], frame["html"]):
            path = own_container(text_blocks(html))
            if path is not None:
                votes[host, path] += 1
        yield pd.DataFrame([(h, p, v) for (h, p), v in votes.items()], columns=["host", "path", "votes"])


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["text"] = [main_text(html, path if isinstance(path, str) else None)
                         for html, path in zip(frame["html"], frame["path"])]
        frame["n_chars"] = frame["text"].str.len().astype("int64")
        yield frame[["page_id", "url", "text", "n_chars"]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Pages without a host (a null url too) vote together.
    Null or empty html gives an empty text, as does a page with nothing but surroundings. White space within a block becomes one space.
    Votes are summed before they are shuffled, so a host with very many pages costs no more than any other.
    """
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "html")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInPandas(_votes, "host string, path string, votes long") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    votes.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path") \
        .write.parquet(folder)
    winners = spark.read.parquet(folder)  # read back, so that Spark knows its size and broadcasts it only if small
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path") \
        .mapInPandas(_texts, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
