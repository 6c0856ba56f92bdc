"""Extract the main text of web pages.

A page is read into leaf blocks: stretches of text between block-level tags, with references
decoded and white space made single. A linear-chain conditional random field labels the blocks of a
page as main text or not, from the tags, classes and ids above each block and from the text itself,
and the likeliest labelling (Viterbi) decides. It is trained on the pages in ``labelled_pages``.

Scripts, styles, titles, comments in the markup and form controls are never text. Null and empty pages,
and pages without main text, give an empty text. Unclosed and stray tags are tolerated, and repeated
pages are read alike.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termdesk.llm import tables
from termdesk.llm.labelled_pages import PAGES
from termdesk.llm.sequences import ChainModel, train, viterbi

INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("script style title noscript template textarea select button iframe object svg".split())
CONTAINERS = frozenset("html body article main section div nav header footer aside form table td th ul ol li blockquote".split())

# What may stand above a block: tags, then words in classes and ids.
ABOVE_TAGS = [{"article", "main"}, {"nav"}, {"header"}, {"footer"}, {"aside"}, {"form"}, {"li", "td"}, {"h1", "h2", "h3", "h4", "h5", "h6"}]
ABOVE_NAMES = [
    r"comment|repl(y|ies)|discussion|disqus",
    r"(^|[ _-])ads?($|[ _-])|advert|promo|sponsor|banner",
    r"sidebar|related|widget|share|social|newsletter|subscribe",
    r"cookie|notice|consent|popup|modal|alert",
    r"menu|nav|breadcrumb|topbar|footer|header",
    r"content|article|post|entry|story",
]
# Names that tell how a page is laid out, such as "no-sidebar" or "header-fixed", not what an element holds.
LAYOUT_NAME = re.compile(r"(no|has|have|with|without|is|show|hide|hidden)[-_].*|.*[-_](open|opened|closed|fixed|sticky|enabled|disabled|active|visible|hidden|on|off|left|right)", re.I)
WHOLE_PAGE = frozenset(("html", "body"))
_NAMES = [re.compile(p, re.I) for p in ABOVE_NAMES]
N_ABOVE = len(ABOVE_TAGS) + len(ABOVE_NAMES)
LINK, SILENT, MAIN = (1 << (N_ABOVE + k) for k in range(3))


@functools.lru_cache(maxsize=10_000)
def _marks(tag: str, names: str) -> int:
    """Bits for what a tag and its class and id say. Names of the whole page say nothing about its parts."""
    names = "" if tag in WHOLE_PAGE else " ".join(n for n in names.split() if not LAYOUT_NAME.fullmatch(n))
    bits = sum(1 << k for k, tags in enumerate(ABOVE_TAGS) if tag in tags)
    bits |= sum(1 << (len(ABOVE_TAGS) + k) for k, name in enumerate(_NAMES) if names and name.search(names))
    return bits | (LINK if tag == "a" else 0) | (SILENT if tag in NO_TEXT else 0)


class BlockReader(HTMLParser):
    """Collects ``(text, marks above it, characters inside links)`` for every leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.parts: list[str] = []
        self.above = self.linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((text, self.above, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _close(self, tag: str, within: frozenset = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID:
                self._close("p", CONTAINERS)  # a new block ends an open paragraph
        if tag in VOID:
            return
        found = dict(attrs)
        bits = self.open[-1][1] | _marks(tag, f"{found.get('class') or ''} {found.get('id') or ''}".strip())
        if "data-main" in found:
            bits = bits | MAIN if found["data-main"] == "1" else bits & ~MAIN
        self.open.append((tag, bits))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close(tag, CONTAINERS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        above = self.open[-1][1]
        if above & SILENT:
            return
        if not self.parts or not self.above & ~LINK:
            self.above = above
        self.parts.append(data)
        if above & LINK:
            self.linked += len(data)


def read_blocks(html: str) -> list[tuple[str, int, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    above = np.array([b[1] for b in blocks], np.int64)
    length = np.array([len(b[0]) for b in blocks], float)
    linked = np.array([b[2] for b in blocks], float)
    stop = np.array([b[0][-1] in ".!?…\"”»" for b in blocks], float)
    marks = (above[:, None] >> np.arange(N_ABOVE)) & 1
    return np.column_stack([marks, np.ones(len(blocks)), np.log1p(length) / 10, linked / np.maximum(length, 1), stop]).reshape(-1, N_ABOVE + 4)


@functools.cache
def page_model() -> ChainModel:
    """The field, trained on the labelled pages."""
    pages = [read_blocks(p) for p in PAGES]
    blocks = [b for p in pages for b in p]
    labels = np.array([int(bool(b[1] & MAIN)) for b in blocks])
    return train(block_features(blocks), labels, np.cumsum([0, *map(len, pages)]), rounds=400)


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each page."""
    read = [read_blocks(p) for p in pages]
    blocks, offsets = [b for p in read for b in p], np.cumsum([0, *map(len, read)])
    if not blocks:
        return [""] * len(pages)
    main = viterbi(page_model(), block_features(blocks), offsets)
    return [" ".join(blocks[i][0] for i in range(a, b) if main[i]) for a, b in zip(offsets, offsets[1:])]


@F.arrow_udf(StringType())
def main_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        found: list[str] = []
        for at in range(0, len(batch), 200):
            found += main_texts([p or "" for p in batch[at : at + 200].to_pylist()])
        yield pa.array(found, pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = tables.read(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
