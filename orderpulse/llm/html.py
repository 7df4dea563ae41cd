"""Extract the main text of web pages.

A page is cut into flat text blocks at block-level tags. A decision tree, trained on a small table of
labelled pages, keeps a block or drops it by its number of words and its link density, by those of
the blocks before and after it and of the list and section around it, and by two weaker signs: whether
it stands in an article, or in an element that its tag or name marks as page furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements whose content is never text.
UNSEEN = "script|style|template|noscript|iframe|svg|textarea|select|head"
#: Elements that hold page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
#: Elements that may hold blocks and can be closed by their own end tag only.
CONTAINERS = FURNITURE | {"div", "section", "article", "main", "ul", "ol", "table", "figure", "body", "blockquote", "dl", "fieldset", "details"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "hr", "caption", "figcaption", "address", "title", "html", "summary", "legend", "thead", "tbody", "tfoot"}
#: Elements that make a section of a page; lists, tables and quotations belong to the section around them.
SECTIONS = FURNITURE | {"div", "section", "article", "main", "body", "details"}
#: Class names, ids and roles that mark page furniture, alone or at the end of a longer name.
FURNITURE_NAMES = (
    "ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|comment|comments|cookie|cookies|consent|disqus|footer|"
    "header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo|promotion|related|replies|"
    "responses|search|share|sharing|sidebar|social|sponsored|sponsor|subscribe|widget|complementary|contentinfo|alert")
#: Parts that may follow and say only how a thing stands: ad-box is furniture, share-price is not.
NEUTRAL_PARTS = (
    "area|articles|bar|block|body|bottom|box|button|buttons|container|content|form|icons|inner|item|left|links|list|"
    "media|message|outer|panel|posts|right|section|slot|text|thread|top|unit|wrap|wrapper")
#: Names like has-sidebar describe a page's layout.
FURNITURE_NAME = re.compile(
    rf"(?i)(?<![^\s\"'])(?!(?:has|no|with)[-_])(?:[^\s\"']*[-_])?({FURNITURE_NAMES})\d*(?:[-_]+(?:{NEUTRAL_PARTS}|\d+))*(?![^\s\"'])")

SKIPPED = re.compile(rf"(?is)<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|(?=<body\b)|\Z)|<[!?][^>]*>")
TAG = re.compile(r"""(?s)<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^<>]*\Z|<\Z""")
NAMED = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
#: White space as HTML pages have it, non-breaking spaces included.
SPACE = re.compile(r"\s+")

FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "links in list", "text in section", "in article", "furniture")

#: Labelled pages, made up for training. A section's kind comes first; then its blocks, a | between lists.
#: 12/3 is a block of 12 words, 3 of them in links; + marks main text.
LABELLED_PAGES = [
    "furniture: 1/1 2/2 1/1; furniture: 9; article: 11+ 52+ 3+ 75/2+ 1+ 30+; furniture: 6",
    "furniture: 2/2 1/1; furniture: 60; article: 1+; furniture: 14/1",
    "furniture: 12; article: 6/6+ 8+ 40/30+ 2/2+ 24+ | 4/4 6/6 5/5 | 2+; furniture: 45 38; furniture: 3",
    "article: 5+ 2+ 3+; furniture: 25 80/3; article: 4+ | 3+ 2/1+ 5+ | 9+ | 8/8 7/7; plain: 5",
    "plain: 1/1 1/1 2/2; plain: 8+ 64+ 4+ 90/3+ 2+ 41+; plain: 6",
    "plain: 3; plain: 2/2 3/3 1/1; plain: 5+ 33+ 12/9+ 48+ | 3+ 2+ 6+ | 27+ | 9/9 7/7 8/8 |; plain: 7/2; plain: 4",
    "furniture: 2/2 2/2; plain: 9/9+ 3+ 55+ 70+ 1+; plain: 12/12 10/10 14/13; furniture: 30; plain: 8",
    "plain: 4/4 20/16 5/5 25/20; plain: 2 | 6/6 5/5 9/9 |; plain: 7+ 120+ 15+; plain: 3/3 2/2",
    "plain: 1/1 1/1; plain: 44+; plain: 6+; plain: 58+; plain: 5+; plain: 39+; plain: 3/3 2/2; plain: 6",
    "plain: 2/2 3/3; plain: 10; plain: 3/3 4/4; plain: 35+ 9+ 28+; plain: 2/2; plain: 11; plain: 3/3",
]


@dataclass
class Block:
    """Words of a text block, how many of them are links, and where it stands: numbers tell lists and sections apart."""

    text: str
    words: int
    links: int
    list: int
    section: int
    article: bool
    furniture: bool


def features(blocks: list[Block]) -> list[tuple]:
    """A row of FEATURES for each block of a page; links are a share of words, in percent."""

    def share(words: int, links: int) -> float:
        return 100 * min(1, links / words)

    lists: dict[int, tuple[int, int]] = {}
    sections: dict[int, int] = {}
    for b in blocks:
        words, links = lists.get(b.list, (0, 0))
        lists[b.list] = words + b.words, links + b.links
        sections[b.section] = sections.get(b.section, 0) + max(0, b.words - b.links)
    around = [(0, 0), *((b.words, share(b.words, b.links)) for b in blocks), (0, 0)]
    return [(*around[k + 1], *around[k], *around[k + 2], share(*lists[b.list]), sections[b.section], b.article, b.furniture) for k, b in enumerate(blocks)]


def labelled_blocks(pages: list[str] = LABELLED_PAGES) -> np.ndarray:
    """The features of all blocks of labelled pages, then 1 for main text and 0 for the rest."""
    rows = []
    for page in pages:
        blocks, labels = [], []
        for section, (kind, content) in enumerate(part.split(":") for part in page.split(";")):
            for number, group in enumerate(content.split("|")):
                for item in group.split():
                    words, _, links = item.rstrip("+").partition("/")
                    # What stands between lists belongs to the section itself.
                    own = 100 * section + (number if number % 2 else 0)
                    blocks.append(Block("", int(words), int(links or 0), own, section, kind.strip() == "article", kind.strip() == "furniture"))
                    labels.append(item.endswith("+"))
        rows += [(*row, label) for row, label in zip(features(blocks), labels)]
    return np.array(rows, np.float64)


@dataclass
class Tree:
    """A leaf has a verdict only; other nodes send rows with feature <= limit to the left."""

    keep: bool
    feature: int = 0
    limit: float = 0.0
    sides: list[Tree] = field(default_factory=list)

    def judge(self, row: tuple) -> bool:
        node = self
        while node.sides:
            node = node.sides[row[node.feature] > node.limit]
        return node.keep


def grow_tree(table: np.ndarray) -> Tree:
    """Split where the two sides' Gini impurity is least, until every leaf is pure."""
    labels = table[:, -1]
    tree, best = Tree(bool(labels.mean() >= 0.5)), len(labels) * labels.mean() * (1 - labels.mean())
    if best == 0:
        return tree
    for feature in range(table.shape[1] - 1):
        values = np.unique(table[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = table[:, feature] <= limit
            impurity = sum(side.size * side.mean() * (1 - side.mean()) for side in (labels[left], labels[~left]))
            if impurity < best - 1e-9:
                best, tree.feature, tree.limit = impurity, feature, float(limit)
                tree.sides = [left, ~left]
    tree.sides = [grow_tree(table[side]) for side in tree.sides]
    return tree


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order."""
    page = SKIPPED.sub(lambda m: "" if m[0].startswith("<!--") else " ", page)
    blocks, parts, links, in_link, own, at, opened = [], [], 0, False, False, 0, 0
    # Each open element: its name, whether it or one around it is furniture or an article, its list and its section.
    open_: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]

    def close_block() -> None:
        nonlocal parts, links
        if text := SPACE.sub(" ", html.unescape("".join(parts))).strip():
            _, furniture, article, list_, section = open_[-1]
            blocks.append(Block(text, text.count(" ") + 1, links, list_, section, article, own or furniture))
        parts, links = [], 0

    for tag in TAG.finditer(page):
        if text := page[at : tag.start()]:
            parts.append(text)
            links += in_link and len(text.split())
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        own = False
        if tag[1]:
            if any(x[0] == name for x in open_):
                while open_.pop()[0] != name:
                    pass
            continue
        _, furniture, article, list_, section = open_[-1]
        # The header of an article is its headline, not the page's.
        named = FURNITURE_NAME.search(" ".join(NAMED.findall(tag[3]))) if tag[3] and name not in ("html", "body", "article", "main") else None
        headline = article and (name == "header" or named is not None and named[1].lower() == "header")
        marked = not headline and (name in FURNITURE or named is not None)
        if name in CONTAINERS:
            opened += 1
            if not headline:
                list_, section = opened, opened if name in SECTIONS else section
            open_.append((name, furniture or marked, article or name == "article", list_, section))
        else:
            own = marked
    parts.append(page[at:])
    close_block()
    return blocks


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks that the tree keeps, one a line; empty for a null or empty page."""
    blocks = text_blocks(page or "")
    return "\n".join(block.text for block, row in zip(blocks, features(blocks)) if tree.judge(row))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page, from the whole html.

    A null, empty or wholly furnished page has an empty text. Repeated rows are read one by one.
    """
    tree = grow_tree(labelled_blocks())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(x, tree) for x in part["html"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(spark, spark.read.parquet(f"{tables}/pages.parquet"))
