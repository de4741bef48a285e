"""Main text of web pages, by boosted trees over the features of DOM nodes.

Every block element is scored by its subtree's text and link density, its tag, the words of its
``class``, ``id`` and ``role``, its depth and its siblings.  Scores are not used one by one: the best
consistent choice over the whole tree is decoded, in which nothing is kept below a removed element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import fit_trees, log_odds
from tidemark.session import ship_by_value

ship_by_value(__name__)
ship_by_value("tidemark.llm.boosting")

# Elements that stand in a line of text, elements without an end tag, and elements without page text.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg title textarea select button".split())
# Open elements that a new element of the given kind ends.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split()) | HIDDEN
# Words in class, id or role that name main text or what surrounds it.
MAIN_WORDS = frozenset("article content entry main post story text body".split())
SIDE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb comment comments consent cookie disclaimer disqus footer form header
    login masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Names of readers' comments, which are left out wherever they stand.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
# Elements that hold the text of a larger one: they stay or go with it, however short they are.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption hr".split())
_WORDS = re.compile(r"[a-z]+")
# Pages that teach the trees, at most; those with the lowest hash of their id and address.
TRAINING_PAGES = 400


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: frozenset
    chars: int = 0
    link_chars: int = 0
    sentences: int = 0
    children: list = field(default_factory=list)


class PageTree(HTMLParser):
    """Block elements of a page, and its text as pieces (node, block number, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, 0, frozenset())]
        self.open, self.pieces, self.block, self.links = [0], [], 0, 0
        self.feed(html)
        self.close()
        for i in range(len(self.nodes) - 1, 0, -1):
            node, up = self.nodes[i], self.nodes[self.nodes[i].parent]
            up.chars, up.link_chars, up.sentences = up.chars + node.chars, up.link_chars + node.link_chars, up.sentences + node.sentences

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append((self.open[-1], self.block, "\n"))
            return
        self.block += 1
        while len(self.open) > 1 and self.nodes[self.open[-1]].tag in CLOSES.get(tag, {"p"}):
            self.open.pop()
        if tag in VOID:
            return
        words = frozenset(_WORDS.findall(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))
        up = self.open[-1]
        self.nodes.append(Node(tag, up, self.nodes[up].depth + 1, words))
        self.nodes[up].children.append(len(self.nodes) - 1)
        self.open.append(len(self.nodes) - 1)
        self.links = 0

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.block += 1
        for k in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[k]].tag == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        node = self.nodes[self.open[-1]]
        size = len(data)
        node.chars += size
        node.link_chars += size if self.links else 0
        node.sentences += data.count(". ") + data.count(", ")
        self.pieces.append((self.open[-1], self.block, data))


def node_features(nodes: list[Node], named: bool = True) -> np.ndarray:
    """One row per node; ``named=False`` hides tags and attribute words, leaving only the shape."""
    total = max(nodes[0].chars, 1)
    rows = []
    for node in nodes:
        up = nodes[node.parent] if node.parent >= 0 else node
        inside = max(node.chars, 1)
        rows.append(
            (
                named and node.tag in MAIN_TAGS,
                named and node.tag in SIDE_TAGS,
                named and len(node.words & MAIN_WORDS),
                named and len(node.words & SIDE_WORDS),
                named and node.tag in ("p", "h1", "h2", "h3", "pre", "blockquote", "table"),
                node.depth,
                np.log1p(node.chars),
                node.chars / total,
                node.link_chars / inside,
                100 * node.sentences / inside,
                len(node.children),
                len(up.children),
                node.chars / max(up.chars, 1),
            )
        )
    return np.array(rows, dtype=float)


def named_labels(nodes: list[Node]) -> np.ndarray:
    """1 for nodes in or around marked main text, 0 for marked surroundings, -1 where nothing tells."""
    labels = np.full(len(nodes), -1)
    for i, node in enumerate(nodes):
        above = labels[node.parent] if i else -1
        if above == 0 or node.tag in SIDE_TAGS or node.words & SIDE_WORDS:
            labels[i] = 0
        elif above == 1 or node.tag in MAIN_TAGS:
            labels[i] = 1
    inner = labels == 1
    for i in range(len(nodes) - 1, 0, -1):
        if inner[i]:
            inner[nodes[i].parent] = True
    return np.where(inner & (labels != 0), 1, labels)


def learn_trees(pages: list[str]) -> list[tuple]:
    """Boosted trees from pages whose tags and class names tell main text from its surroundings.

    Every node is learned twice, once without its names, so that unnamed markup is judged by shape.
    """
    x, y = [], []
    for html in pages:
        nodes = PageTree(html).nodes
        labels = named_labels(nodes)
        if (labels == 1).any():
            for named in (True, False):
                x.append(node_features(nodes, named)[labels >= 0])
                y.append(labels[labels >= 0])
    return fit_trees(np.concatenate(x), np.concatenate(y)) if x else []


def parts_of_text(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """Which nodes only hold a part of the text of an element that is itself judged to be main text."""
    part = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        up = nodes[node.parent]
        inside = part[node.parent] or odds[node.parent] > 0 and up.tag not in ("html", "body")
        part[i] = inside and node.tag in TEXT_TAGS and not node.words & SIDE_WORDS
    return part


def kept_nodes(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """Most likely labelling in which every kept node's ancestors are kept."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    dropped, best = drop.copy(), keep.copy()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        dropped[up] += dropped[i]
        best[up] += max(best[i], dropped[i])
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and best[i] >= dropped[i]
    return kept


def main_text(html: str | None, trees: list[tuple]) -> str:
    """Blocks of the kept nodes in page order, white space within a block as one space."""
    if not html:
        return ""
    page = PageTree(html)
    odds = log_odds(trees, node_features(page.nodes))
    # names that are certain by the meaning of the markup
    whole = MAIN_TAGS | {"html", "body"}
    odds[[n.tag in SIDE_TAGS or n.tag not in whole and bool(n.words & COMMENT_WORDS) for n in page.nodes]] = -50.0
    # as likely kept as not, so that the element around them decides
    odds[parts_of_text(page.nodes, odds)] = 0.0
    kept = kept_nodes(page.nodes, odds)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def train(pages: DataFrame, html: str = "html") -> list[tuple]:
    """Trees learned on the driver from at most ``TRAINING_PAGES`` pages."""
    sample = pages.filter(F.length(html) > 0).select(F.col(html).alias("html")).orderBy(F.xxhash64("html")).limit(TRAINING_PAGES)
    return learn_trees([row["html"] for row in sample.toLocalIterator()])


def extract_text(pages: DataFrame, trees: list[tuple], html: str = "html") -> DataFrame:
    """Add ``text``, the page's main text; empty for null or empty pages and pages without any."""

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, trees) for h in batch], dtype=object)

    return pages.withColumn("text", extract(F.col(html)))
