"""Main text of web pages by gradient-boosted trees over their element trees.

Each block element is described by its subtree (amount and density of text, share
of links, paragraphs), its names, its depth and its place among its siblings. The
trees say how likely it belongs to the article. Elements are then decided together,
from the leaves up and back down: nothing inside a discarded element can be kept,
and each separate stretch of main text, and each gap in one, has to pay for its beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.page_layouts import CONTENT_NAMES, OTHER_NAMES, labelled_page

TRAINING_PAGES, TREES, DEPTH = 600, 12, 5
#: Pages are judged together up to about so many characters.
CHARS_AT_ONCE = 1 << 21
#: Log-odds that a further stretch of main text must bring, and that speak for a gap within one.
NEW_STRETCH_COST, GAP_COST = 3.0, 1.2
#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never shown as part of an article.
HIDDEN = frozenset("title script style noscript template iframe select textarea button".split())
#: Controls that hold no blocks, so that one whose end is missing ends with the next block.
_CONTROLS = frozenset("select button".split())
_PROSE = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_NAMES = re.compile(r"[a-z]+")
_OTHER = frozenset(name for names in OTHER_NAMES.values() for name in names)
_CONTENT = frozenset(CONTENT_NAMES)


class PageTree(HTMLParser):
    """Block elements of a page in document order, and its text by element and block."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.labels = [-1], ["html"], [()], [None]
        self.texts: list[tuple[int, int, str, bool]] = []
        self._open, self._block, self._hidden, self._links = [0], 0, [], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self._hidden.append(tag)
        if tag == "br":
            self.handle_data(" ")
        self._links += tag == "a"
        if tag not in BLOCKS:
            return
        self._end_controls()
        self._block += 1
        self._links = 0
        if self.tags[self._open[-1]] == "p" or self.tags[self._open[-1]] == tag == "li":
            self._open.pop()
        found = dict(attrs)
        names = _NAMES.findall(f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())
        self.parent.append(self._open[-1])
        self.tags.append(tag)
        self.names.append(tuple(names))
        self.labels.append(found.get("data-main"))
        if tag not in _VOID:
            self._open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            del self._hidden[self._hidden.index(tag):]
        self._links = max(0, self._links - (tag == "a"))
        if tag not in BLOCKS:
            return
        self._end_controls()
        self._block += 1
        for at in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[at]] == tag:
                del self._open[at:]
                break

    def _end_controls(self) -> None:
        while self._hidden and self._hidden[-1] in _CONTROLS:
            self._hidden.pop()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self.texts.append((self._open[-1], self._block, data, self._links > 0))

    def features(self) -> np.ndarray:
        """One row for each element; sums run over its whole subtree."""
        n = len(self.tags)
        sums, prose = np.zeros((n, 6)), np.zeros(n)
        for node, _, text, link in self.texts:
            size = len(text.strip())
            sums[node] += (size, size * link, text.count(".") + text.count(","), 0, 0, 0)
        own = sums[:, 0].copy()
        children, place = np.zeros(n), np.zeros(n)
        for i in range(1, n):
            place[i] = children[self.parent[i]]
            children[self.parent[i]] += 1
        for i in range(n - 1, 0, -1):
            sums[i, 3] += self.tags[i] in ("p", "pre", "blockquote")
            sums[i, 4] += 1
            sums[self.parent[i]] += sums[i]
            prose[self.parent[i]] += sums[i, 0] * (self.tags[i] in _PROSE)
        side = np.array([t in _SIDE_TAGS for t in self.tags], float)
        other = np.array([any(name in _OTHER for name in names) for names in self.names], float)
        main = np.array([t in ("article", "main") or any(name in _CONTENT for name in names) for t, names in zip(self.tags, self.names, strict=True)], float)
        depth, above, nearest, tagged = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(n):
            up = self.parent[i]
            depth[i] = depth[up] + 1 if i else 0
            above[i] = max(side[i], other[i], above[up] if i else 0)
            tagged[i] = -1 if side[i] else 1 if self.tags[i] in ("article", "main") else tagged[up] if i else 0
            nearest[i] = -1 if side[i] or other[i] else 1 if main[i] else nearest[up] if i else 0
        chars, links, marks, paragraphs, inside, _ = sums.T
        beside = children[np.maximum(self.parent, 0)]
        return np.column_stack([
            np.log1p(chars), np.log1p(own), links / np.maximum(chars, 1), marks / np.maximum(chars, 1), np.maximum(chars / max(chars[0], 1), 0.002),
            np.log1p(paragraphs), chars / (inside + 1), depth, np.log1p(np.minimum(beside, 400)), place / np.maximum(beside, 1), np.minimum(children, 400),
            (own + prose) / np.maximum(chars, 1), np.log1p(prose), side, other, main, above, nearest, tagged, [t == "p" for t in self.tags], [t in ("ul", "ol", "li") for t in self.tags],
            [t[0] == "h" and t[1:].isdigit() for t in self.tags]])

    def known_labels(self) -> np.ndarray:
        labels = np.zeros(len(self.tags))
        for i in range(1, len(self.tags)):
            labels[i] = float(self.labels[i]) if self.labels[i] else labels[self.parent[i]]
        return labels

    def main_text(self, odds: np.ndarray) -> str:
        """Text of the elements that are best kept together, given each one's log-odds."""
        keep = -np.logaddexp(0, -odds)
        drop = -np.logaddexp(0, odds)
        gone, inside, around = drop.copy(), keep.copy(), drop.copy()
        for i in range(len(odds) - 1, 0, -1):
            up = self.parent[i]
            gone[up] += gone[i]
            inside[up] += max(inside[i], gone[i] - GAP_COST)
            around[up] += max(around[i], inside[i] - NEW_STRETCH_COST)
        state = np.zeros(len(odds), dtype=int)  # 0 may hold main text further down, 1 is main text, 2 is not
        state[0] = int(inside[0] - NEW_STRETCH_COST > around[0])
        for i in range(1, len(odds)):
            up = state[self.parent[i]]
            state[i] = 2 if up == 2 else (1 if inside[i] >= gone[i] - GAP_COST else 2) if up else int(inside[i] - NEW_STRETCH_COST > around[i])
        blocks: dict[int, list[str]] = {}
        for node, block, text, _ in self.texts:
            if state[node] == 1:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


class Tree(NamedTuple):
    """A split on a feature, or a value where ``feature`` is -1."""

    feature: int
    limit: float
    low: Tree | None
    high: Tree | None

    def values(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.limit)
        left = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows))
        out[left], out[~left] = self.low.values(rows[left]), self.high.values(rows[~left])
        return out


def _read_tree(lines: list[str]) -> Tree:
    line = lines.pop(0)
    if line.startswith("Predict"):
        return Tree(-1, float(line.split(":")[1]), None, None)
    feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)
    return Tree(int(feature), float(limit), low, _read_tree(lines))


def train_trees(spark: SparkSession, pages: int = TRAINING_PAGES) -> list[tuple[float, Tree]]:
    """Fit boosted trees on labelled layouts; returns each tree with its weight."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                tree = PageTree(labelled_page(seed, unclear=seed % 3 > 0))
                yield pa.RecordBatch.from_pydict({"label": tree.known_labels(), "values": list(tree.features().astype(float))})

    rows = spark.range(pages).coalesce(4).mapInArrow(described, "label double, values array<double>").collect()
    table = spark.createDataFrame([(row.label, Vectors.dense(row["values"])) for row in rows], ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(table)
    table.unpersist()
    trees, weights = [], list(model.treeWeights)
    for text in re.split(r"Tree \d+ \(weight [^)]*\):", model.toDebugString)[1:]:
        trees.append(_read_tree([line.strip() for line in text.splitlines() if line.strip()]))
    return list(zip(weights, trees, strict=True))


def extract_main_text(pages: DataFrame, trees: list[tuple[float, Tree]]) -> DataFrame:
    """Main text of each page: ``(page_id, url, text, n_chars)``, one row per row of ``pages``.

    Blocks follow each other in page order with an empty line between; white space
    inside a block is one space. A page without main text, or without html, has
    the empty text.
    """
    def judge(some: list[PageTree]) -> list[str]:
        rows = [page.features() for page in some]
        every = np.concatenate(rows)
        odds = 2 * sum(weight * tree.values(every) for weight, tree in trees)
        return [page.main_text(own) for page, own in zip(some, np.split(odds, np.cumsum([len(r) for r in rows])[:-1]), strict=True)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, some, size = [], [], 0
            for html in batch.column("html"):
                html = html.as_py() or ""
                some.append(PageTree(html))
                size += len(html)
                if size > CHARS_AT_ONCE:
                    texts += judge(some)
                    some, size = [], 0
            texts += judge(some) if some else []
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), train_trees(spark))
