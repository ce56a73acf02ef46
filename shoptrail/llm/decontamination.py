"""Training passages that leak benchmark items.

The benchmark items are indexed and every passage of the corpus is a query. The
score is BM25 of the passage's words over an item, as a share of the item's score
for itself, so one threshold serves items of any length. The index is inverted and
read as in block-max WAND: items stand in blocks, and each word lists the blocks
that hold it with its greatest weight there. The words of a passage that weigh
least are set aside as long as they can't reach the threshold together; only blocks
that hold one of the others are looked at, and only those whose greatest weights
reach the threshold are scored item by item. Retrieved items are verified: most of
the word sequences of both the question and the answer must occur in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.words import PUNCTUATION, find_words, text_slices, windows

#: Share of an item's own score from which it is retrieved.
LEAST_SCORE = 0.6
#: Share of the question's and of the answer's word sequences that must occur, in hundredths.
LEAST_OVERLAP = 75
SEQUENCE_WORDS = 5
#: Items that are indexed and sent to the executors at once. A larger benchmark takes more passes with the same result.
ITEMS_PER_INDEX = 65_536
_BLOCK_ITEMS = 8
#: Sums for passages and blocks that are held at once.
_SUMS_AT_ONCE = 1 << 19
_ROUNDING = 1e-9
_K1, _B = 1.2, 0.75
_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Lists(NamedTuple):
    """Places that hold each word, sorted by word and place, with the word's weight there."""

    first: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    places: int

    def total(self, words: np.ndarray, place: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
        """Sum for each of ``n`` the weights of its words at their places."""
        wanted = words * self.places + place
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = self.keys[at] == wanted
        return np.bincount(of[held], self.weights[at[held]], minlength=n)


class ItemIndex(NamedTuple):
    """Items by length, the words they hold with their greatest weights, and the word sequences of each item."""

    items: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    greatest: np.ndarray
    in_blocks: Lists
    in_items: Lists
    parts: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    longest: int


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: what follows the last question mark, else the last sentence, is the answer."""
    text = text.strip()
    ends = [m.end() for m in re.finditer(r"\?\s+", text)] or [m.end() for m in re.finditer(r"[.!:]\s+", text)]
    return (text[:ends[-1]], text[ends[-1]:]) if ends else (text, text)


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return find_words(data, np.array([0, len(data)]), lower=True, breaks=PUNCTUATION).hashes


def _sequences(text: str) -> tuple[int, np.ndarray]:
    words = _word_hashes(text)
    size = min(SEQUENCE_WORDS, len(words))
    return size, np.unique(windows(words, size)) if size else words


def _parts(text: str, words: np.ndarray) -> tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]:
    """Word sequences of question and answer; a short item is one sequence as a whole."""
    if len(words) < SEQUENCE_WORDS:
        return (len(words), windows(words, len(words))), (len(words), windows(words, len(words)))
    question, answer = split_item(text)
    return _sequences(question), _sequences(answer)


def _lists(words: np.ndarray, place: np.ndarray, weights: np.ndarray, n_words: int, places: int) -> Lists:
    keys = words * places + place
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return Lists(np.searchsorted(words[edge], np.arange(n_words + 1)), keys[edge], np.maximum.reduceat(weights, edge), places)


def build_index(items: list[tuple[int, str]], words: np.ndarray, rarity: np.ndarray, mean: float, longest: int) -> ItemIndex:
    """Index items that have words.

    ``words`` are the sorted hashes of their words and ``rarity`` how rare each is in
    the whole benchmark, whose items have ``mean`` words and at most ``longest``.
    """
    known = sorted(((_word_hashes(text), item, text) for item, text in items), key=lambda x: (len(x[0]), x[1], x[2]))
    n, lengths = len(known), np.array([len(hashes) for hashes, _, _ in known])
    column = np.searchsorted(words, np.concatenate([hashes for hashes, _, _ in known]))
    keys, often = np.unique(column * n + np.repeat(np.arange(n), lengths), return_counts=True)
    word, item = keys // n, keys % n
    weights = rarity[word] * often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * lengths[item] / mean))
    weights /= np.bincount(item, weights, minlength=n)[item]
    in_items = _lists(word, item, weights, len(words), n)
    in_blocks = _lists(word, item // _BLOCK_ITEMS, weights, len(words), -(-n // _BLOCK_ITEMS))
    return ItemIndex(np.array([item for _, item, _ in known]), lengths, words, np.maximum.reduceat(weights, in_items.first[:-1]),
                     in_blocks, in_items, [_parts(text, hashes) for hashes, _, text in known], longest)


def _passage_words(index: ItemIndex, hashes: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indexed words of each passage: passage and word number, sorted."""
    at = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
    known = index.words[at] == hashes
    size = np.int64(len(index.words))
    both = np.unique(np.concatenate([passage[known], passage[known] - 1]).astype(np.int64) * size + np.tile(at[known], 2))
    both = both[both >= 0]
    return both // size, both % size


def _spread(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``sizes`` numbers from each first on, and which first each belongs to."""
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(of)) + (first - np.cumsum(sizes) + sizes)[of], of


def retrieve(index: ItemIndex, passage: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every item that reaches the threshold: passage, place of the item, score.

    Passages are numbered from 0, and each has its distinct word numbers in order.
    """
    blocks, n = index.in_blocks, int(passage[-1]) + 1
    first = np.searchsorted(passage, np.arange(n + 1))
    greatest = index.greatest[words]
    order = np.lexsort((greatest, passage))
    total = np.append(0, np.cumsum(greatest[order]))
    light = np.zeros(len(words), dtype=bool)
    light[order] = total[1:] - total[first[passage]] < LEAST_SCORE / 2
    aside = np.bincount(passage[light], greatest[light], minlength=n)

    heavy = words[~light]
    at, of = _spread(blocks.first[heavy], blocks.first[heavy + 1] - blocks.first[heavy])
    held = passage[~light][of] * blocks.places + blocks.keys[at] % blocks.places
    bound = np.bincount(held, blocks.weights[at], minlength=n * blocks.places)
    some = np.flatnonzero((bound > 0) & (bound + np.repeat(aside, blocks.places) >= LEAST_SCORE - _ROUNDING))
    owner, block = some // blocks.places, some % blocks.places

    at, of = _spread(first[owner], first[owner + 1] - first[owner])
    open_ = blocks.total(words[at], block[of], of, len(owner)) >= LEAST_SCORE - _ROUNDING
    item, of = _spread(block[open_] * _BLOCK_ITEMS, np.minimum(len(index.items) - block[open_] * _BLOCK_ITEMS, _BLOCK_ITEMS))
    owner = owner[open_][of]
    at, of = _spread(first[owner], first[owner + 1] - first[owner])
    score = index.in_items.total(words[at], item[of], of, len(owner))
    found = score >= LEAST_SCORE
    return owner[found], item[found], score[found]


def search(index: ItemIndex, hashes: np.ndarray, text: np.ndarray, first: np.ndarray) -> list[tuple]:
    """Verified items in consecutive texts: (text, item, score, question overlap, answer overlap).

    A passage is two neighbouring pieces of a text, each as long as the longest
    item, so that every copy of an item lies whole in some passage.
    """
    pieces = -(-np.diff(first) // index.longest) + 1
    begin = np.cumsum(pieces) - pieces
    passage = begin[text] + (np.arange(len(hashes)) - first[text]) // index.longest + 1
    rows, words = _passage_words(index, hashes, passage)
    best: dict[tuple[int, int], tuple] = {}
    step = max(1, _SUMS_AT_ONCE // index.in_blocks.places)
    for low in range(0, int(pieces.sum()), step):
        a, b = np.searchsorted(rows, [low, low + step])
        if a == b:
            continue
        places, items, scores = retrieve(index, rows[a:b] - low, words[a:b])
        owners = np.searchsorted(begin, places + low, side="right") - 1
        # A single word is no passage of a longer text.
        use = (index.lengths[items] > 1) | (np.diff(first)[owners] == 1)
        for place, item, score, owner in zip(places[use] + low, items[use].tolist(), scores[use].tolist(), owners[use].tolist(), strict=True):
            start = first[owner] + (place - begin[owner] - 1) * index.longest
            near = hashes[max(start, first[owner]):min(start + 2 * index.longest, first[owner + 1])]
            shares = [float(np.isin(wanted, windows(near, size)).mean()) if size else 1.0 for size, wanted in index.parts[item]]
            if min(shares) * 100 >= LEAST_OVERLAP:
                found = (owner, int(index.items[item]), score, *shares)
                best[owner, item] = max(best.get((owner, item), found), found)
    return list(best.values())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_word_hashes(text).view(np.int64) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.list_(pa.int64()))], names=["item_id", "text", "words"])


def item_indexes(benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over all items, each of a bounded number; how rare a word is counts over the whole benchmark."""
    items = (benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
             .mapInArrow(_hashed, "item_id long, text string, words array<long>").where(F.size("words") > 0))
    n, mean, longest = items.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    shards = -(-n // items_per_index)
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(shards, 1))))
    holders = (items.select("shard", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
               .agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")))
    for shard in range(shards):
        rows = items.where(F.col("shard") == shard).select("item_id", "text").collect()
        if rows:
            held = holders.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "n").toArrow()
            words, held = held.column("word").to_numpy().view(np.uint64), held.column("n").to_numpy()
            order = np.argsort(words)
            yield build_index([tuple(row) for row in rows], words[order], np.log(1 + (n - held + 0.5) / (held + 0.5))[order], mean, longest)


def _leaks(index: ItemIndex, column: pa.Array) -> Iterator[tuple]:
    """What :func:`search` finds in a column of texts, by row."""
    for start, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, lower=True, breaks=PUNCTUATION)
        for text, *rest in search(index, words.hashes, words.text_of_word(), words.first):
            yield start + text, *rest


def find_leaks(docs: DataFrame, benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Each document with each benchmark item that it leaks.

    Case, punctuation and white space do not matter. Items of two to four words must
    occur whole; an item of one word is leaked only by a text of nothing else, and
    one without words by none. Null and empty texts leak nothing; a row without a
    ``doc_id`` is reported with null. Without items the result is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for index in item_indexes(benchmark, items_per_index):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(_leaks(shared.value, batch.column("text")))
                if leaks:
                    row, *rest = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                                                     names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(docs.mapInArrow(rows, _FOUND))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text leaks a benchmark item, whatever their ``doc_id``."""
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def kept(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                clean[[row for row, *_ in _leaks(shared.value, batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
