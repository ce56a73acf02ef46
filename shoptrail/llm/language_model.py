"""Stupid-backoff scores of documents under a bigram model of the whole corpus.

``S(w | v) = (c(v w) - n) / (c(v) - n)`` if that is above 0, else ``0.4 (c(w) - m) / N``,
where ``n`` and ``m`` are how often the document itself uses ``v w`` and ``w``. Leaving
out its own uses keeps a text from vouching for itself; a word that no other text
uses counts as half a use.

The bigrams of all documents are dealt out by hash. Each part of the count table
is built and joined to the same part of the documents' bigrams in one place, and
the scores are summed per document. Counts of the most frequent words are shared with
all tasks. Bigrams with any other word go where all bigrams with that word go, so
its count is known there; if both words are such, each place adds its share of the
score. Pairs of the most frequent words would make single parts large; they are
few, so their counts are a small table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.words import PUNCTUATION, combine, find_words, mix, text_slices

#: The most frequent words, whose counts all tasks share. All other words are counted part by part.
SHARED_WORDS = 65_536
BACKOFF = 0.4
#: Bigrams of documents that one part of the count table is joined to, on average.
BIGRAMS_PER_PART = 1_000_000
_FREQUENT = 512
_START, _FIRST_WORD = 0, 1


class Unigrams(NamedTuple):
    """Hashes of the most frequent words in order, the number of each, counts by number, and the count of all words."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    total: int

    def identify(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word that has one; below 0 and made from the hash for all others."""
        other = -1 - (hashes >> np.uint64(1)).astype(np.int64)
        if not len(self.hashes):
            return other
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], other)


class Bigrams(NamedTuple):
    """Distinct bigrams of each text: the text, both words, and how often the text uses the bigram and its second word."""

    text: np.ndarray
    before: np.ndarray
    word: np.ndarray
    n: np.ndarray
    own: np.ndarray

    def take(self, rows: np.ndarray) -> Bigrams:
        return Bigrams(*(column[rows] for column in self))


_TYPES = Bigrams(np.int32, np.int64, np.int64, np.int32, np.int32)


def count_words(docs: DataFrame, shared: int = SHARED_WORDS) -> Unigrams:
    """Count every word of the corpus; the most frequent get numbers of their own."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, lower=True, breaks=PUNCTUATION)
                word, n = np.unique(words.hashes, return_counts=True)
                texts = np.count_nonzero(words.counts)
                yield pa.RecordBatch.from_pydict({"word": pa.array([None, *word.view(np.int64).tolist()], pa.int64()), "n": [texts, *n.tolist()]})

    table = docs.select("text").mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    texts, total = table.agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.sum(F.when(F.col("word").isNotNull(), F.col("n")))).first()
    known = table.where("word is not null").orderBy(F.desc("n"), "word").limit(shared).toArrow()
    hashes, n = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(hashes)
    return Unigrams(hashes[order], order + _FIRST_WORD, np.concatenate([[texts or 0], n]).astype(np.int64), total or 0)


def _bigrams(data: np.ndarray, offsets: np.ndarray, words: Unigrams) -> tuple[Bigrams, np.ndarray]:
    """Bigrams of a slice of texts, and each text's word count."""
    found = find_words(data, offsets, lower=True, breaks=PUNCTUATION)
    distinct, place = np.unique(found.hashes, return_inverse=True)
    ids, place = np.append(_START, words.identify(distinct)), place + 1
    before = np.append(0, place[:-1]) if len(place) else place
    before[found.first[:-1][found.counts > 0]] = 0
    size = len(ids)
    keys, n = np.unique((found.text_of_word() * size + before) * size + place, return_counts=True)
    text, before, place = keys // size**2, keys // size % size, keys % size
    _, use = np.unique(text * size + place, return_inverse=True)
    own = np.bincount(use, n).astype(np.int64)[use] if len(use) else n
    return Bigrams(text, ids[before], ids[place], n, own), found.counts


def _log_scores(n: np.ndarray, own: np.ndarray, pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: int) -> np.ndarray:
    """Summed log scores of ``n`` uses of each bigram, given the corpus counts of the bigram and its words."""
    seen = pair > n
    full = np.where(seen, pair - n, 1) / np.maximum(before - n, 1)
    single = BACKOFF * np.maximum(word - own, 0.5) / max(total, 1)
    return n * np.log(np.where(seen, full, single))


def _deal(found: Bigrams, size: int, parts: int) -> tuple[np.ndarray, Bigrams]:
    """The part that each bigram goes to. Bigrams of two words without a number also go to the first one's part, with 0 as ``own``."""
    both = found.take((found.before < 0) & (found.word < 0))
    key = np.where(found.word < 0, found.word, np.where(found.before < 0, found.before, found.before * size + found.word))
    key = np.concatenate([key, both.before])
    found = Bigrams(*map(np.concatenate, zip(found, both._replace(own=np.zeros_like(both.own)), strict=True)))
    return (mix(key.view(np.uint64)) % np.uint64(parts)).astype(np.int64), found


def _part_scores(found: Bigrams, words: Unigrams) -> np.ndarray:
    """Count the bigrams of one part, and the words without a number that belong to it, and score each use."""
    _, before, word, n, own = found
    first = own == 0
    _, place = np.unique(combine(before.view(np.uint64), word.view(np.uint64)) + first.astype(np.uint64), return_inverse=True)
    pair = np.bincount(place, n).astype(np.int64)[place]
    counted = (word < 0) & ~first
    others, place = np.unique(word[counted], return_inverse=True)
    uses = np.bincount(place, n[counted], minlength=len(others)).astype(np.int64)

    def count(ids: np.ndarray, here: np.ndarray) -> np.ndarray:
        """Corpus count of each word; 0 for those that belong to another part."""
        counts = np.where(ids < 0, 0, words.counts[np.maximum(ids, 0)])
        counts[here] = uses[np.searchsorted(others, ids[here])]
        return counts

    before_count = count(before, (before < 0) & (first | (word >= 0)))
    scores = _log_scores(n, own, pair, before_count, count(word, counted), words.total)
    scores[first] = np.where(pair > n, -n * np.log(np.maximum(before_count - n, 1)), 0.0)[first]
    return scores


def _both_below(found: Bigrams, size: int) -> np.ndarray:
    return (found.before >= 0) & (found.before < size) & (found.word >= 0) & (found.word < size)


def frequent_pairs(docs: DataFrame, words: Unigrams) -> np.ndarray:
    """Counts of each two of the most frequent words, as a square table."""
    size = min(_FREQUENT, len(words.counts))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                found, _ = _bigrams(data, offsets, words)
                use = found.take(_both_below(found, size))
                total += np.bincount(use.before * size + use.word, use.n, minlength=len(total)).astype(np.int64)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    found = docs.select("text").mapInArrow(counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, dtype=np.int64)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, size)


def _sum_by_document(ids: list[np.ndarray], n_words: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, and the sums of word counts and scores of each."""
    doc, place = np.unique(np.concatenate(ids), return_inverse=True)
    counts, totals = (np.bincount(place, np.concatenate(x), minlength=len(doc)) for x in (n_words, sums))
    return doc, counts.astype(np.int64), totals.astype(np.float64)


def score_documents(docs: DataFrame) -> DataFrame:
    """Word count and mean log score per word of each document: ``(doc_id, n_words, log_score)``.

    Words are runs of letters and digits in lower case. Rows with equal ids are
    scored as one document, rows without a ``doc_id`` each by itself. A text without
    words, or null, has no score.
    """
    own = F.lit(-(1 << 63)) + F.monotonically_increasing_id()
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), own).alias("doc_id"), "text")
    words = count_words(docs)
    shared = docs.sparkSession.sparkContext.broadcast((words, frequent_pairs(docs, words)))
    parts = words.total // BIGRAMS_PER_PART + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each part and slice of texts, and one for each slice, without words, that holds what is already known."""
        words, pairs = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for start, end, data, offsets in text_slices(batch.column("text")):
                found, n_words = _bigrams(data, offsets, words)
                known = _both_below(found, len(pairs))
                text, before, word, n, own = found.take(known)
                scores = _log_scores(n, own, pairs[before, word], words.counts[before], words.counts[word], words.total)
                docs = ids[start:end]
                sums = np.bincount(text, scores, minlength=end - start).astype(np.float64)
                rows = [(int(ids[start]) % parts, docs.tobytes(), sums.tobytes(), None, None, n_words.astype(np.int64).tobytes(), None)]
                part, found = _deal(found.take(~known), len(words.counts), parts)
                order = np.lexsort((found.before, part))
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                for i in np.flatnonzero(np.diff(edges)):
                    some = found.take(order[edges[i]:edges[i + 1]])
                    texts, text = np.unique(some.text, return_inverse=True)
                    some = some._replace(text=text)
                    rows.append((int(i), docs[texts].tobytes(), *(column.astype(t).tobytes() for column, t in zip(some, _TYPES, strict=True))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 6], strict=True)],
                    names=["part", "ids", *Bigrams._fields])

    def join(table: pa.Table) -> pa.Table:
        """Score each document's uses of the bigrams of one part, and pass on what was known before."""
        words, _ = shared.value
        ids, n_words, sums, dealt = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], []
        for row in table.select(["ids", *Bigrams._fields]).to_pylist():
            own = np.frombuffer(row["ids"], np.int64)
            if row["word"] is None:
                ids.append(own)
                n_words.append(np.frombuffer(row["n"], np.int64))
                sums.append(np.frombuffer(row["text"], np.float64))
            else:
                dealt.append((own, Bigrams(*(np.frombuffer(row[c], t) for c, t in zip(Bigrams._fields, _TYPES, strict=True)))))
        if dealt:
            scores, at = _part_scores(Bigrams(*map(np.concatenate, zip(*(found for _, found in dealt), strict=True))), words), 0
            for own, found in dealt:
                total = np.bincount(found.text, scores[at:at + len(found.text)], minlength=len(own))
                at += len(found.text)
                use = np.flatnonzero(total)
                ids.append(own[use])
                n_words.append(np.zeros(len(use), np.int64))
                sums.append(total[use])
        doc, counts, totals = _sum_by_document(ids, n_words, sums)
        group = (mix(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(parts + 1))
        groups = np.flatnonzero(np.diff(edges))
        packed = [[column[order[edges[i]:edges[i + 1]]].tobytes() for i in groups] for column in (doc, counts, totals)]
        return pa.table([pa.array(groups, pa.int32()), *(pa.array(column, pa.binary()) for column in packed)], names=["group", "ids", "n_words", "sums"])

    def add_up(table: pa.Table) -> pa.Table:
        """Add what all parts hold on each document of one group."""
        doc, n_words, totals = _sum_by_document(*(
            [np.frombuffer(value, t) for value in table.column(c).to_pylist()] for c, t in (("ids", np.int64), ("n_words", np.int64), ("sums", np.float64))))
        return pa.table({"doc_id": doc, "n_words": n_words, "log_score": pa.array(totals / np.maximum(n_words, 1), mask=n_words == 0)})

    return (docs.mapInArrow(deal, "part int, ids binary, text binary, before binary, word binary, n binary, own binary")
            .groupBy("part").applyInArrow(join, "group int, ids binary, n_words binary, sums binary")
            .groupBy("group").applyInArrow(add_up, "doc_id long, n_words long, log_score double")
            .withColumn("doc_id", F.when(F.col("doc_id") >= -(1 << 62), F.col("doc_id"))))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean log score of every document under the counts of all documents."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
