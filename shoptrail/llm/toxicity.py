"""Severity of toxic text by cumulative-link ordinal regression.

One weight vector over hashed words serves every grade; only the cut points
between grades differ: ``P(grade <= k) = sigmoid(cut_k - weights . features)``.
The features of a text are the words it contains and their beginnings, so
inflected or joined forms of a word share evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.words import PUNCTUATION, find_words, hash_pieces, text_slices

#: Labelled texts of each kind that the model is fitted on, at most.
SAMPLE_PER_LABEL = 4000
GRADES = 4
_BITS = 20
_STEMS = (5, 7)
_SCORES = "doc_id long, severity double, grade int, toxic boolean"


class SeverityModel(NamedTuple):
    """Weights by feature number, and the rising cut points between grades."""

    weights: np.ndarray
    cuts: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers in a slice of texts, the text each belongs to, and each text's word count."""
    words = find_words(data, offsets, lower=True, breaks=PUNCTUATION)
    text = words.text_of_word()
    found, owner = [words.hashes], [text]
    for size in _STEMS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        found.append(hash_pieces(words.data, words.starts[longer], words.starts[longer] + size))
        owner.append(text[longer])
    features = (np.concatenate(found) >> np.uint64(64 - _BITS)).astype(np.int32)
    return features, np.concatenate(owner), words.counts


def _distinct(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owner.astype(np.int64) << _BITS | features)
    return (pairs & (1 << _BITS) - 1).astype(np.int32), pairs >> _BITS


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column("text")):
            features, owner, _ = text_features(data, offsets)
            features, owner = _distinct(features, owner)
            where = np.searchsorted(owner, np.arange(end - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(start, end - start), pa.ListArray.from_arrays(pa.array(where), pa.array(features))],
                names=["toxic", "features"])


def fit_severity(toxic: np.ndarray, features: np.ndarray, owner: np.ndarray,
                 grades: int = GRADES, steps: int = 500) -> SeverityModel:
    """Fit the model on rows labelled toxic or clean.

    The labels only say whether a text is toxic, so its grade is set by how
    many of its features occur far more often in toxic texts, cut into equal
    parts among the toxic rows. Clean rows have grade 0. Without rows of both
    kinds every text is clean.
    """
    size, bad = 1 << _BITS, toxic.astype(bool)
    weights = np.zeros(size, np.float32)
    if not bad.any() or bad.all():
        return SeverityModel(weights, np.linspace(5, 9, grades - 1))
    inside = np.bincount(features[bad[owner]], minlength=size)
    outside = np.bincount(features[~bad[owner]], minlength=size)
    p, q = (inside + 0.5) / (bad.sum() + 1), (outside + 0.5) / ((~bad).sum() + 1)
    surprise = (p - q) / np.sqrt(p * (1 - p).clip(1e-9) / bad.sum() + q * (1 - q).clip(1e-9) / (~bad).sum())
    telling = np.flatnonzero((np.abs(surprise) > 3) & (inside + outside >= 4) & (np.abs(np.log(p / q)) > 2))
    number = np.full(size, -1)
    number[telling] = np.arange(len(telling))
    use = number[features] >= 0
    column, row = number[features[use]], owner[use]

    signs = np.bincount(row[surprise[telling[column]] > 0], minlength=len(bad))
    levels = np.quantile(signs[bad], np.arange(1, grades - 1) / (grades - 1))
    grade = np.where(bad, 1 + np.searchsorted(levels, signs, side="left"), 0)

    w, cuts = np.zeros(len(telling)), np.linspace(1, 3, grades - 1)
    moments = [np.zeros(len(w) + len(cuts)) for _ in range(2)]
    rows = np.arange(len(bad))
    for step in range(1, steps + 1):
        score = np.bincount(row, w[column], minlength=len(bad))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -30, 30)))
        edges = np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        under, upto = edges[rows, grade], edges[rows, grade + 1]
        pull = below * (1 - below) / np.maximum(upto - under, 1e-9)[:, None]
        levels_of_cut = grade[:, None] - np.arange(grades - 1)
        slope = np.concatenate([
            np.bincount(column, (1 - under - upto)[row], minlength=len(w)) / len(bad) + 1e-5 * w,
            (pull * ((levels_of_cut == 1) * 1.0 - (levels_of_cut == 0))).mean(axis=0)])
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope**2 - moments[1])
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w -= move[:len(w)]
        cuts = np.sort(cuts - move[len(w):])
    weights[telling] = w
    return SeverityModel(weights, cuts)


def train_severity(labels: DataFrame, docs: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SeverityModel:
    """Fit on at most ``per_label`` toxic and as many clean texts, chosen by a hash of their id."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for kind in (0, 1)]
    rows = chosen[0].unionByName(chosen[1]).join(docs.select("doc_id", "text"), "doc_id").select("toxic", "text")
    table = rows.mapInArrow(_feature_rows, "toxic int, features array<int>").toArrow().combine_chunks()
    lists = table.column("features").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    return fit_severity(table.column("toxic").to_numpy(), np.asarray(lists.flatten()).astype(np.int64),
                        np.repeat(np.arange(len(lists)), sizes))


def evidence(texts: pa.Array, model: SeverityModel) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights of each text's distinct features, and its word count."""
    totals, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
    for start, end, data, offsets in text_slices(texts):
        features, owner, n_words = text_features(data, offsets)
        use = model.weights[features] != 0
        features, owner = _distinct(features[use], owner[use])
        totals.append(np.bincount(owner, model.weights[features], minlength=end - start))
        counts.append(n_words)
    return np.concatenate(totals), np.concatenate(counts)


def is_toxic(total: np.ndarray, n_words: np.ndarray, model: SeverityModel) -> np.ndarray:
    """Whether a grade above 0 is likelier than not; never for a text without words."""
    return (total > model.cuts[0]) & (n_words > 0)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity, likeliest grade and verdict for each document.

    ``severity`` is the expected grade, from 0 to the highest. ``toxic`` holds
    where a grade above 0 is likelier than not. A null or empty text has
    severity 0; rows with equal or null ids are scored each for itself.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n_words = evidence(batch.column("text"), model)
            above = 1 / (1 + np.exp(np.clip(model.cuts - total[:, None], -30, 30)))
            above[n_words == 0] = 0
            chance = -np.diff(above, axis=1, prepend=1, append=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(chance.argmax(axis=1).astype(np.int32)),
                 pa.array(is_toxic(total, n_words, model))], names=["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, _SCORES)


def keep_civil(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~is_toxic(*evidence(batch.column("text"), model), model)))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_severity(spark.read.parquet(f"{sf_dir}/labels.parquet"), docs)
    return score_severity(docs, model)
