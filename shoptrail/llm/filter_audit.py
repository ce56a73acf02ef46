"""What each filter removes in every order in which a set of filters can run.

A document's failures are a mask with one bit for each filter, and the mask alone
decides at which step of any order the document goes. So every mask maps to one
wide integer with a field for each step of each order, which holds 1 where the
document is removed. Adding these integers counts all steps at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A field holds a count of this many bits, more than any table has rows, so no sum runs into the next field.
FIELD_BITS = 64
#: The filters in the order of their bits. The last one fails copies of another document's text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
_COUNTS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


@cache
def _orders(filters: int) -> np.ndarray:
    """Every order of the filters, one row each, in ascending order."""
    return np.array(list(permutations(range(filters))))


@cache
def packed_outcomes(mask: int, filters: int) -> int:
    """One field for each step of each order: 1 where a document with these failures is removed."""
    fails = (mask >> _orders(filters)) & 1 == 1
    removed = fails & (fails.cumsum(axis=1) == 1)
    return sum(1 << FIELD_BITS * int(field) for field in np.flatnonzero(removed))


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order and step."""
    fields = _orders(filters).shape
    return np.frombuffer(total.to_bytes(fields[0] * fields[1] * FIELD_BITS // 8, "little"), "<i8").reshape(fields)


def _audit(letters: str):
    size, orders = len(letters), _orders(len(letters))
    names = ["".join(letters[i] for i in order) for order in orders]

    def add(rows: Iterable) -> np.ndarray:
        return unpack(sum(int(r.n) * packed_outcomes(int(r.mask), size) for r in rows), size)

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        rows = list(part.itertuples(index=False))
        removed = add(rows)
        fails, only, ever = (np.zeros(size, np.int64) for _ in range(3))
        fails[orders[:, 0]] = removed[:, 0]
        only[orders[:, -1]] = removed[:, -1]
        np.add.at(ever, orders, removed)
        return pd.DataFrame({
            "part": rows[0].part, "filter_order": np.repeat(names, size), "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (sum(int(r.n) for r in rows) - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(), "unique_fails": only[orders].ravel(),
            "good_lost": add(r for r in rows if r.good).ravel(), "toxic_lost": add(r for r in rows if r.toxic).ravel(),
            "shapley": ever[orders].ravel()})
    return audit


def audit_orders(counts: DataFrame, letters: str = FILTERS) -> DataFrame:
    """Effect of each filter at each step of every order, for each part of the corpus.

    ``counts`` holds ``part, mask, good, toxic, n``: how many documents of a part have
    these failures and labels. They come counted, so that a part with most of the
    documents is still a handful of rows. Filters have one letter each; the first has
    the lowest bit of the mask.

    Result: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this filter,
    but were removed earlier), ``unique_fails`` (fail no other), ``good_lost`` and
    ``toxic_lost`` (removed here, with that label), and ``shapley``: what the filter
    removes, added up over all orders. An empty table gives no rows.
    """
    return counts.groupBy("part").applyInPandas(_audit(letters), _COUNTS)


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself, all but the last of ``FILTERS``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    found = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(found)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each source have which failures and labels: ``(part, mask, good, toxic, n)``.

    The filters fail a text (A) of fewer than 50 words, (B) with less than 65% distinct
    words, (C) with more than 5% capitals A to Z, (D) with one of ``#$%&*|``, and (E)
    that equals the text of a document with a smaller id, in any source.

    A null text is empty, and a null source is the empty one. Rows without an id are
    no copies and have none; rows that repeat id and text are no copies of each other.
    An id with several labels counts as good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("mask"),
                         F.unhex(F.sha2(text, 256)).alias("content"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["content", "part", "mask", "good", "toxic"]
    rows = (marked.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("doc_id", *kind).agg(F.count("*").alias("n")))
    with_id = F.col("doc_id").isNotNull()
    # One row for each kind of document with the same text, however many copies there are.
    same = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(F.when(with_id, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(with_id, 0).otherwise(F.col("n"))).alias("nameless"))
    first = same.groupBy("content").agg(F.min("first.doc_id").alias("doc_id"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.n")).otherwise(0)
    copies = 1 << len(FILTERS) - 1
    return (same.join(first, "content")
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct("mask", originals.alias("n")), F.struct((F.col("mask") + copies).alias("mask"), (F.col("n") - originals).alias("n")))))
            .where("n > 0").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all five filters over ``documents``, for each source."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return audit_orders(count_failures(read("documents"), read("labels")))
