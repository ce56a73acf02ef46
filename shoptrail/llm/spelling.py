"""Spelling variants of words: which rare words are one letter away from a much more frequent one.

Near words are found without comparing all pairs. A single edit spoils at most one of
two pairs of letters that don't overlap, and it leaves the first or the last half of
the word alone. So each word is looked up by two such pairs, its pivots, together with
each half, among the words that have the same pair of letters within one place of it.
Pivots and the pairs they are looked up in are the rarest of each word, which keeps
the groups small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words count from this many letters and uses on; below 4 letters two pairs would always overlap.
LEAST_LENGTH, LEAST_USES = 7, 2
#: A word is a variant of a near one that is used at least so many times as often.
TIMES = 10
#: A word's rarest pairs of letters that are searched for pivots: one more than a single edit can change.
PREFIX = 3
#: Uses of at most so many pairs of letters are shared with all tasks; others count as the rarest.
KNOWN_PAIRS = 1 << 16


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of letters A to Z and U+00C0 to U+00FF, with A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def choose_pivots(places: Sequence[int], costs: Sequence[int], pivots: int = 2) -> list[int]:
    """Indexes of so many pairs that share no letter, of the least total cost.

    ``places`` ascend. For each number of pivots and each pair, the best choice up to
    that pair either leaves it out or adds it to the best one that ends two places earlier.
    """
    best = [(0, [])] * (len(places) + 1)
    for _ in range(pivots):
        fewer, best = best, [(float("inf"), [])]
        for i, place in enumerate(places):
            free = next((j for j in range(i, 0, -1) if places[j - 1] <= place - 2), 0)
            cost, chosen = fewer[free]
            best.append(min(best[-1], (cost + costs[i], [*chosen, i])))
    return best[-1][1]


def _choose(uses: dict[str, int]):
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in batches:
            rows = []
            for word in words.word:
                pairs = [(uses.get(word[i:i + 2], 0), word[i:i + 2], i) for i in range(len(word) - 1)]
                last = sorted(pairs)[PREFIX - 1][:2]
                # Pairs equal to the last one belong to the prefix too, wherever they stand.
                prefix = [p for p in pairs if p[:2] <= last]
                chosen = choose_pivots([p[2] for p in prefix], [p[0] for p in prefix])
                as_rows = lambda some: [{"pair": pair, "place": place} for _, pair, place in some]
                rows.append((as_rows(prefix[i] for i in chosen), as_rows(prefix), {"uses": last[0], "pair": last[1]}))
            yield words.assign(**dict(zip(("pivots", "prefix", "last"), map(list, zip(*rows)) if rows else ([], [], []))))
    return choose


def _entries(words: DataFrame, pairs: str) -> DataFrame:
    """One row for each pair of letters, each length that the shorter of two near words can have, and each half."""
    return (words.select("word", "n", "last", F.inline(pairs), F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter"))
            .withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
            .select("*", F.posexplode(F.array(F.expr("left(word, half)"), F.expr("right(word, half)"))).alias("side", "same")).drop("half"))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """All ordered pairs ``(word, near, near_n)`` of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words of at least 4 letters with their uses, ``word, n``. The
    chosen pairs of letters are written below ``folder``.
    """
    spark = words.sparkSession
    pairs = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
    uses = dict(pairs.groupBy("pair").count().orderBy(F.desc("count"), "pair").limit(KNOWN_PAIRS).collect())
    gram = "array<struct<pair:string,place:int>>"
    (words.select("word", "n").mapInPandas(_choose(uses), f"word string, n long, pivots {gram}, prefix {gram}, last struct<uses:long,pair:string>")
     .write.parquet(f"{folder}/pairs"))
    chosen = spark.read.parquet(f"{folder}/pairs")

    a, b = _entries(chosen, "pivots").alias("a"), _entries(chosen, "prefix").alias("b")
    # The pivots of the word whose prefix ends first must occur in the other's prefix.
    near = a.join(b, ["pair", "shorter", "side", "same"]).where(
        "abs(a.place - b.place) <= 1 AND a.last <= b.last AND a.word <> b.word "
        "AND least(length(a.word), length(b.word)) = shorter AND levenshtein(a.word, b.word, 1) = 1")
    both = F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return near.select(F.inline(both)).distinct()


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """The last word on the way from each word to its form, that word's form and so on: ``(word, root)``.

    Each step doubles the way covered. Steps are written below ``folder``.
    """
    spark, step = forms.sparkSession, 0
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots.write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step += 1


def group_variants(uses: DataFrame, folder: str) -> DataFrame:
    """Every word with the more frequent spelling that it is a variant of, if any.

    ``uses`` has a row for each use of a ``word``; null and short words and words used
    once are left out. Result: ``word``; ``form``, its most frequent near word (among
    equals the first in code-point order) if that is used ``TIMES`` times as often,
    else null; ``root``, the last word that following the forms leads to; the uses
    ``n``; ``n_near``, the number of near words; and ``form_n``, the uses of the form.
    An empty table gives no rows. Intermediate tables go below ``folder``.
    """
    spark = uses.sparkSession
    (uses.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_USES)
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words, folder).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_variant = -F.col("best.n") >= TIMES * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("best.near")).alias("form"),
        F.when(is_variant, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = follow_forms(forms.where("form IS NOT NULL"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
