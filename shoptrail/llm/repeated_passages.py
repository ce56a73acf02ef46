"""Removal of passages that occur more than once in a corpus.

A window of ``size`` consecutive words is repeated if the same words also start
anywhere else. Comparing every window would shuffle the corpus many times over,
so candidates grow level by level, and only what repeats at one length alone is
looked at with more words:

1. Each full window is stood for by the smallest-hashed quarter-length window
   inside it, its anchor. Equal windows have equal anchors, and neighbours share one.
2. Repeated anchors are extended to the stretch of text whose windows they stand
   for. Where every copy has the same stretch, all its windows are repeated.
3. Where the stretches differ, as at the ends of a copied passage, their full
   windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.words import Words, combine, find_words, text_slices, windows
from shoptrail.session import new_run_dir

WINDOW_WORDS = 35
#: Keys that are counted as hot, if they have at least so many rows, and the tasks that each is spread over.
HOT_KEYS, HOT_FROM, HOT_TASKS = 1024, 10_000, 64
_KEY = "text_key__"
_RANGES = "ranges__"


def _smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of the ``span`` hashes from each position on; the first of equals."""
    best, have = np.arange(len(hashes)), 1
    while have < span and len(best):
        step = min(have, span - have)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        have += step
    return best


def stretches(words: Words, size: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share an anchor, with the anchor's and the stretch's hash."""
    part = -(-size // 4)
    text = words.text_of_word()
    full = windows(words.hashes, size)
    start = np.flatnonzero(text[:len(full)] == text[size - 1:]) if len(full) else np.zeros(0, np.int64)
    short = windows(words.hashes, part)
    anchor = _smallest(short, size - part + 1)[start] if len(start) else start
    new = np.ones(len(start), dtype=bool)
    new[1:] = anchor[1:] != anchor[:-1]
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else start
    anchor = anchor[new]
    shape = ((anchor - first) * size + last - first).astype(np.uint64)
    return {
        "text": text[first],
        "first": first - words.first[text[first]],
        "last": last - words.first[text[first]],
        "anchor": short[anchor],
        "stretch": combine(combine(full[first], full[last]), shape),
    }


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(_KEY).to_numpy()
            for start, end, data, offsets in text_slices(batch.column("text")):
                found = stretches(find_words(data, offsets, lower=False), size)
                yield pa.RecordBatch.from_pydict({
                    _KEY: keys[start:end][found["text"]],
                    "first": found["first"].astype(np.int32), "last": found["last"].astype(np.int32),
                    "anchor": found["anchor"].view(np.int64), "stretch": found["stretch"].view(np.int64)})
    return rows


def _ranges_of(batch: pa.RecordBatch, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last window of each range in rows ``start`` to ``end``."""
    lists = batch.column(_RANGES).slice(start, end - start)
    sizes = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
    flat = lists.flatten()
    return np.repeat(np.arange(end - start), sizes), np.asarray(flat.field("first")), np.asarray(flat.field("last"))


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each first to its last, and the range it comes from."""
    sizes = (last - first + 1).astype(np.int64)
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(_KEY).to_numpy()
            for start, end, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, lower=False)
                row, first, last = _ranges_of(batch, start, end)
                at, of = _spread(first, last)
                hashes = windows(words.hashes, size)[at + words.first[row[of]]]
                yield pa.RecordBatch.from_pydict({
                    _KEY: keys[start:end][row[of]], "first": at.astype(np.int32), "window": hashes.view(np.int64)})
    return rows


def _cut(data: np.ndarray, words: Words, offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the words that are gone and the white space after each; bytes and offsets."""
    follows = np.append(words.starts[1:], len(data)) if len(words.starts) else words.starts
    text = words.text_of_word()
    follows = np.minimum(follows, offsets[text + 1])
    step = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(step, words.starts[gone], 1)
    np.add.at(step, follows[gone], -1)
    keep = np.cumsum(step[:-1]) == 0
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _removal(size: int, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, lower=False)
                row, first, last = _ranges_of(batch, start, end)
                step = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(step, words.first[row] + first, 1)
                np.add.at(step, words.first[row] + last + size, -1)
                gone = np.cumsum(step[:-1]) > 0
                left, where = _cut(data, words, offsets, gone)
                null = batch.column("text").slice(start, end - start).is_null()
                text = pa.LargeStringArray.from_buffers(end - start, pa.py_buffer(where.astype(np.int64)), pa.py_buffer(left))
                cut = pa.compute.if_else(null, pa.scalar(None, pa.large_string()), text).cast(pa.string())
                removed = np.bincount(words.text_of_word()[gone], minlength=end - start)
                piece = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [cut if name == "text" else piece.column(name) for name in names]
                    + [pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                    names=[*names, "n_words", "n_removed"])
    return rows


def join_repeated(rows: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``repeated``, with its columns; ``repeated`` has the number ``n`` of rows of each key.

    The rows of the most frequent keys are spread over several tasks. Any other key has
    less than one in ``HOT_KEYS`` of all rows, so no task is left with much more than its share.
    """
    top = repeated.where(F.col("n") >= HOT_FROM).orderBy(F.desc("n"), key).limit(HOT_KEYS).select(key).collect()
    hot = F.col(key).isin([row[0] for row in top])
    salt = F.when(hot, F.pmod(F.xxhash64(_KEY, "first"), F.lit(HOT_TASKS)).cast("int")).otherwise(0)
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(HOT_TASKS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("salt", salt).join(repeated.drop("n").withColumn("salt", F.explode(salts)), [key, "salt"]).drop("salt")


def remove_repeated(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every word cut that a repeated window of ``size`` words covers.

    Words are what stands between ASCII white space, unchanged. Each row counts,
    so a text that two rows hold is cut from both, and a text may repeat itself.
    All columns stay; ``n_words`` (before) and ``n_removed`` are added and replace
    columns of these names. Texts shorter than a window, empty and null texts
    stay as they are.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    texts = docs.where("text is not null").select(key.alias(_KEY), "text")
    anchors = texts.mapInArrow(_anchor_rows(size), f"{_KEY} long, first int, last int, anchor long, stretch long")
    folder = new_run_dir(spark, "passages")
    (anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differs"))
     .where("n > 1").write.parquet(f"{folder}/anchors"))
    join_repeated(anchors, spark.read.parquet(f"{folder}/anchors"), "anchor").select(_KEY, "first", "last", "differs").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    def by_text(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy(_KEY).agg(F.collect_list(F.struct("first", "last")).alias(_RANGES))

    open_ends = by_text(candidates.where("differs"))
    found = texts.join(open_ends, _KEY).mapInArrow(_window_rows(size), f"{_KEY} long, first int, window long")
    found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/windows")
    single = join_repeated(found, spark.read.parquet(f"{folder}/windows"), "window").select(_KEY, "first", F.col("first").alias("last"))
    ranges = by_text(candidates.where("not differs").select(_KEY, "first", "last").unionByName(single))

    names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return (docs.withColumn(_KEY, key).join(ranges, _KEY, "left").drop(_KEY)
            .mapInArrow(_removal(size, names), schema))


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words it keeps, joined by one space."""
    cut = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
