"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

Each pair of neighbouring words votes on every bit of the fingerprint, for or
against by the bits of its hash, as often as it occurs. The angle between two
texts then shows in the share of bits in which their fingerprints differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.words import PUNCTUATION, find_words, mix, text_slices, windows
from shoptrail.session import new_run_dir

BITS = 128
#: Bits in which fingerprints of near copies may differ. Of different texts that share three quarters of
#: their five-word sequences, half differ in 12 bits or more, and one in twenty in more than 17.
RADIUS = 18
#: Tables of the search. With fewer, blocks are longer, so that a lookup meets fewer fingerprints by
#: chance, but each query makes more lookups: 496 with eight tables, 2,976 with six. Larger corpora want fewer.
TABLES = 8
_TERMS_AT_ONCE = 1 << 17
#: The bits of each byte as eight counters of one byte each, so that up to 255 terms are added eight bits at a time.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprints(column: pa.Array) -> np.ndarray:
    """Fingerprint of each text as a row of bits; a text without words has none set."""
    every = [np.zeros((0, BITS), dtype=bool)]
    for start, end, data, offsets in text_slices(column):
        words = find_words(data, offsets, lower=True, breaks=PUNCTUATION)
        text = words.text_of_word()
        pairs = windows(words.hashes, 2) if len(text) > 1 else words.hashes[:0]
        inside = np.flatnonzero(text[:-1] == text[1:])
        single = words.first[:-1][words.counts == 1]
        terms = np.concatenate([pairs[inside], words.hashes[single]])
        owner = np.concatenate([text[inside], text[single]])
        votes = np.zeros((end - start, BITS), dtype=np.int64)
        for at in range(0, len(terms), _TERMS_AT_ONCE):
            some, of = terms[at:at + _TERMS_AT_ONCE], owner[at:at + _TERMS_AT_ONCE]
            halves = np.stack([mix(some), mix(some + np.uint64(1))], axis=1)
            edge = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            within = np.arange(len(of)) - np.repeat(edge, np.diff(np.append(edge, len(of))))
            edge = np.flatnonzero(within % 255 == 0)
            size = np.diff(np.append(edge, len(of)))
            ones = np.add.reduceat(_BITS_OF_BYTE[halves.view(np.uint8)], edge, axis=0).view(np.uint8)
            np.add.at(votes, of[edge], 2 * ones.astype(np.int64) - size[:, None])
        every.append(votes > 0)
    return np.concatenate(every)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine that the share of differing bits stands for, from 0 (unrelated) to 1 (equal)."""
    return np.maximum(np.cos(np.pi * (left != right).mean(axis=1)), 0.0)


def _hex(bits: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in np.packbits(bits, axis=1)], pa.string())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block and id; those that end a block only serve the one before them."""
    held: list[tuple] = []

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        own = [text for _, _, _, text in rows]
        use = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][1]]
        edited = [own[i][:len(own[i]) - len(own[i]) // 2] + own[i + 1][:len(own[i]) // 2] for i in use]
        prints, changed = fingerprints(pa.array(own, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        at = np.array(use, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][2] for i in use], pa.int64()), pa.array([len(own[i]) for i in use], pa.int64()),
             pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
             _hex(prints[at]), _hex(changed), pa.array(likeness(prints[at], changed)), pa.array(likeness(prints[at], prints[at + 1]))],
            names=[part.split()[0] for part in _COMPARED.split(", ")])

    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("block", "ends", "doc_id", "text")), strict=True):
            block, ends, doc, text = (value.as_py() for value in row)
            held.append((block, ends, doc, text or ""))
            size += len(held[-1][3])
            if size > 4_000_000:
                yield compared(held)
                held, size = held[-1:], len(held[-1][3])
    if len(held) > 1:
        yield compared(held)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, of an edited copy of it, and how like they are.

    The edited copy has the second half of its code points replaced by as many
    from the beginning of the next document by ``doc_id``; the first follows the
    last. Rows without an id come first, rows with equal ids in any order, and a
    null text counts as empty.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", F.coalesce("doc_id", F.lit(lowest)))
    blocks = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([i / blocks for i in range(1, blocks)])
    cuts = sorted(set(docs.agg(F.percentile_approx("place", shares, 100 * blocks)).first()[0] or []))
    block = F.aggregate(F.lit([lowest, *cuts]), F.lit(-1), lambda n, cut: n + (F.col("place") >= cut).cast("int"))
    firsts = docs.groupBy(block.alias("block")).agg(F.min("place").alias("place")).orderBy("block").collect()
    before = {row.place: firsts[i - 1].block for i, row in enumerate(firsts)}
    also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("place")] if before else F.lit(None).cast("int")
    dealt = docs.select("doc_id", "text", "place", F.explode(F.array(
        F.struct(block.alias("block"), F.lit(False).alias("ends")), F.struct(also.alias("block"), F.lit(True).alias("ends")))).alias("to"))
    return (dealt.where("to.block is not null").select("doc_id", "text", "place", "to.*")
            .repartition("block").sortWithinPartitions("block", "ends", "place").select("doc_id", "text", "block", "ends")
            .mapInArrow(_compare, _COMPARED))


def _tables(radius: int, tables: int) -> list[tuple[int, int, int, int]]:
    """``(half, shift, mask, slack)`` of each table: its block of bits, and the bits in which a find may differ there.

    The slacks plus one add up to more than the radius, so fingerprints within the
    radius cannot exceed the slack of every block.
    """
    tables = min(tables, radius + 1)
    tables += tables % 2
    found = []
    for number in range(tables):
        half, place = divmod(number, tables // 2)
        low, high = (64 * n // (tables // 2) for n in (place, place + 1))
        # An even number of tables may be one more than the radius needs.
        slack = (radius + 1 + number) // tables - 1
        if slack >= 0:
            found.append((half, low, (1 << high - low) - 1, slack))
    return found


def _half(fingerprint: Column, half: int) -> Column:
    """Sixteen hexadecimal digits as a 64-bit number."""
    upper, lower = (F.conv(F.substring(fingerprint, 16 * half + at, 8), 16, 10).cast("long") for at in (1, 9))
    return F.shiftleft(upper, 32).bitwiseOR(lower)


def _block(halves: list[Column], half: int, shift: int, mask: int) -> Column:
    return F.shiftrightunsigned(halves[half], shift).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))


def _flips(mask: int, slack: int) -> list[int]:
    """All ways to change at most ``slack`` bits of a block."""
    bits = [1 << i for i in range(mask.bit_length())]
    return [sum(some) - (1 << 64 if sum(some) >> 63 else 0) for n in range(slack + 1) for some in combinations(bits, n)]


def _search(queries: DataFrame, prints: DataFrame, radius: int, tables: int) -> DataFrame:
    """Pairs ``(query, fingerprint, n, distance)`` within the radius, each once; ``n`` rows hold the fingerprint.

    The bits are cut into blocks. A table for each block holds every fingerprint under
    the value of that block, and a query looks up its own value and those few bits away.
    A pair that several tables find counts in the first of them.
    """
    blocks = _tables(radius, tables)

    def halved(frame: DataFrame, name: str) -> DataFrame:
        sides = [_half(F.col("fingerprint"), i).alias(f"{name}_{i}") for i in (0, 1)]
        return frame.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("n")).select("n", *sides)

    place = lambda name, block: _block([F.col(f"{name}_0"), F.col(f"{name}_1")], *block[:3])
    stored = halved(prints, "found").select("*", F.posexplode(F.array(*[place("found", b) for b in blocks])).alias("table", "value"))
    looked_up = [F.transform(F.lit(_flips(b[2], b[3])), place("query", b).bitwiseXOR) for b in blocks]
    asked = halved(queries, "query").select("query_0", "query_1", F.posexplode(F.array(*looked_up)).alias("table", "values"))
    asked = asked.select("query_0", "query_1", "table", F.explode("values").alias("value"))
    differ = [F.col(f"query_{i}").bitwiseXOR(F.col(f"found_{i}")) for i in (0, 1)]
    distance = F.bit_count(differ[0]) + F.bit_count(differ[1])
    first = F.coalesce(*[F.when(F.bit_count(_block(differ, *b[:3])) <= b[3], i) for i, b in enumerate(blocks)])
    # Lookups are many times the rows they come from, which is what Spark would judge a broadcast by.
    asked, stored = asked.hint("merge").alias("a"), stored.alias("s")
    same = (F.col("a.table") == F.col("s.table")) & (F.col("a.value") == F.col("s.value"))
    digits = lambda name: F.lower(F.concat(*[F.lpad(F.hex(f"{name}_{i}"), 16, "0") for i in (0, 1)]))
    return asked.join(stored, same & (distance <= radius) & (first == F.col("a.table"))).select(
        digits("query").alias("query"), digits("found").alias("fingerprint"), "n", distance.cast("int").alias("distance"))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, tables: int = TABLES) -> DataFrame:
    """All pairs ``(query, fingerprint, distance)`` of distinct fingerprints that differ in at most ``radius`` bits.

    Both frames hold hexadecimal ``fingerprint``s. Nulls match nothing.
    """
    return _search(queries, prints, radius, tables).drop("n")


def count_within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, tables: int = TABLES) -> DataFrame:
    """How many rows of ``prints`` lie within the radius of each distinct query: ``(query, n_near)``."""
    return _search(queries, prints, radius, tables).groupBy("query").agg(F.sum("n").alias("n_near"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies.

    For every hundredth document, ``n_near`` counts the documents, itself
    included, whose fingerprints lie within the radius; it is null for others.
    """
    folder = new_run_dir(spark, "fingerprints")
    compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    asked = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    near = count_within_radius(prints.where(asked), prints).withColumnRenamed("query", "fingerprint")
    counted = prints.where(asked).join(near, "fingerprint", "left").select(*prints.columns, "n_near")
    return prints.where(~asked).withColumn("n_near", F.lit(None).cast("long")).unionByName(counted)
