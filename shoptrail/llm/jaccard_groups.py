"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact: no pair of similar documents is missed. It avoids comparing
documents one by one with a matrix of shingles against groups of documents:

1. Documents with the same smallest shingle hash are probably alike. They are
   laid side by side, cut into chunks of bounded size, and compared inside each
   chunk. Documents linked there form a group. A few differences can change the
   smallest hash, so one member of each group whose shingles are mostly frequent,
   as in a large family of copies, is compared again under other hash orders.
2. Each group stores the union of its members' rarest shingles. Similar documents
   must share some of those, so the overlap of two unions bounds the similarity of
   any of their members.
3. Only pairs of groups whose bound reaches the threshold, and that are not already
   known to be linked, are opened and compared document by document.

Groups of copies, however large, end as few groups, so the work grows with the
number of different texts and not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.components import connected_components
from shoptrail.llm.words import find_words, mix, shingle_sets, text_slices
from shoptrail.session import new_run_dir

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
#: Documents, and shingles, that are compared with each other at once.
CHUNK_DOCS, CHUNK_SHINGLES = 256, 1_000_000
#: Shingles known to be frequent; they rank last when the rarest are chosen. This only saves work.
FREQUENT_SHINGLES, FREQUENT_FROM = 65_536, 50
_LEADERS = 8
_OTHER_ORDERS = 3
_PROFILE = ("doc_id long, n_shingles long, team long, family long, chunk long, low long, high long, "
            "linked array<long>, rarest array<long>, all array<long>")


def _sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start, end, data, offsets in text_slices(column):
        hashes, first = shingle_sets(find_words(data, offsets, lower=True), SHINGLE_WORDS)
        yield start, end, hashes, first


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The most frequent shingles, least frequent first; at most ``FREQUENT_SHINGLES``."""
    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        return pa.RecordBatch.from_pydict({"shingle": shingle[n > 2].view(np.int64), "n": n[n > 2]})

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for _, _, hashes, _ in _sets(batch.column("text")):
                sets.append(hashes)
                size += len(hashes)
                if size > 2 * CHUNK_SHINGLES:
                    yield repeated(sets)
                    sets, size = [], 0
        yield repeated(sets)

    found = (texts.select("text").mapInArrow(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES))
    return np.array([row.shingle for row in found.select("shingle").collect()][::-1], dtype=np.int64).view(np.uint64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of each two sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        block = np.zeros((len(sets), 4096), dtype=np.float32)
        block[row[a:b], column[a:b] - at] = 1
        common += block @ block.T
    return common


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets reach the similarity, as a square matrix; an empty set is similar to none."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    common = overlaps(sets)
    return (100 * common >= SIMILARITY * (sizes[:, None] + sizes - common)) & (common > 0)


def _labels(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each index is linked with, directly or not."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Chunks:
    """Compares neighbouring documents chunk by chunk and keeps what each group needs later.

    Chunks are numbered from ``number`` on.
    """

    def __init__(self, frequent: np.ndarray, number: int = 0) -> None:
        self.frequent, self.number = frequent, number
        self.key, self.members, self.size, self.leaders = None, [], 0, []
        self.rows: list[tuple] = []

    def add(self, key: int, doc: int, values: np.ndarray, rarest: np.ndarray) -> None:
        if key != self.key:
            self.close()
            self.key, self.leaders = key, []
        elif len(self.members) >= CHUNK_DOCS or self.size + len(values) > CHUNK_SHINGLES:
            self.close()
        self.members.append((doc, values, rarest))
        self.size += len(values)

    def _whole(self, values: np.ndarray) -> np.ndarray | None:
        """The whole set if it may belong to a large family of copies."""
        if not len(self.frequent) or not len(values):
            return None
        at = np.minimum(np.searchsorted(self.frequent, values), len(self.frequent) - 1)
        return values if 2 * np.count_nonzero(self.frequent[at] == values) >= len(values) else None

    def close(self) -> None:
        members, self.members, self.size = self.members, [], 0
        if not members:
            return
        self.number += 1
        if len(members) == 1 and not self.leaders:
            doc, values, rarest = members[0]
            self.rows.append((doc, len(values), doc, doc, self.number, len(values), len(values), [], rarest, self._whole(values)))
            self.leaders = [(doc, values)]
            return
        distinct: dict[bytes, int] = {}
        of = [distinct.setdefault(m[1].tobytes() or b"-%d" % i, len(distinct)) for i, m in enumerate(members)]
        sets = [members[of.index(i)][1] for i in range(len(distinct))]
        ahead = len(self.leaders)
        label = _labels(similar([s for _, s in self.leaders] + sets))
        teams: dict[int, list[int]] = {}
        for i, one in enumerate(of):
            teams.setdefault(int(label[ahead + one]), []).append(i)
        leaders = list(self.leaders)
        for mark, inside in teams.items():
            team = members[inside[0]][0]
            known = sorted({self.leaders[k][0] for k in range(ahead) if label[k] == mark})
            family = known[0] if known else team
            sizes = [len(members[i][1]) for i in inside]
            rarest = np.unique(np.concatenate([members[i][2] for i in inside]))
            for i in inside:
                own = i == inside[0]
                self.rows.append((members[i][0], len(members[i][1]), team, family, self.number, min(sizes), max(sizes),
                                  known[1:] if own else None, rarest if own else None,
                                  self._whole(members[i][1]) if own else None))
            leaders.append((family, members[inside[0]][1]))
        self.leaders = leaders[-_LEADERS:]

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True))
        self.rows = []
        sets = [pa.array([None if r is None else r.view(np.int64) for r in c], pa.list_(pa.int64())) for c in columns[8:]]
        names = [part.split()[0] for part in _PROFILE.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.list_(pa.int64())), *sets], names=names)


def _profiles(frequent: np.ndarray):
    """For documents sorted by ``least``: the group of each, and each group's rarest shingles."""
    order = np.argsort(frequent)
    known, rank_of = frequent[order], order + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(known, TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, least = batch.column("doc_id").to_numpy(), batch.column("least").to_numpy()
            for start, end, hashes, first in _sets(batch.column("text")):
                ranked = hashes
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[at] == hashes, rank_of[at], 0)
                    ranked = hashes[np.lexsort((rank, np.repeat(np.arange(end - start), np.diff(first))))]
                for i in range(end - start):
                    a, b = first[i], first[i + 1]
                    rare = b - a - -(-(b - a) * SIMILARITY // 100) + 1 if b > a else 0
                    chunks.add(least[start + i], int(ids[start + i]), hashes[a:b].copy(), ranked[a:a + rare].copy())
                if chunks.rows:
                    yield chunks.batch()
        chunks.close()
        if chunks.rows:
            yield chunks.batch()
    return rows


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each whole set its smallest hash under each of the other orders."""
    for batch in batches:
        sets = [np.asarray(s.values) for s in batch.column("all")]
        for order in range(1, _OTHER_ORDERS + 1):
            least = [int(mix(s.view(np.uint64) ^ np.uint64(order)).min().view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], names=["family", "all", "least"])


def _family_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sets sorted by ``least``: which families neighbouring sets link."""
    chunks = _Chunks(np.zeros(0, np.uint64))
    none = np.zeros(0, np.uint64)

    def links() -> pa.RecordBatch:
        found = [(row[0], row[3]) for row in chunks.rows] + [(row[3], other) for row in chunks.rows for other in row[7] or []]
        chunks.rows = []
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    for batch in batches:
        for family, values, least in zip(batch.column("family"), batch.column("all"), batch.column("least"), strict=True):
            chunks.add(least.as_py(), family.as_py(), np.asarray(values.values).view(np.uint64), none)
        yield links()
    chunks.close()
    yield links()


def _with_families(profile: DataFrame, folder: str) -> DataFrame:
    """``profile`` with one ``family`` for groups that the other hash orders link, and those links."""
    whole = profile.where("all is not null").select("family", "all")
    links = (whole.mapInArrow(_again, "family long, all array<long>, least long")
             .repartitionByRange("least", "family").sortWithinPartitions("least", "family").mapInArrow(_family_links, "a long, b long"))
    same = connected_components(links, f"{folder}/families")
    joined = profile.drop("all").join(same, profile["family"] == same["node"], "left")
    return joined.withColumn("family", F.coalesce("component", "family")).drop("node", "component")


def _with_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = np.zeros(len(batch), dtype=np.uint64)
        for start, end, hashes, first in _sets(batch.column("text")):
            some = np.flatnonzero(np.diff(first))
            least[start + some] = hashes[first[some]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least.view(np.int64))], names=["doc_id", "text", "least"])


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For documents sorted by pair of groups: the pairs that hold a link."""
    pair, groups = None, ([], [])

    def linked() -> bool:
        left, right = groups
        return bool(left and right and similar(left + right)[:len(left), len(left):].any())

    for batch in batches:
        found = []
        keys = list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True))
        second = batch.column("second").to_pylist()
        for start, end, hashes, first in _sets(batch.column("text")):
            for i in range(start, end):
                if keys[i] != pair:
                    if linked():
                        found.append(pair)
                    pair, groups = keys[i], ([], [])
                groups[second[i]].append(hashes[first[i - start]:first[i - start + 1]].copy())
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    if linked():
        yield pa.RecordBatch.from_pydict({"a": pa.array([pair[0]], pa.int64()), "b": pa.array([pair[1]], pa.int64())})


def _candidate_pairs(profile: DataFrame) -> DataFrame:
    """Pairs of groups that may hold similar documents, by the overlap of their rarest shingles."""
    matrix = profile.where("rarest is not null").select("team", "family", F.explode("rarest").alias("shingle"))
    # Both sides have the same columns, so that they are shuffled once.
    shared = (matrix.alias("one").join(matrix.alias("other"), "shingle").where("one.team < other.team and one.family <> other.family")
              .groupBy(F.col("one.team").alias("a"), F.col("other.team").alias("b")).count())
    teams = profile.where("rarest is not null").select("team", "family", "chunk", "low", "high")
    for side in ("a", "b"):
        shared = shared.join(teams.select(*[F.col(c).alias(side if c == "team" else f"{c}_{side}") for c in teams.columns]), side)
    # Two similar sets of n and m shingles share s/(100+s) of n + m; of these, all but the
    # larger set's common part lie among the rarest of both.
    share = f"ceil({SIMILARITY} * (low_a + low_b) / {100 + SIMILARITY})"
    rest = f"(ceil({SIMILARITY} * greatest(high_a, high_b) / 100) - 1)"
    return shared.where(
        f"chunk_a <> chunk_b and count >= {share} - {rest} "
        f"and 100 * high_a >= {SIMILARITY} * low_b and 100 * high_b >= {SIMILARITY} * low_a")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document: ``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Words are what stands between ASCII white space, with A-Z lower-cased. Two
    documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest ``doc_id`` that
    links lead to. A text of fewer than five words is one shingle. Empty and null
    texts have none and stay alone. Rows with the same ``doc_id`` count as one
    document with several texts. Rows without a ``doc_id`` have no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    folder = new_run_dir(spark, "near-duplicates")
    frequent = frequent_shingles(known)
    (known.mapInArrow(_with_least, "doc_id long, text string, least long")
     .repartitionByRange("least", "doc_id").sortWithinPartitions("least", "doc_id")
     .mapInArrow(_profiles(frequent), _PROFILE).write.parquet(f"{folder}/profile"))
    profile = _with_families(spark.read.parquet(f"{folder}/profile"), folder)

    _candidate_pairs(profile).select("a", "b", "family_a", "family_b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    members = profile.select("doc_id", "team").distinct()
    opened = pairs.select("a", "b", F.explode(F.array(F.struct(F.lit(0).alias("second"), F.col("a").alias("team")),
                                                      F.struct(F.lit(1).alias("second"), F.col("b").alias("team")))).alias("side"))
    opened = opened.select("a", "b", "side.*").join(members, "team").select("a", "b", "second", "doc_id")
    found = (known.join(opened, "doc_id").select("a", "b", "second", "text")
             .repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(_open_pairs, "a long, b long"))

    links = found.join(pairs, ["a", "b"]).select(F.col("family_a").alias("a"), F.col("family_b").alias("b"))
    links = links.unionByName(profile.select(F.col("family").alias("a"), F.explode("linked").alias("b")))
    links = links.unionByName(profile.groupBy("doc_id").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a <> b").select("a", "b"))
    joined = connected_components(links, folder).withColumnRenamed("node", "family")
    result = profile.join(joined, "family", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "family").alias("component_id"))
    alone = docs.where("doc_id is null").mapInArrow(_counts_only, "doc_id long, n_shingles long, component_id long")
    return result.unionByName(alone)


def _counts_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, _, first in _sets(batch.column("text")):
            none = pa.nulls(end - start, pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(np.diff(first).astype(np.int64)), none], names=["doc_id", "n_shingles", "component_id"])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a similar one with a smaller ``doc_id`` stands for.

    Of rows that repeat both id and text one stays. Rows without a ``doc_id`` all stay.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-ids")
    docs.groupBy(F.col("doc_id").alias("again_id__")).count().where("count > 1 and again_id__ is not null").select("again_id__").write.parquet(folder)
    again = spark.read.parquet(folder)
    copies = near_duplicates(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("copy_id__")).distinct()
    single = docs.join(again, docs["doc_id"] == again["again_id__"], "left_anti")
    repeated = docs.join(again, docs["doc_id"] == again["again_id__"], "left_semi").dropDuplicates(["doc_id", "text"])
    kept = single.unionByName(repeated)
    return kept.join(copies, kept["doc_id"] == copies["copy_id__"], "left_anti")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
