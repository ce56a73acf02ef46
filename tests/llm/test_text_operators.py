"""Text operators against brute force over small rows; the texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import bpe, components, decontamination, jaccard_groups, language_model, repeated_passages, simhash, toxicity
from shoptrail.llm.words import find_words, shingle_sets, text_slices, windows

ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "one"), (6, "One two"), (7, "x" * 5000), (8, "é 漢字 😀 <|endoftext|> it's  two"), (None, "one two")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """Odd rows, near copies in a chain, shared passages, and one large family of copies."""
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    rows, base, passage = list(ODD), make(120), make(50)
    for i in range(10, 330):
        text = list(base) if i < 200 else make(rng.randrange(1, 130))
        for _ in range(rng.randrange(4) if i < 200 else 0):
            text[rng.randrange(len(text))] = f"n{i}"
        if i % 9 == 0:
            text[3:3] = passage[rng.randrange(20):]
        rows.append((i, " ".join(text)))
    rows += [(400, rows[-1][1]), (401, rows[-1][1]), (402, " ".join(passage + passage))]
    return rows, spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n_words long")


def test_near_duplicates_equal_brute_force(corpus):
    rows, docs = corpus
    sets = {}
    for i, text in rows:
        w = words(text and re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    ids = sorted(i for i in sets if i)
    label = {i: i for i in ids}
    for _ in range(8):
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), label.get(i)) for i, _ in rows}


def test_shingles_of_each_text_are_distinct_and_sorted():
    rng = random.Random(4)
    texts = [None, "", " ", "a", "a b c d", "a b c d e", "a a a a a a a", *[" ".join(rng.choices("xyz", k=rng.randrange(40))) for _ in range(200)], None]
    (_, _, data, offsets), = text_slices(pa.array(texts, pa.string()))
    found = find_words(data, offsets, lower=True)
    hashes, first = shingle_sets(found, 5)
    assert len(first) == len(texts) + 1 and first[-1] == len(hashes)
    for i in range(len(texts)):
        own = found.hashes[found.first[i]:found.first[i + 1]]
        assert hashes[first[i]:first[i + 1]].tolist() == sorted(set(windows(own, min(5, len(own))).tolist()))


def test_rarest_shingles_are_shuffled_once(spark, scratch):
    rows = [(team, team, team, 10, 10, [team // 2, 100 + team, 7]) for team in range(6)] + [(9, 9, 9, 10, 10, None)]
    spark.createDataFrame(rows, "team long, family long, chunk long, low long, high long, rarest array<long>").write.parquet(f"{scratch}/profile")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = jaccard_groups._candidate_pairs(spark.read.parquet(f"{scratch}/profile"))
        assert {(r.a, r.b): r["count"] for r in pairs.collect()} == {(0, 1): 2, (2, 3): 2, (4, 5): 2}
        plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(shingle" in line]
    assert ["ReusedExchange" in line for line in shuffles] == [False, True]


def test_components_of_chains_and_loops(spark, scratch):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 9), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links, scratch).collect()} == {(5, 2), (4, 2), (3, 2), (9, 8)}


def test_repeated_passages_equal_brute_force(corpus):
    rows, docs = corpus
    count, size = {}, 35
    for _, text in rows:
        w = words(text)
        for k in range(len(w) - size + 1):
            count[tuple(w[k:k + size])] = count.get(tuple(w[k:k + size]), 0) + 1
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    for i, text in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for j in range(size)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert words(found[i].text) == [x for k, x in enumerate(w) if k not in gone]
        assert gone or found[i].text == text


def test_tokens_equal_the_tokenizer_and_decode_again(corpus):
    rows, docs = corpus
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    for r in bpe.round_trip(docs, bpe.tokenizer_file()).collect():
        ids = tokenizer.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_leaks_are_found_in_any_writing_and_clean_text_is_left(spark):
    item = "Which river crosses the old town of Lorvane? It is the slow green Isk, said the guide."
    filler = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([
        (1, f"{filler} {item.upper().replace(',', '')} {filler}"), (2, filler), (3, None), (4, ""),
        (5, "Which river crosses the old town of Lorvane? Nobody could tell."), (6, item)], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, "Too short."), (12, None), (None, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 10), (6, 10)}
    assert {r.doc_id for r in decontamination.drop_leaking(docs, items).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_severity_finds_toxic_texts_it_was_not_fitted_on(spark):
    rng = random.Random(5)
    bad = ["vile", "rotten", "filthy"]  # made up as the telling words of this test

    def text(n):
        return " ".join([f"w{rng.randrange(300)}" for _ in range(80)] + rng.choices(bad, k=n))

    rows = [(i, text(rng.randrange(1, 5) if i % 4 == 0 else 0)) for i in range(800)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, 1), (None, 1), (5, None)], "doc_id long, toxic long")
    model = toxicity.train_severity(labels, docs)
    found = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    right = sum(found[i].toxic == (i % 4 == 0) for i in range(400, 800))
    assert right >= 390 and not found[900].toxic and found[901].severity == 0
    assert toxicity.keep_civil(docs, model).count() == sum(not r.toxic for r in found.values())


def test_edited_copies_and_search_by_radius(spark):
    rows = [(5, "b c d e f g"), (2, "a b c d é f h"), (9, None), (7, "b c d e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.compare_with_edits(docs).collect()}
    order = sorted((i, t or "") for i, t in rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[5].fingerprint == found[7].fingerprint and found[5].near_next == 1
    prints = spark.createDataFrame([(f"{v:032x}",) for v in (0, 1, 7 << 60, 15 << 90, 1 << 127)], "fingerprint string")
    near = simhash.within_radius(prints.limit(1), prints, radius=3).collect()
    assert sorted((int(r.fingerprint, 16), r.distance) for r in near) == [(0, 0), (1, 1), (7 << 60, 3), (1 << 127, 1)]


def test_search_finds_edited_copies(spark):
    """Texts of made-up words, each with a copy in which three words differ."""
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(40)]
    copies = [[f"new{i}" if i in (20, 90, 160) else w for i, w in enumerate(text)] for text in texts]
    bits = simhash.fingerprints(pa.array([" ".join(text) for text in texts + copies]))
    prints = [row.tobytes().hex() for row in np.packbits(bits, axis=1)]
    frame = lambda some: spark.createDataFrame([(p,) for p in some], "fingerprint string")
    found = {(r.query, r.fingerprint) for r in simhash.within_radius(frame(prints[:40]), frame(prints)).collect()}
    same = {(p, p) for p in prints[:40]}
    edited = set(zip(prints[:40], prints[40:]))
    assert same <= found <= same | edited and len(found & edited) >= 38
    counts = simhash.count_within_radius(frame(prints[:40]), frame(prints)).collect()
    assert {r.query: r.n_near for r in counts} == Counter(query for query, _ in found)


def test_block_tables_find_all_within_the_radius(spark):
    """Compared with every distance, for differences spread evenly over the blocks, at random, or in one place."""
    rng = random.Random(3)
    queries = [rng.getrandbits(128) for _ in range(12)]
    prints = queries + [0, 0, (1 << 128) - 1]
    for query in queries:
        for bits in (1, 3, 4, 15, 16, 17, 18, 19):
            prints.append(query ^ sum(1 << b for b in rng.sample(range(128), bits)))
            prints.append(query ^ sum(1 << (16 * (i % 8) + i // 8 * 5) for i in range(bits)))
            prints.append(query ^ ((1 << bits) - 1) << rng.randrange(110))
    frame = lambda some: spark.createDataFrame([(f"{p:032x}",) for p in some] + [(None,)], "fingerprint string")
    for radius, tables in ((18, 8), (18, 6), (3, 8), (2, 8), (0, 8)):
        near = {(q, p): (q ^ p).bit_count() for q in queries for p in prints if (q ^ p).bit_count() <= radius}
        found = simhash.within_radius(frame(queries), frame(prints), radius, tables).collect()
        assert len(found) == len(near) and {(int(r.query, 16), int(r.fingerprint, 16)): r.distance for r in found} == near
    assert simhash.count_within_radius(frame([0]), frame(prints)).first().n_near == 2
    assert simhash.within_radius(frame([]), frame(prints)).count() == 0


def test_repeated_ids_are_fingerprinted_once_a_row(spark):
    rows = [(i % 12 or None, f"text {i} of some words") for i in range(60)]
    found = simhash.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in found) == sorted(i or 0 for i, _ in rows)


def test_one_of_each_group_of_copies_and_of_repeated_rows_stays(spark):
    one, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, one), (1, one), (2, one), (3, other), (3, other), (4, None), (4, None), (None, "x"), (None, "x"), (5, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy_id", F.lit(7))
    kept = jaccard_groups.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "x"), (0, "x"), (1, one), (3, other), (4, ""), (5, "x y")]


def test_language_model_prefers_text_that_others_share(spark):
    common = "the cat sat on the mat and the dog sat on the rug"
    docs = spark.createDataFrame([(1, common), (2, common), (3, "rug mat dog cat on on and and"), (4, None), (5, ""), (None, common)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5} and found[None].log_score == pytest.approx(found[1].log_score) and found[4].log_score is None and found[5].n_words == 0
    assert found[1].log_score == found[2].log_score > found[3].log_score


def test_language_model_tells_all_words_apart(spark):
    """More distinct words than have shared counts; all texts are made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = [f"rare{rng.randrange(90_000)}" for _ in range(2500)] + [f"w{rng.randrange(900)}" for _ in range(500)]
        rng.shuffle(text)
        rows.append((i, text + [f"rare{k + j}" for k in (7, 7, 50 * (i // 3)) for j in range(9)]))
    rows.append((60, [f"nowhere{k % 150}" for k in range(200)]))
    word, pair = Counter(), Counter()
    for _, text in rows:
        word.update(["", *text])
        pair.update(zip(["", *text], text))
    assert len(word) > language_model.SHARED_WORDS + 5000
    total, expected = sum(word.values()) - word[""], {}
    for i, text in rows:
        own, uses = Counter(text), Counter(zip(["", *text], text))
        expected[i] = sum(n * math.log((pair[v, w] - n) / (word[v] - n) if pair[v, w] > n else 0.4 * max(word[w] - own[w], 0.5) / total)
                          for (v, w), n in uses.items()) / len(text)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in language_model.score_documents(docs).collect()}
    assert found == pytest.approx(expected)
    assert min(found, key=found.get) == 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for frame in (jaccard_groups.near_duplicates(docs), repeated_passages.remove_repeated(docs), bpe.round_trip(docs, bpe.tokenizer_file()),
                  simhash.compare_with_edits(docs), language_model.score_documents(docs)):
        assert frame.count() == 0
    model = toxicity.train_severity(spark.createDataFrame([], "doc_id long, toxic long"), docs)
    assert toxicity.score_severity(docs, model).count() == 0


def test_whole_pipeline_over_odd_rows(spark, odd_dir):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, odd_dir)
    assert found.where("not exact").count() == 0
    assert 0 < found.count() < spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()


def test_rows_that_repeat_an_id_hide_no_link(spark):
    """The smallest shingle of each of two near copies also stands alone in a text; both texts have the same, smaller id."""
    base = [f"r{i}" for i in range(80)]

    def least(text):
        data = np.frombuffer(" ".join(text).encode(), np.uint8)
        every = windows(find_words(data, np.array([0, len(data)]), lower=True).hashes, 5)
        return int(every.argmin())

    at = least(base)
    other = [*base[:at + 2], "changed", *base[at + 3:]]
    shingles = [" ".join(text[least(text):least(text) + 5]) for text in (base, other)]
    rows = [(7, " ".join(base)), (9, " ".join(other)), (1, shingles[0]), (1, shingles[1])]
    found = {(r.doc_id, r.component_id) for r in jaccard_groups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(7, 7), (9, 7), (1, 1)}


def test_passages_with_hot_keys_and_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_FROM", 20)
    line = " ".join(f"h{i}" for i in range(40))
    long = " ".join(f"q{i}" for i in range(300_000))
    rows = [(1, " ".join([line] * 60)), (2, f"{long} {line} end"), (3, long), (4, f"own words {line}"), (5, "own words")]
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (2400, 2400), 2: (300_041, 300_040), 3: (300_000, 300_000), 4: (42, 40), 5: (2, 0)}


def test_language_model_scores_rows_without_an_id(spark):
    rows = [(1, "a b c"), (None, "a b c"), (None, "a b d d"), (None, None)]
    found = [tuple(r) for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    named = {(n, score and round(score, 9)) for i, n, score in found if i == 1}
    assert sorted((i or 0, n) for i, n, _ in found) == [(0, 0), (0, 3), (0, 4), (1, 3)]
    assert named < {(n, score and round(score, 9)) for i, n, score in found if i is None}
