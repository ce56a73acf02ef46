"""Benchmark leaks against scoring every passage with every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import decontamination
from shoptrail.llm.words import PUNCTUATION, find_words

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, leak_id__ string"


def _words(text):
    return re.findall(r"[a-z0-9]+", text.lower())


@pytest.fixture(scope="module")
def benchmark():
    """Items of very different lengths over few words, so that many score near the threshold."""
    rng = random.Random(11)
    make = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 120}" for _ in range(n))
    return [(i, f"{make(rng.randrange(1, 40))}? {make(rng.randrange(1, 6))}") for i in range(300)]


def test_retrieved_items_equal_bm25_of_all(spark, benchmark):
    texts = [_words(text) for _, text in benchmark]
    mean = sum(map(len, texts)) / len(texts)
    holders = Counter(w for words in texts for w in set(words))
    weight = lambda words, w: (math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * words.count(w) * 2.2
                               / (words.count(w) + 1.2 * (0.25 + 0.75 * len(words) / mean)))
    rng = random.Random(12)
    passages = [" ".join(rng.sample(texts[i], len(texts[i]) * 2 // 3) + [f"w{rng.randrange(120)}" for _ in range(9)]) for i in range(0, 300, 3)]
    expected = {}
    for p, passage in enumerate(passages):
        have = set(_words(passage))
        for i, words in enumerate(texts):
            score = sum(weight(words, w) for w in set(words) & have) / sum(weight(words, w) for w in set(words))
            if score >= decontamination.LEAST_SCORE:
                expected[p, i] = round(score, 9)
    assert 100 < len(expected) < len(passages) * len(texts) / 2
    for size in (1000, 70):
        found = {}
        for index in decontamination.item_indexes(spark.createDataFrame(benchmark, ITEMS), size):
            rows, numbers = [], []
            for p, passage in enumerate(passages):
                data = np.frombuffer(passage.encode(), np.uint8)
                hashes = np.unique(find_words(data, np.array([0, len(data)]), lower=True, breaks=PUNCTUATION).hashes)
                numbers.append(np.flatnonzero(np.isin(index.words, hashes)))
                rows.append(np.full(len(numbers[-1]), p))
            found |= {(int(p), int(index.items[i])): round(float(s), 9)
                      for p, i, s in zip(*decontamination.retrieve(index, np.concatenate(rows), np.concatenate(numbers)), strict=True)}
        assert found == expected


def test_leaks_do_not_depend_on_how_the_benchmark_is_cut(spark, benchmark):
    rng = random.Random(13)
    rows = []
    for i in range(400):
        words = [f"x{rng.randrange(500)}" for _ in range(rng.randrange(200))]
        if i % 2:
            copy = _words(benchmark[rng.randrange(300)][1])
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            words[len(words) // 2:0] = copy
        rows.append((i, " ".join(words), None))
    docs, items = spark.createDataFrame(rows, DOCS), spark.createDataFrame(benchmark, ITEMS)
    whole = {tuple(r) for r in decontamination.find_leaks(docs, items).collect()}
    assert len(whole) > 50
    assert {tuple(r) for r in decontamination.find_leaks(docs, items, 64).collect()} == whole


def test_short_items_and_rows_without_an_id(spark):
    items = spark.createDataFrame([(1, "Capital of Peru? Lima"), (2, "Yes."), (3, "?!"), (4, None), (None, "no item")], ITEMS)
    long = " ".join(f"t{i}" for i in range(400_000))
    rows = [(1, "The capital of Peru: Lima!", "a"), (2, "Peru, Lima, capital of", "b"), (3, "yes", "c"), (4, "yes it is", "d"), (None, "capital of peru lima", "e"),
            (None, None, "f"), (5, "", "g"), (1, "another text with the same id", "h"), (6, f"{long} capital of Peru Lima {long}", "i"), (7, long, "j")]
    docs = spark.createDataFrame(rows, DOCS)
    found = decontamination.find_leaks(docs, items)
    assert sorted((r.doc_id or 0, r.item_id) for r in found.collect()) == [(0, 1), (1, 1), (3, 2), (6, 1)]
    kept = decontamination.drop_leaking(docs, items)
    assert kept.columns == docs.columns and {r.leak_id__ for r in kept.collect()} == set("bdfghj")
    assert decontamination.drop_leaking(docs.limit(0), items).count() == 0
    assert decontamination.drop_leaking(docs, items.limit(0)).count() == len(rows)
