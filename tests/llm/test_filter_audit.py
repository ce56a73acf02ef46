"""The filter audit against running every order of the filters; the texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from shoptrail.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask string"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows),
    }.items() if fails}


def run_all_orders(rows, labels):
    """Filter the documents of each part one step after the other, in each order."""
    expected = {}
    for part in {source or "" for _, _, source, _ in rows}:
        docs = [(i, failures(t or "", i, rows)) for i, t, source, _ in rows if (source or "") == part]
        good, toxic = ({i for i, *flags in labels if flags[at] == 1} for at in (0, 1))
        ever = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                failing = sum(letter in fails for _, fails in docs)
                left = [d for d in left if letter not in d[1]]
                ever[letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(fails == {letter} for _, fails in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        for (at, order, step), counts in expected.items():
            if at == part:
                expected[at, order, step] = (*counts[:6], ever[order[step - 1]])
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(1, None, None, "x"), (2, "", "", "x"), (None, "", "web", "x"), (3, " \t\x0b ", "web", "x"), (4, "A", "web", "x"), (5, "É É|", None, "x"),
            (6, "word " * 30_000, "web", "x"), (7, "same id", "web", "x"), (7, "same id", "web", "x"), (8, "same id", "web", "x")]
    for i in range(10, 150):
        words = [f"w{rng.randrange(rng.choice([20, 4000]))}" for _ in range(rng.choice([10, 49, 50, 51, 90]))]
        words += rng.choice([[], ["#"], ["CAPITALS" * 5]])
        rows.append((i, " ".join(words) if i % 3 else "a text with many copies", rng.choice(["web", "books", None]), "x"))
    return rows


def test_audit_equals_running_every_order(spark, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)] + [(9, None, None), (12, 0, 0), (15, 1, 1)]
    counts = filter_audit.count_failures(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    found = filter_audit.audit_orders(counts)
    by_id = {}
    for i, good, toxic in labels:
        by_id[i] = (i, max(good or 0, by_id.get(i, (0, 0, 0))[1]), max(toxic or 0, by_id.get(i, (0, 0, 0))[2]))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == run_all_orders(rows, list(by_id.values()))


def test_fields_do_not_run_over():
    """A count beyond 2^32 in every field leaves its neighbours alone."""
    n = (1 << 40) + 1
    assert (filter_audit.unpack(n * filter_audit.packed_outcomes(31, 5), 5)[:, 0] == n).all()
    assert (filter_audit.unpack(n * filter_audit.packed_outcomes(31, 5), 5)[:, 1:] == 0).all()


def test_empty_table(spark):
    counts = filter_audit.count_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_orders(counts).collect() == []
