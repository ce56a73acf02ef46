"""Spelling variants against comparing all pairs; the words are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shoptrail.llm import spelling


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(uses):
    n = {w: k for w, k in Counter(uses).items() if w is not None and len(w) >= 7 and k >= 2}
    near = {w: {v for v in n if one_edit_apart(w, v)} for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f is not None and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word
    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def edited(rng, word, letters):
    at, letter = rng.randrange(len(word) + 1), rng.choice(letters)
    return rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:]])


def test_variants_equal_comparing_all_pairs(spark, scratch):
    """Few letters give many equal pairs of letters in a word, at the edges of the search."""
    rng = random.Random(11)
    for number, letters in enumerate(["ab", "abcé", "abcdefghijklmnopqrstuvwxyzÿ"]):
        uses = [None, "", "short", "once-only-word", "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001]
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(6, 12)))
            chain, times = [word], 2200
            while times >= 2:
                uses += [chain[-1]] * times
                chain.append(edited(rng, chain[-1], letters))
                times //= rng.choice([9, 10, 11])
        found = spelling.group_variants(spark.createDataFrame([(w,) for w in uses], "word string"), f"{scratch}/{number}").collect()
        assert {r.word: tuple(r[1:]) for r in found} == variants(uses)


def test_pivots_are_the_cheapest_that_share_no_letter():
    rng = random.Random(2)
    for _ in range(500):
        places = sorted(rng.sample(range(12), rng.randrange(3, 8)))
        costs = [rng.randrange(20) for _ in places]
        chosen = spelling.choose_pivots(places, costs)
        free = [(i, j) for i, j in combinations(range(len(places)), 2) if places[j] - places[i] >= 2]
        assert places[chosen[1]] - places[chosen[0]] >= 2
        assert sum(costs[i] for i in chosen) == min(costs[i] + costs[j] for i, j in free)


def test_words_of_a_text(spark):
    text = "The CAFÉ's naïve—ÀB x²y×z 12ab\nß"
    assert spark.range(1).select(spelling.letter_runs(F.lit(text))).first()[0] == ["the", "cafÉ", "s", "naïve", "Àb", "x", "y×z", "ab", "ß"]


def test_empty_table(spark, scratch):
    assert spelling.group_variants(spark.createDataFrame([], "word string"), scratch).collect() == []
