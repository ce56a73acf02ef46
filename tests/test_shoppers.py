"""Visits, funnel and carts against going through each user's events in order. The events are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from shoptrail.plans import shoppers
from tests.helpers import BASE_TIME

EVENTS = "event_id string, user_id string, event_type string, product_id string, price double, event_time timestamp, source string"


def _at(seconds):
    return None if seconds is None else BASE_TIME + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def events():
    """One user has half of all events; times are coarse, so that many are equal or exactly a limit apart."""
    rng = random.Random(8)
    rows = []
    for i in range(4000):
        user = "hot" if i % 2 else rng.choice(["", "ann", "bob", *[f"u{k}" for k in range(60)]])
        seconds = None if i % 50 == 0 else rng.randrange(-40, 160) * 600 + rng.choice([0, 0, 0, 1])
        price = float("nan") if i % 700 == 3 else rng.randrange(500) / 4
        product = None if i % 40 == 1 else f"p{rng.randrange(4 if user == 'hot' else 9)}"
        rows.append((f"{i * 7919 % 4000}", user, rng.choice(["view", "view", "add_to_cart", "purchase"]), product, price, _at(seconds),
                     rng.choice(["web", "Web", "mobile"])))
    return rows


def _same(found, expected):
    norm = lambda rows: sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else round(v, 6) if isinstance(v, float)
                                          else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)) for row in rows)
    assert norm(found) == norm(expected)


@pytest.mark.parametrize("gap", [0, 600, 1800])
def test_sessions(spark, events, gap):
    visits = []
    timed = sorted((e for e in events if e[5]), key=lambda e: (e[1], e[5], e[0]))
    for before, e in zip([None, *timed], timed):
        if before is None or before[1] != e[1] or (e[5] - before[5]).total_seconds() > gap:
            visits.append([])
        visits[-1].append(e)
    expected = []
    for visit in visits:
        bought = [e for e in visit if e[2] == "purchase"]
        expected.append((visit[0][1], visit[0][5], visit[-1][5], len(visit), len(bought), float(sum(e[4] for e in bought)), visit[0][6]))
    _same(shoppers.sessions(spark.createDataFrame(events, EVENTS), gap).collect(), expected)


def _by_product(events):
    pairs = defaultdict(list)
    for e in sorted((e for e in events if e[5] and e[3] is not None), key=lambda e: (e[5], e[0])):
        pairs[e[1], e[3]].append(e)
    return pairs


def test_funnel(spark, events):
    counts = defaultdict(Counter)
    some = events[::3]
    for pair in _by_product(some).values():
        view = next((e for e in pair if e[2] == "view"), None)
        if view:
            cart = next((e[5] for e in pair if e[2] == "add_to_cart" and e[5] >= view[5]), None)
            bought = cart is not None and any(e[2] == "purchase" and e[5] >= cart for e in pair)
            counts[view[6]].update(viewed=1, carted=cart is not None, bought=bought)
    expected = [(s, c["viewed"], c["carted"], c["bought"], c["carted"] / c["viewed"], c["bought"] / c["viewed"]) for s, c in counts.items()]
    _same(shoppers.purchase_funnel(spark.createDataFrame(some, EVENTS)).collect(), expected)


def test_carts_left(spark, events):
    as_of, wait, expected = _at(60_000), 6000, []
    for pair in _by_product([e for e in events if e[5] and e[5] <= as_of]).values():
        added = [e for e in pair if e[2] == "add_to_cart"]
        if added and (as_of - added[-1][5]).total_seconds() >= wait and not any(e[2] == "purchase" and e[5] >= added[-1][5] for e in pair):
            expected.append((added[-1][1], added[-1][3], added[-1][5], added[-1][4], added[-1][6]))
    assert len(expected) > 10
    _same(shoppers.carts_left(spark.createDataFrame(events, EVENTS), as_of, wait).collect(), expected)


@pytest.mark.parametrize("window, block", [(6000, 50), (0, 1 << 16)])
def test_credited_sources(spark, events, scratch, window, block):
    totals = defaultdict(lambda: [0, 0.0] * 3)
    for e in (e for e in events if e[2] == "purchase" and e[5]):
        led = sorted((v[5], v[0], v[6]) for v in events if v[2] == "view" and v[5] and v[1] == e[1] and 0 <= (e[5] - v[5]).total_seconds() <= window)
        for at, source in enumerate((e[6], led[0][2] if led else e[6], led[-1][2] if led else e[6])):
            totals[source][2 * at] += 1
            totals[source][2 * at + 1] += e[4]
    found = shoppers.credit_sources(spark.createDataFrame(events, EVENTS), scratch, window, block).collect()
    _same(found, [(source, *counts) for source, counts in totals.items()])


def test_retention(spark, events):
    spread = [(*e[:5], e[5] and e[5] + dt.timedelta(days=int(e[0]) % 40), e[6] if i % 30 else None) for i, e in enumerate(events)]
    monday = lambda e: (e[5] - dt.timedelta(days=e[5].weekday())).date()
    known, firsts, weeks = [e for e in spread if e[5] and e[6]], {}, defaultdict(set)
    for e in sorted(known, key=lambda e: (e[5], e[0])):
        firsts.setdefault(e[1], (e[6], monday(e)))
        weeks[e[1]].add(monday(e))
    active, size = Counter(), Counter(firsts.values())
    active.update((*firsts[user], (week - firsts[user][1]).days // 7) for user in weeks for week in weeks[user])
    expected = [(s, began, later, size[s, began], n, n / size[s, began]) for (s, began, later), n in active.items()]
    _same(shoppers.retention(spark.createDataFrame(spread, EVENTS)).collect(), expected)


def test_no_events(spark, scratch):
    none = spark.createDataFrame([], EVENTS)
    assert shoppers.credit_sources(none, scratch).count() == shoppers.retention(none).count() == 0
    assert [f(none).count() for f in (shoppers.sessions, shoppers.purchase_funnel, shoppers.carts_left)] == [0, 0, 0]


def _companions(rows, k, min_buyers):
    buyers = defaultdict(set)
    for _, user, kind, product, *_ in rows:
        if kind == "purchase" and product is not None:
            buyers[product].add(user)
    expected = []
    for product, own in buyers.items():
        shared = sorted((-len(own & users), other) for other, users in buyers.items() if other != product and len(own & users) >= min_buyers)
        expected += [(product, rank, other, -n, -n / len(own)) for rank, (n, other) in enumerate(shared[:k], 1)]
    return expected


@pytest.mark.parametrize("k, min_buyers, at_once", [(5, 2, 200), (3, 1, 7), (50, 4, 1)])
def test_products_bought_together(spark, k, min_buyers, at_once):
    """One user bought nearly everything; many products tie."""
    rng = random.Random(5)
    bought = [("all", f"p{i}") for i in range(90)] + [(f"u{rng.randrange(40)}", f"p{int(rng.paretovariate(0.7)) % 100}") for _ in range(400)]
    rows = [(str(i), user, "purchase", product, 1.0, None, "web") for i, (user, product) in enumerate(bought)]
    rows += [("v", "u1", "view", "p99", 1.0, None, "web"), ("n", "u1", "purchase", None, 1.0, None, "web"), ("e", "u1", "purchase", "", 1.0, None, "web")]
    _same(shoppers.bought_together(spark.createDataFrame(rows, EVENTS), k, min_buyers, at_once).collect(), _companions(rows, k, min_buyers))
    assert shoppers.bought_together(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("k, min_buyers, bulk_buyers", [(4, 1, 0), (4, 1, 1), (3, 2, 5), (6, 1, 5), (2, 3, 40), (200, 1, 64)])
def test_bulk_buyers(spark, k, min_buyers, bulk_buyers):
    """Five users bought a large part of all products, many of which nobody else bought."""
    rng = random.Random(6)
    bought = [(f"bulk{b}", f"p{i}") for b in range(5) for i in range(120) if rng.random() < 0.8 - b / 8]
    bought += [(f"u{rng.randrange(30)}", f"p{rng.randrange(60)}") for _ in range(150)] + [(None, "p1"), (None, "p2")]
    rows = [(str(i), user, "purchase", product, 1.0, None, "web") for i, (user, product) in enumerate(bought)]
    found = shoppers.bought_together(spark.createDataFrame(rows, EVENTS), k, min_buyers, bulk_buyers=bulk_buyers).collect()
    known = _companions([row for row in rows if row[1]], k, min_buyers)
    _same([row[:4] for row in found], [row[:4] for row in known])


def _most_rows(plan):
    """The greatest number of rows that a step of an executed plan put out."""
    made, steps = plan.metrics().get("numOutputRows"), [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        steps = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        steps = [plan.plan()]
    return max([made.get().value() if made.isDefined() else 0, *map(_most_rows, steps)])


def test_bulk_buyer_makes_no_pairs(spark):
    """Work grows with the number of products that one user bought, not with its square."""
    bought = [("bulk", i) for i in range(3000)] + [(f"u{i // 3}", i) for i in range(3000)]
    rows = [(str(n), user, "purchase", f"p{i}", 1.0, None, "web") for n, (user, i) in enumerate(bought)]
    found = shoppers.bought_together(spark.createDataFrame(rows, EVENTS))
    assert len(found.collect()) == 6000
    assert 6000 <= _most_rows(found._jdf.queryExecution().executedPlan()) < 100_000
