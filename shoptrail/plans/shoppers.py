"""What users do in the shop: visits, the way from view to purchase, carts left behind, and which sources bring them.

All jobs start from the events table as the ingest keeps it (one row per event id,
the latest delivery), so redelivered events count once. One user can hold a tenth of
all events. No task handles all events of a user: they are first combined into rows
whose number time or products bound, or cut into blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.sequence import DEFAULT_BLOCK_SIZE, neighbour_value, total_in_order
from shoptrail.plans.serving import DEFAULT_AS_OF
from shoptrail.plans.store import latest_versions, merge_into_store
from shoptrail.schema import DEFAULT_TOPIC
from shoptrail.session import new_run_dir
from shoptrail.sources import TableSet

DEFAULT_GAP_SECONDS = 1800
DEFAULT_WAIT_SECONDS = 86400
DEFAULT_WINDOW_SECONDS = 7 * 86400
DEFAULT_COMPANIONS = 5
DEFAULT_MIN_BUYERS = 2
PRODUCTS_AT_ONCE = 200
#: Each more doubles the sets of bits that products can have.
BULK_BUYERS = 8
_PAIR = ("user_id", "product_id")


def current_events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The events table of the retained topic: the latest raw-valid delivery of each event id."""
    return latest_versions(TableSet(data_dir).topic(spark), topic)


def sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visits of each user: events that follow each other within ``gap_seconds``.

    Time is cut into stretches as long as the gap. Events of one stretch always belong
    to one visit, so each is combined to a single row before the shuffle, and the gaps
    are looked for between these rows: a user has at most one for each stretch of time,
    however many events.
    """
    micros = F.unix_micros("event_time")
    bought = F.col("event_type") == "purchase"
    stretches = events.where(F.col("event_time").isNotNull()).groupBy(
        "user_id", F.floor(micros / F.lit(max(gap_seconds * 1_000_000, 1))).alias("stretch")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events"),
        F.count_if(bought).alias("purchases"), F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.min(F.struct("event_time", "event_id", "source")).alias("entry"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (stretches.withColumn("begins", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("begins").over(in_order)).groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.sum("purchases").alias("purchases"), F.sum("revenue").alias("purchase_revenue"), F.min("entry")["source"].alias("entry_source"))
            .drop("visit"))


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Each visit with its length, purchases, their revenue and the source of its first event."""
    return sessions(current_events(spark, data_dir), gap_seconds)


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Views, later cart additions and still later purchases of the same product by the same user, per source.

    Such a journey counts under the source of its first view. It was carted by an
    addition at or after that view, and bought by a purchase at or after the first such
    addition. That purchase exists just when one of these additions lies no later than the
    last purchase, so each addition is compared with two times of its journey, and no
    events have to be sorted.
    """
    kind, known = F.col("event_type"), events.where("event_time IS NOT NULL AND product_id IS NOT NULL")
    journeys = known.groupBy(*_PAIR).agg(
        F.min(F.when(kind == "view", F.struct("event_time", "event_id", "source"))).alias("view"),
        F.max(F.when(kind == "purchase", F.col("event_time"))).alias("last_purchase")).where("view IS NOT NULL")
    additions = known.where(kind == "add_to_cart").groupBy(*_PAIR, "event_time").agg(F.lit(True).alias("carted"))
    steps = (journeys.join(additions, list(_PAIR), "left").groupBy(*_PAIR)
             .agg(F.any_value("view")["source"].alias("source"),
                  F.coalesce(F.bool_or(F.col("event_time") >= F.col("view.event_time")), F.lit(False)).alias("carted"),
                  F.coalesce(F.bool_or(F.col("event_time").between(F.col("view.event_time"), F.col("last_purchase"))), F.lit(False)).alias("bought")))
    counts = steps.groupBy("source").agg(F.count("*").alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought"))
    return counts.select("*", (F.col("carted") / F.col("viewed")).alias("cart_rate"), (F.col("bought") / F.col("viewed")).alias("purchase_rate"))


def purchase_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how many viewed products went into the cart and were then bought by the same user."""
    return purchase_funnel(current_events(spark, data_dir))


def carts_left(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, wait_seconds: int = DEFAULT_WAIT_SECONDS) -> DataFrame:
    """Products that a user put in the cart, last at least ``wait_seconds`` before ``as_of``, and has not bought since.

    A purchase at the very time of the last addition counts as bought. Events after
    ``as_of`` are not seen.
    """
    now, kind = F.lit(as_of).cast("timestamp"), F.col("event_type")
    last = events.where(F.col("product_id").isNotNull() & (F.col("event_time") <= now)).groupBy(*_PAIR).agg(
        F.max_by(F.struct(F.col("event_time").alias("carted_at"), "price", "source"),
                 F.when(kind == "add_to_cart", F.struct("event_time", "event_id"))).alias("addition"),
        F.max(F.when(kind == "purchase", F.col("event_time"))).alias("last_purchase"))
    return (last.where(F.col("addition").isNotNull()).select(*_PAIR, "addition.*", "last_purchase")
            .where((F.unix_micros(now) - F.unix_micros("carted_at") >= wait_seconds * 1_000_000)
                   & (F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("carted_at")))).drop("last_purchase"))


def abandoned_carts(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    wait_seconds: int = DEFAULT_WAIT_SECONDS) -> DataFrame:
    """Products left in the cart, with the time, price and source of their last addition."""
    return carts_left(current_events(spark, data_dir), as_of, wait_seconds)


def credit_sources(events: DataFrame, folder: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Purchases and revenue per source: of its own purchases, and of those to which it led the buyer first or last.

    A purchase was led to by the buyer's views, of any product, in the ``window_seconds``
    up to it, both ends included; without any it is credited to its own source. All views
    and purchases are numbered by user and time. The last view stands nearest before the
    purchase, the first one nearest after a mark set at the beginning of its window; both
    are looked up block by block, however many events a user has. Numbered rows are
    written below ``folder``.
    """
    span, at, kind = window_seconds * 1_000_000, F.unix_micros("event_time"), F.col("event_type")
    view, bought = F.struct(at.alias("at"), "source"), kind == "purchase"
    step = lambda rank, moment, seen: F.struct(moment.alias("at"), F.lit(rank).alias("rank"), seen.alias("view"))
    none = F.lit(None).cast("struct<at:bigint,source:string>")
    # At equal times a window's mark comes before the views and the purchase after them.
    steps = F.when(bought, F.array(step(0, at - span, none), step(2, at, none))).when(kind == "view", F.array(step(1, at, view)))
    rows = events.where(at.isNotNull()).select("user_id", "event_id", "price", "source", F.inline(steps), F.lit(1).alias("one"))
    numbered = total_in_order(rows, ["user_id", "at", "rank", "event_id"], "one", "position", folder)
    before = neighbour_value(numbered, ["user_id"], "position", "view", "last", block_size=block_size)
    both = neighbour_value(before, ["user_id"], "position", "view", "first", following=True, block_size=block_size)
    credit = lambda part, source: F.struct(F.lit(part).alias("part"), source.alias("credited"))
    first = F.when(F.col("first.at") <= F.col("at") + span, F.col("first.source")).otherwise(F.col("source"))
    last = F.when(F.col("last.at") >= F.col("at") - span, F.col("last.source")).otherwise(F.col("source"))
    credits = F.when(F.col("rank") == 0, F.array(credit("first", first))).when(F.col("rank") == 2, F.array(credit("own", F.col("source")), credit("last", last)))
    of = lambda part: F.col("part") == part
    return both.select("price", F.inline(credits)).groupBy(F.col("credited").alias("source")).agg(*[
        column for part, name in (("own", ""), ("first", "first_"), ("last", "last_")) for column in (
            F.count_if(of(part)).alias(f"{name}purchases"), F.coalesce(F.sum(F.when(of(part), F.col("price"))), F.lit(0.0)).alias(f"{name}revenue"))])


def revenue_attribution(spark: SparkSession, data_dir: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Revenue of purchases by their own source and by the sources that first and last led the buyer to the shop."""
    return credit_sources(current_events(spark, data_dir), new_run_dir(spark, "attribution"), window_seconds)


def retention(events: DataFrame) -> DataFrame:
    """How many users of each cohort had events in each later week.

    A cohort is the source and the week (from Monday, UTC) of a user's first event. Events
    are combined per user and week before the shuffle. Rows without user, source or time don't count.
    """
    # Day 4 of the epoch was a Monday.
    week = F.floor((F.floor(F.unix_seconds("event_time") / 86400) - 4) / 7)
    active = events.where("user_id IS NOT NULL AND source IS NOT NULL AND event_time IS NOT NULL").groupBy("user_id", week.alias("week")).agg(
        F.min(F.struct("event_time", "event_id", "source", week.alias("week"))).alias("first"))
    cohorts = (active.withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
               .groupBy("first.source", F.col("first.week").alias("began"), (F.col("week") - F.col("first.week")).cast("int").alias("weeks_later"))
               .agg(F.count("*").alias("active_users")))
    users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("source", "began"))
    return cohorts.withColumn("cohort_users", users).select(
        "source", F.date_add(F.lit("1970-01-05").cast("date"), (F.col("began") * 7).cast("int")).alias("cohort_week"), "weeks_later", "cohort_users",
        "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_by_source(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Users per source and week of their first event, and how many came back in later weeks."""
    tables = TableSet(data_dir)
    return retention(merge_into_store(tables.stored_events(spark), tables.topic(spark), topic))


def bought_together(events: DataFrame, k: int = DEFAULT_COMPANIONS, min_buyers: int = DEFAULT_MIN_BUYERS,
                    products_at_once: int = PRODUCTS_AT_ONCE, bulk_buyers: int = BULK_BUYERS) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought, each with at least ``min_buyers`` such buyers.

    How often a user bought a product doesn't matter. The products of one user make as many
    pairs as the square of their number. So those of the ``bulk_buyers`` users with the most
    products are not paired: each product notes which of these users bought it, as bits, and
    two products share the bits they have in common. These are added to pairs that other
    users bought; of the pairs that nobody else bought, :func:`_shared_by_bulk_buyers` gives
    all that can be among the best.

    The products of other users are paired in parts of about ``products_at_once`` with all
    of the user's products, so one who bought thousands keeps many tasks busy and not one.
    Each pair is counted once, in one direction.
    """
    bought = events.where("event_type = 'purchase' AND product_id IS NOT NULL").select("user_id", "product_id").distinct()
    bulk = (bought.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("products")).orderBy(F.desc("products"), "user_id")
            .limit(bulk_buyers).agg(F.array_sort(F.collect_list("user_id")).alias("users")).select(F.posexplode("users").alias("place", "user_id"))
            .select("user_id", F.expr("shiftleft(1L, place)").alias("bit")))
    marked = bought.join(F.broadcast(bulk), "user_id", "left")
    products = marked.groupBy("product_id").agg(F.count("*").alias("buyers"), F.coalesce(F.bit_or("bit"), F.lit(0).cast("long")).alias("bulk")).where(
        F.col("buyers") >= min_buyers)
    shared = marked.where("bit IS NULL").select("user_id", "product_id").join(products.select("product_id", "bulk"), "product_id")
    parts = shared.groupBy("user_id").agg(F.count("*").alias("products")).where("products > 1").select(
        "user_id", F.ceil(F.col("products") / products_at_once).alias("parts"))
    shared = shared.join(parts, "user_id")
    one = shared.select("user_id", "product_id", "bulk", F.pmod(F.xxhash64("product_id"), F.col("parts")).alias("part"))
    other = shared.select("user_id", F.col("product_id").alias("other"), F.col("bulk").alias("other_bulk"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    paired = one.join(other, ["user_id", "part"]).where("product_id < other").select(
        "product_id", "other", F.expr("bit_count(bulk & other_bulk)").alias("in_bulk"), F.lit(1).alias("by_others"))
    pairs = (paired.unionByName(_shared_by_bulk_buyers(products, k, min_buyers).withColumn("by_others", F.lit(0))).groupBy("product_id", "other")
             .agg((F.sum("by_others") + F.any_value("in_bulk")).alias("shared_buyers")).where(F.col("shared_buyers") >= min_buyers))
    way = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    ranked = (pairs.select("shared_buyers", F.inline(F.array(way("product_id", "other"), way("other", "product_id"))))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return ranked.join(products, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share"))


def _shared_by_bulk_buyers(products: DataFrame, k: int, min_buyers: int) -> DataFrame:
    """For each product, the ``k`` others that most bulk buyers bought with it, as pairs in ascending order.

    Products with the same bits in ``bulk`` have the same best companions, apart from
    themselves. So these are looked for once for each set of bits, among the first
    ``k + 1`` products of every other set.
    """
    marked = products.where("bulk != 0").select("product_id", "bulk")
    first = marked.withColumn("n", F.row_number().over(Window.partitionBy("bulk").orderBy("product_id"))).where(F.col("n") <= k + 1).select(
        F.col("product_id").alias("companion"), F.col("bulk").alias("companion_bulk"))
    in_bulk, best = F.expr("bit_count(bulk & companion_bulk)"), Window.partitionBy("bulk").orderBy(F.desc("in_bulk"), "companion")
    companions = (marked.select("bulk").distinct().join(F.broadcast(first), in_bulk >= max(min_buyers, 1)).select("bulk", "companion", in_bulk.alias("in_bulk"))
                  .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1))
    return marked.join(F.broadcast(companions), "bulk").where("product_id != companion").select(
        F.least("product_id", "companion").alias("product_id"), F.greatest("product_id", "companion").alias("other"), "in_bulk")


def products_bought_together(spark: SparkSession, data_dir: str, k: int = DEFAULT_COMPANIONS, min_buyers: int = DEFAULT_MIN_BUYERS) -> DataFrame:
    """Recommendations for the shop: the products most often bought by the buyers of each product.

    Purchases are read several times, so they are written first and the topic is parsed once.
    """
    folder = new_run_dir(spark, "purchases")
    current_events(spark, data_dir).where("event_type = 'purchase'").select("user_id", "event_type", "product_id").write.parquet(folder)
    return bought_together(spark.read.parquet(folder), k, min_buyers)
