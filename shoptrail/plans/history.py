"""Questions about neighbours in time: versions of an event, and silences of a source.

An empty event id or the busiest source can hold much of the topic. Rows are
therefore numbered in sorted ranges, and neighbours are looked up block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import prepare as prep
from shoptrail.operators.sequence import DEFAULT_BLOCK_SIZE, neighbour_value, running_sum, total_in_order
from shoptrail.plans.store import topic_versions
from shoptrail.schema import DEFAULT_TOPIC, DELIVERY_ORDER, EVENT_COLUMNS
from shoptrail.session import new_run_dir
from shoptrail.sources import TableSet

_VALUES = [c for c in EVENT_COLUMNS if c != "event_id"]


def event_versions(deliveries: DataFrame, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every version of each event and the time in which it was current.

    A delivery begins a version when a value differs from the delivery before it (NULL
    equals NULL, NaN equals NaN), also when earlier values return. ``valid_to`` is NULL
    for the current version. Deliveries are written below ``folder``.

    An event delivered once has one version, so only the deliveries of the others are
    put in order. Rows without an ``event_id`` are one version without a number.
    """
    spark = deliveries.sparkSession
    deliveries.select("event_id", *DELIVERY_ORDER, F.struct(*_VALUES).alias("now")).write.parquet(f"{folder}/deliveries")
    rows = spark.read.parquet(f"{folder}/deliveries")
    (rows.groupBy("event_id").count().where("count > 1 or event_id is null")
     .select(F.col("event_id").alias("again_id")).write.parquet(f"{folder}/redelivered"))
    redelivered = spark.read.parquet(f"{folder}/redelivered")
    same_id = F.col("event_id").eqNullSafe(F.col("again_id"))
    once = rows.join(redelivered, same_id, "left_anti").select(
        "event_id", F.lit(1).cast("long").alias("version"), "now.*", F.col("publish_time").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).cast("long").alias("deliveries"))

    repeated = rows.join(redelivered, same_id, "left_semi").withColumn("one", F.lit(1))
    numbered = total_in_order(repeated, ["event_id", *DELIVERY_ORDER], "one", "position", folder)
    compared = neighbour_value(numbered, ["event_id"], "position", "now", "before", block_size=block_size)
    changed = compared.withColumn("begins", (~F.col("now").eqNullSafe(F.col("before"))).cast("int")).drop("before")
    counted = running_sum(changed, ["event_id"], "position", "begins", "version", block_size)
    # The deliveries of a version count for the one before it too: they tell when that ended.
    placed = counted.withColumn("later", F.explode(F.when(F.col("version") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    is_own = F.col("later") == 0
    several = placed.groupBy("event_id", (F.col("version") - F.col("later")).alias("version")).agg(
        F.min_by("now", F.when(is_own, F.col("position"))).alias("now"), F.min(F.when(is_own, F.col("publish_time"))).alias("valid_from"),
        F.min(F.when(~is_own, F.col("publish_time"))).alias("valid_to"), F.count_if(is_own).alias("deliveries")
    ).select("event_id", "version", "now.*", "valid_from", "valid_to", "deliveries")
    return once.unionByName(several)


def event_history(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All versions of the topic's valid events, so that a report can be made again as of any earlier time."""
    return event_versions(topic_versions(TableSet(data_dir).topic(spark), topic), new_run_dir(spark, "event-history"))


def longest_silences(records: DataFrame, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each source's longest silence, measured by the records that other sources sent meanwhile.

    ``records`` has ``source`` and ``publish_time``. A silence lies between two successive
    times of a source, or after its last one (``silent_until`` is NULL). Of equal ones the
    earliest is listed. ``missed`` estimates the records that stayed away from the
    source's share of all others. Intermediate tables go below ``folder``.
    """
    spark = records.sparkSession
    records.where(F.col("source").isNotNull()).groupBy("source", "publish_time").agg(F.count("*").alias("n")).write.parquet(f"{folder}/times")
    own = spark.read.parquet(f"{folder}/times")
    moments = own.groupBy("publish_time").agg(F.sum("n").alias("here"))
    totals = total_in_order(moments, ["publish_time"], "here", "up_to", folder)
    total = totals.agg(F.max("up_to")).first()[0] or 0
    # Records up to each time of a source, and before its next one: those between are all of other sources.
    placed = own.join(totals, "publish_time").withColumn("begin", F.struct((F.col("up_to") - F.col("here")).alias("before"), "publish_time"))
    following = neighbour_value(placed, ["source"], "up_to", "begin", "next", following=True, block_size=block_size)
    others = F.coalesce(F.col("next.before"), F.lit(total)) - F.col("up_to")
    longest = following.groupBy("source").agg(
        F.sum("n").alias("records"), F.max(F.struct(others.alias("others"), (-F.unix_micros("publish_time")).alias("earliest"), "publish_time", F.col("next.publish_time").alias("until"))).alias("gap"))
    rest = F.lit(total) - F.col("records")
    return longest.select("source", "records", F.col("gap.publish_time").alias("silent_from"), F.col("gap.until").alias("silent_until"), F.col("gap.others").alias("others"),
                          F.coalesce(F.try_divide(F.col("gap.others").cast("double") * F.col("records"), rest), F.lit(0.0)).alias("missed"))


def source_silences(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The longest silence of each source of the topic while others kept sending, to notice a broken producer."""
    parsed = prep.parse_events(TableSet(data_dir).topic(spark), topic, keep=("publish_time",))
    return longest_silences(parsed, new_run_dir(spark, "silences"))
