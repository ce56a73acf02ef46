"""Repair rejected events whose fault is only one of spelling.

Producers misspell keys (``userId``), event types (``Add-To-Cart``) and prices
(``$12,50``). The repairs here read such values as they were meant; they never guess
a value that the message doesn't hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import raw_rule, read_event_time, read_price, type_allowed, wire_entries
from shoptrail.functions.parsing import ASCII_SPACE
from shoptrail.operators import prepare as prep
from shoptrail.schema import DEFAULT_TOPIC, DELIVERY_ORDER, WIRE_FIELDS

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(key: Column) -> Column:
    """A key without its underscores and ASCII capitals."""
    return F.translate(key, _CAPITALS + "_", _SMALL)


def _misspelt(field: str, entries: Column) -> Column:
    """The value under the only other key that is spelt like ``field``, or NULL where there is none or several."""
    alike = F.filter(entries, lambda e: (e["key"] != field) & (_plain(e["key"]) == field.replace("_", "")))
    one = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
    return F.when(one, F.element_at(alike, -1)["value"])


def _respelt_type(text: Column) -> Column:
    return F.translate(F.btrim(text, F.lit(ASCII_SPACE)), _CAPITALS + "-", _SMALL + "_")


def _respelt_price(text: Column) -> Column:
    bare = F.regexp_replace(F.btrim(text, F.lit(ASCII_SPACE)), r"^\$", "")
    return F.regexp_replace(bare, r",([0-9]{2})\z", ".$1")


def repair_events(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record of ``topic`` as an event, repaired where the raw rule rejects it.

    Repairs, in this order: a NULL field takes the value of the object's only other key
    that equals its name but for ASCII case and underscores; an event type that isn't
    allowed loses outer white space and capitals, and its hyphens become underscores; a
    price that can't be read is read without a leading ``$`` and with a comma before
    its two last digits as decimal point.

    ``stored`` tells events that pass as they came, ``recovered`` those that pass once
    repaired; ``repaired`` lists the fields that a repair changed. Both are FALSE for
    the rest. ``msg_value`` is kept for them.
    """
    parsed = prep.parse_events(records, topic, keep=(*DELIVERY_ORDER, "msg_value"))
    judged = prep.cast_price(parsed.withColumn("price_text", F.col("price"))).withColumn("stored", F.coalesce(raw_rule(), F.lit(False)))
    # Only rejected records are read a second time, for all of their keys.
    judged = judged.withColumn("entries", F.when(~F.col("stored"), wire_entries(F.col("msg_value"))))
    text = {name: F.col("price_text" if name == "price" else name) for name in WIRE_FIELDS}
    found = judged.select(
        *DELIVERY_ORDER, "msg_value", "stored", F.struct(*[text[name].alias(name) for name in WIRE_FIELDS]).alias("was"),
        F.inline(F.array(F.struct(*[F.coalesce(text[name], _misspelt(name, F.col("entries"))).alias(name) for name in WIRE_FIELDS]))))
    kind, price = F.col("event_type"), F.col("price")
    respelt = found.withColumns({
        "event_type": F.when(type_allowed(kind), kind).otherwise(_respelt_type(kind)),
        "price": F.when(read_price(price).isNotNull(), price).otherwise(_respelt_price(price))})
    changed = [F.when(~F.col(name).eqNullSafe(F.col(f"was.{name}")), F.lit(name)) for name in WIRE_FIELDS]
    repaired = prep.cast_price(respelt.withColumn("repaired", F.array_compact(F.array(*changed))))
    return repaired.select(*DELIVERY_ORDER, "msg_value", *WIRE_FIELDS, "repaired", "stored",
                           (~F.col("stored") & F.coalesce(raw_rule(), F.lit(False))).alias("recovered"))


def recovered_events(repaired: DataFrame) -> DataFrame:
    """Latest recovered delivery of each event id that no record holds in order, with its delivery columns.

    One aggregate with a step before the shuffle finds both, so an id with very many deliveries is no burden.
    """
    values = F.struct(*[c for c in WIRE_FIELDS if c != "event_id"], "repaired", *DELIVERY_ORDER)
    latest = F.max_by(F.when(F.col("recovered"), values), F.when(F.col("recovered"), F.struct(*DELIVERY_ORDER)))
    per_id = repaired.where("stored or recovered").groupBy("event_id").agg(F.bool_or("stored").alias("stored"), latest.alias("latest"))
    return per_id.where(~F.col("stored")).select("event_id", "latest.*").withColumn("event_time", read_event_time(F.col("event_time"))).select(
        *WIRE_FIELDS, "repaired", *DELIVERY_ORDER)
