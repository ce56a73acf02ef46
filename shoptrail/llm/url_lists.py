"""Filtering of captured URLs by the block lists in force when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^?#]*)"


def entry_pattern(entry: Column) -> Column:
    """A list entry as :func:`url_patterns` writes it: host in lower case, path as it is, without scheme or needless slashes."""
    entry = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.trim(entry), _SCHEME, ""), "/+", "/"), "/$", "")
    host = F.substring_index(entry, "/", 1)
    return F.concat(F.lower(host), entry.substr(F.length(host) + 1, F.length(entry)))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes into the spans in which each entry was in force.

    ``entries`` has ``list_name``, ``pattern``, ``changed_at`` and ``listed`` (true
    when added, false when removed). The result has ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``, which is null while the entry is in force.
    Repeated additions or removals change nothing; of changes at the same moment,
    an addition wins. Rows with a null in any of these columns are left out. Hosts
    match in any case, paths only as written; a slash at the end changes nothing.
    """
    changes = (entries.where("list_name is not null and pattern is not null and changed_at is not null and listed is not null")
               .groupBy("list_name", entry_pattern(F.col("pattern")).alias("pattern"), "changed_at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed <> was")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that would match a URL: its host, each parent domain, and the host with each beginning of its path."""
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each capture by the list entries in force when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. The result has these
    columns, ``blocked``, and ``lists``, the sorted names of the lists that block
    it. Spans of one entry never overlap, so a capture meets each entry at most
    once. A capture without a readable URL or time is not blocked. Repeated rows of
    ``captures`` are judged as one.
    """
    spans = entry_intervals(entries)
    asked = captures.select("page_id", "url", "fetched_at").distinct()
    keys = asked.withColumn("pattern", F.explode_outer(url_patterns(F.col("url"))))
    at, since, until = F.col("fetched_at"), F.col("valid_from"), F.col("valid_to")
    in_force = (keys["pattern"] == spans["pattern"]) & (at >= since) & (until.isNull() | (at < until))
    lists = F.array_sort(F.collect_set("list_name"))
    return (keys.join(spans, in_force, "left").groupBy("page_id", "url", "fetched_at").agg(lists.alias("lists"))
            .select("page_id", "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists"))
