"""Latest (or earliest) version per key, and merging versions into a keyed table.

Both use ``max_by``/``min_by`` over a struct of the ordering columns inside a
grouped aggregate. The aggregate is split into a partial step before the
shuffle and a final step after it, so a key holding a large share of the rows
(an empty event id, a replayed batch) is reduced to one row per map task
before it reaches a single reducer. No window sorts whole key groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schema import DELIVERY_ORDER


def latest_per_key(df: DataFrame, key: str | Sequence[str], values: Sequence[str],
                   order: Sequence[str] = DELIVERY_ORDER, earliest: bool = False) -> DataFrame:
    """One row per key with ``values`` taken from the greatest (or least) ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    pick = F.min_by if earliest else F.max_by
    chosen = pick(F.struct(*values), F.struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, "_chosen.*")


def merge_versions(base: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Keyed table ``base`` with every key of ``updates`` replaced wholesale.

    ``updates`` may hold several versions per key; the greatest ``order`` wins.
    Base rows without an update stay exactly as they are. Running the merge
    again with the same updates gives the same table.
    """
    rank = "_from_update"
    old = base.select(*columns, F.lit(0).alias(rank), *[F.lit(None).cast(updates.schema[c].dataType).alias(c)
                                                          for c in order])
    new = updates.select(*columns, F.lit(1).alias(rank), *order)
    return latest_per_key(old.unionByName(new), key, [c for c in columns if c != key], (rank, *order)) \
        .select(*columns)
