"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many keys are broadcast: no more than N keys can each hold 1/N of the rows.
HEAVY_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, spread: Column) -> DataFrame:
    """Left-join one row per group to its members, however many members a group has.

    `groups` holds one row per `key`, with `size` members of the `total` rows. Groups with at least one in HEAVY_KEYS
    of all rows are broadcast, so their members never meet in one task; the rest go through an ordinary join, for which
    members already served take the value of `spread`, of the key's type and different for most rows, as their key. `size` and the other columns of `groups` are
    added to `rows`; no other name may be in both.
    """
    added = [c for c in groups.columns if c != key]
    group = F.struct(*added)
    heavy = groups.filter(F.col(size) * HEAVY_KEYS >= total).select(key, group.alias("_heavy"))
    light = groups.select(F.col(key).alias("_at"), group.alias("_light"))
    served = rows.join(F.broadcast(heavy), key, "left")
    at = F.when(F.col("_heavy").isNotNull(), spread).otherwise(F.col(key))
    joined = served.withColumn("_at", at).join(light, "_at", "left")
    found = F.coalesce("_heavy", "_light")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in added))
