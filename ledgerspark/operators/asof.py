"""Joins to the version in force: for each row, the last version that began on or before the row's day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_latest(rows: DataFrame, versions: DataFrame, key: str, day: str, since: str, take: Sequence[Column], best_last: Sequence[Column] = ()) -> DataFrame:
    """``rows`` with the columns ``take`` of the latest version of the same key whose ``since`` is on or before ``day``, else NULL.

    Both sides go through one pass in the order of their days, so a key with many rows and many versions never pairs them all. Of
    versions that begin on one day, the last one by ``best_last`` counts.
    """
    version = F.struct(*take)
    stream = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_day"), F.lit(0).alias("_kind"), F.struct(*best_last, F.lit(0).alias("_last")).alias("_order"), version.alias("_version"),
        F.lit(None).cast(rows.schema).alias("_row"))
    asking = rows.select(
        F.col(key).alias("_key"), F.col(day).alias("_day"), F.lit(1).alias("_kind"), F.lit(None).cast(stream.schema["_order"].dataType).alias("_order"),
        F.lit(None).cast(stream.schema["_version"].dataType).alias("_version"), F.struct(*rows.columns).alias("_row"))
    so_far = Window.partitionBy("_key").orderBy("_day", "_kind", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last("_version", ignorenulls=True).over(so_far)
    passed = stream.unionByName(asking).select("_key", "_day", "_kind", "_row", found.alias("_found")).where("_kind = 1")
    known = F.col("_key").isNotNull() & F.col("_day").isNotNull()
    return passed.select("_row.*", *[F.when(known, F.col(f"_found.{f.name}")).alias(f.name) for f in stream.schema["_version"].dataType.fields])


def join_latest_of_few(rows: DataFrame, versions: DataFrame, key: str, day: str, since: str, take: Sequence[str]) -> DataFrame:
    """The same for few versions and many rows of each key; ``versions`` holds one row per key and day.

    Each version gets the day on which the next one begins, and the join tests a row against the versions of its key. Spark
    broadcasts the versions if they are small, so a key with most of the rows stays spread out.
    """
    following = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    spans = versions.select(F.col(key).alias("_key"), F.col(since).alias("_from"), following.alias("_until"), *take)
    inside = (F.col("_from") <= F.col(day)) & (F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    return rows.join(spans, (F.col(key) == F.col("_key")) & inside, "left").drop("_key", "_from", "_until")
