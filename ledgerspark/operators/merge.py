"""Upsert as a DataFrame plan.

Parquet tables cannot be updated in place, so an upsert computes the merged table. The batch must already hold one row per
key (see :func:`ledgerspark.operators.cleaning.keep_last`); its values win even where they are NULL. Columns that the batch
lacks keep their stored values, and are NULL in new rows. Applying the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    given = set(incoming.columns) - set(keys)
    unknown = given - set(target.columns)
    if unknown:
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    sent = F.struct(*[F.col(c) for c in incoming.columns if c in given], F.lit(True).alias("_sent")).alias("_new")
    joined = target.join(incoming.select(*keys, sent), list(keys), "full_outer")
    return joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in given else F.col(c) for c in target.columns
    ])
