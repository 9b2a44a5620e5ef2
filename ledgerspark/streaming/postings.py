"""Postings arriving as a stream.

The source is a folder that receives posting extract files (Parquet, in the raw
extract layout) in arrival order; Structured Streaming picks up new files
oldest first and records its progress in a checkpoint on shared storage.

* :func:`ingest_postings` appends every arriving row once to a postings table
  partitioned by ``oper_date``, so a late posting lands in its own day. The
  file sink commits each micro-batch through its metadata log, which makes
  the append exactly-once across restarts.
* :func:`maintain_marts` keeps the turnover mart (and optionally the balance
  mart) current. Each micro-batch stores its rows under its batch id, then
  recomputes the days it touched from all stored rows of those days, so a
  batch replayed after a failure rewrites the same files and the same days:
  no posting is counted twice. No watermark is used, since a posting may
  arrive any number of days late and still belongs to its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerspark.operators.balances import balance_range, opening_balance
from ledgerspark.operators.cleaning import stored_postings
from ledgerspark.operators.turnover import account_turnover
from ledgerspark.plans.marts import days_between, stored_balances, write_balance_days, write_turnover_days
from ledgerspark.sources.extracts import bind_by_name
from ledgerspark.sources.schemas import EXTRACTS, POSTINGS, TURNOVER_MART
from ledgerspark.sources.warehouse import Warehouse


def posting_stream(spark: SparkSession, arrivals_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw postings arriving as files in ``arrivals_dir``, typed as the postings table stores them."""
    reader = spark.readStream.schema(EXTRACTS["ft_posting_f"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stored_postings(bind_by_name(reader.parquet(arrivals_dir), EXTRACTS["ft_posting_f"]))


def ingest_postings(
    spark: SparkSession, arrivals_dir: str, table_path: str, checkpoint: str,
    *, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append arriving postings to a table stored by ``oper_date``, exactly once.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and polls for new files.
    """
    stream = posting_stream(spark, arrivals_dir, files_per_batch)
    writer = (
        stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
        .partitionBy("oper_date").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The postings table written by :func:`ingest_postings` (committed batches only)."""
    return spark.read.schema(POSTINGS.schema).parquet(table_path).select(*POSTINGS.columns)


class MartUpdater:
    """foreachBatch handler that stores a batch's postings and rewrites the days it touched."""

    def __init__(self, wh: Warehouse, accounts: DataFrame, rates: DataFrame, *,
                 snapshot: DataFrame | None = None, balances_from: dt.date | None = None):
        self.wh = wh
        self.accounts = accounts
        self.rates = rates
        self.snapshot = snapshot
        self.balances_from = balances_from
        self.postings_path = f"{wh.root}/stream/ft_posting_f"

    def postings(self) -> DataFrame:
        schema = StructType(POSTINGS.schema.fields + [StructField("batch_id", LongType(), True)])
        return self.wh.spark.read.schema(schema).parquet(self.postings_path).select(*POSTINGS.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # A replayed batch overwrites exactly its own (oper_date, batch_id) folders.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("oper_date", "batch_id").parquet(self.postings_path))
        touched = [r["oper_date"] for r in batch.select("oper_date").distinct().collect()]
        if not touched:
            return
        stored = self.postings().where(F.col("oper_date").isin(*[F.lit(d) for d in touched]))
        turnover = account_turnover(stored, self.accounts, self.rates, min(touched), max(touched))
        write_turnover_days(self.wh, turnover, sorted(touched), f"stream batch {batch_id}")
        if self.balances_from is not None:
            self._roll(touched, batch_id)

    def _roll(self, touched: list[dt.date], batch_id: int) -> None:
        start = self.balances_from
        seen = self.postings().agg(F.max("oper_date").alias("m")).first()["m"]
        if seen is None or seen < start:
            return
        done = stored_balances(self.wh).where(F.col("on_date") >= F.lit(start)).agg(F.max("on_date").alias("m")).first()["m"]
        candidates = [d for d in touched if start <= d <= seen]
        if done is not None and done < seen:
            candidates.append(done + dt.timedelta(days=1))
        if done is None:
            candidates.append(start)
        if not candidates:
            return
        first = min(candidates)
        seed_day = first - dt.timedelta(days=1)
        if first == start:
            seed = opening_balance(self.snapshot, self.rates, seed_day)
        else:
            seed = stored_balances(self.wh).where(F.col("on_date") == F.lit(seed_day))
        turnover = self.wh.read(TURNOVER_MART)
        rolled = balance_range(seed, turnover, self.accounts, first, seen)
        write_balance_days(self.wh, rolled, days_between(first, seen), f"stream batch {batch_id}")


def maintain_marts(
    spark: SparkSession, arrivals_dir: str, wh: Warehouse, accounts: DataFrame, rates: DataFrame, checkpoint: str,
    *, snapshot: DataFrame | None = None, balances_from: dt.date | None = None,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the turnover mart, and with ``balances_from`` the balance mart, current as postings arrive."""
    updater = MartUpdater(wh, accounts, rates, snapshot=snapshot, balances_from=balances_from)
    writer = (
        posting_stream(spark, arrivals_dir, files_per_batch).writeStream.foreachBatch(updater)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

