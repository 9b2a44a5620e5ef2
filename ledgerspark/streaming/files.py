"""Posting files arriving as a stream, where a file may be sent again.

A delivery is all rows with the same file name and delivery time. Only the first delivery of each file name is stored, however
late another one comes. Each micro-batch first writes down the files it sees for the first time, then appends the rows of
known first deliveries. Both tables keep a folder for each batch, and a batch looks only at files noted up to itself, so one
that is replayed after a failure writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ledgerspark.functions.money import MONEY, money_sum, to_money
from ledgerspark.operators.turnover import convert_turnover, daily_sums, rated_sums
from ledgerspark.plans.marts import write_turnover_days
from ledgerspark.sources.schemas import FILE_POSTINGS, POSTING_FILE_ROWS
from ledgerspark.sources.warehouse import Warehouse, path_exists

_SEEN = StructType([f for f in POSTING_FILE_ROWS.fields if f.name in ("file_name", "delivered_ts")] + [StructField("batch_id", LongType(), True)])
_SUMS = StructType([
    StructField("file_name", StringType()), StructField("on_date", DateType()), StructField("account_rk", LongType()),
    StructField("credit_amount", MONEY), StructField("debet_amount", MONEY), StructField("batch_id", LongType()),
])


class FirstDeliveries:
    """foreachBatch handler that stores the first delivery of each file; batches must come in delivery order."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.seen_path = f"{table_path}/seen"
        self.rows_path = f"{table_path}/rows"

    def _put(self, rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    def _seen(self, up_to: int) -> DataFrame:
        return self.spark.read.schema(_SEEN).parquet(self.seen_path).where(F.col("batch_id") <= up_to).drop("batch_id")

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Note the files that the batch is the first to bring, and return the rows of first deliveries."""
        first = batch.groupBy("file_name").agg(F.min("delivered_ts").alias("delivered_ts"))
        if batch_id:
            first = first.join(self._seen(batch_id - 1), "file_name", "left_anti")
        self._put(first, self.seen_path, batch_id)
        kept = batch.join(self._seen(batch_id), ["file_name", "delivered_ts"], "left_semi")
        amounts = [to_money(c).alias(c) for c in ("credit_amount", "debet_amount")]
        return kept.select("file_name", "oper_date", "credit_account_rk", "debet_account_rk", *amounts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._put(self.first_deliveries(batch, batch_id), self.rows_path, batch_id)

    def stored(self) -> DataFrame:
        return self.spark.read.schema(FILE_POSTINGS.schema).parquet(self.rows_path).select(*FILE_POSTINGS.columns)


class FileTurnover(FirstDeliveries):
    """foreachBatch handler that keeps the turnover mart as the sum of daily sums stored for each file.

    A batch stores the sums of the files that it is the first to bring, and then recomputes the days they have postings on from the
    stored sums. A replayed batch writes the same sums to the same place. Postings are read once, when their file arrives.
    """

    def __init__(self, wh: Warehouse, accounts: DataFrame, rates: DataFrame):
        table = f"{wh.root}/dm/file_turnover"
        super().__init__(wh.spark, table)
        self.wh, self.accounts, self.rates = wh, accounts, rates
        self.sums_path, self.recalled_path = f"{table}/sums", f"{table}/recalled"

    def _sums(self) -> DataFrame:
        return self.spark.read.schema(_SUMS).parquet(self.sums_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._put(daily_sums(self.first_deliveries(batch, batch_id), by=["file_name"]), self.sums_path, batch_id)
        self._refresh(self._sums().where(F.col("batch_id") == batch_id))

    def recall(self, name_ending: str) -> None:
        """Take all files that have come so far and whose name ends so out of the mart; they stay out if they are sent again."""
        if not path_exists(self.spark, self.seen_path):
            return
        seen = self.spark.read.schema(_SEEN).parquet(self.seen_path)
        names = seen.where(F.col("file_name").endswith(name_ending)).select("file_name")
        names.write.mode("append").parquet(self.recalled_path)
        self._refresh(self._sums().where(F.col("file_name").endswith(name_ending)))

    def _refresh(self, changed: DataFrame) -> None:
        """Recompute the days of ``changed`` from the sums of all files that were not recalled."""
        days = sorted(r["on_date"] for r in changed.select("on_date").distinct().collect())
        if not days:
            return
        sums = self._sums().where(F.col("on_date").isin(*[F.lit(d) for d in days]))
        if path_exists(self.spark, self.recalled_path):
            recalled = self.spark.read.schema("file_name string").parquet(self.recalled_path).distinct()
            sums = sums.join(recalled, "file_name", "left_anti")
        total = sums.groupBy("on_date", "account_rk").agg(*[money_sum(c).alias(c) for c in ("credit_amount", "debet_amount")])
        rated = convert_turnover(rated_sums(total, self.accounts, self.rates, days[0], days[-1]))
        write_turnover_days(self.wh, rated, days, "file turnover")


def _start(spark: SparkSession, arrivals_dir: str, handler: FirstDeliveries, checkpoint: str, available_now: bool) -> StreamingQuery:
    stream = spark.readStream.schema(POSTING_FILE_ROWS).parquet(arrivals_dir)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingest_posting_files(spark: SparkSession, arrivals_dir: str, table_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append the postings of arriving files to the table at ``table_path``, without those of files sent again."""
    return _start(spark, arrivals_dir, FirstDeliveries(spark, table_path), checkpoint, available_now)


def maintain_file_turnover(turnover: FileTurnover, arrivals_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep the turnover mart current while posting files arrive."""
    return _start(turnover.spark, arrivals_dir, turnover, checkpoint, available_now)
