"""Warehouse tables on shared storage.

Two layouts, both plain Parquet written by Spark:

* **Versioned tables** (detail tables, dictionaries, copies, marts that are
  rebuilt whole). Each full rewrite goes to a new folder ``vNNNNNN`` beside
  the old ones; Spark writes the ``_SUCCESS`` marker only when the job commits,
  and readers take the highest committed version. A failed or interrupted
  write therefore never truncates or mixes the table, and a rewrite may read
  the version it replaces. Old versions are kept; nothing is deleted.
* **Bucketed tables** (large keyed tables). A version holds a folder for each
  hash bucket of the key. An upsert writes a folder ``uNNNNNN`` with only the
  buckets it touches; readers take each bucket from the newest committed folder
  that has it, back to the last whole version.
* **Sliced tables** (daily marts partitioned by ``on_date``, the report
  partitioned by period). A slice rewrite uses dynamic partition overwrite:
  Spark stages the new files and swaps only the slices present in the result.
  Requested slices that got no rows but still hold old ones are then
  overwritten with an empty file, so a day that lost all its postings really
  ends empty.

One writer per table is assumed. All paths sit under a root on shared storage,
normally taken from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerspark.operators.merge import upsert_rows
from ledgerspark.sources.schemas import TableSpec

AUDIT = TableSpec(
    "logs", "audit",
    StructType([
        StructField("time_point", TimestampNTZType(), True),
        StructField("run_id", StringType(), True),
        StructField("job", StringType(), True),
        StructField("event", StringType(), True),
        StructField("message", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("table_name", StringType(), True),
        StructField("slice", StringType(), True),
    ]),
)


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for tables and staging: the session's checkpoint directory.

    Without one, a local session uses ``spark.sql.warehouse.dir``; on a cluster that folder may be on one
    machine only, so a missing setting is an error there.
    """
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for DataFrame checkpoints, set under the shared folder where the session has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def _slice_dir(columns: Sequence[str], value) -> str:
    values = value if isinstance(value, tuple) else (value,)
    return "/".join(f"{c}={v.isoformat() if isinstance(v, dt.date) else v}" for c, v in zip(columns, values))


#: Whole and partial versions, and the start of a bucket's folder name.
_VERSION = re.compile(r"[vu]\d+")
_BUCKET = "bucket_of_"


def _bucket(spec: TableSpec, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.key]), F.lit(buckets)).cast("int")


#: So many neighbouring days of a daily mart are shuffled together. An account's rows of these days follow each other and are
#: much alike, so they compress well.
_DAYS_TOGETHER = 7
#: So many days at most are written side by side by a task that holds whole accounts.
_DAYS_OPEN = 100
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write to so many slices at once; it sorts only the rows of further ones."""
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, files)
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def by_slice(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Rows of a sliced table dealt out by slice, days by groups of neighbours. AQE sizes the files and splits a hot slice over several tasks."""
    cols = list(spec.partition_by)
    if len(cols) == 1 and spec.schema[cols[0]].dataType == DateType():
        return rows.withColumn("_days", F.floor(F.unix_date(cols[0]) / _DAYS_TOGETHER)).hint("rebalance", "_days").drop("_days")
    return rows.hint("rebalance", *cols)


def _parts(names: set[str]) -> set[str]:
    return {n for n in names if n.startswith("part-")}


class Warehouse:
    """Tables of one warehouse root, addressed by :class:`TableSpec`."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:12]

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.name}"

    # ---- versioned tables ---------------------------------------------------

    def _versions(self, spec: TableSpec) -> list[str]:
        """Committed versions from the last whole one on; those after it are partial."""
        base = self.path(spec)
        names = sorted((v for v in list_dirs(self.spark, base) if _VERSION.fullmatch(v) and path_exists(self.spark, f"{base}/{v}/_SUCCESS")),
                       key=lambda v: v[1:])
        whole = [n for n, v in enumerate(names) if v.startswith("v")]
        return names[whole[-1]:] if whole else []

    def _next_version(self, spec: TableSpec, kind: str = "v") -> str:
        names = [v for v in list_dirs(self.spark, self.path(spec)) if _VERSION.fullmatch(v)]
        return f"{kind}{max((int(v[1:]) for v in names), default=0) + 1:06d}"

    def new_version(self, spec: TableSpec) -> str:
        """The folder for the next version of a table whose files the caller writes in a format of its own."""
        return f"{self.path(spec)}/{self._next_version(spec)}"

    def current_version(self, spec: TableSpec) -> str | None:
        """The folder of the latest committed version."""
        versions = self._versions(spec)
        return f"{self.path(spec)}/{versions[-1]}" if versions else None

    def exists(self, spec: TableSpec) -> bool:
        if spec.partition_by:
            return path_exists(self.spark, f"{self.path(spec)}/_SUCCESS") or bool(list_dirs(self.spark, self.path(spec)))
        return bool(self._versions(spec))

    def ensure(self, spec: TableSpec) -> None:
        """Create the table empty when it does not exist yet."""
        if self.exists(spec):
            return
        empty = self.spark.createDataFrame([], spec.schema)
        if spec.partition_by:
            empty.write.mode("append").partitionBy(*spec.partition_by).parquet(self.path(spec))
        else:
            self.replace(spec, empty)

    def read(self, spec: TableSpec) -> DataFrame:
        if spec.partition_by:
            if not self.exists(spec):
                return self.spark.createDataFrame([], spec.schema)
            return self.spark.read.schema(spec.schema).parquet(self.path(spec)).select(*spec.columns)
        versions = self._versions(spec)
        if spec.buckets:
            return self._read_folders(spec, self._bucket_folders(spec).values())
        return self._read_folders(spec, [f"{self.path(spec)}/{v}" for v in versions[-1:]])

    def _read_folders(self, spec: TableSpec, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(spec.schema).parquet(*folders) if folders else self.spark.createDataFrame([], spec.schema)

    def _count(self, spec: TableSpec, path: str) -> int:
        """Rows of a Parquet folder of the table, answered from the file footers."""
        return self.spark.read.schema(spec.schema).parquet(path).count()

    def replace(self, spec: TableSpec, df: DataFrame) -> int:
        """Replace the whole table; the old version stays readable if the write fails."""
        target = f"{self.path(spec)}/{self._next_version(spec)}"
        if spec.buckets:
            self._write_buckets(spec, df, target, spec.buckets)
            return self.read(spec).count()
        df.select(*spec.columns).write.parquet(target)
        return self._count(spec, target)

    # ---- bucketed tables ----------------------------------------------------

    def _bucket_folders(self, spec: TableSpec) -> dict[str, str]:
        """The current folder of each bucket that has rows, by the name of the bucket."""
        found = {}
        for version in self._versions(spec):
            base = f"{self.path(spec)}/{version}"
            found.update({name: f"{base}/{name}" for name in list_dirs(self.spark, base) if name.startswith(_BUCKET)})
        return found

    def _write_buckets(self, spec: TableSpec, df: DataFrame, target: str, buckets: int) -> None:
        """Write rows by bucket. The folder names hold the number of buckets, which therefore outlasts a change of the setting."""
        name = f"{_BUCKET}{buckets}"
        by_bucket = df.select(*spec.columns, _bucket(spec, buckets).alias(name))
        by_bucket.hint("rebalance", name).write.partitionBy(name).parquet(target)

    def upsert(self, spec: TableSpec, incoming: DataFrame) -> None:
        """Merge a batch with one row per key into a bucketed table; only buckets with keys of the batch are read and rewritten.

        The table changes when the write commits, and stays as it was if it fails. See :func:`upsert_rows` for columns that
        the batch lacks.
        """
        stored, buckets = self.stored_with(spec, incoming)
        self._write_buckets(spec, upsert_rows(stored, incoming, spec.key), f"{self.path(spec)}/{self._next_version(spec, 'u')}", buckets)

    def stored_with(self, spec: TableSpec, incoming: DataFrame) -> tuple[DataFrame, int]:
        """The stored rows of all buckets that hold a key of ``incoming``, and the number of buckets of the table."""
        folders = self._bucket_folders(spec)
        buckets = next((int(name[len(_BUCKET):].partition("=")[0]) for name in folders), spec.buckets)
        touched = {f"{_BUCKET}{buckets}={r['n']}" for r in incoming.select(_bucket(spec, buckets).alias("n")).distinct().collect()}
        return self._read_folders(spec, [folder for name, folder in sorted(folders.items()) if name in touched]), buckets

    def append(self, spec: TableSpec, df: DataFrame, count: bool = True) -> int | None:
        """Add rows to the current version without touching existing ones.

        Returns the number of rows added, read from the file footers, unless
        ``count`` is false. A table without a version gets the rows as its first one.
        """
        if spec.partition_by:
            before = self.read(spec).count() if count else 0
            df.select(*spec.columns).write.mode("append").partitionBy(*spec.partition_by).parquet(self.path(spec))
            return self.read(spec).count() - before if count else None
        if spec.buckets:
            raise ValueError(f"{spec.qualified} is keyed; use upsert")
        versions = self._versions(spec)
        if not versions:
            target = f"{self.path(spec)}/{self._next_version(spec)}"
            df.select(*spec.columns).write.parquet(target)
            return self._count(spec, target) if count else None
        target = f"{self.path(spec)}/{versions[-1]}"
        before = self._count(spec, target) if count else 0
        df.select(*spec.columns).write.mode("append").parquet(target)
        return self._count(spec, target) - before if count else None

    # ---- sliced tables ------------------------------------------------------

    def replace_slices(self, spec: TableSpec, df: DataFrame, slices: Iterable, *, by_account: bool = False) -> dict:
        """Replace the given slices (partition values) with the rows of ``df`` in them.

        Rows outside the slices are ignored; slices without rows end empty. ``df`` may read other slices of the table.
        Spark swaps the slices that got rows when its job commits. A slice whose files are still there afterwards got
        none, and is then cleared. With ``by_account``, each task of ``df`` holds all days of its accounts and writes its share
        of every slice, so a range of days is not shuffled once more; a slice then has a file of each task. Returns the rows written, the slices requested, how many of them are empty, and
        ``per_slice``: {slice: rows}, 0 for an empty one.
        """
        cols = list(spec.partition_by)
        wanted = list(slices)
        if not wanted:
            return {}
        if len(cols) > 1:
            cond = F.lit(False)
            for w in wanted:
                one = F.lit(True)
                for c, v in zip(cols, w):
                    one = one & (F.col(c) == F.lit(v))
                cond = cond | one
        else:
            cond = F.col(cols[0]).isin(*[F.lit(w) for w in wanted])
        folders = {_slice_dir(cols, w) for w in wanted}
        before = self._slice_files(spec, folders)
        rows = df.select(*spec.columns).where(cond)
        rows = rows if by_account else by_slice(spec, rows)
        with _open_files(rows.sparkSession, min(len(wanted), _DAYS_OPEN) if by_account else _DAYS_TOGETHER):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
             .partitionBy(*cols).parquet(self.path(spec)))
        after = self._slice_files(spec, folders)
        empty = self.spark.createDataFrame([], StructType([f for f in spec.schema.fields if f.name not in cols]))
        for folder in folders:
            if _parts(before[folder]) & _parts(after[folder]):
                empty.write.mode("overwrite").parquet(f"{self.path(spec)}/{folder}")
        counts = self.read(spec).where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).collect()
        found = {(tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]]): r["rows"] for r in counts}
        per_slice = {w: found.get(w, 0) for w in wanted}
        return {"rows": sum(per_slice.values()), "slices": len(wanted), "empty": list(per_slice.values()).count(0),
                "per_slice": per_slice}

    def _slice_files(self, spec: TableSpec, folders: Iterable[str]) -> dict[str, set[str]]:
        """The names of the files in the folders of some slices."""
        found = {}
        for folder in folders:
            fs, path = _fs(self.spark, f"{self.path(spec)}/{folder}")
            found[folder] = {f.getPath().getName() for f in fs.listStatus(path)} if fs.exists(path) else set()
        return found

    # ---- audit -------------------------------------------------------------

    def audit(self, job: str, event: str, message: str = "", rows: int | None = None) -> None:
        row = [(dt.datetime.now(), self.run_id, job, event, message, rows, None, None)]
        self.append(AUDIT, self.spark.createDataFrame(row, AUDIT.schema), count=False)

    def audit_slices(self, job: str, spec: TableSpec, per_slice: dict) -> None:
        """Append one audit row per requested slice with its row count, 0 included."""
        now = dt.datetime.now()
        rows = [(now, self.run_id, job, "rows", f"{job} {k}", n, spec.name, str(k)) for k, n in sorted(per_slice.items())]
        if rows:
            self.append(AUDIT, self.spark.createDataFrame(rows, AUDIT.schema), count=False)

    def audit_log(self) -> DataFrame:
        return self.read(AUDIT)
