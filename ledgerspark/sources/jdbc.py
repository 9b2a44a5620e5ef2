"""Detail and mart tables in an outside relational database, through Spark's JDBC source.

The warehouse folders (:mod:`ledgerspark.sources.warehouse`) are the default
store; these helpers read and write the same tables when a team keeps them in
a relational database instead. Reads are split into parallel range queries on
a numeric or date column, so no single task pulls a whole table; writes go out
in batches from a bounded number of connections so the database is not flooded
by one connection per Spark task. The JDBC driver jar must be on the cluster's
classpath; connection properties (user, password, driver class) come from the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.extracts import bind_by_name
from ledgerspark.sources.schemas import TableSpec


def qualified(spec: TableSpec) -> str:
    return f"{spec.namespace}.{spec.name}"


def read_table(
    spark: SparkSession,
    url: str,
    spec: TableSpec,
    properties: dict[str, str],
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table and bind it to its spec by column name.

    With ``partition_column`` the read becomes ``num_partitions`` range queries
    between the column's minimum and maximum, which the database answers first
    in one small query. Filters and column selections on the result are pushed
    into the queries by Spark.
    """
    table = qualified(spec)
    options = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=options)
    else:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=options,
        ).first()
        if bounds["lo"] is None:
            df = spark.read.jdbc(url, table, properties=options)
        else:
            df = (
                spark.read.format("jdbc").options(**options)
                .option("url", url).option("dbtable", table)
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
                .option("numPartitions", str(num_partitions))
                .load()
            )
    return bind_by_name(df, spec.schema)


def write_table(
    df: DataFrame,
    url: str,
    spec: TableSpec,
    properties: dict[str, str],
    mode: str = "append",
    connections: int = 16,
    batch_size: int = 10_000,
) -> None:
    """Write rows into a table: ``append`` adds them, ``overwrite`` truncates and reloads.

    Truncation keeps the table's definition, keys and grants; at most
    ``connections`` tasks write at once, each in batches of ``batch_size``.
    """
    out = df.select(*[F.col(c) for c in spec.columns])
    if out.rdd.getNumPartitions() > connections:
        out = out.coalesce(connections)
    (
        out.write.format("jdbc").options(**properties)
        .option("url", url).option("dbtable", qualified(spec))
        .option("batchsize", str(batch_size)).option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .mode(mode).save()
    )
