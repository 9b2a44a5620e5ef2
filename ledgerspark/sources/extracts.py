"""Reading raw extracts.

An extract is a table as it arrives: a Parquet file or folder, or a
semicolon-separated text file with a header. Columns are always bound by
lower-cased name and cast to the declared extract schema, so column order and
header case in the file do not matter, and columns no query reads are pruned
at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.schemas import EXTRACTS


#: Encodings of text extracts that are not in UTF-8.
TEXT_ENCODINGS = {"md_currency_d": "windows-1252"}


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by case-insensitive name and cast each to its type."""
    lowered = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lowered]
    if missing:
        raise ValueError(f"extract lacks columns {missing}; has {df.columns}")
    return df.select(*[F.col(f"`{lowered[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_path(source_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of extract ``name`` in ``source_dir``: ``name.parquet`` or ``name.csv``.

    Existence is checked on the folder's own file system when a session is given.
    """
    base = source_dir.rstrip("/")
    for suffix in (".parquet", ".csv"):
        candidate = f"{base}/{name}{suffix}"
        if spark is not None:
            from ledgerspark.sources.warehouse import path_exists

            if path_exists(spark, candidate):
                return candidate
        elif os.path.exists(candidate):
            return candidate
    return f"{base}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str, *, encoding: str | None = None) -> DataFrame:
    """Read extract ``name`` from ``source_dir`` with its declared schema.

    Text extracts are ';'-separated with a header line; the currency extract is
    cp1252 unless ``encoding`` says otherwise.
    """
    path = extract_path(source_dir, name, spark)
    schema = EXTRACTS[name]
    if path.endswith(".csv"):
        from ledgerspark.sources.csvfiles import read_delimited_by_header

        enc = encoding or TEXT_ENCODINGS.get(name, "UTF-8")
        return read_delimited_by_header(spark, path, schema, sep=";", encoding=enc)
    return bind_by_name(spark.read.parquet(path), schema)


class Extracts:
    """The raw extracts of one folder, read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACTS:
            return self.raw(name)
        raise AttributeError(name)
