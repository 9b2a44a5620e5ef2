"""Loading raw extracts into the detail layer.

Five keyed tables are upserted (last line per key wins, existing keys absent
from the extract keep their rows); the postings table is replaced whole. Each
write stages a new table version, so a failed load leaves the previous table
readable, and a second run over the same extracts changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerspark.operators import cleaning
from ledgerspark.operators.contracts import check_account_contract, faults
from ledgerspark.operators.merge import upsert_rows
from ledgerspark.sources.csvfiles import header_columns, read_with_reasons
from ledgerspark.sources.extracts import TEXT_ENCODINGS, Extracts, extract_path
from ledgerspark.sources.schemas import ACCOUNTS, DETAIL_TABLES, EXTRACTS, KEY, POSTINGS, STR, TableSpec, _struct
from ledgerspark.sources.warehouse import Warehouse

ACCOUNT_QUARANTINE = TableSpec(
    "logs", "md_account_d_rejects", _struct(("line_no", KEY), ("account_rk", KEY), ("rule", STR))
)

REJECTED_LINES = TableSpec("logs", "rejected_lines", _struct(("table_name", STR), ("reason", STR), ("fields", STR)))

ROWS_AT_FAULT = TableSpec("logs", "rows_at_fault", _struct(("table_name", STR), ("column_name", STR), ("rule", STR), ("fields", STR)))

LOAD_ORDER = ["ft_balance_f", "md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s", "ft_posting_f"]


def upsert(wh: Warehouse, spec: TableSpec, incoming: DataFrame) -> int:
    """Merge a batch (one row per key) into a keyed table, staging the merged rows first; returns the table's rows."""
    wh.ensure(spec)
    if not spec.buckets:
        return wh.replace(spec, upsert_rows(wh.read(spec), incoming, spec.key))
    wh.upsert(spec, incoming)
    return wh.read(spec).count()


def load_table(wh: Warehouse, extracts: Extracts, name: str) -> int:
    """Load one extract into its detail table and return the rows stored."""
    spec = DETAIL_TABLES[name]
    job = f"load {name}"
    wh.audit(job, "start")
    stored = cleaning.STORED[name](extracts.raw(name))
    if name == ACCOUNTS.name:
        wh.replace(ACCOUNT_QUARANTINE, check_account_contract(extracts.raw(name)))
    if spec is POSTINGS:
        rows = wh.replace(spec, stored)
    else:
        upsert(wh, spec, stored)
        rows = wh.read(spec).count()
    wh.audit(job, "end", f"{name}: {rows} rows stored", rows)
    return rows


def load_detail_layer(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Load all six extracts of ``source_dir``; returns (table_name, row_count) per table."""
    extracts = Extracts(spark, source_dir)
    for spec in DETAIL_TABLES.values():
        wh.ensure(spec)
    counts = [(name, load_table(wh, extracts, name)) for name in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_text_extracts(
    spark: SparkSession, folder: str, wh: Warehouse, date_formats: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
) -> DataFrame:
    """Load the six extracts from text files; unreadable rows go to a quarantine table and the others into the detail tables.

    Files need no line numbers or load times: the last line of a key wins by its place in the file. ``date_formats`` gives the
    date formats of columns by table. Returns the file's rows, the rejected ones and the stored ones of each table.
    """
    counts = []
    wh.ensure(REJECTED_LINES)
    for name in LOAD_ORDER:
        spec, formats = DETAIL_TABLES[name], (date_formats or {}).get(name, {})
        path, encoding = extract_path(folder, name, spark), TEXT_ENCODINGS.get(name, "UTF-8")
        lines = read_with_reasons(spark, path, EXTRACTS[name], spec.key or spec.not_null, encoding=encoding, date_formats=formats)
        bad = lines.where(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "reason", "fields")
        rejected = wh.append(REJECTED_LINES, bad)
        stored = cleaning.STORED[name](lines.where(F.col("reason").isNull()).drop("reason", "fields"))
        if spec is POSTINGS:
            rows = wh.replace(spec, stored)
            total = rows + rejected
        else:
            rows, total = upsert(wh, spec, stored), lines.count()
        wh.audit(f"load {name}", "end", f"{path}: {rejected} of {total} rows rejected", rows)
        counts.append((name, total, rejected, rows))
    return spark.createDataFrame(counts, "table_name string, file_rows bigint, rejected_rows bigint, row_count bigint")


def load_corrections(wh: Warehouse, spec: TableSpec, path: str, *, encoding: str = "UTF-8") -> int:
    """Take in a text file that corrects stored rows of a bucketed table and may have only some of its columns.

    The header names the columns, the key among them. The last line of a key wins, and columns that the file lacks keep their
    values. Lines with too many or too few fields, unreadable values or empty required fields go to the quarantine, and so do those
    for keys that are not stored if the file lacks a required column. Returns the number of rejected lines. Taking in a file again
    changes nothing in the table.
    """
    spark, sent = wh.spark, header_columns(wh.spark, path, encoding=encoding)
    schema = StructType([*(f for f in spec.schema.fields if f.name in sent), StructField("line_no", LongType(), True)])
    missing = set(spec.key) - set(sent)
    if missing:
        raise ValueError(f"{path}: header lacks the key columns {sorted(missing)}")
    lines = read_with_reasons(spark, path, schema, [c for c in spec.not_null if c in sent], encoding=encoding)
    too_long = F.concat_ws(", ", *[F.when(F.length(c) > n, f"{c} is longer than {n}") for c, n in spec.max_length.items() if c in sent])
    texts = F.to_json(F.struct(*[c for c in schema.names if c != "line_no"]))
    reason = F.coalesce("reason", F.when(too_long != "", too_long))
    lines = lines.withColumns({"reason": reason, "fields": F.coalesce("fields", F.when(reason.isNotNull(), texts))})
    good = lines.where(F.col("reason").isNull()).drop("reason", "fields")
    rejected = lines.where(F.col("reason").isNotNull()).select("reason", "fields")

    absent = [c for c in spec.not_null if c not in sent]
    if absent:
        keys = wh.stored_with(spec, good)[0].select(*spec.key)
        new = good.join(keys, list(spec.key), "left_anti").select(F.lit(f"no stored row, and the file lacks {', '.join(absent)}").alias("reason"), texts.alias("fields"))
        rejected = rejected.unionByName(new)
        good = good.join(keys, list(spec.key), "left_semi")
    wh.ensure(REJECTED_LINES)
    count = wh.append(REJECTED_LINES, rejected.select(F.lit(spec.name).alias("table_name"), "reason", "fields"))
    wh.upsert(spec, cleaning.keep_last(good, spec.key).drop("line_no"))
    wh.audit(f"correct {spec.name}", "end", f"{path}: {count} lines rejected", count)
    return count


def audit_detail_layer(wh: Warehouse, extracts: Extracts) -> DataFrame:
    """Check all extracts before a load: the rows at fault go to a quarantine table, the detail tables stay as they are.

    Returns how many rows break each rule of each column.
    """
    rows = wh.replace(ROWS_AT_FAULT, faults({name: extracts.raw(name) for name in DETAIL_TABLES}, DETAIL_TABLES))
    wh.audit("audit_detail_layer", "end", f"{rows} faults", rows)
    return wh.read(ROWS_AT_FAULT).groupBy("table_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
