"""Delimited text files: extracts bound by header name, files bound by position, report export.

Text files are read as strings and typed afterwards with ``try_*`` casts, so a
file can be validated as a whole before anything is written: a load either
stores every row or, when any field fails to parse, none.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField, StructType

DATE_FORMAT = "yyyy-MM-dd"
#: Accepted in text extracts, in this order.
DATE_FORMATS = (DATE_FORMAT, "dd.MM.yyyy")
#: Columns that a delivered text file need not have: when a row reached the extract, and its line in the file.
OPTIONAL = ("load_ts", "line_no")


def _cp1252_translation() -> tuple[str, str]:
    """Characters that ISO-8859-1 and cp1252 decode differently: the bytes 0x80-0x9F.

    Derived from Python's codec; bytes cp1252 leaves undefined map to U+FFFD,
    as Java's decoder does.
    """
    raw = bytes(range(0x80, 0xA0))
    return raw.decode("latin-1"), "".join(bytes([b]).decode("cp1252", errors="replace") for b in raw)


def decode_cp1252(col: Column) -> Column:
    """Turn text read as ISO-8859-1 into the text cp1252 would have decoded."""
    latin, cp = _cp1252_translation()
    return F.translate(col, latin, cp)


def _is_cp1252(encoding: str) -> bool:
    return encoding.lower().replace("-", "").replace("_", "") in {"cp1252", "windows1252"}


def _typed(col: Column, dtype: DataType, date_formats: Sequence[str] = (DATE_FORMAT,)) -> Column:
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, DateType):
        return F.coalesce(*[F.try_to_date(col, f) for f in date_formats])
    return col.try_cast(dtype)


def _typed_or_fail(col: Column, field: StructField, path: str, date_formats: Sequence[str]) -> Column:
    """The typed value; reading a non-empty text that does not parse fails with the column and the text."""
    if isinstance(field.dataType, StringType):
        return col
    message = F.concat(F.lit(f"{path}: {field.name} holds no {field.dataType.simpleString()}: "), col)
    typed = _typed(col, field.dataType, date_formats)
    return F.when(col.isNotNull() & typed.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(typed)


_SPLIT_BITS = 16


def _line_order(spark: SparkSession, path: str) -> Column:
    """A number that grows with a line's place in a file, or in a folder of part files read in the order of their names.

    It holds the place of the line's split, counted over all files, and the line's place in its task.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath().getName(), f.getLen()) for f in store.listStatus(folder) if f.isFile()) if store.exists(folder) else []
    starts, at = [], 0
    for name, size in files:
        starts += [F.lit(name), F.lit(at).cast("long")]
        at += (size >> _SPLIT_BITS) + 1
    first = F.coalesce(F.create_map(*starts)[F.col("_metadata.file_name")], F.lit(0)) if len(files) > 1 else F.lit(0)
    split = first + F.shiftright(F.col("_metadata.file_block_start"), _SPLIT_BITS)
    return F.shiftleft(split.cast("long"), 33) + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))


#: Holds the whole line where it has more or fewer fields than the header.
BROKEN = "_broken_line"


def _reader(spark: SparkSession, sep: str, encoding: str) -> DataFrameReader:
    return (
        spark.read.option("header", True).option("sep", sep).option("encoding", "ISO-8859-1" if _is_cp1252(encoding) else encoding)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def header_columns(spark: SparkSession, path: str, *, sep: str = ";", encoding: str = "UTF-8") -> list[str]:
    """The lower-cased column names in a file's header."""
    return [c.lower() for c in _reader(spark, sep, encoding).csv(path).columns]


def _bound_by_header(
    spark: SparkSession, path: str, schema: StructType, sep: str, encoding: str, keep_broken: bool = False,
) -> tuple[DataFrame, dict[str, Column]]:
    """The file's rows as text, and the column that holds each schema field; absent optional fields are already typed.

    A line with more or fewer fields than the header fails the read, or comes back with its text in BROKEN.
    """
    df = _reader(spark, sep, encoding).option("mode", "FAILFAST").csv(path)
    if keep_broken:
        fields = StructType([*df.schema.fields, StructField(BROKEN, StringType(), True)])
        df = _reader(spark, sep, encoding).schema(fields).option("columnNameOfCorruptRecord", BROKEN).option("columnPruning", False).csv(path)
    lowered = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lowered and f.name not in OPTIONAL]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    cols = {}
    for f in schema.fields:
        if f.name.lower() in lowered:
            c = F.col(f"`{lowered[f.name.lower()]}`")
            cols[f.name] = decode_cp1252(c) if _is_cp1252(encoding) else c
        else:
            cols[f.name] = (_line_order(spark, path) if f.name == "line_no" else F.lit(None)).cast(f.dataType)
    return df, cols


def read_delimited_by_header(
    spark: SparkSession, path: str, schema: StructType, *, sep: str = ";", encoding: str = "UTF-8",
    date_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Read a delimited file with a header, binding columns by lower-cased header name.

    Empty fields are NULL; text is kept untrimmed. A field that does not parse as its column's type fails the
    read, so no value is lost. ``date_formats`` names the formats of single columns; the others take DATE_FORMATS.
    A file without ``load_ts`` gets NULL there, and one without ``line_no`` numbers that follow the order of its lines.
    cp1252 files are read as ISO-8859-1 and re-mapped, which needs no legacy charset setting.
    """
    df, cols = _bound_by_header(spark, path, schema, sep, encoding)
    present = {c.lower() for c in df.columns}
    formats = date_formats or {}
    return df.select(*[
        (_typed_or_fail(cols[f.name], f, path, formats.get(f.name, DATE_FORMATS)) if f.name in present else cols[f.name]).alias(f.name)
        for f in schema.fields
    ])


def read_with_reasons(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str], *, sep: str = ";", encoding: str = "UTF-8",
    date_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Like :func:`read_delimited_by_header`, but unreadable rows come back with a reason instead of failing the read.

    Adds ``reason``, NULL for a good row, else the fields that do not parse or are required and empty, or that the line has more
    or fewer fields than the header; and ``fields``, the texts of a row with a reason as JSON, or the whole line.
    """
    df, cols = _bound_by_header(spark, path, schema, sep, encoding, keep_broken=True)
    present, typed, faults = {c.lower() for c in df.columns}, [], []
    for f in schema.fields:
        value = _typed(cols[f.name], f.dataType, (date_formats or {}).get(f.name, DATE_FORMATS)) if f.name in present else cols[f.name]
        typed.append(value.alias(f.name))
        if f.name in present:
            faults.append(F.when(cols[f.name].isNotNull() & value.isNull(), f"{f.name} holds no {f.dataType.simpleString()}"))
        if f.name in required:
            faults.append(F.when(cols[f.name].isNull(), f"{f.name} is empty"))
    broken = F.col(BROKEN).isNotNull()
    reason = F.when(broken, f"not {len(df.columns) - 1} fields").otherwise(F.concat_ws(", ", *faults))
    line = decode_cp1252(F.col(BROKEN)) if _is_cp1252(encoding) else F.col(BROKEN)
    texts = F.coalesce(line, F.to_json(F.struct(*[cols[f.name].alias(f.name) for f in schema.fields if f.name in present])))
    return df.select(*typed, F.when(reason != "", reason).alias("reason"), F.when(reason != "", texts).alias("fields"))


class UnparseableFile(ValueError):
    """A positional file holds fields that do not parse to their column types."""


def read_positional(
    spark: SparkSession, path: str, schema: StructType, *, sep: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a delimited file, skipping its header and binding fields by position; validated as a whole.

    Raises :class:`UnparseableFile` when any row has the wrong number of
    fields or a non-empty field that does not parse; nothing is returned then.
    """
    raw_schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(schema.fields))]
                            + [StructField("_corrupt", StringType(), True)])
    raw = (
        spark.read.schema(raw_schema).option("header", True).option("sep", sep).option("encoding", encoding)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt").csv(path)
    )
    typed = raw.select(
        *[_typed(F.col(f"_c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
        *[F.col(f"_c{i}").alias(f"_raw{i}") for i in range(len(schema.fields))],
        "_corrupt",
    )
    bad = F.col("_corrupt").isNotNull()
    for i, f in enumerate(schema.fields):
        bad = bad | (F.col(f"_raw{i}").isNotNull() & F.col(f.name).isNull())
    problems = typed.where(bad).limit(1).count()
    if problems:
        raise UnparseableFile(f"{path}: fields that do not parse as {schema.simpleString()}")
    return typed.select(*[f.name for f in schema.fields])


def as_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column but those to ``keep`` as export text: dates as yyyy-MM-dd, decimals in plain notation."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
            continue
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, DATE_FORMAT)
        elif isinstance(f.dataType, DecimalType) and f.dataType.scale:
            # Without ANSI mode a cast writes amounts near 0 with an exponent.
            digits = (F.abs(c) * 10 ** f.dataType.scale).cast("decimal(38,0)").cast("string")
            small = F.concat(F.when(c < 0, "-").otherwise(""), F.lit("0."), F.lpad(digits, f.dataType.scale, "0"))
            c = F.when(F.abs(c) < 1, small).otherwise(c.cast("string"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_single_csv(df: DataFrame, path: str, *, sep: str = ";", line_sep: str = "\r\n") -> str:
    """Write ``df`` as one UTF-8 text file at ``path``: a header, ``sep`` between fields, ``line_sep`` after
    every line, NULL as an empty field, text untrimmed.

    Only for small results (a report): the rows pass through one task. Spark
    writes into a staging folder made for this call; its single part file is
    then copied to ``path`` and the staging folder removed.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    (
        as_text(df).coalesce(1).write.option("header", True).option("sep", sep).option("lineSep", line_sep)
        .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "")
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    dst = jvm.org.apache.hadoop.fs.Path(path)
    if not parts:
        raise RuntimeError(f"no output written to {staging}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], dst.getFileSystem(conf), dst, False, True, conf)
    fs.delete(src_dir, True)
    return path


def in_line_ranges(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Rows in the order of ``column`` and then ``order`` over all tasks, so that many rows of one value are sorted by several tasks."""
    return df.repartitionByRange(column, *order).sortWithinPartitions(column, *order)


def write_file_per_value(df: DataFrame, folder: str, column: str, order: Sequence[str]) -> None:
    """Write one text file for each value of ``column``, in a new folder: lines in the given order, in the format of :func:`write_single_csv`.

    The column itself is in the folder names only. Each task sorts and writes a range of lines, and the file system then joins
    the ranges of a file: HDFS by linking their blocks, a local disk by copying. Where it cannot join files, one task sorts and
    writes a whole file, spilling to disk.
    """
    fs = _joining_file_system(df.sparkSession, folder)
    ordered = in_line_ranges(df, column, order) if fs else df.repartition(column).sortWithinPartitions(column, *order)
    (
        as_text(ordered, keep=[column]).write.partitionBy(column).option("maxRecordsPerFile", 0)
        .option("header", not fs).option("sep", ";").option("lineSep", "\r\n").option("encoding", "UTF-8")
        .option("nullValue", "").option("emptyValue", "").option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/_ranges" if fs else folder)
    )
    if fs:
        _join_ranges(df.sparkSession, fs, folder, ";".join(c for c in df.columns if c != column) + "\r\n")


def _joining_file_system(spark: SparkSession, folder: str):
    """The file system of a folder if it can join files, else None. A local disk can, but not together with checksum files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs = fs.getRaw() if fs.getUri().getScheme() == "file" else fs
    return fs if fs.hasPathCapability(path, "fs.capability.paths.concat") else None


def _join_ranges(spark: SparkSession, fs, folder: str, header: str) -> None:
    """Join the files under ``_ranges``, which this run wrote, to one file in each folder, then mark the set as complete."""
    jvm = spark.sparkContext._jvm
    new_path = jvm.org.apache.hadoop.fs.Path
    ranges = new_path(f"{folder}/_ranges")
    for value in (s.getPath() for s in fs.listStatus(ranges) if s.isDirectory()):
        names = [s.getPath().getName() for s in fs.listStatus(value)]
        parts = sorted((n for n in names if n.startswith("part-")), key=lambda n: int(n.split("-")[1]))
        first, whole = new_path(value, "header"), new_path(value, "whole")
        out = fs.create(first)
        out.write(bytearray(header, "utf-8"))
        out.close()
        fs.create(whole).close()
        sources = spark.sparkContext._gateway.new_array(new_path, len(parts) + 1)
        for n, path in enumerate([first, *(new_path(value, name) for name in parts)]):
            sources[n] = path
        fs.concat(whole, sources)
        target = new_path(folder, value.getName())
        fs.mkdirs(target)
        if not fs.rename(whole, new_path(target, "part-00000.csv")):
            raise OSError(f"no file in {target.toString()}")
        fs.delete(value, True)
    fs.delete(ranges, True)
    fs.create(new_path(folder, "_SUCCESS")).close()


def write_delimited(df: DataFrame, folder: str, *, sep: str, encoding: str = "UTF-8", header: bool = True) -> None:
    """Write ``df`` as delimited text files into a new folder (one file per task)."""
    (
        as_text(df).write.option("header", header).option("sep", sep).option("encoding", encoding)
        .option("nullValue", "").option("emptyValue", "").option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
