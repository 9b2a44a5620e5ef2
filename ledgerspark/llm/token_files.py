"""Document lengths in flat token files that have no index, by a search for the end-of-document token."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 23


def store_address(path: str) -> str:
    """The address that pyarrow knows for a file that Spark lists: s3a:// and s3n:// are s3:// there, and blanks are escaped."""
    scheme, found, rest = path.partition(":")
    if not found:
        return quote(path)
    rest = quote(rest, safe="/:@")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest if rest.startswith('//') else '//' + rest}"


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store that pyarrow reads by its address."""
    store, inner = fs.FileSystem.from_uri(store_address(path))
    with store.open_input_file(inner) as file:
        return file.read_at(size, start)


def document_lengths(spark: SparkSession, folder: str, end_token: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row for each document of the token files in a folder: path, document (from 0), start, n_tokens and closed.

    Files hold token ids of the numpy type `dtype`, one document after the other, each closed by `end_token`, which does not
    count. start is the document's first token in the file. Tokens after the last end token are a last document that is not
    closed. An empty file has no documents.

    Blocks are searched side by side. A running sum over the blocks of a file then tells where the first document of each
    block began, and how many came before it.
    """
    width = np.dtype(dtype).itemsize
    step = block_bytes // width

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, length in batch[["path", "start", "length"]].itertuples(index=False):
                tokens = np.frombuffer(read_range(path, start * width, min(step, length - start) * width), dtype)
                ends = np.flatnonzero(tokens == end_token).astype(np.int64) + start
                if start + step >= length and (not len(ends) or ends[-1] < length - 1):
                    ends = np.r_[ends, length]  # what is left open ends with the file
                yield pd.DataFrame({"path": [path], "start": [start], "length": [length], "ends": [ends]})

    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).cast("long").alias("length")).filter("length > 0")
    blocks = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))))
    found = blocks.repartition("path", "start").mapInPandas(search, "path string, start long, length long, ends array<long>").checkpoint()

    so_far = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = summary.select("path", "start", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(so_far), F.lit(-1)).alias("previous"))
    ends = found.join(carried, ["path", "start"]).select("path", "length", "before", "previous", "ends", F.posexplode("ends").alias("n", "end"))
    first = F.when(F.col("n") == 0, F.col("previous")).otherwise(F.try_element_at("ends", F.greatest("n", F.lit(1)))) + 1
    return ends.select(
        "path",
        (F.col("before") + F.col("n")).cast("long").alias("document"),
        first.alias("start"),
        (F.col("end") - first).alias("n_tokens"),
        (F.col("end") < F.col("length")).alias("closed"),
    )
