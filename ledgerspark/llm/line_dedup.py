"""Removal of lines that many documents share, through sharded perfect-hash indexes of repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.perfect_hash import PerfectHash

#: Shorter lines always stay: they repeat by chance.
MIN_LINE_CHARS = 40
#: A line is boilerplate from this many documents on.
MIN_DOCUMENTS = 5
#: Line probes for each index shard, on average.
SHARD_PROBES = 1 << 15
#: The commonest lines are looked up where they are read. No more than N lines can each make up 1/N of all probes.
HEAVY_LINES = 1000

_INDEX = "shard long, hash binary, lower binary, n binary, last binary, known binary"
_PROBE = "shard long, upper long, lower long, doc_id long"


def line_key(line: bytes) -> bytes:
    """A line as it is compared: ASCII white space stripped at both ends, A-Z in lower case."""
    return line.strip().lower()


def _long_keys(lines: list[bytes], min_chars: int) -> list[bytes]:
    """The keys of the lines, empty where too short to count."""
    keys = [line_key(x) for x in lines]
    return [k if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars) else b"" for k in keys]


def _lines(text: str | None) -> list[bytes]:
    return (text if isinstance(text, str) else "").encode().split(b"\n")


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take lines found in many documents out of all but the document with the largest doc_id.

    `documents` has doc_id (long) and text; other columns are kept, and n_lines and n_dropped are added (columns of
    these names are replaced). Texts are split at line feeds; null counts as one empty line and comes back as empty text.
    Every row counts as a document, so repeated rows count each time and are treated alike. A null doc_id is smaller than
    any other.
    """
    counts = _line_counts(documents, min_chars).checkpoint()
    probes = counts.agg(F.sum("n")).first()[0] or 0
    repeated = counts.filter(F.col("n") > 1)
    heavy_rows = repeated.filter((F.col("n") * HEAVY_LINES >= probes) & (F.col("n") >= min_documents)).collect()
    heavy = {np.array([r.upper, r.lower], np.int64).tobytes(): r.last for r in heavy_rows}
    shards = max(1, -(-probes // SHARD_PROBES))

    verdicts = _probe(documents, repeated, heavy, shards, min_chars, min_documents)
    dropped = verdicts.groupBy("doc_id").agg(F.collect_set("upper").alias("_lines"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(doc_id: pd.Series, text: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for i, t, f in zip(doc_id, text, found, strict=True):
            lines, gone, own = _lines(t), set(() if f is None else f), int(i) if isinstance(i, str) else None
            digests = [k and xxhash.xxh3_128_digest(k) for k in _long_keys(lines, min_chars)]
            keep = [x for x, d in zip(lines, digests, strict=True) if not d or (int.from_bytes(d[:8], "little", signed=True) not in gone and heavy.get(d, own) == own)]
            out.append((b"\n".join(keep).decode(), len(lines), len(lines) - len(keep)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    whole = documents.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    found = dropped.select(F.col("doc_id").alias("_other"), "_lines")
    joined = whole.join(found, F.col("_id").eqNullSafe(F.col("_other")), "left")
    result = joined.select("_row", cut(F.col("_id").cast("string"), "_row.text", "_lines").alias("_cut"))
    kept = [F.col("_cut.text") if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*kept, "_cut.n_lines", "_cut.n_dropped")


def _keys_of(batch: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """128-bit hashes of the distinct long lines of each document, as two columns, and the documents' ids."""
    digests, owners = [], []
    for row, text in enumerate(batch["text"].to_pylist()):
        own = {xxhash.xxh3_128_digest(k) for k in _long_keys(_lines(text), min_chars) if k}
        digests.extend(own)
        owners.append(np.full(len(own), row, np.int64))
    halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return halves, batch["doc_id"].take(pa.array(np.concatenate(owners) if owners else np.empty(0, np.int64)))


def _line_counts(documents: DataFrame, min_chars: int) -> DataFrame:
    """For each distinct long line the number of its documents and the largest doc_id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves, ids = _keys_of(batch, min_chars)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids], ["upper", "lower", "doc_id"])

    lines = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "upper long, lower long, doc_id long")
    return lines.groupBy("upper", "lower").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))


def _probe(documents: DataFrame, repeated: DataFrame, heavy: dict, shards: int, min_chars: int, min_documents: int) -> DataFrame:
    """The lines (by the upper half of their hash) that each doc_id has to lose, without the heavy ones.

    A shard's index and the probes for it meet in one task: the index comes first in the order of the rows, and the
    probes stream past it.
    """

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["upper", "lower"]].to_numpy(np.int64).view(np.uint64)
        index = PerfectHash.build(keys)
        rows = rows.iloc[np.argsort(index.find(keys))]
        arrays = {"lower": rows["lower"], "n": rows["n"], "last": rows["last"].fillna(0), "known": rows["last"].notna()}
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "hash": [index.to_bytes()], **{k: [v.to_numpy(np.int64).tobytes()] for k, v in arrays.items()}})

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves, ids = _keys_of(batch, min_chars)
            light = np.array([x.tobytes() not in heavy for x in halves], bool) if heavy else np.ones(len(halves), bool)
            halves, ids = halves[light], ids.filter(pa.array(light))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0] % shards), pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids], ["shard", "upper", "lower", "doc_id"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = index = None
        for batch in batches:
            hashes, of = batch["hash"], batch["shard"].to_numpy()
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else []
            for start, end in zip(starts, [*starts[1:], len(of)], strict=True):
                if hashes[start].is_valid:
                    index = PerfectHash.from_bytes(hashes[start].as_py()), *(np.frombuffer(batch[x][start].as_py(), np.int64) for x in ("lower_", "n", "last", "known"))
                    shard, start = of[start], start + 1
                if start < end and shard == of[start]:  # a shard without repeated lines has no index
                    yield _hits(batch.slice(start, end - start), *index, min_documents)

    upper_shard = F.pmod("upper", F.lit(shards)).alias("shard")
    index = repeated.select(upper_shard, "*").groupBy("shard").applyInPandas(build, _INDEX).withColumnRenamed("lower", "lower_")
    asked = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(probes, _PROBE)
    both = index.unionByName(asked, allowMissingColumns=True)
    return both.repartition("shard").sortWithinPartitions("shard", F.col("hash").isNull()).mapInArrow(look_up, "doc_id long, upper long")


def _hits(probes: pa.RecordBatch, index: PerfectHash, lower: np.ndarray, n: np.ndarray, last: np.ndarray, known: np.ndarray, min_documents: int) -> pa.RecordBatch:
    """The probes whose line is in enough documents and belongs to another one."""
    keys = np.column_stack([probes["upper"].to_numpy(), probes["lower"].to_numpy()])
    slot = index.find(np.ascontiguousarray(keys).view(np.uint64))
    ids = probes["doc_id"]
    same = (known[slot] == 0) | (ids.fill_null(0).to_numpy() == last[slot]) & ids.is_valid().to_numpy(zero_copy_only=False)
    hit = (slot >= 0) & (lower[slot] == keys[:, 1]) & (n[slot] >= min_documents) & ~same
    return pa.RecordBatch.from_arrays([ids.filter(pa.array(hit)), pa.array(keys[hit, 0])], ["doc_id", "upper"])
