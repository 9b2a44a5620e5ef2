"""Source mixing and token files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import source_mix
from ledgerspark.llm.token_files import document_lengths, store_address


def test_targets_stop_at_the_cap():
    assert source_mix.capped_targets({"a": 10, "b": 100, "c": 890}, {"a": 5, "b": 2, "c": 1}) == {"a": 30, "b": 300, "c": 670}
    assert source_mix.capped_targets({}, {}) == {}


def test_flow_uses_everything_once_before_it_repeats():
    tokens = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert source_mix.route(tokens, {"a": 20, "b": 10}) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert source_mix.route(tokens, {"a": 45, "b": 0}) in ({("a",): 25, ("a", "b"): 20, ("b",): 0}, {("a",): 20, ("a", "b"): 25, ("b",): 0})
    assert source_mix.route(tokens, {"a": 999, "b": 0}) == {("a",): 30, ("a", "b"): 30, ("b",): 0}


def test_mix_meets_targets(spark, documents, no_documents):
    sized = documents.select("doc_id", source_mix.word_count(F.col("text")).alias("size"), F.array("source").alias("sources")).filter("size < 500")
    taken, sources = source_mix.mix(sized, (5, 2, 1))
    rows = taken.collect()
    assert len(rows) == sized.count()
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    for source, (size, target) in sources.items():
        own = [r for r in rows if r.sources == [source]]
        assert size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    again = source_mix.mix(sized.repartition(5), (5, 2, 1))[0]
    assert sorted(map(repr, rows)) == sorted(map(repr, again.collect()))
    empty = no_documents.select("doc_id", F.lit(1).cast("long").alias("size"), F.array("source").alias("sources"))
    assert source_mix.mix(empty, (1,))[0].count() == 0


@pytest.mark.parametrize("block_bytes", [6, 64, 1 << 20])
def test_document_lengths(spark, tmp_path, block_bytes):
    """Documents that span blocks, empty ones, and one that the file does not close."""
    rng, expected = np.random.default_rng(8), []
    for n in range(5):
        lengths, parts, at = rng.integers(0, 40, rng.integers(0, 20)).tolist(), [], 0
        for k, length in enumerate(lengths):
            parts += [rng.integers(3, 60000, length), [2]]
            expected.append((f"{n}.bin", k, at, length, True))
            at += length + 1
        if n % 2:
            parts.append([5, 6, 7])
            expected.append((f"{n}.bin", len(lengths), at, 3, False))
        (tmp_path / f"{n}.bin").write_bytes(np.concatenate([*parts, []]).astype("<u2").tobytes())
    found = document_lengths(spark, str(tmp_path), 2, block_bytes=block_bytes).collect()
    assert sorted((r.path.rpartition("/")[2], r.document, r.start, r.n_tokens, r.closed) for r in found) == expected


def test_addresses_of_cluster_storage():
    assert store_address("s3a://bucket/a b/part-0") == "s3://bucket/a%20b/part-0"
    assert store_address("file:/tmp/a b") == "file:///tmp/a%20b" and store_address("hdfs://name:8020/x") == "hdfs://name:8020/x"


def test_mix_without_ids_and_with_columns_of_its_own_names(spark):
    """Documents without id are chosen by another column, and a user's columns named like the shares survive."""
    rows = spark.createDataFrame([(None, f"made-up text {n}", 10, "ab"[n % 4 == 0], f"k{n}", n) for n in range(400)], "doc_id long, text string, size long, source string, key string, limit int")
    chosen = F.xxhash64("text")
    taken, sources = source_mix.mix(rows.select("doc_id", "size", F.array("source").alias("sources"), "text"), (1, 1), chosen_by=chosen)
    found = {r.s: r.n for r in taken.groupBy(F.col("sources")[0].alias("s")).agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(found[s] - target) <= 10 for s, (_, target) in sources.items())
    copied = source_mix.with_copies(rows, chosen, F.col("size"), F.array("source"), (1, 1))
    assert copied.columns == [*rows.columns, "copies"] and copied.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == sum(found.values())
