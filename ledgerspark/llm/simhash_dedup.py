"""Near-duplicate groups by SimHash, with candidates found and pruned by chains of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.components import smallest_linked
from ledgerspark.operators.skew import join_groups

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash as a signed 64-bit number: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are runs without ASCII white space, A-Z in lower case. A shorter text is one shingle; one without words has 0.
    """
    words = (text if isinstance(text, str) else "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _BLOCK):
        held = words[start : min(start + _BLOCK, count) + shingle_words - 1]
        shingles = zip(*(held[n:] for n in range(shingle_words)), strict=False) if len(held) >= shingle_words else [held]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), HASH_SEED) for x in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(x, shingle_words) for x in texts], dtype="int64")

    return fingerprints(text)


class Chains:
    """The pigeonring rule for a largest distance d over m segments of the fingerprint, laid out as a ring.

    Of two fingerprints within d there is a segment from which on, for every length n, the first n segments differ in
    at most n * d / m bits. So the chain starts with segments that are equal, goes on with some of which at most one
    differs, and so forth. A key holds the equal ones and all but one of those that follow: two fingerprints within d share
    at least one key.
    """

    def __init__(self, distance: int):
        self.segments = next(m for m in (4, 8, 16, 32, 64) if m > 2 * distance or m == BITS)
        self.width = BITS // self.segments
        self.budgets = [n * distance // self.segments for n in range(1, self.segments + 1)]
        equal, loose = self.budgets.count(0), self.budgets.count(1)
        segment = (1 << self.width) - 1
        whole = sum(segment << n * self.width for n in range(equal + loose))
        #: Bits compared by each kind of key, of a fingerprint turned so that the chain starts at bit 0.
        self.masks = [whole & ~(segment << n * self.width) for n in range(equal, equal + loose)] or [whole]

    def keys(self, fingerprint: Column) -> Column:
        """Array of (turn, key): a key for each start of a chain and each segment left out; turn modulo m is the start."""
        made = []
        for turn in range(self.segments):
            turned = _turned(fingerprint, turn * self.width)
            for n, mask in enumerate(self.masks):
                kind = F.lit(turn + n * self.segments).cast("long").alias("turn")
                made.append(F.struct(kind, turned.bitwiseAND(F.lit(_signed(mask))).alias("key")))
        return F.array(*made)

    def close(self, one: np.uint64, others: np.ndarray, turn: int) -> np.ndarray:
        """Which of `others` are within the distance, testing the chain that starts at segment `turn`.

        The last and longest chain is the whole ring: its budget is the distance itself.
        """
        left = np.arange(len(others))
        differing, spent = others ^ one, np.zeros(len(others), np.int64)
        for n, budget in enumerate(self.budgets):
            at = np.uint64((turn + n) % self.segments * self.width)
            spent = spent + np.bitwise_count(differing >> at & np.uint64((1 << self.width) - 1))
            good = spent <= budget
            if not good.all():
                left, differing, spent = left[good], differing[good], spent[good]
        return left


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _turned(value: Column, bits: int) -> Column:
    return value if not bits else F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, BITS - bits))


def _links(fingerprints: DataFrame, chains: Chains) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within the distance, as a tree for each shared key."""

    def trees(own: np.ndarray, turn: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Visit what is close to what was visited: each fingerprint is linked once, and dense groups end after few steps."""
        a, b, rest = [], [], own
        while len(rest) > 1:
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                centre = queue.pop()
                near = chains.close(centre, rest, turn)
                if len(near):
                    a.append(np.full(len(near), centre))
                    b.append(rest[near])
                    queue.extend(rest[near])
                    rest = np.delete(rest, near)
        return a, b

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.column_stack([batch[n].to_numpy() for n in ("turn", "key", "fingerprint")])])
            starts = _starts(held)
            yield linked(held[: starts[-1]])  # the last key may go on in the next batch
            held = held[starts[-1] :]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        starts = _starts(rows)
        ends = np.r_[starts[1:], len(rows)]
        prints, a, b = rows[:, 2].view(np.uint64), [], []
        for start, end in zip(starts, ends, strict=True) if len(rows) else ():
            if end - start > 1:
                one, other = trees(prints[start:end], int(rows[start, 0]) % chains.segments)
                a += one
                b += other
        columns = [np.concatenate(x).view(np.int64) if x else np.empty(0, np.int64) for x in (a, b)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b"])

    keyed = fingerprints.select("fingerprint", F.explode(chains.keys(F.col("fingerprint"))).alias("k")).select("k.turn", "k.key", "fingerprint")
    return keyed.repartition("turn", "key").sortWithinPartitions("turn", "key", "fingerprint").mapInArrow(compare, "a long, b long").distinct()


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where a new (turn, key) begins."""
    new = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return np.r_[0, np.flatnonzero(new) + 1]


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each row of (doc_id, text) its fingerprint and component_id, the smallest doc_id it is linked to, near or far.

    Two rows are linked if their fingerprints differ in at most `max_distance` bits. Null texts count as empty, and rows
    without words are linked with each other like any other. doc_id is long; a null one is never the smallest, unless all are null.
    Other columns are ignored, and repeated rows come back repeated.

    Equal fingerprints are one node with its number of rows, so groups of copies never meet in one task.
    """
    rows = documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    roots = smallest_linked(_links(nodes.select("fingerprint"), Chains(max_distance)))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = rooted.checkpoint()
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("nodes"))
    labelled = join_groups(rooted, components, "root", "nodes", rooted.count(), F.xxhash64("fingerprint")).select("fingerprint", "copies", "component_id")
    return join_groups(rows, labelled, "fingerprint", "copies", rows.count(), F.xxhash64("doc_id")).select("doc_id", "fingerprint", "component_id")
