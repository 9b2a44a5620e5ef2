"""Hard-negative mining: for each anchor and positive, the rows of other labels that score nearly as well as the positive.

Scores are exact integer products. Components of several rows share one wide number, each in a field of its own, so that one
multiplication with an anchor's component serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components are rounded down to so many parts of one.
SCALE = 256
#: A double holds whole numbers of so many bits exactly, and products of matrices of doubles are the fastest at hand.
WORD_BITS = 53
#: Components that one task holds at once (64 MB as doubles), and anchors and rows that it compares in one step.
GROUP_COMPONENTS = 1 << 23
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 1 << 13
LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Packing:
    """How rows of `width` whole numbers from `low` to `high` share wide numbers.

    Each number is stored less `low`, so that no field borrows from its neighbour, and a field holds the largest possible sum of
    products. Where a double has no room for one such field, the wide numbers are Python's integers.
    """

    low: int
    high: int
    width: int

    @property
    def bits(self) -> int:
        return max(1, ((self.high - self.low) ** 2 * self.width).bit_length())

    @property
    def in_doubles(self) -> bool:
        return self.bits <= WORD_BITS

    @property
    def fields(self) -> int:
        return WORD_BITS // self.bits if self.in_doubles else 16

    def biased(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.low if self.in_doubles else np.frompyfunc(int, 1, 1)(rows).astype(object) - self.low

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Biased rows, the first `fields` of them in the first wide row, and so on; the last one is filled up with zeros."""
        full = np.concatenate([rows, np.zeros((-len(rows) % self.fields, self.width), rows.dtype)])
        return sum(full[i :: self.fields] * 2 ** (i * self.bits) for i in range(self.fields))

    def products(self, anchors: np.ndarray, packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner products of biased anchors with packed rows, whose biased components add up to `sums`.

        A product beyond 64 bits counts as the nearest number of 64 bits.
        """
        wide = anchors @ packed.T
        if self.in_doubles:
            wide = wide.astype(np.int64)
        found = np.stack([(wide >> (i * self.bits)) & ((1 << self.bits) - 1) for i in range(self.fields)], axis=2)
        found = found.reshape(len(anchors), -1)[:, : len(sums)]
        # (a - low)(r - low) is ar - low (a - low) - low (r - low) - low², so ar is that and low times both biased sums
        found = found + self.low * (anchors.sum(axis=1)[:, None] + sums[None, :] + self.low * self.width).astype(found.dtype)
        return found if self.in_doubles else np.clip(found, LONG.min, LONG.max).astype(np.int64)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, components rounded down; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    return found


def _least(score: np.ndarray, percent: int) -> np.ndarray:
    """The smallest whole number that is at least so many hundredths of a score."""
    return score // 100 * percent - (-(score % 100) * percent) // 100


class _Rows:
    """The rows of one group, by label, then in the order in which equal scores rank."""

    def __init__(self, packing: Packing, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        order = np.argsort(table["label"].to_numpy(), kind="stable")
        table = table.take(order)
        self.packing, self.place, self.row, self.id = packing, order, table["row"].to_numpy(), table["id"].combine_chunks()
        self.label = table["label"].to_numpy()
        rows = packing.biased(_matrix(table["vector"].combine_chunks(), packing.width))
        self.parts = []
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[at : at + ROWS_AT_ONCE]
            self.parts.append((at, packing.pack(part), part.sum(axis=1)))

    def _hits(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray, label: int, same: bool, keep: int) -> tuple:
        """Anchor, row and score of the rows that can be among the first `keep` of an anchor: with its label, or without it."""
        start, end = np.searchsorted(self.label, [label, label + 1])
        found = []
        for at, packed, sums in self.parts:
            lo, hi = max(start - at, 0), min(end - at, len(sums))
            if same and lo >= hi:
                continue
            scores = self.packing.products(anchors, packed, sums)
            if same:
                scores, at = scores[:, lo:hi], at + lo
                if scores.shape[1] > keep:
                    least = np.maximum(least, -np.partition(-scores, keep - 1, axis=1)[:, keep - 1])
            hit = (scores >= least[:, None]) & (scores <= most[:, None])
            if not same and lo < hi:
                hit[:, lo:hi] = False
            anchor, row = np.nonzero(hit)
            found.append((anchor, row + at, scores[anchor, row]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3

    def first(self, anchor_rows: np.ndarray, anchors: np.ndarray, label: int, positives: list | None, keep: int, percent: int) -> Iterator[tuple]:
        """For each anchor, or each of its positives, the first `keep` rows of this group: (anchor, positive's place, score, index of row)."""
        everything = np.full(len(anchors), LONG.max)
        if positives is None:
            asked = [[(0, LONG.min, LONG.max)]] * len(anchors)
            anchor, row, score = self._hits(anchors, -everything, everything, label, True, keep + 1)
        else:
            asked = [[(n, int(_least(np.int64(p), percent)), p) for n, p in enumerate(scores, 1)] for scores in positives]
            least, most = (np.array([f(x[i] for x in a) for a in asked], np.int64) for i, f in ((1, min), (2, max)))
            anchor, row, score = self._hits(anchors, least, most, label, False, keep)
        order = np.lexsort((self.place[row], ~score, anchor))  # ~score is -score - 1, which never leaves 64 bits
        anchor, row, score = anchor[order], row[order], score[order]
        bounds = np.searchsorted(anchor, np.arange(len(anchors) + 1))
        for n, requests in enumerate(asked):
            rows, scores = row[bounds[n] : bounds[n + 1]], score[bounds[n] : bounds[n + 1]]
            if positives is None:
                other = self.row[rows] != anchor_rows[n]
                rows, scores = rows[other], scores[other]
            for place, low, high in requests:
                at = np.searchsorted(~scores, ~np.int64(high))
                for i in range(at, min(at + keep, len(rows))):
                    if scores[i] < low:
                        break
                    yield anchor_rows[n], place, scores[i], rows[i]


def _search(packing: Packing, keep: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the rows of each group with the anchors that follow them."""

    def compare(rows: _Rows, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        labels = anchors["label"].to_numpy()
        vectors = packing.biased(_matrix(anchors["vector"], packing.width))
        for label in np.unique(labels):
            for chosen in np.split(np.flatnonzero(labels == label), range(ANCHORS_AT_ONCE, len(labels), ANCHORS_AT_ONCE)):
                positives = anchors["positives"].take(pa.array(chosen)).to_pylist()
                found = list(rows.first(anchors["row"].to_numpy()[chosen], vectors[chosen], label, positives if any(positives) else None, keep, percent)) if len(chosen) else []
                if found:
                    anchor, place, score, row = zip(*found)
                    columns = [pa.array(anchor, pa.int64()), pa.array(place, pa.int32()), pa.array(score, pa.int64())]
                    yield pa.record_batch([*columns, rows.id.take(pa.array(row)), pa.array(rows.row[list(row)])], ["anchor", "place", "score", "id", "row"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, rows = None, [], None
        for batch in batches:
            marks = batch["group"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(marks, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(marks)]):
                part = batch.slice(start, end - start)
                if marks[start] // 2 != group:
                    group, waiting, rows = marks[start] // 2, [], None
                if marks[start] % 2 == 0:
                    waiting.append(part)
                elif waiting or rows:
                    rows, waiting = rows or _Rows(packing, waiting), []
                    yield from compare(rows, part)

    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The best rows of other labels that score from `percent` hundredths of a positive's score up to the positive's score.

    `vectors` has id, label and vector; `is_anchor` is a condition on them. A score is the inner product of two vectors whose
    components are multiplied by SCALE and rounded down. Higher scores come first, then smaller ids (null last). An anchor's
    positives are the first other rows of its label. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows without label, without vector or with a component that is null or no finite number take no part. Of
    vectors with different lengths the shorter one counts as ending in zeros. Repeated rows are rows of their own.

    Rows are dealt into groups of bounded size, which the anchors pass one after the other, so no task holds all of either.
    """
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    chosen = vectors.select("id", F.col("label").cast("long").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = chosen.filter(usable).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    width = max(sizes["width"] or 0, 1)
    low, high = (int(np.floor(float(x or 0) * SCALE)) for x in (sizes["low"], sizes["high"]))
    packing = Packing(min(low, 0), max(high, 0), width)
    groups = max(-(-sizes["n"] * width // GROUP_COMPONENTS), 2 * spark.sparkContext.defaultParallelism)

    def first(anchors: DataFrame, keep: int, *by: str) -> DataFrame:
        members = rows.select(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"), F.lit(False).alias("asks"), "row", "id", "label", "vector", F.array().cast("array<long>").alias("positives"))
        asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"), "row", "id", "label", "vector", "positives")
        dealt = members.unionByName(asking).repartition(groups, "group").sortWithinPartitions("group", "asks", F.asc_nulls_last("id"), "row")
        found = dealt.mapInArrow(_search(packing, keep, percent), "anchor long, place int, score long, id long, row long")
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= keep)

    anchors = rows.filter("asks")
    nearest = first(anchors.withColumn("positives", F.array().cast("array<long>")), positives, "anchor")
    ranked = nearest.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "id"))).alias("found"))
    served = anchors.join(ranked, "row").withColumn("positives", F.col("found.score")).checkpoint()
    best = first(served, negatives, "anchor", "place")
    pairs = served.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), F.posexplode("found").alias("at", "positive"))
    return best.join(pairs.withColumn("place", F.col("at") + 1), ["anchor", "place"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
