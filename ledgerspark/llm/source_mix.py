"""Mixing of overlapping sources to target weights, as a min-cost flow from groups of documents to source quotas."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A document is used at most so often.
MAX_REPEATS = 3
SEED = 17
#: Bits of the seeded hash that each histogram resolves, and the number of histograms.
_CELL_BITS, _LEVELS = 12, 2

Pattern = tuple[str | None, ...]


class Share(NamedTuple):
    """How much of a group of documents a mix takes: whole copies of all, and one more of those with hashes up to a limit."""

    key: str
    copies: int
    limit: int | None


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; what exceeds `max_repeats` times a source's size goes to the others by weight."""
    left, open_, targets = float(sum(sizes.values())), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > max_repeats * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(max_repeats * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        open_ -= over
    return targets


def route(tokens: Mapping[Pattern, int], quotas: Mapping[str | None, int], max_repeats: int = MAX_REPEATS) -> dict[Pattern, int]:
    """The tokens to take of each membership pattern, so that the sources' quotas are filled with as little repetition as can be.

    Tokens of documents that belong to several sources can count for any one of them. Using a group's tokens for the n-th
    time costs n - 1 a token, so everything is used once before anything is used twice. Solved by successive cheapest paths.
    """
    source, sink = ("source",), ("sink",)
    edges: list[list] = []  # [to, capacity left, cost]; edge n ^ 1 is the way back
    out: dict[tuple, list[int]] = {source: [], sink: []}

    def connect(a: tuple, b: tuple, capacity: int, cost: int) -> None:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(start, []).append(len(edges))
            edges.append([end, room, price])

    for pattern, size in tokens.items():
        for n in range(max_repeats):
            connect(source, ("pattern", pattern), size, n)
        for s in pattern:
            connect(("pattern", pattern), ("quota", s), max_repeats * size, 0)
    for s, quota in quotas.items():
        connect(("quota", s), sink, quota, 0)

    potential = dict.fromkeys(out, 0)
    while True:
        distance, via, heap, tie = {source: 0}, {}, [(0, 0, source)], 0
        while heap:
            d, _, node = heapq.heappop(heap)
            if d > distance[node]:
                continue
            for n in out[node]:
                end, room, price = edges[n]
                new = d + price + potential[node] - potential[end]
                if room and new < distance.get(end, float("inf")):
                    distance[end], via[end], tie = new, n, tie + 1
                    heapq.heappush(heap, (new, tie, end))
        if sink not in distance:
            break
        furthest = max(distance.values())
        for node in potential:
            potential[node] += distance.get(node, furthest)
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[n][1] for n in path)
        for n in path:
            edges[n][1] -= amount
            edges[n ^ 1][1] += amount
    taken = dict.fromkeys(tokens, 0)
    for n in out[source]:
        taken[edges[n][0][1]] += edges[n ^ 1][1]
    return taken


def mix(
    documents: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS, seed: int = SEED, chosen_by: Column | None = None,
) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """How often a mix uses each document, and each source's size and target.

    `documents` has doc_id, size (long) and sources, an array of the sources that a document belongs to (nulls are a source of
    their own). Sources in code-point order, null last, take the weights in turn. The returned rows are doc_id, size,
    sources and taken, the words used with repeats counted. Whole documents are used, at most `max_repeats` times;
    which of a group are used once more than the others depends on `seed` and `chosen_by` only, by default doc_id. Rows equal in it are
    treated alike, so documents without doc_id need something else there, such as a hash of their text.
    A document without sources is not used.

    Only sums for each set of sources reach the driver, so their number must be moderate; documents stay in the cluster.
    """
    chosen_by = F.col("doc_id") if chosen_by is None else chosen_by
    rows, shares, sources = _plan(documents.select("doc_id", "size", "sources", chosen_by.alias("chosen_by")), weights, max_repeats, seed)
    taken = (F.col("size") * _uses(F.col("place"))).alias("taken")
    return rows.join(F.broadcast(shares), "key").select("doc_id", "size", "sources", taken), sources


def with_copies(documents: DataFrame, doc_id: Column, size: Column, sources: Column, weights: Sequence[float], max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The rows of `documents` with all their columns and `copies`, how often a mix as in `mix` uses each.

    The mix is carried over by sources and hash, not by doc_id, so rows that share a doc_id or have none stay single rows.
    """
    _, shares, _ = _plan(documents.select(doc_id.alias("doc_id"), size.alias("size"), sources.alias("sources"), doc_id.alias("chosen_by")), weights, max_repeats, seed)
    share = shares.select(F.col("key").alias("_key"), F.struct("copies", "limit").alias("_share"))
    keyed = documents.withColumns({"_key": _key(sources), "_place": _place(doc_id, seed)}).join(F.broadcast(share), "_key")
    return keyed.withColumn("copies", _uses(F.col("_place"), F.col("_share"))).drop("_key", "_place", "_share")


def _key(sources: Column) -> Column:
    return F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})


def _place(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def _uses(place: Column, share: Column | None = None) -> Column:
    """How often a row joined with its share is used."""
    copies, limit = (F.col(c) if share is None else share[c] for c in ("copies", "limit"))
    return copies + F.coalesce(place <= limit, F.lit(False)).cast("long")


def _plan(documents: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame, dict[str | None, tuple[int, float]]]:
    """The documents with key and place, the share of each key, and each source's size and target."""
    key, place = _key(F.col("sources")), _place(F.col("chosen_by"), seed)
    rows = documents.select("doc_id", "size", "sources", key.alias("key"), place.alias("place")).checkpoint()
    groups = rows.groupBy("key").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    tokens = {tuple(sorted(set(g.sources or ()), key=_order)): g for g in groups}
    sizes: dict[str | None, int] = {}
    for pattern, group in tokens.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + group["size"]
    named = {s: weights[n % len(weights)] for n, s in enumerate(sorted(sizes, key=_order))}
    targets = capped_targets(sizes, named, max_repeats)
    flow = route({p: g["size"] for p, g in tokens.items()}, {s: round(t) for s, t in targets.items()}, max_repeats)
    whole, rest = {}, {}
    for pattern, group in tokens.items():
        whole[group.key], rest[group.key] = divmod(flow[pattern], group["size"]) if group["size"] else (0, 0)
    limits = _limits(rows, {k: n for k, n in rest.items() if n})
    shares = documents.sparkSession.createDataFrame([Share(k, n, limits.get(k)) for k, n in whole.items()], "key string, copies long, limit long")
    return rows, shares, {s: (sizes[s], targets[s]) for s in sizes}


def _order(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _limits(rows: DataFrame, amounts: dict[str, int]) -> dict[str, int]:
    """For each group the hash up to which its documents come nearest to an amount of words.

    Histograms over ever finer ranges of the hash find the small range where a running sum reaches the amount; only the
    documents in that range are put in order.
    """
    spark, left, ranges = rows.sparkSession, amounts, rows.withColumn("cell", F.lit(0).cast("long"))
    cells: dict[str, int] = {}
    for level in range(_LEVELS + 1):
        if not left:
            return {}
        shift = 64 - _CELL_BITS * (level + 1)
        wanted = spark.createDataFrame([(k, n, cells.get(k, 0)) for k, n in left.items()], "key string, amount long, within long")
        own = ranges.join(F.broadcast(wanted), "key").filter(F.col("within") == F.col("cell"))
        last = level == _LEVELS
        place = F.col("place") if last else F.shiftright("place", shift)
        sums = own.groupBy("key", "amount", place.alias("at")).agg(F.sum("size").alias("size"))
        before = F.coalesce(F.sum("size").over(Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        summed = sums.withColumn("before", before)
        if last:
            near = summed.filter(2 * F.col("before") + F.col("size") <= 2 * F.col("amount"))
            found = {r.key: r.at for r in near.groupBy("key").agg(F.max("at").alias("at")).collect()}
            edge = 1 << (64 - _CELL_BITS * _LEVELS)
            return {k: found.get(k, max(cells[k] * edge - 1, -(1 << 63))) for k in left}
        reached = summed.filter((F.col("before") < F.col("amount")) & (F.col("before") + F.col("size") >= F.col("amount")))
        hits = reached.groupBy("key").agg(F.min(F.struct("at", "before")).alias("x")).select("key", "x.*").collect()
        cells = {r.key: r.at for r in hits}
        left = {r.key: left[r.key] - r.before for r in hits}
        ranges = rows.withColumn("cell", F.shiftright("place", shift))
