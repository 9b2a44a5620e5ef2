"""Source divergence audit: how far the word use of each source is from that of the other sources of its language.

Shares of words are compared in whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a UTF-8 text that belong to no term become blanks, and A-Z become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: A task hands its counts on when it holds so many terms.
TERMS_AT_ONCE = 1 << 19
#: Sums of pairs that a task holds at once; beyond them it hands them on.
CELLS_AT_ONCE = 1 << 23
COUNTS = "lang string, source string, term string, count long, documents long"
PARTIAL = "lang string, source string, part string, item string, value long"
POSTINGS_AT_ONCE = 1 << 17


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source, and one row without a term for each lang and source."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, documents) in counts.items():
            n = len(words) + 1
            terms = pa.array([None, *words], pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms, pa.array([0, *words.values()], pa.int64()), pa.array([0, *(documents[t] for t in words)], pa.int64())],
                ["lang", "source", "term", "count", "documents"])
        counts.clear()

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            words, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            found = text.as_py().translate(TERM_BYTES).split()
            words.update(found)
            documents.update(set(found))
        if sum(len(words) for words, _ in counts.values()) > TERMS_AT_ONCE:
            yield from handed_on()
    yield from handed_on()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10⁹ (count + 1) / total), by long division in steps of a thousand: the product itself may need over 64 bits."""
    rest, found = np.asarray(count, np.int64) + 1, 0
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Language:
    """The sources of one language in order, with the totals that turn counts into shares, and the shares of a term without a count."""

    def __init__(self, terms: int, totals: dict[str, int]):
        self.sources = pa.array(sorted(totals), pa.string())
        self.names = self.sources.to_pylist()
        self.totals = np.array([max(totals[s] + terms, 1) for s in self.names], np.int64)
        self.all = np.int64(max(sum(totals.values()) + terms, 1))
        self.zero = share(np.zeros(len(self.names), np.int64), self.totals)


def _partial_sums(lang: str, sources: list[str], part: str, items: list[str], values: np.ndarray) -> pa.RecordBatch:
    n = len(items)
    columns = [pa.array(x, pa.string()) for x in ([lang] * n, sources, [part] * n, items)]
    return pa.record_batch([*columns, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def _baselines(languages: dict[str, Language]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each pair of sources would come to if they had no term in common, from how many terms a source has of each count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                peers = languages[row["lang"]]
                at = peers.names.index(row["source"])
                own, other = np.zeros((2, len(peers.names)), np.int64)
                for used in row["used"]:
                    p = share(used["count"], peers.totals[at])
                    own += used["terms"] * distance(p, peers.zero)
                    if used["count"]:
                        other += used["terms"] * (distance(peers.zero, p) - distance(peers.zero, peers.zero[at]))
                apart = np.arange(len(peers.names)) != at
                names = [x for x in peers.names if x != row["source"]]
                yield _partial_sums(row["lang"], [row["source"]] * len(names), "pair", names, own[apart])
                yield _partial_sums(row["lang"], names, "pair", [row["source"]] * len(names), other[apart])

    return run


def _accumulate(languages: dict[str, Language], top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Corrections for common terms: each source scatters its terms, through the sources of each term, into one sum for each peer.

    On the way the terms are found whose share is furthest above their share in the whole language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        best: dict[tuple[str, int], list] = defaultdict(list)

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, at), row in sums.items():
                names = languages[lang].names
                peers = np.flatnonzero(row)
                yield _partial_sums(lang, [names[at]] * len(peers), "pair", [names[i] for i in peers], row[peers])
            sums.clear()

        def scatter(lang: str, index: pa.Table) -> None:
            peers, sources, counts = languages[lang], index["sources"].combine_chunks(), index["counts"].combine_chunks().flatten().to_numpy()
            starts = sources.offsets.to_numpy() - sources.offsets[0].as_py()
            lengths = np.diff(starts)
            peer = pc.index_in(sources.flatten(), peers.sources).to_numpy()
            term = np.repeat(np.arange(len(lengths)), lengths)
            p, zero = share(counts, peers.totals[peer]), peers.zero
            usual = share(np.add.reduceat(counts, starts[:-1]), peers.all)[term]
            excess = np.where(p > usual, distance(p, usual), -1)
            order = np.argsort(peer, kind="stable")
            bounds = np.searchsorted(peer[order], np.arange(len(peers.names) + 1))
            for at in np.unique(peer):
                own = order[bounds[at] : bounds[at + 1]]
                spans = lengths[term[own]]
                reached = np.arange(spans.sum()) + np.repeat(starts[term[own]] - np.cumsum(spans) + spans, spans)
                mine, to, theirs = np.repeat(p[own], spans), peer[reached], p[reached]
                found = distance(mine, theirs) - distance(mine, zero[to]) - distance(zero[at], theirs) + distance(zero[at], zero[to])
                row = sums.setdefault((lang, int(at)), np.zeros(len(peers.names), np.int64))
                np.add.at(row, to, found)
                row[at] = 0
                above = own[excess[own] >= 0]
                if len(above) > top:
                    above = above[excess[above] >= np.partition(excess[above], -top)[-top]]
                terms = index["term"].take(pa.array(term[above])).to_pylist()
                best[lang, int(at)] = heapq.nsmallest(top, [*best[lang, int(at)], *zip((-excess[above]).tolist(), terms)])

        def work(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            for lang in table["lang"].unique().to_pylist():
                scatter(lang, table.filter(pc.equal(table["lang"], lang)))
                if sum(map(len, sums.values())) > CELLS_AT_ONCE:
                    yield from handed_on()

        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch["sources"].flatten())
            if postings > POSTINGS_AT_ONCE:
                yield from work(waiting)
                waiting, postings = [], 0
        if waiting:
            yield from work(waiting)
        yield from handed_on()
        for (lang, at), found in best.items():
            yield _partial_sums(lang, [languages[lang].names[at]] * len(found), "term", [t for _, t in found], np.array([-v for v, _ in found], np.int64))

    return run


def divergence(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """For each lang and source of (text, lang, source): its distance from each other source of the lang, and its typical terms.

    Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII; a lang keeps those in at least `min_documents`
    of its documents. A term's share in a source is 1 + floor(10⁹ (count + 1) / (all counts + number of terms)). The distance of
    share p from share q is floor((p - q)² / q). Returns lang, source, part, item, value and rank: part 'pair' has the sum of
    distances over all terms of the lang from each other source (item), part 'term' the `top` terms with the largest distance
    above their share in the whole lang. Equal values rank by item. Nulls count as ''. Other columns are ignored.

    The names and totals of all sources go to each task; the result has a row for each pair of them, so they are few beside it.
    """
    filled = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    index = by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("found"), F.sum("documents").alias("documents"))
    index = index.filter(F.col("term").isNull() | (F.col("documents") >= min_documents)).checkpoint()
    kept = index.filter(F.col("term").isNotNull())

    uses = index.select("lang", "term", F.inline("found")).groupBy("lang", "source", "count").agg(F.count("term").alias("terms"))
    used = uses.groupBy("lang", "source").agg(F.collect_list(F.struct("count", "terms")).alias("used"), F.sum(F.col("count") * F.col("terms")).alias("total"))
    used = used.checkpoint()
    terms = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in used.select("lang", "source", "total").toLocalIterator():
        totals[r["lang"]][r["source"]] = r["total"]
    languages = {lang: Language(terms.get(lang, 0), found) for lang, found in totals.items()}

    # the terms that a source lacks count 0 there
    n_terms = F.create_map(*(F.lit(x) for pair in terms.items() for x in pair)) if terms else F.lit(None).cast("map<string,long>")
    present = F.aggregate("used", F.lit(0).cast("long"), lambda n, u: n + F.when(u["count"] > 0, u["terms"]).otherwise(0))
    absent = F.struct(F.lit(0).cast("long").alias("count"), (F.coalesce(n_terms[F.col("lang")], F.lit(0)) - present).cast("long").alias("terms"))
    full = used.select("lang", "source", F.concat(F.filter("used", lambda u: u["count"] > 0), F.array(absent)).alias("used"))

    postings = kept.select("lang", "term", F.col("found.source").alias("sources"), F.col("found.count").alias("counts"))
    partial = postings.mapInArrow(_accumulate(languages, top), PARTIAL).unionByName(full.mapInArrow(_baselines(languages), PARTIAL))
    sums = partial.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = sums.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
