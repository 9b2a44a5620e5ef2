"""Line, exact and near-duplicate removal against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ledgerspark.operators import skew
from ledgerspark.operators.components import smallest_linked
from ledgerspark.llm.exact_dedup import mark_copies
from ledgerspark.llm.line_dedup import drop_repeated_lines
from ledgerspark.llm.perfect_hash import PerfectHash
from ledgerspark.llm.simhash_dedup import Chains, fingerprint_of, near_duplicates
from ledgerspark.llm import line_dedup

SPACE = "[\x20\x09-\x0d]"


def low(x):
    """Null sorts below any id."""
    return -1 if x is None else x


def test_perfect_hash_numbers_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    keys[1, 0] = keys[0, 0]
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(index.find(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0]).find(keys[:3])) == 3


@pytest.mark.parametrize("heavy", [1000, 0])
def test_repeated_lines(documents, heavy, monkeypatch):
    monkeypatch.setattr(line_dedup, "HEAVY_LINES", heavy)
    monkeypatch.setattr(line_dedup, "SHARD_PROBES", 20)
    rows = documents.collect()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for r in rows:
        for k in {key(x) for x in (r.text or "").split("\n")}:
            holders[k].append(low(r.doc_id))
    expected = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == low(r.doc_id)]
        expected.append((low(r.doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    result = drop_repeated_lines(documents)
    found = [(low(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(found) == sorted(expected)
    assert sum(x[3] for x in found) > 20
    assert result.columns == [*documents.columns, "n_lines", "n_dropped"]


@pytest.mark.parametrize("bits", [1 << 30, 1])
def test_exact_copies(documents, bits):
    """Also with a filter so small that it lets every row pass."""
    rows = documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(SPACE, "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, low(r.doc_id)))
    expected = []
    for text, members in groups.items():
        keep = min(members)[2]
        expected += [(m[2], keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for m in members]
    found = mark_copies(documents, bits).collect()
    assert sorted((low(r.doc_id), low(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def plain_fingerprint(text, size=3):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[n : n + size]) for n in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(documents):
    for text in [r.text for r in documents.select("text").collect() if len(r.text or "") < 5000]:
        assert fingerprint_of(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5, 8])
def test_chains_lose_no_near_pair(spark, distance):
    """Fingerprints with exactly the allowed number of differing bits share a key and pass the chain."""
    rng, chains = random.Random(distance), Chains(distance)
    pairs = []
    for _ in range(300):
        one = rng.getrandbits(64)
        pairs.append((one, one ^ sum(1 << b for b in rng.sample(range(64), distance))))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "a long, b long")
    for r in frame.select("a", "b", chains.keys(frame.a).alias("x"), chains.keys(frame.b).alias("y")).collect():
        shared = {tuple(k) for k in r.x} & {tuple(k) for k in r.y}
        a, b = np.uint64(r.a % (1 << 64)), np.array([r.b % (1 << 64)], np.uint64)
        assert any(len(chains.close(a, b, turn % chains.segments)) for turn, _ in shared)
        far = b ^ np.uint64(((1 << distance + 1) - 1) << 3) if not distance else a ^ np.array([(1 << distance + 1) - 1], np.uint64)
        assert not any(len(chains.close(a, far, turn)) for turn in range(chains.segments))


@pytest.mark.parametrize("heavy", [1000, 3])
def test_near_duplicates(documents, heavy, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_KEYS", heavy)
    found = near_duplicates(documents).collect()
    prints = {r.fingerprint % (1 << 64) for r in found}
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                old, new = root[b], root[a]
                root = {p: new if r == old else r for p, r in root.items()}
    ids = defaultdict(list)
    for r in found:
        ids[root[r.fingerprint % (1 << 64)]].append(r.doc_id)
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    assert len(found) == documents.count()
    assert all(r.component_id == smallest[root[r.fingerprint % (1 << 64)]] for r in found)
    assert len(ids) < len(prints)


def test_components_of_long_paths(spark):
    """A path, a star and a ring of nodes in mixed order."""
    order = random.Random(2).sample(range(1000), 300)
    edges = list(zip(order, order[1:])) + [(2000, n) for n in range(2001, 2400)] + [(3000 + n, 3000 + (n + 1) % 50) for n in range(50)]
    found = {r.node: r.root for r in smallest_linked(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {n: min(order) for n in order} | {n: 2000 for n in range(2001, 2400)} | {n: 3000 for n in range(3001, 3050)}
    assert found == {n: r for n, r in expected.items() if n != r}


def test_empty_tables(no_documents):
    assert drop_repeated_lines(no_documents).count() == mark_copies(no_documents).count() == near_duplicates(no_documents).count() == 0
