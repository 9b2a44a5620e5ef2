"""The divergence of sources against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerspark.llm.source_divergence import divergence

SCHEMA = "text string, lang string, source string, term string, count int, value string"


def expected(rows, min_documents=3, top=200):
    """All shares and distances by Python's own numbers, term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        peers = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(peers.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept))

        distance = lambda p, q: (p - q) ** 2 // q
        pairs = [(sum(distance(share(own, t), share(c, t)) for t in kept), s) for s, c in peers.items() if s != source]
        terms = [(distance(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
            result += [(lang, source, part, item, value, n) for n, (value, item) in enumerate(ordered, 1)]
    return sorted(result)


def found(spark, rows, **options):
    documents = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    result = divergence(documents, **options)
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(map(tuple, result.collect()))


def test_equals_plain_counting(spark):
    rng = random.Random(7)
    words = [*"ab Ab aB É é 漢字 x1y don't z_z q".split(), *(chr(97 + n % 26) * (1 + n // 26) for n in range(80))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None])) for _ in range(150)]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("once", "it", "a"), ("c " * 60000 + "D" * 50000, "en", "hot"), rows[0], rows[0]]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows, min_documents=1, top=3) == expected(rows, 1, 3)


def test_no_documents(spark):
    assert found(spark, []) == []
