"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, shard int, size string, n int"
WORDS = "the of and river stone winter market people silver garden window letter"


@pytest.fixture(scope="session")
def documents(spark):
    """Null, empty, blank and very long texts, copies, near copies, repeated rows and columns named like the operators' own."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS.split()) + str(rng.randrange(50)) for _ in range(n))
    shared = "This line stands under every page of the made-up site, always"
    texts = [None, "", " \n\t ", "x", "Žluťoučký kůň ▁ 漢字 \n\n  two  blanks ", prose(30000), "A" * 50000]
    for n in range(40):
        text = prose(rng.randrange(1, 120))
        texts += [text, text.replace(" ", "  ") if n % 4 == 0 else f"{text}\n{shared}" if n % 3 == 0 else f"  {shared.upper()} \n{text} end"]
    rows = [(n, t, "en" if n % 5 else None, f"s{n % 4}" if n % 7 else None, None, "k", n, "s", None) for n, t in enumerate(texts)]
    rows += [rows[-1], rows[10], (None, shared, None, None, None, None, None, None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
