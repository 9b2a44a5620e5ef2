"""Hard negatives against a plain search over all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.hard_negatives import SCALE, hard_negatives

SCHEMA = "id long, label int, vector array<float>, row string, score int, asks string"


def expected(rows, positives=5, negatives=5):
    """The same search by Python's own numbers, row by row."""
    good = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = [[math.floor(SCALE * x) for x in r[2]] for r in good]
    order = lambda found: sorted(found, key=lambda x: (-x[0], x[1] is None, x[1] or 0))
    result = []
    for a, anchor in enumerate(good):
        if anchor[0] is None or anchor[0] % 10:
            continue
        scored = [(min(max(sum(x * y for x, y in zip(whole[a], w)), -(2**63)), 2**63 - 1), r[0], r[1]) for i, (r, w) in enumerate(zip(good, whole)) if i != a]
        for score, positive, _ in order(x for x in scored if x[2] == anchor[1])[:positives]:
            near = order(x for x in scored if x[2] != anchor[1] and 80 * score <= 100 * x[0] <= 100 * score)
            result += [(anchor[0], positive, n, x[1], score, x[0]) for n, x in enumerate(near[:negatives], 1)]
    return sorted(result, key=str)


def found(spark, rows):
    vectors = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in hard_negatives(vectors, F.col("id") % 10 == 0).collect()), key=str)


@pytest.mark.parametrize("size", [1.0, 1e9], ids=["in doubles", "in wide integers"])
def test_equals_plain_search(spark, size):
    rng = random.Random(3)
    point = lambda: [float(rng.randrange(-8, 9)) / 8 * size for _ in range(6)]
    rows = [(n, rng.randrange(3), point()) for n in range(150)]
    rows += [(200 + n, n % 3, rows[5][2]) for n in range(40)]  # a common vector, so that many scores tie
    rows += [(300, None, point()), (310, 1, None), (320, 1, [None, 1.0]), (330, 1, [math.nan]), (340, 1, [math.inf]), (350, 2, []), (360, 1, [1.0, -1.0])]
    rows += [(None, 1, point()), rows[7], rows[10], rows[10]]
    rng.shuffle(rows)
    assert found(spark, rows) == expected(rows)


def test_no_rows_and_no_partner(spark):
    assert found(spark, []) == []
    assert found(spark, [(10, 1, [1.0])]) == found(spark, [(10, 1, [1.0]), (11, 1, [1.0])]) == []
