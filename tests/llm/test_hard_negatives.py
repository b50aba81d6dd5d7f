"""Hard negatives against all scores, on vectors that the tests make up."""

import math
import random

from pyspark.sql import functions as F

from sortfloor.llm import hard_negatives


def plain(rows):
    known = {}
    for i, vector, label in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2], r[1])):
        known.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    found = []
    for a, (label, anchor) in known.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, its) for i, (its, v) in known.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(i, -s) for s, i, its in scores if its != label and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard[:3], 1)]
    return sorted(found)


def made_up(seed, size=12):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.3) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + pick.gauss(0, 0.2) for x in centres[i % 4]], (i % 4 + (i % 7 == 0)) % 4) for i in range(400)]
    rows += [(i, list(rows[8][1]), i % 3) for i in range(1000, 1060)]  # many copies of one vector
    rows += [(2000, None, 1), (2001, [None] * size, 1), (2005, [float("nan")] * size, 1), (2010, [float("inf")] + [0.1] * 11, 2), (2015, [0.1] * size, None),
             (2020, [], 1), (2025, [0.3], 2), (None, [0.1] * size, 1), rows[3], (5, [0.2] * size, 1), (2030, [0.0] * size, 1), (2035, [-0.2] * size, 9)]
    return rows


def test_hard_negatives_equal_all_scores(spark):
    rows = made_up(1)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    rows = [tuple(r)[:3] for r in vectors.collect()]  # as floats
    want = plain(rows)
    assert len(want) > 500
    for block_rows in (10**6, 40):
        found = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0, block_rows=block_rows)
        assert sorted(tuple(r) for r in found.collect()) == want
    assert hard_negatives.mine(vectors.where("false"), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives.mine(vectors, F.lit(False)).count() == 0
