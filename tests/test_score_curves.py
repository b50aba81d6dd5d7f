"""ROC AUC and the best threshold of unrounded scores against all pairs and all thresholds."""

import random

from pyspark.sql import functions as F

from sortfloor.operators import evaluation as ev


def test_unrounded_scores_with_ties(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(1.0 if i % 3 else 0.0, 1.0), i % 3 > 0) for i in range(900)]
    rows += [(0.5, i % 2 == 0) for i in range(50)] + [(None, True), (None, False)]
    df = spark.createDataFrame(rows, "score double, hit boolean")
    known = [r for r in rows if r[0] is not None]
    pos, neg = [s for s, hit in known if hit], [s for s, hit in known if not hit]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = ev.roc_auc(df, "score", F.col("hit")).first()
    assert abs(auc["auc"] - wins / len(pos) / len(neg)) < 1e-12 and (auc["n_pos"], auc["n_neg"]) == (len(pos), len(neg))

    def quality(t):
        hits, flagged = sum(p >= t for p in pos), sum(s >= t for s, _ in known)
        return 2 * hits / (flagged + len(pos))

    best = ev.best_f1_threshold(df, "score", F.col("hit")).first()
    top = max(quality(t) for t, _ in known)
    assert abs(best["f1"] - top) < 1e-12 and abs(quality(best["threshold"]) - top) < 1e-12


def test_one_class_or_no_rows(spark):
    df = spark.createDataFrame([(1.0, False), (2.0, False)], "score double, hit boolean")
    assert tuple(ev.roc_auc(df, "score", F.col("hit")).first()) == (None, 0, 2)
    assert ev.best_f1_threshold(df, "score", F.col("hit")).count() == 0
    assert tuple(ev.roc_auc(df.limit(0), "score", F.col("hit")).first()) == (None, 0, 0)
