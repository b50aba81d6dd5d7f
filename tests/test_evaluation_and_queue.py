"""Evaluation operators against brute force, and the disposition and queue jobs' laws."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from sortfloor.operators import evaluation as ev
from sortfloor.plans import dispositions, models, publish, questions
from sortfloor.plans.patterns import gold


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up labels, predictions and scores with ties and an empty label."""
    rows = [("w1", "None", "None", 0.1), ("w2", "None", "Loc", 0.3), ("w3", "Loc", "Loc", 0.3),
            ("w4", "Loc", "None", 0.9), ("w5", "Scratch", "Scratch", 0.8), ("w6", "None", "None", None),
            ("w7", "", "None", 0.5), ("w8", "Scratch", "Loc", 0.3)]
    return spark.createDataFrame(rows, "wafer_id string, reviewed_pattern string, pred string, score double")


def test_class_metrics_brute_force(scored):
    lab = ev.labelled(scored)
    rows = [(r.reviewed_pattern, r.pred) for r in lab.collect()]
    got = {r.metric: (r.value, r.n) for r in ev.class_metrics(lab, "reviewed_pattern", "pred").collect()}
    classes = {c for pair in rows for c in pair}
    f1s = []
    for c in classes:
        tp = sum(1 for a, b in rows if a == b == c)
        p = tp / max(1, sum(1 for _, b in rows if b == c))
        r = tp / max(1, sum(1 for a, _ in rows if a == c))
        f1s.append(2 * p * r / (p + r) if p + r else 0.0)
        if any(a == c for a, _ in rows):
            assert got[f"recall_{c}"][0] == pytest.approx(r)
    assert got["accuracy"][0] == pytest.approx(sum(a == b for a, b in rows) / len(rows))
    assert got["macro_f1"][0] == pytest.approx(sum(f1s) / len(f1s))


def test_roc_auc_and_best_threshold_brute_force(scored):
    lab = ev.labelled(scored).filter(F.col("score").isNotNull())
    rows = [(r.score, r.reviewed_pattern != "None") for r in lab.collect()]
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    auc = ev.roc_auc(ev.labelled(scored), "score", F.col("reviewed_pattern") != "None").first()
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert (auc["n_pos"], auc["n_neg"]) == (len(pos), len(neg))
    best = None
    for t in sorted({s for s, _ in rows}):
        flagged = [y for s, y in rows if s >= t]
        tp = sum(flagged)
        prec = tp / len(flagged)
        rec = tp / len(pos)
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if best is None or f1 > best[3]:
            best = (t, prec, rec, f1)
    got = ev.best_f1_threshold(ev.labelled(scored), "score", F.col("reviewed_pattern") != "None").first()
    assert tuple(got) == pytest.approx(best)


def test_stratified_folds_laws(spark, sf001):
    a = models.stratified_folds(spark, sf001, seed=7)
    b = models.stratified_folds(spark, sf001, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("reviewed_pattern", "fold").count().groupBy("reviewed_pattern").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("fold").alias("folds"), F.sum("count").alias("n"))
    for r in sizes.collect():
        assert r.spread <= 1 and (r.folds == 5 or r.n < 5)


def test_record_dispositions_validates_and_is_idempotent(spark, sf001, scratch):
    g = gold(spark, sf001)
    wafer = g.patterns.select("wafer_id").first()[0]
    at = dt.datetime(2025, 9, 1, 8, 0, 0)
    # Made-up operator events: valid, bad case, padded, unknown wafer, long non-ASCII note, empty note.
    events = spark.createDataFrame([
        (1, wafer, "HOLD", "ok", "op1", at),
        (2, wafer, "hold", None, "op1", at),
        (3, wafer, "Release ", None, "op1", at),
        (4, "NO-SUCH-WAFER", "SCRAP", None, "op2", at),
        (5, wafer, "REPROBE", "é" * 1500, "op2", at + dt.timedelta(hours=1)),
        (6, wafer, "RELEASE", "", "op3", at + dt.timedelta(hours=1)),
    ], "id bigint, wafer_id string, disposition string, note string, entered_by string, entered_at timestamp")
    out = os.path.join(scratch, "disp")
    acc, rej = dispositions.record(events, g.patterns, out)
    acc, rej = dispositions.record(events, g.patterns, out)
    assert sorted(r.id for r in acc.collect()) == [1, 5, 6]
    reasons = {r.id: r.reason for r in rej.collect()}
    assert reasons == {2: "invalid_disposition", 3: "invalid_disposition", 4: "unknown_wafer"}
    notes = {r.id: r.note for r in acc.collect()}
    assert len(notes[5]) == 1000 and notes[6] is None
    latest = dispositions.latest_of(acc).first()
    assert latest.id == 6


def test_review_queue_laws(spark, sf001):
    q = dispositions.review_queue(spark, sf001)
    rows = q.collect()
    assert len(rows) <= 300
    assert len({r.wafer_id for r in rows}) == len(rows)
    assert all(r.disposition in (None, "HOLD") for r in rows)
    assert all(r.pattern_class not in ("None", "Random") or r.is_anomalous for r in rows)
    keys = [(r.sort_date, r.anomaly_score) for r in rows]
    assert all(a[0] >= b[0] for a, b in zip(keys, keys[1:]))


def test_metric_view_grain_and_filters(spark, sf001):
    v = questions.views(spark, sf001)["test_yield"]
    by_site = v.query(("Site",), ("Total Dies Tested",))
    total = v.query((), ("Total Dies Tested",)).first()[0]
    assert by_site.agg(F.sum("Total Dies Tested")).first()[0] == total
    aus = v.query(("Site",), ("Total Dies Tested",), where={"Site": "AUS"}).collect()
    assert [r.Site for r in aus] == ["AUS"]
    with pytest.raises(KeyError):
        v.query(("Nope",), ())


def test_impact_never_decreases(spark, sf001):
    from pyspark.sql import Window

    from sortfloor.plans import yields

    imp = yields.impact_cumulative(spark, sf001)
    w = Window.partitionBy("site").orderBy("date")
    bad = imp.withColumn("p", F.lag("cumulative_lost_dies").over(w)).filter(
        F.col("cumulative_lost_dies") < F.col("p")).count()
    assert bad == 0


def test_csv_extract_round_trip(spark, scratch):
    # Made-up text with commas, quotes, line breaks and a null.
    df = spark.createDataFrame([(1, 'a,b "c"\nd'), (2, None), (3, "")], "k int, t string")
    path = os.path.join(scratch, "csv")
    publish.export_csv(df, path)
    back = publish.read_csv(spark, path).select(F.col("k").cast("int"), "t")
    got = {r.k: r.t for r in back.collect()}
    assert got[1] == 'a,b "c"\nd' and got[2] is None
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "\n2,\n" in text and '\n3,""' in text


def test_snapshot_key_report(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "w string, x int")
    r = publish.snapshot(df, os.path.join(scratch, "snap"), "s", ["w", "x"]).first()
    assert (r.rows, r.distinct_keys, r.duplicate_keys) == (4, 2, 1)
