"""Stored tables follow their feed files, and jobs continue from their last run."""

import shutil

from pyspark.sql import functions as F

from sortfloor.functions.columns import parse_iso_utc
from sortfloor.operators.evaluation import class_metrics
from sortfloor.plans import geometry, publish, yields
from sortfloor.sources.feeds import DIE_RESULTS

#: Made up for the tests: one die per row of (wafer, time, x).
ROWS = [("L1-W01", "2025-08-18T07:35:12Z", 1), ("L1-W01", "2025-08-18T07:35:13.25Z", 2), ("L1-W01", "2025-08-18T07:35:14.204Z", 3)]


def write_dies(spark, folder, name, rows):
    dies = [(f"{w}-X{x}", "AUS", "T1", "C1", "H1", w, "L1", "F10", "MX-7", t, x, 0, "SB_001", "HB_001", True, False, "p1") for w, t, x in rows]
    scratch = f"{folder}-{name}"
    spark.createDataFrame(dies, DIE_RESULTS).coalesce(1).write.parquet(scratch)
    import glob
    shutil.copy(glob.glob(f"{scratch}/part-*.parquet")[0], f"{folder}/{name}.parquet")


def test_new_files_are_seen_and_old_tables_reused(spark, scratch):
    write_dies(spark, scratch, "die_results", ROWS)
    first = geometry.wafer_sort_sessions(spark, scratch)
    assert [r["dies_tested"] for r in first.collect()] == [3]
    assert geometry.wafer_sort_sessions(spark, scratch).inputFiles() == first.inputFiles()
    write_dies(spark, scratch, "die_results_2", [("L1-W02", "2025-08-19T01:00:00Z", 1)])
    assert sorted(r["wafer_id"] for r in geometry.wafer_sort_sessions(spark, scratch).collect()) == ["L1-W01", "L1-W02"]


def test_times_without_milliseconds_reach_the_daily_table(spark, scratch):
    write_dies(spark, scratch, "die_results", ROWS)
    assert [r["dies_tested"] for r in yields.daily_test_kpis(spark, scratch).collect()] == [3]


def test_times(spark):
    texts = ["2025-08-18T07:35:12Z", "2025-08-18T07:35:12.204Z", "2025-08-18T07:35:12.204567+00:00", "NaT", "", None,
             "2025-08-18 07:35:12", "2025-13-18T07:35:12Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_iso_utc("t"), "HH:mm:ss.SSSSSS").alias("t"))
    assert [r["t"] for r in rows.collect()] == ["07:35:12.000000", "07:35:12.204000", "07:35:12.204567"] + [None] * 5


def test_a_snapshot_replaces_the_one_before(spark, scratch):
    for n in (5, 2):
        assert publish.snapshot(spark.range(n), f"{scratch}/s", "s", ["id"]).first()["rows"] == n


def test_csv_keeps_outer_spaces(spark, scratch):
    publish.export_csv(spark.createDataFrame([(" a,b ",)], "t string"), f"{scratch}/c")
    assert publish.read_csv(spark, f"{scratch}/c").first()["t"] == " a,b "


def test_class_metrics_by_hand(spark):
    rows = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")], "l string, p string")
    found = {r["metric"]: (round(r["value"], 6), r["n"]) for r in class_metrics(rows, "l", "p").collect()}
    assert found == {"accuracy": (0.5, 4), "macro_f1": (round((0.5 + 2 / 3 + 0) / 3, 6), 4),
                     "recall_a": (0.5, 2), "recall_b": (1.0, 1), "recall_c": (0.0, 1)}
