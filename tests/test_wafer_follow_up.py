"""Probe card alerts and the reconciliation of planned wafers, on rows made up for the tests."""

import datetime as dt

from sortfloor.plans.patterns import alerts, reconcile

DAY = dt.date(2025, 8, 18)


def test_alerts_count_each_wafer_once(spark):
    rows = [(f"W{i}", DAY, "C1", f"T{i % 2}", "Edge-Ring" if i < 3 else "None") for i in range(10)]
    rows += [rows[0], ("X1", DAY, "C2", "T9", "Edge-Ring"), ("X2", None, "C2", "T9", "Edge-Ring"), ("Y", DAY, "C3", "T1", "Donut")]
    found = {r["probe_card_id"]: r for r in alerts(spark.createDataFrame(
        rows, "wafer_id string, sort_date date, probe_card_id string, tester_id string, pattern_class string")).collect()}
    assert (found["C1"]["wafers"], found["C1"]["edge_ring_rate"], found["C1"]["is_alert"]) == (10, 0.3, True)
    assert found["C1"]["edge_ring_testers"] == ["T0", "T1"] and found["C3"]["edge_ring_testers"] == []
    assert (found["C2"]["wafers"], found["C2"]["is_alert"]) == (1, False)


def test_reconciliation(spark):
    plan = [("L1", "A", 2, DAY, "AUS"), ("L1", "A", 9, DAY - dt.timedelta(1), "PNG"), ("L1", "B", 5, DAY, "AUS"), ("L2", "C", 0, DAY, "HSC"),
            ("L3", "D", 4, DAY, "HSC"), ("L1", "A", 2, DAY, "AUS")]
    sorted_ = [("A", "L1", "AUS", DAY), ("B", "L1", "PNG", DAY), ("C", "L2", "HSC", DAY), ("E", "L9", "AUS", None)]
    dies = [("A", 1, 1), ("A", 1, 2), ("A", 1, 2), ("B", 1, 1), ("C", 1, 1), ("E", 1, 1)]
    found = {r["wafer_id"]: r for r in reconcile(
        spark.createDataFrame(plan, "lot_id string, wafer_id string, dies_per_wafer_expected long, start_date date, site_planned string"),
        spark.createDataFrame(sorted_, "wafer_id string, lot_id string, site string, sort_date date"),
        spark.createDataFrame(dies, "wafer_id string, die_x int, die_y int")).collect()}
    assert {k: r["status"] for k, r in found.items()} == {
        "A": "complete", "B": "short", "C": "size_unknown", "D": "not_sorted", "E": "unplanned"}
    assert {k: r["site_moved"] for k, r in found.items()} == {"A": False, "B": True, "C": False, "D": None, "E": None}
    assert (found["A"]["dies_expected"], found["C"]["dies_expected"], found["D"]["dies_sorted"], found["E"]["lot_id"]) == (2, None, 0, "L9")
