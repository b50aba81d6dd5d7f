"""Parameter maps against DuckDB, and the review backlog on a few rows made up for the test."""

import datetime as dt

from sortfloor.plans import dispositions


def test_backlog(spark):
    end = dt.datetime(2025, 8, 1, 12)
    later = lambda h: end + dt.timedelta(hours=h)
    patterns = spark.createDataFrame(
        [("a", "AUS", "Donut", False), ("a", "AUS", "Donut", False), ("b", "AUS", "Donut", False), ("c", "AUS", "Donut", True), ("d", "AUS", "None", True),
         ("e", "AUS", "None", False), ("f", "AUS", "Donut", False)], "wafer_id string, site string, pattern_class string, is_anomalous boolean")
    sessions = spark.createDataFrame([(w, None if w == "f" else end) for w in "abcdef"], "wafer_id string, sort_end timestamp")
    events = [(2, "a", "RELEASE", later(9)), (1, "a", "HOLD", later(1)), (3, "b", "HOLD", later(-2.5)), (4, "e", "SCRAP", later(1)), (5, "f", "SCRAP", later(1))]
    accepted = spark.createDataFrame([(i, w, d, None, "x", t) for i, w, d, t in events],
                                     "id long, wafer_id string, disposition string, note string, entered_by string, entered_at timestamp")
    found = {r["pattern_class"]: tuple(r)[2:] for r in dispositions.backlog(patterns, sessions, accepted).collect()}
    assert found == {"Donut": (4, 1, 1, 0, 1, 1, -0.75), "None": (1, 1, 0, 0, 0, 0, None)}
