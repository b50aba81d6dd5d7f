"""Impact of equipment changes against a plain join of all dies with all changes."""

import datetime as dt

from sortfloor.plans import changes, duckdb_sql as q
from tests.compare import assert_same_rows


def test_matches_duckdb(spark, sf001):
    sql = f"WITH clean_die_results AS ({q.CLEAN_DIE_RESULTS}), clean_equip_changes AS ({q.CLEAN_EQUIP_CHANGES}) SELECT * FROM ({changes.CHANGE_IMPACT_SQL})"
    assert_same_rows(changes.equipment_change_impact(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)


def test_windows_scope_and_ties(spark):
    at = dt.datetime(2025, 8, 10, 12)
    hours = lambda h: at + dt.timedelta(hours=h)
    tuples = [(at, "AUS", "T1", "recipe", " Global", "E1", None), (at, "AUS", "T1", "recipe", "mx-7 ", "E2", "x"), (None, "AUS", "T1", "recipe", "global", "E3", "x"),
              (at, "AUS", "T9", "recipe", "global", "E4", "x"), (hours(1), "AUS", "T1", "recipe", "global", "E5", "x")]
    log = spark.createDataFrame([*tuples, tuples[0]], "change_time timestamp, site string, tester_id string, change_type string, scope string, ecr_id string, details string")
    die = lambda h, bin_, product="MX-7", retest=False, tester="T1": (tester, hours(h), product, bin_, bin_ == "HB_001", retest)
    dies = spark.createDataFrame([
        die(-168, "HB_001"), die(-168.001, "HB_009"), die(-1, "HB_001", retest=True), die(-1, "HB_001", "RF-22"), die(-1, "HB_001"),
        die(0, "HB_022"), die(0, "HB_021"), die(167.999, "HB_001"), die(168, "HB_009"), die(3, "HB_001", tester="T2"),
    ], "tester_id string, timestamp timestamp, product string, hard_bin string, pass_flag boolean, retest_flag boolean")
    found = {r["ecr_id"]: tuple(r)[7:] for r in changes.change_impact(log, dies).collect()}
    assert found["E1"] == (4, 3, 3 / 4, 1 / 3, 1 / 3 - 3 / 4, "HB_021")
    assert found["E2"] == (3, 3, 2 / 3, 1 / 3, 1 / 3 - 2 / 3, "HB_021")
    assert found["E4"] == (0, 0, None, None, None, None)
    assert found["E5"][:2] == (5, 2) and found["E5"][5] == "HB_009" and len(found) == 4
