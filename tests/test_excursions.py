"""Excursions of testers against a plain loop over each series."""

import datetime as dt
import math
import random
from collections import defaultdict

from sortfloor.plans import excursions as ex

START = dt.datetime(2025, 7, 1)
MEASURES = "wafer_id string, tester_id string, product string, sort_start timestamp, measure string, x double"


def looped(rows, slack=0.5, alarm=5.0):
    """The same excursions, one wafer after the other."""
    values, series, found = defaultdict(list), defaultdict(list), set()
    for wafer, tester, product, at, measure, x in rows:
        values[product, measure].append(x)
        series[tester, product, measure].append((at, wafer, x))
    for (tester, product, measure), wafers in series.items():
        xs = values[product, measure]
        mean = math.fsum(xs) / len(xs)
        std = math.sqrt(math.fsum((x - mean) ** 2 for x in xs) / len(xs))
        if min(xs) == max(xs):
            continue
        for direction, sign in (("up", 1), ("down", -1)):
            s, run = 0.0, []
            for at, wafer, x in [*sorted(wafers), (None, None, None)]:
                s = max(0.0, s + sign * (x - mean) / std - slack) if at else 0.0
                if s > 0:
                    run.append((at, wafer, s))
                    continue
                if run and max(r[2] for r in run) > alarm:
                    found.add((tester, product, measure, direction, run[0][1], run[0][0], next(r[0] for r in run if r[2] > alarm), run[-1][0],
                               len(run), round(max(r[2] for r in run), 6)))
                run = []
    return found


def collected(df):
    return {(*tuple(r)[:-1], round(r["peak"], 6)) for r in df.collect()}


def test_equals_a_loop_over_each_series(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        tester, product = rng.choice(["T1", "T1", "T1", "T2"]), rng.choice(["A", "B"])
        at = START + dt.timedelta(hours=rng.randrange(24 * 40))  # many wafers start at the same time
        usual = {("T1", 10): 0.7, ("T1", 25): 0.98, ("T2", 30): 0.7}.get((tester, (at - START).days // 5 * 5), 0.9)
        rows.append((f"W{i:05}", tester, product, at, "yield", rng.gauss(usual, 0.05)))
    rows += [(f"W{i:05}", "T1", "A", START, "PT_1", 2.5) for i in range(9)]  # no spread, so no excursion
    found = collected(ex.excursions(spark.createDataFrame(rows, MEASURES)))
    assert found == looped(rows) and {f[3] for f in found} == {"up", "down"}


def test_measures_leave_out_wafers_without_start_and_values_that_are_not_finite(spark):
    sessions = spark.createDataFrame([("W1", "T1", "A", START, 3, 4), ("W2", "T1", "A", None, 4, 4)],
                                     "wafer_id string, tester_id string, product string, sort_start timestamp, dies_pass long, dies_tested long")
    params = spark.createDataFrame([("W1", "P1", 1.0), ("W1", "P1", 2.0), ("W1", "P2", float("inf")), ("W1", "P3", None), ("W1", "P4", float("nan")),
                                    ("W2", "P1", 1.0), ("W3", "P1", 1.0)], "wafer_id string, param_code string, value double")
    found = ex.wafer_measures(sessions, params)
    assert {(r["wafer_id"], r["measure"], r["x"]) for r in found.collect()} == {("W1", "yield", 0.75), ("W1", "P1", 1.5)}
    assert ex.excursions(found.limit(0)).count() == 0


def test_given_tables(spark, sf001):
    rows = [tuple(r) for r in ex.wafer_measures(ex.geometry(spark, sf001).sessions, ex.param_joined(spark, sf001)).select(
        "wafer_id", "tester_id", "product", "sort_start", "measure", "x").collect()]
    found = collected(ex.drift_excursions(spark, sf001))
    assert found == looped(rows) and found
