"""Silver and gold jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sortfloor.plans import clean, duckdb_sql as q, yields
from sortfloor.plans.ingest_metrics import ingest_quality_metrics
from tests.compare import assert_same_rows

CASES = [
    (clean.clean_die_results, q.CLEAN_DIE_RESULTS),
    (clean.clean_param_results, q.CLEAN_PARAM_RESULTS),
    (clean.param_baseline, q.PARAM_BASELINE),
    (clean.clean_equip_changes, q.CLEAN_EQUIP_CHANGES),
    (clean.clean_wafer_master, q.CLEAN_WAFER_MASTER),
    (clean.clean_wafer_labels, q.CLEAN_WAFER_LABELS),
    (yields.daily_test_kpis, q.DAILY_TEST_KPIS),
    (yields.weekly_bin_mix, q.WEEKLY_BIN_MIX),
    (yields.param_drift_daily, q.PARAM_DRIFT_DAILY),
    (yields.throughput_daily, q.THROUGHPUT_DAILY),
    (yields.impact_cumulative, q.IMPACT_CUMULATIVE),
    (yields.filter_bridge, q.FILTER_BRIDGE),
    (yields.counter_dies_30d, q.COUNTER_DIES_30D),
    (yields.counter_fpy_14d, q.COUNTER_FPY_14D),
    (yields.counter_retest_14d, q.COUNTER_RETEST_14D),
    (yields.counter_uph_7d, q.COUNTER_UPH_7D),
    (ingest_quality_metrics, q.INGEST_QUALITY_METRICS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)


def test_bin_mix_law(spark, sf001):
    """Top five plus Other sum to all non-pass rows of each week, site and product."""
    from pyspark.sql import functions as F

    mix = yields.weekly_bin_mix(spark, sf001)
    dies = clean.clean_die_results(spark, sf001).filter(
        F.col("week_start").isNotNull() & ~F.col("hard_bin").isin("HB_001", "HB_002"))
    left = {tuple(r[:3]): r[3] for r in mix.groupBy("week_start", "site", "product").agg(F.sum("die_count")).collect()}
    right = {tuple(r[:3]): r[3] for r in dies.groupBy("week_start", "site", "product").count().collect()}
    assert left == right
    assert mix.groupBy("week_start", "site", "product").count().agg(F.max("count")).first()[0] <= 6
