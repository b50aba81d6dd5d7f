"""Pattern gold and summary questions against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sortfloor.plans import duckdb_sql as q, patterns, questions
from tests.compare import assert_same_rows

CASES = [
    (patterns.wafer_patterns, q.WAFER_PATTERNS, False),
    (patterns.pattern_weekly, q.PATTERN_WEEKLY, False),
    (patterns.pattern_summary, q.PATTERN_SUMMARY, False),
    (patterns.wafers_by_pattern_class, q.WAFERS_BY_PATTERN_CLASS, False),
    (patterns.edge_ring_root_cause, q.EDGE_RING_ROOT_CAUSE, True),
    (questions.fpy_by_site, q.FPY_BY_SITE, False),
    (questions.uph_by_site, q.UPH_BY_SITE, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7, abs_=1e-9, ordered=ordered)
