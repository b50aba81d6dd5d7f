"""Wafer geometry and feature jobs against DuckDB, plus hand-made wafer maps."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortfloor.operators.blobs import label_cells
from sortfloor.plans import duckdb_sql as q, features, geometry
from sortfloor.plans.features import WaferFeatures
from tests.compare import assert_same_rows

CASES = [
    (geometry.wafer_sort_sessions, q.WAFER_SORT_SESSIONS),
    (geometry.wafer_map_dies, q.WAFER_MAP_DIES),
    (geometry.wafer_zone_features, q.WAFER_ZONE_FEATURES),
    (geometry.ring_sector_dispersion, q.RING_SECTOR_DISPERSION),
    (geometry.clustered_fail_dies, q.CLUSTERED_FAIL_DIES),
    (geometry.cluster_shape_features, q.CLUSTER_SHAPE_FEATURES),
    (geometry.rule_pattern_class, q.RULE_PATTERN_CLASS),
    (geometry.wafer_spatial_features, q.WAFER_SPATIAL_FEATURES),
    (features.radial_profile, q.RADIAL_PROFILE),
    (features.sector_rank_features, q.SECTOR_RANK_FEATURES),
    (features.fail_blobs, q.FAIL_BLOBS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7, abs_=1e-9)


def test_label_cells_components():
    xs = np.array([0, 1, 5, 6, 6, 10])
    ys = np.array([0, 1, 5, 5, 6, 0])
    labels = label_cells(xs, ys)
    assert labels[0] == labels[1]
    assert labels[2] == labels[3] == labels[4]
    assert len({labels[0], labels[2], labels[5]}) == 3


def _disc_dies(spark, fails, radius=6, wafer="W-TEST", repeat=()):
    """A made-up full disc wafer with the given failing cells."""
    rows = []
    cx = cy = radius
    for x in range(0, 2 * radius + 1):
        for y in range(0, 2 * radius + 1):
            if (x - cx) ** 2 + (y - cy) ** 2 <= radius * radius:
                fail = (x, y) in fails
                n = 2 if (x, y) in repeat else 1
                for _ in range(n):
                    rows.append((f"{wafer}-X{x:03d}Y{y:03d}", "AUS", "TST-AUS-01", "PC-1", "H-1", wafer, "LOT-1",
                                 "F10", "MX-7", None, None, None, "SB_001", "HB_007" if fail else "HB_001",
                                 not fail, False, "TP-v1", x, y))
    schema = ("part_id string, site string, tester_id string, probe_card_id string, handler_id string, "
              "wafer_id string, lot_id string, foundry string, product string, timestamp timestamp, "
              "date date, week_start date, soft_bin string, hard_bin string, pass_flag boolean, "
              "retest_flag boolean, program_version string, die_x int, die_y int")
    return spark.createDataFrame(rows, schema)


def test_edge_ring_and_rotation(spark):
    radius = 6
    ring = {(x, y) for x in range(13) for y in range(13)
            if (radius - 1) ** 2 < (x - 6) ** 2 + (y - 6) ** 2 <= radius ** 2}
    wf = WaferFeatures(_disc_dies(spark, ring))
    cls = wf.rule_classes().first()["rule_pattern_class"]
    assert cls == "Edge-Ring"
    rotated = {(12 - y, x) for (x, y) in ring}
    wr = WaferFeatures(_disc_dies(spark, rotated))
    a = wf.zones.first().asDict()
    b = wr.zones.first().asDict()
    for k in ("n_fail", "fail_rate", "edge_fail_rate", "edge_fail_angular_conc"):
        assert a[k] == pytest.approx(b[k], abs=1e-9)
    ca = {(r.die_x, r.die_y) for r in wf.clustered.collect()}
    cb = {(r.die_x, r.die_y) for r in wr.clustered.collect()}
    assert {(12 - y, x) for (x, y) in ca} == cb
    la = wf.largest_blob.first().asDict()
    lb = wr.largest_blob.first().asDict()
    for k in la:
        if k != "wafer_id":
            assert la[k] == pytest.approx(lb[k], abs=1e-9)


def test_no_fails_and_blob_law(spark):
    wf = WaferFeatures(_disc_dies(spark, set()))
    z = wf.zones.first()
    assert z["n_fail"] == 0 and z["edge_fail_angular_conc"] is None
    assert wf.chi2.first()["spatial_chi2_ratio"] is None
    assert wf.rule_classes().first()["rule_pattern_class"] == "None"
    assert wf.blobs.count() == 0


def test_scratch_blob_shape(spark):
    diag = {(i, i) for i in range(2, 11)} | {(i + 1, i) for i in range(2, 10)}
    wf = WaferFeatures(_disc_dies(spark, diag, repeat={(4, 4)}))
    blobs = wf.blobs.collect()
    assert len(blobs) == len(diag)
    assert {b.blob_size for b in blobs} == {len(diag)}
    assert {(b.blob_x, b.blob_y) for b in blobs} == {(2, 2)}
    lb = wf.largest_blob.first()
    assert lb["cc_count_ge3"] == 1.0 and lb["cc_largest_frac"] == 1.0
    assert lb["cc_largest_elongation"] > 15
    xs = np.array([p[0] for p in sorted(diag)], dtype=float)
    ys = np.array([p[1] for p in sorted(diag)], dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(np.vstack([xs, ys])))
    main = vecs[:, np.argmax(vals)]
    proj = xs * main[0] + ys * main[1]
    assert lb["cc_largest_length"] == pytest.approx(proj.max() - proj.min(), rel=1e-9)
    assert lb["cc_largest_elongation"] == pytest.approx(vals.max() / max(vals.min(), 0.05), rel=1e-9)


def test_radial_profile_bounds(spark, sf001):
    prof = features.radial_profile(spark, sf001)
    cols = [f"radial_fr_{i}" for i in range(10)]
    bad = prof.filter(F.greatest(*cols) > 1.0).count() + prof.filter(F.least(*cols) < 0.0).count()
    assert bad == 0


def test_zone_rates_add_up(spark, sf001):
    g = geometry.geometry(spark, sf001)
    total = g.map.count()
    assert g.zones.agg(F.sum("n_dies")).first()[0] == total
    assert math.isfinite(total)


@pytest.mark.parametrize("size", [2, 3, 4])
def test_square_blobs_are_measured_along_x(spark, size):
    wf = WaferFeatures(_disc_dies(spark, {(4 + i, 3 + j) for i in range(size) for j in range(size)}))
    blob = wf.largest_blob.first()
    assert blob["cc_largest_length"] == size - 1 and blob["cc_largest_elongation"] == pytest.approx(1)
