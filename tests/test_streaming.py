"""Stream ingest, incremental KPIs and the disposition state stream: restarts and arrival order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sortfloor.plans import dispositions, yields
from sortfloor.plans.ingest_metrics import ingest_quality_metrics
from sortfloor.sources.feeds import read_raw
from sortfloor.streaming.dispositions_stream import LatestDispositionStream, latest_disposition_stream
from sortfloor.streaming.incremental_kpis import IncrementalKpis


def _split_feed(spark, src_dir, feed, dest, parts):
    """Write ``feed`` of ``src_dir`` as ``parts`` files, returned in a shuffled arrival order."""
    df = read_raw(spark, src_dir, feed).withColumn("_part", F.xxhash64(F.monotonically_increasing_id()) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"staging-{feed}-{i}")
        df.filter(F.abs(F.col("_part")) == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths[::-1]


def _land(path, landing, feed, i):
    """Move one staged part file into the landing folder under the feed's file name."""
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(landing, f"{feed}-{i:03d}.parquet"))


def test_incremental_kpis_equal_batch(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _split_feed(spark, sf001, "die_results", scratch, 3)
    job = IncrementalKpis(spark, os.path.join(scratch, "kpis"))
    for i, p in enumerate(parts):
        _land(p, landing, "die_results", i)
        job.run(landing, max_files_per_trigger=1)
    job.run(landing)
    got = job.table()
    want = yields.daily_test_kpis(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_disposition_stream_equals_batch(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _split_feed(spark, sf001, "dispositions", scratch, 3)
    from sortfloor.plans.patterns import gold

    job = LatestDispositionStream(spark, os.path.join(scratch, "state"), gold(spark, sf001).patterns)
    for i, p in enumerate(parts):
        _land(p, landing, "dispositions", i)
        job.run(landing, max_files_per_trigger=1)
    got = job.table()
    want = dispositions.latest_disposition_per_wafer(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_dispositions_that_come_before_their_wafer(spark, sf0001, scratch):
    """The wafers of the first run are known only to the second one."""
    from sortfloor.plans.patterns import gold

    patterns = gold(spark, sf0001).patterns
    want = dispositions.latest_disposition_per_wafer(spark, sf0001)
    root = os.path.join(scratch, "state")
    early = LatestDispositionStream(spark, root, patterns.where("false"))
    early.run(sf0001)
    assert early.table().count() == 0 < want.count()
    late = LatestDispositionStream(spark, root, patterns)
    late.run(sf0001)
    assert sorted(late.table().collect()) == sorted(want.collect())


def test_no_disposition_yet(spark, sf0001, scratch):
    from sortfloor.plans.patterns import gold

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    job = LatestDispositionStream(spark, os.path.join(scratch, "state"), gold(spark, sf0001).patterns)
    job.run(landing)
    assert job.table().collect() == []
