"""The current die map against a plain search for the newest row, for several orders of arrival."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sortfloor.plans.clean import clean_die_results
from sortfloor.streaming.current_die_map import CurrentDieMap, current_die_map

ORDER = ("timestamp", "part_id", "hard_bin", "soft_bin", "pass_flag", "retest_flag")


def newest_rows(dies):
    best = {}
    for r in dies.collect():
        key = (r["wafer_id"], r["die_x"], r["die_y"])
        rank = tuple((r[c] is not None, r[c]) if r[c] is not None else (False,) for c in ORDER)
        if key not in best or rank > best[key][0]:
            best[key] = rank, (*key, r["part_id"], r["timestamp"], r["hard_bin"], r["soft_bin"], r["pass_flag"], r["retest_flag"],
                               "Pass" if r["pass_flag"] else r["hard_bin"])
    return {row for _, row in best.values()}


@pytest.mark.parametrize("merge_after", [2, 100])
def test_order_restarts_and_resent_files_change_nothing(spark, sf0001, scratch, merge_after):
    expected = newest_rows(clean_die_results(spark, sf0001))
    rows = pq.read_table(os.path.join(sf0001, "die_results.parquet"))
    order = list(range(len(rows)))
    random.Random(merge_after).shuffle(order)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = [rows.take(pa.array(order[i::4])) for i in range(4)]
    for i, part in enumerate([*parts, parts[1]]):  # the last file was sent before
        pq.write_table(part, os.path.join(landing, f"die_results-{i}.parquet"))
        if i in (1, 4):
            job = CurrentDieMap(spark, os.path.join(scratch, "map"), merge_after)
            job.run(landing, max_files_per_trigger=1)
    found = [tuple(r) for r in job.table().collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert (job._merged_to()[1] >= 0) == (merge_after == 2)
    job.run(landing)
    assert {tuple(r) for r in job.table().collect()} == expected


def test_no_files(spark, scratch):
    assert current_die_map(spark, scratch).count() == 0
