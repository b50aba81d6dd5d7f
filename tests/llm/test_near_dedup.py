"""SimHash near-duplicates and connected components against brute force."""

import numpy as np

from sortfloor.llm import simhash_dedup
from sortfloor.llm.components import components

#: Made up for the tests: copies, near copies, empty texts, a null, and one very long text.
BASE = " ".join(f"word{i * 7 % 101}" for i in range(400))
ROWS = [(1, BASE), (2, BASE), (3, BASE + " end"), (4, "other text of few words"), (5, None), (6, ""), (7, " \n "),
        (8, "Two words"), (9, "two WORDS"), (10, "x " * 200_000), (None, BASE)]


def brute_groups(marks, distance):
    """The smallest id reachable from each (id, fingerprint)."""
    group = {i: {i} for i, _ in marks}
    for i, a in marks:
        for j, b in marks:
            if (a ^ b).bit_count() <= distance and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    return {i: min(g) for i, g in group.items()}


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame([*path, *star, (500, 500), (41, 3), (3, 41)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert len({roots[i] for i in range(42)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100] and 500 not in roots


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_of_hand_counted_texts():
    from xxhash import xxh64_intdigest

    assert simhash_dedup.simhash(None, 3) == simhash_dedup.simhash(" \t", 3) == 0
    assert simhash_dedup.simhash("One  TWO", 3) == xxh64_intdigest(b"one two", 42)
    a, b = (xxh64_intdigest(t, 42) for t in (b"a b c", b"b c d"))
    assert simhash_dedup.simhash("a b c d", 3) == a & b


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_groups(docs).collect()}
    marks = [(i, simhash_dedup.simhash(t, 3)) for i, t in ROWS if i is not None]
    assert {i: c for i, (_, c) in found.items() if i is not None} == brute_groups(marks, 3)
    assert found[5][1] == found[7][1] == 5 and found[9][1] == 8


def test_large_buckets_are_split_exactly(spark, monkeypatch):
    """With buckets of 64 fingerprints, dense clusters need several rounds and still lose no link."""
    monkeypatch.setattr(simhash_dedup, "BUCKET", 64)
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**63, 3)
    marks = {int(c) ^ sum(1 << int(b) for b in random.choice(64, 3, replace=False)) for c in centres for _ in range(120)}
    marks = [(i, m) for i, m in enumerate(sorted(marks))]
    rows = spark.createDataFrame([(i, int(np.uint64(m).view(np.int64))) for i, m in marks], "doc_id long, fingerprint long")
    task = simhash_dedup.compare_buckets(3)  # the bucket size is read inside the task, so it is run here
    import pyarrow as pa
    table = simhash_dedup.deletion_variants(rows.selectExpr("fingerprint", "0L AS mask", "0L AS low", "64L AS width"))
    links = set()
    for _ in range(4):
        found = sorted(map(tuple, table.collect()), key=lambda r: (r[1], r[0] & r[1]))
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found[at:at + 999])], names=table.columns)
                   for at in range(0, len(found), 999)]
        out = [r for b in task(iter(batches)) for r in b.to_pylist()]
        links |= {(r["fingerprint"], r["other"]) for r in out if r["other"] is not None}
        large = {(r["fingerprint"], r["mask"], r["low"], r["width"]) for r in out if r["other"] is None}
        if not large or min(r[3] for r in large) < 8:
            break
        table = simhash_dedup.deletion_variants(spark.createDataFrame(sorted(large), "fingerprint long, mask long, low long, width long"))
    whole = lambda v: int(np.int64(v).view(np.uint64))
    number = {m: i for i, m in marks}
    group = {i: i for i, _ in marks}
    for a, b in sorted((number[whole(a)], number[whole(b)]) for a, b in links):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    assert group == brute_groups(marks, 3)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, component_id int")
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    groups = brute_groups([(i, simhash_dedup.simhash(t, 3)) for i, t in ROWS if i is not None], 3)
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(groups.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash_dedup.drop_near_copies(docs.where("false")).count() == 0
