"""Exact de-duplication: which copy stays, and what the index remembers."""

import tempfile
from hashlib import sha256

from sortfloor.llm import exact_dedup

#: Made up for the tests: copies, empty and null texts, a row repeated whole, a row without id, and a long text.
ROWS = [(1, "a"), (5, "a"), (3, "a"), (2, None), (4, ""), (6, "b"), (6, "b"), (None, "a"), (None, "c"), (9, "x" * 300_000), (8, "A")]


def docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, 7, "k") for i, t in rows], "doc_id long, text string, digest int, keep_id string")


def index(spark):
    return exact_dedup.DigestIndex(spark, tempfile.mkdtemp(prefix="digests-") + "/index", buckets=4)


def test_the_largest_id_of_each_text_stays(spark):
    found = exact_dedup.find_copies(docs(spark), index(spark)).collect()
    assert len(found) == len(ROWS)
    for i, text in ROWS:
        same = [j for j, t in ROWS if (t or "") == (text or "")]
        row = next(r for r in found if r["doc_id"] == i and bytes(r["digest"]) == sha256((text or "").encode()).digest())
        assert row["copies"] == len(same)
        assert row["keep_id"] == max((j for j in same if j is not None), default=None)


def test_texts_that_fill_the_table_are_looked_up_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 0.2)
    assert {r["copies"] for r in exact_dedup.find_copies(docs(spark), index(spark)).where("keep_id = 5").collect()} == {4}


def test_one_row_of_each_text_is_kept_with_its_columns(spark):
    kept = exact_dedup.drop_copies(docs(spark), index(spark))
    assert kept.columns == docs(spark).columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(5, "a"), (4, ""), (6, "b"), (0, "c"), (9, "x" * 300_000), (8, "A")])


def test_the_index_goes_on_with_the_next_batch(spark):
    own = index(spark)
    exact_dedup.find_copies(docs(spark, [(1, "a"), (2, "b")]), own)
    size = own.rows().count()
    assert [r["doc_id"] for r in exact_dedup.drop_copies(docs(spark, [(7, "a"), (8, "new")]), own).collect()] == [8]
    assert own.rows().count() == size + 1
    assert exact_dedup.drop_copies(docs(spark, []), own).count() == 0


def test_a_small_batch_does_not_broadcast_the_index(spark, monkeypatch):
    own, sizes = index(spark), []
    exact_dedup.find_copies(docs(spark, [(i, f"old {i // 2}") for i in range(100)]), own)
    broadcast = exact_dedup.F.broadcast
    monkeypatch.setattr(exact_dedup.F, "broadcast", lambda rows: sizes.append(rows.count()) or broadcast(rows))
    found = exact_dedup.find_copies(docs(spark, [(200, "old 3"), (201, "new"), (202, "new")]), own).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["copies"]) for r in found) == [(200, 7, 2), (201, 202, 2), (202, 202, 2)]
    assert sizes and max(sizes) <= 2
