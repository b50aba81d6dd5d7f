"""Source mixing: targets, words taken, and the mixed texts."""

import re

from sortfloor.llm.mixing import SourceMix, source_targets

#: Made up for the tests: sources of different size, one null, texts with odd spaces, empty and null ones.
ROWS = [(i, " ".join(f"{s}{i}w{j}" for j in range(n)) + " \n\t", s) for i, (s, n) in enumerate(
    [("a", 900), ("a", 40), ("a", 1), ("b", 300), ("b", 301), ("c", 2000), (None, 5), (None, 6)])]
ROWS += [(100, None, "a"), (101, " \n", "b"), (102, "", "d"), (None, "no id here", "c")]


def docs(spark):
    return spark.createDataFrame([(*r, 1, 2) for r in ROWS], "doc_id long, text string, source string, size int, start int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    rest = 1.5 * 2100 - 20 - 180  # a and null give all they can
    assert found["a"] == 20 and found[None] == 180
    assert abs(found["b"] - rest / 3) < 1e-6 and abs(found["c"] - rest * 2 / 3) < 1e-6


def test_sources_meet_their_targets_and_no_document_exceeds_twice_its_size(spark):
    mix = SourceMix(docs(spark), block_words=16, shard_blocks=10)
    taken = {r["doc_id"]: r for r in mix.taken().collect()}
    assert len(taken) == len(ROWS)
    assert all(r["size"] == len(words(t)) and r["taken"] <= 2 * r["size"] for i, t, _ in ROWS for r in [taken[i]])
    for row in mix.targets.collect():
        assert abs(sum(r["taken"] for r in taken.values() if r["source"] == row["source"]) - row["target"]) <= 1
    again = SourceMix(docs(spark).repartition(3), block_words=16, shard_blocks=10)
    assert {r["doc_id"]: r["taken"] for r in again.taken().collect()} == {i: r["taken"] for i, r in taken.items()}
    texts = [(r["doc_id"], words(r["text"])) for r in mix.documents().collect()]
    own = {i: set(words(t)) for i, t, _ in ROWS}
    assert all(set(w) <= own[i] for i, w in texts)
    assert {i: sum(len(w) for j, w in texts if j == i) for i in own} == {i: r["taken"] for i, r in taken.items()}


def test_no_documents(spark):
    mix = SourceMix(docs(spark).where("false"))
    assert mix.taken().count() == mix.documents().count() == 0
