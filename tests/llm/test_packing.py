"""Packing: every token once, all capacities kept, and few sequences."""

import os

import numpy as np
import pytest

from sortfloor.llm import packing

#: Made up for the tests: short, empty, null and long texts, repeated rows, long runs of spaces, and a special token's text.
ROWS = [(1, "hello world"), (2, ""), (3, None), (4, "many words " * 3000), (5, "one\n\n  two"), (5, "one\n\n  two"), (None, "<|endoftext|>"),
        (7, " " * 30_000 + "x"), (8, "é漢字 \x85 a")] + [(i, "word " * (i * 7 % 400)) for i in range(20, 60)]


def test_sequences_hold_all_tokens(spark):
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, ids int")
    tokenizer = packing.sturdy_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    rows = packing.pack(docs.coalesce(1)).collect()
    parts = []
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] <= 2048 and len({r["sequence_id"] for r in rows}) == len(rows)
        at = 0
        for p in row["pieces"]:
            assert p["offset"] == at
            parts.append((p["doc_id"] or 0, p["start"], ids[at:at + p["length"]].tolist()))
            at += p["length"]
        assert at == len(ids)
    expected = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in ROWS)
    assert sorted(sum((p[2] for p in parts), [])) == sorted(sum((ids for _, ids in expected), []))
    for doc_id in (1, 4, 7, 8):
        assert sum((p[2] for p in sorted(parts) if p[0] == doc_id), []) == dict(expected)[doc_id]
    assert len(rows) <= -(-sum(len(ids) for _, ids in expected) // 2048) + 1
    assert packing.pack(docs.where("false")).count() == 0


@pytest.mark.parametrize("capacity", [(100, 100, 10**6), (100, 3, 10**6), (100, 100, 4000)])
def test_every_capacity_is_kept(capacity):
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    place = packing.best_fit(lengths, capacity, (1.0, 0.1, 0.1))
    for used, most in zip((lengths, np.ones(500), lengths**2), capacity):
        assert np.bincount(place, weights=used).max() <= most


def test_few_sequences_from_many_tasks(spark):
    """Each task has too little to fill its sequences."""
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 900)) for i in range(300)], "doc_id long, text string").repartition(40)
    rows = packing.pack(docs).select("sequence_id", "n_tokens").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows) <= sum(r["n_tokens"] for r in rows) / 2048 + 2


def test_special_token_has_its_own_id():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    assert 50256 in packing.token_ids(vocabulary, "one <|endoftext|> two") and 50256 not in packing.token_ids(vocabulary, "one <|endoftex|> two")


def test_plain_texts_do_not_load_the_slow_tokenizer():
    for kept in (packing.sturdy_tokenizer, packing.special_token):
        kept.cache_clear()
    packing.token_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"), "one two")
    assert packing.sturdy_tokenizer.cache_info().currsize == 0
