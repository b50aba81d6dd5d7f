"""Fingerprints, repeated strings and shared passages against brute force."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np

from sortfloor.llm import fingerprints, substring_dedup
from sortfloor.llm.fingerprints import Fingerprint

PICK = random.Random(11)


def words(n):
    return [f"w{PICK.randrange(10**6)}" for _ in range(n)]


def test_fingerprints_add_and_subtract():
    a, b, c = (" ".join(words(50)) for _ in "abc")
    whole = Fingerprint.of([a, b, c])
    assert str(whole) == str(Fingerprint.of([c, a, b])) == str(Fingerprint.of([a, c]) + Fingerprint.of([b]))
    assert str(whole - Fingerprint.of([b])) == str(Fingerprint.of([a, c])) != str(whole)
    assert str(Fingerprint.parse(str(whole))) == str(whole)
    assert whole.likeness(whole) == 1 and 0.6 < whole.likeness(Fingerprint.of([a, b])) < 0.95
    assert whole.likeness(Fingerprint.of([" ".join(words(150))])) < 0.4


def test_likeness_of_long_repetitive_texts(spark):
    """Sums of many equal shingles must not wrap."""
    rows = spark.createDataFrame([(i, "same " * n) for i, n in enumerate((40_000, 20_000, 10_000, 70_000))] + [(9, None)], "doc_id long, text string")
    marks = [Fingerprint.parse(r["fingerprint"]) for r in fingerprints.fingerprinted(rows).orderBy("doc_id").collect()]
    assert all(a.likeness(b) > 0.99 for a in marks[:4] for b in marks[:4]) and marks[4].likeness(marks[0]) == 0


def test_repeated_strings_equal_brute_force(spark):
    """Made up: a shared passage, a copy, a text that repeats itself, one letter many times, short, empty and null texts."""
    shared = " ".join(words(40))
    texts = [(1, "a " + shared + " b"), (2, " ".join(words(60)) + shared + "é" * 50), (3, " ".join(words(80))), (4, None), (5, "short"), (6, ""),
             (7, "z" * 3000), (8, shared[:150]), (9, "ab" * 150 + " ".join(words(50))), (10, "same" * 100), (11, "same" * 100), (None, shared)]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, start int")
    found = {r["doc_id"]: r for r in substring_dedup.drop_repeats(docs).collect()}
    data = {i: (t or "").encode() for i, t in texts}
    count = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        row = found[doc_id]
        assert (bytes(row["kept"]), row["n_removed"], row["n_spans"]) == (left, sum(gone), spans), doc_id
        assert row["kept_sha256"] == sha256(left).hexdigest()
    assert substring_dedup.drop_repeats(docs.where("false")).count() == 0


def test_repeated_windows_of_any_length():
    """Made up: short strings of few letters, so that most windows repeat, within a string and at its end."""
    for window in range(1, 21):
        for _ in range(20):
            strings = ["".join(PICK.choices("abé"[:PICK.randrange(1, 4)], k=PICK.randrange(40))).encode() for _ in range(PICK.randrange(1, 9))]
            count = Counter(s[i:i + window] for s in strings for i in range(len(s) - window + 1))
            found = substring_dedup.repeated_windows(strings, np.ones(len(strings), int), window)
            assert [f.tolist() for f in found] == [[count[s[i:i + window]] > 1 for i in range(len(s) - window + 1)] for s in strings]
