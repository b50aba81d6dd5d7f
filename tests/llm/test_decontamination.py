"""Benchmark windows in documents, against a plain search over lists of words.

All texts are made up for the tests.
"""

import random
import re

from sortfloor.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, n=10):
    """Number of words, the set of those hit, and the items, by trying every window at every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        its = words(item)
        for at in range(max(1, len(its) - n + 1) if its else 0):
            window = its[at:at + n]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item_id is None else str(item_id))
    return len(own), hit, sorted(found)


def made_up():
    pick = random.Random(3)
    some = lambda n, among: " ".join(pick.choices(among, k=n))
    vocabulary = ["Ada", "béla", "c3", "don't", "e", "漢字", "fünf", "g"]
    items = [(i, some(pick.randint(10, 30), vocabulary)) for i in range(12)]
    items += [(12, "Only three words"), (13, None), (14, " .,! "), (15, items[3][1]), (None, "one two three four five six seven eight nine ten")]
    docs = [(i, some(pick.randint(0, 60), vocabulary[:3]), "x") for i in range(40)]
    for i in range(40, 80):
        its = items[i % 12][1].split()
        at = pick.randint(0, max(0, len(its) - 12))
        docs.append((i, f"{some(5, vocabulary)}. {'  '.join(its[at:at + pick.randint(5, 20)]).replace('g', 'G')}, {some(4, vocabulary)}", None))
    docs += [(80, None, "x"), (81, "", None), (82, "only: THREE\x00words", None), (82, "only: THREE\x00words", None), (None, items[0][1], None),
             (83, f"{'far ' * 200_000}{items[5][1]} {'away ' * 90_000}", None), (84, "only three", None), (85, "words only three", None)]
    return docs, items


def test_hits_equal_a_plain_search(spark):
    docs, items = made_up()
    rows = spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i or -1, *expected(text, items)) for i, text, _ in docs if i != 83)
    assert sum(bool(w[2]) for w in want) > 20 and sum(not w[2] for w in want) > 20
    for part_chars in (10**7, 300):  # in one broadcast, and dealt into several
        found = decontamination.find(rows, benchmark, part_chars=part_chars).select("row.doc_id", "n_words", "runs", "items").collect()
        got = sorted((r["doc_id"] or -1, r["n_words"], {w for run in r["runs"] for w in range(run["first"], run["last"] + 1)}, r["items"]) for r in found)
        assert [g for g in got if g[0] != 83] == want
        long = next(g for g in got if g[0] == 83)
        size = len(words(items[5][1]))
        assert long[1:3] == (290_000 + size, set(range(200_000, 200_000 + size))) and "5" in long[3]


def test_passages_are_cut_out(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, f"It began: {item}! é And then it went on for quite a while, about other things.", 7), (2, item, 7),
                                  (3, "Nothing here.", 7), (4, None, 7), (5, "", 7)], "doc_id long, text string, runs int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.remove(docs, benchmark).collect()}
    assert kept == {1: "It began: ! é And then it went on for quite a while, about other things.", 3: "Nothing here.", 4: None, 5: ""}
    assert decontamination.remove(docs, benchmark).columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontamination.find(docs, benchmark.where("false")).select("items").first()[0] == []
    assert decontamination.find(docs.where("false"), benchmark).count() == 0
