"""Language and toxicity models on held-out texts that the tests make up."""

import random
import re
import tracemalloc

import numpy as np

import corpus_pipeline
from sortfloor.llm import language_id, toxicity

SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "eit", "ung", "ber"], "zz": ["eau", "oux", "ille", "que"]}


def text(language, length, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[language], k=3)) for _ in range(length))


def test_languages(spark):
    rows = [(i, text(name, 5 + i % 60, i), name, 0.5) for i in range(240) for name in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.train(docs.where("doc_id < 180"), sample=90, landmarks=30)
    found = language_id.predict(docs.where("doc_id >= 180"), model).select("row.lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 57 and all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None, 0.0), (2, "12 ² !", "xx", 0.0), (3, "", "xx", 0.0), (4, "schung " * 90_000, None, 0.0)], docs.schema)
    assert [r["lang_pred"] for r in language_id.predict(odd, model).orderBy("row.doc_id").collect()] == ["und"] * 3 + ["yy"]
    strange = spark.createDataFrame([(7, "Ωρα να φύγουμε από εδώ, είπε ο γέρος στη θάλασσα.", None, 0.0), (8, "ω", None, 0.0)], docs.schema)
    assert [r["doc_id"] for r in language_id.keep_known(strange, model).collect()] == [8]
    kept = language_id.keep_known(odd, model)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [4]
    assert language_id.predict(odd, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_texts_stay_when_no_language_can_be_learned(spark):
    """Made up: a table without languages, and one where only a held-out document (id 6) names its own."""
    texts = [(1, "kato miru"), (2, None), (6, "schung"), (4, "12 !"), (5, "oux")]
    for named in ((), (6,)):
        docs = spark.createDataFrame([(i, t, "yy" if i in named else None) for i, t in texts], "doc_id long, text string, lang string")
        assert docs.where(f"lang IS NOT NULL AND NOT ({language_id.HELD_OUT})").isEmpty()
        kept = corpus_pipeline.keep_languages(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6]


def test_toxicity(spark):
    insults = ["idiot", "krumpelnase", "krumpelbein", "krumpelohr"]  # one is on the word list, the others are invented
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        words = text("xx", 30, i).split()
        if toxic:
            words[3:3] = random.Random(i).sample(insults, 2)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic string")
    known = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, known.where("doc_id < 300 OR doc_id IS NULL"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(found) == 402 and found[1000] == found[1001] < 0.5
    right = [(found[i] >= 0.5) == bool(toxic) for i, toxic in labels if i >= 300]
    assert sum(right) >= 97
    assert toxicity.score(docs, toxicity.train(docs, known.where("false"))).where("score >= 0.5").count() == 0


def test_each_text_is_sent_to_the_language_model_once(spark):
    docs = spark.createDataFrame([(1, "kato", "xx")], "doc_id long, text string, lang string")
    found = language_id.scored(docs, language_id.train(docs.where("false")))
    assert re.search(r"each\(row#\d+\)", found._jdf.queryExecution().analyzed().toString())


def test_likeness_unpacks_few_texts_at_a_time():
    """All 300 texts unpacked would take 79 MB."""
    marked = (np.random.default_rng(3).random((300, language_id.FEATURES)) < 0.01).astype(np.uint8)
    bits = [np.packbits(row).tobytes() for row in marked]
    tracemalloc.start()
    found = language_id.likeness(bits[:100], bits)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    whole = language_id.unit(marked.astype(np.float32))
    assert np.allclose(found, whole[:100] @ whole.T, atol=1e-5) and most < 60e6
