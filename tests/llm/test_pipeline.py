"""All stages of the corpus pipeline, one after another, on documents that the test makes up."""

import random

import corpus_pipeline


def test_all_stages(spark, scratch):
    pick = random.Random(5)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "eit", "ung", "ber"], "zz": ["eau", "oux", "ille", "que"]}
    text = lambda lang, n: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 40 + i), lang, f"s{i % 3}") for i in range(60) for lang in [("xx", "yy", "zz")[i // 3 % 3]]]
    rows += [(100 + i, rows[4][1], "yy", None) for i in range(20)]  # copies
    near = text("xx", 300)
    rows += [(200, near, "xx", "s1"), (201, near + " end", "xx", "s1")]
    rows += [(300, None, None, None), (301, "", "xx", "s0"), (302, "12 34 !", None, "s1"), (303, "Ωρα να φύγουμε από εδώ, είπε ο γέρος στη θάλασσα.", None, "s2")]
    rows += [(400, text("yy", 30_000), "yy", "s2"), (59, rows[59][1], "yy", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch), "stage")
        assert kept.schema.names == docs.schema.names
        ids[name] = {r["doc_id"] for r in kept.select("doc_id").collect()}
    languages, exact, near, mixed = ids.values()
    everything = {r[0] for r in rows}
    assert languages == everything - {300, 301, 302, 303}
    assert exact == languages - {4, *range(100, 119)}
    assert exact - near == {201} and mixed <= near
    assert kept.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.selectExpr("explode(pieces.doc_id) AS doc_id").distinct().collect()} == mixed
    assert packed.where("n_tokens > 2048").count() == 0
    docs.where("false").write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
