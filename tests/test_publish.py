"""Published tables: comments in the catalog, and the dictionary of their columns."""

import uuid

from sortfloor.plans import publish


def test_named_table_follows_its_newest_version_and_comment(spark, scratch):
    name = f"t_{uuid.uuid4().hex}"
    for i, comment in enumerate(["first", "it's \"the\" last\nline", None]):
        spark.range(i + 1).write.parquet(f"{scratch}/{i}")
        publish.name_table(spark, name, f"{scratch}/{i}", comment)
        assert spark.table(name).count() == i + 1
    assert spark.catalog.getTable(name).description == "it's \"the\" last\nline"
    spark.sql(f"DROP TABLE {name}")


def test_last_comment_of_a_table_counts(spark):
    found = publish.data_dictionary_of(spark, {"a": spark.range(1), "b": spark.range(1)}, [("a", "old"), ("a", "new")]).collect()
    assert [tuple(r) for r in found] == [("a", "new", 1, "id", "bigint"), ("b", None, 1, "id", "bigint")]


def test_gold_tables_are_stored_with_comments(spark, sf0001):
    found = publish.data_dictionary(spark, sf0001).collect()
    assert {r["table_name"] for r in found} == set(publish.GOLD_TABLES) and all(r["table_comment"] for r in found)
    for name, (_, comment) in publish.GOLD_TABLES.items():
        assert spark.catalog.getTable(f"gold.{name}").description == comment
        columns = [(r["column_name"], r["data_type"]) for r in sorted((r for r in found if r["table_name"] == name), key=lambda r: r["position"])]
        assert columns == spark.table(f"gold.{name}").dtypes
