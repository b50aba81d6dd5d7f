"""Publishing: data dictionary, CSV extracts, keyed serving snapshots, row-count audit.

Files are written with Spark writers under the shared folder, so they land
on storage every executor can reach.  Only metadata (schemas) and at most
five sample rows per table ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.plans import clean, learning, models, patterns, yields
from sortfloor.plans.patterns import NO_PATTERN, gold, weekly
from sortfloor.session import new_run_dir
from sortfloor.sources.feeds import RAW_TABLES, read_raw
from sortfloor.sources.tables import job_dir, latest_version, replace_table

SAMPLE_ROWS = 5

#: The published gold tables, with the comment that readers see in the catalog and in the dictionary.
GOLD_TABLES = {
    "daily_test_kpis": (yields.daily_test_kpis, "Daily first-pass yield and retest rate by site, product and foundry, with a trailing baseline."),
    "weekly_bin_mix": (yields.weekly_bin_mix, "Weekly failing dies by hard bin: the top five of each site and product, the rest as Other."),
    "param_drift_daily": (yields.param_drift_daily, "Daily mean z-score and limit-breach rate of the monitored parameters."),
    "throughput_daily": (yields.throughput_daily, "Daily units per hour by site and product."),
    "clean_equip_changes": (clean.clean_equip_changes, "Equipment and recipe change log."),
    "impact_cumulative": (yields.impact_cumulative, "Cumulative lost dies and their cost in US dollars, by site."),
    "wafer_patterns": (patterns.wafer_patterns, "One row per wafer: equipment, yield, pattern class, likely cause and anomaly score."),
    "pattern_weekly": (patterns.pattern_weekly, "Weekly wafers by site, product and pattern class."),
    "pattern_confusion_matrix": (models.pattern_confusion_matrix, "Wafers by the engineer's pattern and the predicted one."),
    "model_metrics_table": (learning.model_metrics_table, "Quality of the models in production and of the rules."),
}


def _comments(comments: Iterable[tuple[str, str]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for name, text in comments:
        out[name] = text
    return out


def _markdown(name: str, comment: str | None, df: DataFrame) -> str:
    lines = [f"## {name}", "", comment or "", "", "| # | column | type |", "| --- | --- | --- |"]
    for i, f in enumerate(df.schema.fields, start=1):
        lines.append(f"| {i} | {f.name} | {f.dataType.simpleString()} |")
    sample = df.limit(SAMPLE_ROWS).collect()
    if sample:
        lines += ["", "| " + " | ".join(df.columns) + " |", "|" + " --- |" * len(df.columns)]
        for row in sample:
            cells = ["" if v is None else str(v).replace("|", "\\|").replace("\n", " ") for v in row]
            lines.append("| " + " | ".join(cells) + " |")
    return "\n".join(lines) + "\n"


def data_dictionary_of(spark: SparkSession, tables: Mapping[str, DataFrame],
                       comments: Iterable[tuple[str, str]] = (), out_path: str | None = None) -> DataFrame:
    """Column rows of every table; writes the markdown document when ``out_path`` is given."""
    notes = _comments(comments)
    rows = []
    docs = ["# Data dictionary", ""]
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, notes.get(name), i, f.name, f.dataType.simpleString()))
        if out_path:
            docs.append(_markdown(name, notes.get(name), df))
    if out_path:
        spark.createDataFrame([("\n".join(docs),)], "value string").coalesce(1).write.mode("overwrite").text(out_path)
    return spark.createDataFrame(
        rows, "table_name string, table_comment string, position int, column_name string, data_type string")


def name_table(spark: SparkSession, name: str, path: str, comment: str | None = None) -> None:
    """Let ``name`` in Spark's catalog stand for the written table at ``path``, with its comment.

    A name that exists moves to the new path; its columns must be the same.
    Without a comment it keeps the one it has.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, source="parquet")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS :comment", {"comment": comment})


def publish_gold(spark: SparkSession, data_dir: str, database: str = "gold") -> dict[str, DataFrame]:
    """Write the gold tables and name them, with their comments, in ``database`` of Spark's catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    written = {}
    for name, (build, comment) in GOLD_TABLES.items():
        folder = f"{job_dir(spark, 'gold', data_dir)}/{name}"
        written[name] = replace_table(build(spark, data_dir), folder)
        name_table(spark, f"{database}.{name}", latest_version(spark, folder), comment)
    return written


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and return their columns; a markdown document shows sample rows, too."""
    comments = [(name, comment) for name, (_, comment) in GOLD_TABLES.items()]
    return data_dictionary_of(spark, publish_gold(spark, data_dir), comments, f"{new_run_dir(spark, 'dictionary')}/data_dictionary.md")


CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, where=None) -> None:
    """Headed CSV with RFC-4180 quoting (quotes doubled), nulls as empty fields."""
    out = df.filter(where) if where is not None else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path)


def csv_extracts_of(spark: SparkSession, extracts: Mapping[str, tuple[DataFrame, object]], out_dir: str) -> DataFrame:
    """Write each extract and report the data lines written, read back from the files."""
    counts = []
    for name, (df, where) in extracts.items():
        path = f"{out_dir}/{name}"
        export_csv(df, path, where)
        counts.append(read_csv(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
                      .select(F.lit(name).alias("extract"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven gold tables as headed CSV; the pattern table only for patterned or anomalous wafers."""
    g = gold(spark, data_dir)
    kpis = yields.daily_test_kpis(spark, data_dir)
    extracts = {
        "daily_test_kpis": (kpis, None),
        "change_log": (clean.clean_equip_changes(spark, data_dir), None),
        "param_drift_daily": (yields.param_drift_daily(spark, data_dir), None),
        "impact_cumulative": (yields.impact(kpis), None),
        "pattern_weekly": (weekly(g.patterns), None),
        "model_metrics": (models.rule_metrics_table(g.spatial), None),
        "wafer_patterns": (g.patterns, ~F.col("pattern_class").isin(*NO_PATTERN) | F.col("is_anomalous")),
    }
    return csv_extracts_of(spark, extracts, new_run_dir(spark, "extracts"))


def key_report(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct non-null keys and keys held by more than one row."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return counted.agg(
        F.lit(name).alias("snapshot"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(non_null).cast("bigint").alias("distinct_keys"),
        F.count_if(non_null & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"))


def snapshot(df: DataFrame, path: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Replace the serving copy at ``path`` whole and report its key uniqueness."""
    return key_report(replace_table(df, path), name, keys)


def serving_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed serving copies of the wafer pattern table and the die map."""
    g = gold(spark, data_dir)
    out = job_dir(spark, "serving", data_dir)
    return snapshot(g.patterns, f"{out}/wafer_patterns", "wafer_patterns", ["wafer_id"]).unionByName(
        snapshot(g.map, f"{out}/wafer_map_dies", "wafer_map_dies", ["wafer_id", "die_x", "die_y"]))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def row_count_audit(spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Row count of each named raw table (a name given twice appears once)."""
    names = list(dict.fromkeys(tables))
    return row_counts({name: read_raw(spark, data_dir, name) for name in names})


def audit_written(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Row counts of tables written by a refresh, read back from their folders."""
    return row_counts({name: spark.read.parquet(path) for name, path in paths.items()})

