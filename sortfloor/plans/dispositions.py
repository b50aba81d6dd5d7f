"""Operator dispositions: validation, append-only log, latest status, review queue, detail views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators.latest import latest_per_key
from sortfloor.plans.patterns import NO_PATTERN, PatternGold, gold
from sortfloor.sources.feeds import read_raw
from sortfloor.sources.storage import path_exists
from sortfloor.sources.tables import job_dir

# Disposition values an operator may record (exact text).
DISPOSITIONS = ("HOLD", "REPROBE", "RELEASE", "SCRAP")
NOTE_CHARS = 1000
QUEUE_LIMIT = 300

ACCEPTED_COLUMNS = ("id", "wafer_id", "disposition", "note", "entered_by", "entered_at",
                    "pattern_class", "tester_id", "probe_card_id")
QUEUE_COLUMNS = ("wafer_id", "lot_id", "site", "product", "tester_id", "probe_card_id", "sort_date",
                 "pattern_class", "likely_cause", "wafer_yield", "edge_fail_rate", "pattern_confidence",
                 "anomaly_score", "is_anomalous")
DETAIL_COLUMNS = ("wafer_id", "lot_id", "site", "product", "foundry", "tester_id", "probe_card_id",
                  "handler_id", "sort_date", "pattern_class", "likely_cause", "reviewed_pattern",
                  "dies_tested", "dies_pass", "wafer_yield", "edge_fail_rate", "center_fail_rate",
                  "pattern_confidence", "anomaly_score", "is_anomalous", "rule_pattern_class")


def wafer_lookup(patterns: DataFrame) -> DataFrame:
    """One row per wafer with the columns a disposition copies (equal on all its rows)."""
    return patterns.groupBy("wafer_id").agg(
        F.first("pattern_class").alias("pattern_class"),
        F.first("tester_id").alias("tester_id"),
        F.first("probe_card_id").alias("probe_card_id"))


def valid_value() -> F.Column:
    """Whether an event's disposition is one that operators may record."""
    return F.coalesce(F.col("disposition").isin(*DISPOSITIONS), F.lit(False))


def kept_note() -> F.Column:
    return F.nullif(F.substring(F.col("note"), 1, NOTE_CHARS), F.lit("")).alias("note")


def validate(events: DataFrame, patterns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (accepted and enriched, rejected with a reason)."""
    lookup = wafer_lookup(patterns).withColumn("_known", F.lit(True))
    j = events.join(lookup, "wafer_id", "left")
    known = F.col("_known").isNotNull()
    accepted = (j.filter(valid_value() & known)
                .select("id", "wafer_id", "disposition", kept_note(), "entered_by", "entered_at",
                        "pattern_class", "tester_id", "probe_card_id"))
    reason = F.when(~valid_value(), F.lit("invalid_disposition")).otherwise(F.lit("unknown_wafer"))
    rejected = (j.filter(~(valid_value() & known))
                .select(*[c for c in events.columns], reason.alias("reason")))
    return accepted, rejected


def append_new(df: DataFrame, path: str, key: str = "id") -> None:
    """Append rows whose ``key`` is not yet in the table at ``path``.

    Re-running with the same events appends nothing, so a retried or
    restarted job never writes an event twice.
    """
    spark = df.sparkSession
    new = df
    if path_exists(spark, path):
        new = df.join(spark.read.parquet(path).select(key), key, "left_anti")
    new.write.mode("append").parquet(path)


def record(events: DataFrame, patterns: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate events and append accepted ones to ``out_dir``/accepted, rejected ones aside."""
    accepted, rejected = validate(events, patterns)
    append_new(accepted, f"{out_dir}/accepted")
    append_new(rejected, f"{out_dir}/rejected")
    spark = events.sparkSession
    return spark.read.parquet(f"{out_dir}/accepted"), spark.read.parquet(f"{out_dir}/rejected")


def record_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and append the disposition events; returns the accepted log."""
    g = gold(spark, data_dir)
    accepted, _ = record(read_raw(spark, data_dir, "dispositions"), g.patterns,
                         job_dir(spark, "dispositions", data_dir))
    return accepted.select(*ACCEPTED_COLUMNS)


def accepted_events(spark: SparkSession, data_dir: str, g: PatternGold | None = None) -> DataFrame:
    """Accepted, enriched events without writing them (for read-only views)."""
    g = g or gold(spark, data_dir)
    return validate(read_raw(spark, data_dir, "dispositions"), g.patterns)[0]


LATEST_COLUMNS = ("id", "disposition", "note", "entered_by", "entered_at")


def latest_of(accepted: DataFrame) -> DataFrame:
    return latest_per_key(accepted, "wafer_id", ("entered_at", "id"), LATEST_COLUMNS)


def latest_disposition_per_wafer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest accepted disposition of each wafer (greatest entered_at, then id)."""
    return latest_of(accepted_events(spark, data_dir))


def queue(patterns: DataFrame, latest: DataFrame, pattern: str = "", site: str = "", status: str = "open",
          limit: int = QUEUE_LIMIT) -> DataFrame:
    cand = patterns.filter(~F.col("pattern_class").isin(*NO_PATTERN) | F.col("is_anomalous"))
    if pattern:
        cand = cand.filter(F.col("pattern_class") == pattern)
    if site:
        cand = cand.filter(F.col("site") == site)
    wafers = cand.select(*QUEUE_COLUMNS).distinct()
    j = wafers.join(latest.select("wafer_id", "disposition", "entered_by", "entered_at"), "wafer_id", "left")
    if status == "open":
        j = j.filter(F.col("disposition").isNull() | (F.col("disposition") == "HOLD"))
    return (j.orderBy(F.col("sort_date").desc(), F.col("anomaly_score").desc_nulls_last(), "wafer_id")
            .limit(limit))


def review_queue(spark: SparkSession, data_dir: str, pattern: str = "", site: str = "",
                 status: str = "open", limit: int = QUEUE_LIMIT) -> DataFrame:
    """Open patterned or anomalous wafers, newest first, at most 300."""
    g = gold(spark, data_dir)
    return queue(g.patterns, latest_of(accepted_events(spark, data_dir, g)), pattern, site, status, limit)


def default_wafer(patterns: DataFrame):
    """The patterned wafer with the smallest id (any wafer if none is patterned), as a scalar."""
    ordered = patterns.select("wafer_id", (~F.col("pattern_class").isin(*NO_PATTERN)).alias("p"))
    return ordered.agg(F.coalesce(F.min(F.when(F.col("p"), F.col("wafer_id"))), F.min("wafer_id"))).scalar()


def wafer_detail(spark: SparkSession, data_dir: str, wafer_id: str | None = None) -> DataFrame:
    """Header rows of one wafer (default: the first patterned wafer by id)."""
    g = gold(spark, data_dir)
    target = F.lit(wafer_id) if wafer_id is not None else default_wafer(g.patterns)
    return g.rows.filter(F.col("wafer_id") == target).select(*DETAIL_COLUMNS)


def wafer_die_map(spark: SparkSession, data_dir: str, wafer_id: str | None = None) -> DataFrame:
    """Grid position and bin label of every die row of one wafer."""
    g = gold(spark, data_dir)
    target = F.lit(wafer_id) if wafer_id is not None else default_wafer(g.patterns)
    return g.map.filter(F.col("wafer_id") == target).select("die_x", "die_y", "bin_label")


def wafer_fail_bins(spark: SparkSession, data_dir: str, wafer_id: str | None = None) -> DataFrame:
    """Failing-bin counts of one wafer, largest first."""
    g = gold(spark, data_dir)
    target = F.lit(wafer_id) if wafer_id is not None else default_wafer(g.patterns)
    return (g.map.filter((F.col("wafer_id") == target) & (F.col("bin_label") != "Pass"))
            .groupBy("bin_label").agg(F.count(F.lit(1)).cast("bigint").alias("dies"))
            .orderBy(F.col("dies").desc(), "bin_label"))


def disposition_history(spark: SparkSession, data_dir: str, wafer_id: str | None = None) -> DataFrame:
    """Accepted dispositions of one wafer, newest first (default: wafer of the newest event)."""
    acc = accepted_events(spark, data_dir)
    if wafer_id is not None:
        target = F.lit(wafer_id)
    else:
        target = acc.agg(F.max_by("wafer_id", F.struct("entered_at", "id"))).scalar()
    return (acc.filter(F.col("wafer_id") == target)
            .select("id", "disposition", "note", "entered_by", "entered_at")
            .orderBy(F.col("entered_at").desc(), F.col("id").desc()))


def recent(accepted: DataFrame, n: int = 10) -> DataFrame:
    return (accepted.select("id", "wafer_id", "disposition", "pattern_class", "tester_id", "entered_by",
                            "entered_at")
            .orderBy(F.col("entered_at").desc(), F.col("id").desc()).limit(n))


def recent_dispositions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most recent accepted disposition events across all wafers."""
    return recent(accepted_events(spark, data_dir), n)


def backlog(patterns: DataFrame, sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """How far the review of conspicuous wafers is, and how long the first decision takes, by site and class."""
    wafers = (patterns.where(~F.col("pattern_class").isin(*NO_PATTERN) | F.col("is_anomalous"))
              .select("wafer_id", "site", "pattern_class").dropDuplicates(["wafer_id"]))
    decided = latest_of(accepted).select("wafer_id", "disposition").join(accepted.groupBy("wafer_id").agg(F.min("entered_at").alias("first_at")), "wafer_id")
    rows = wafers.join(decided, "wafer_id", "left").join(sessions.select("wafer_id", "sort_end"), "wafer_id", "left")
    hours = (F.unix_micros("first_at") - F.unix_micros("sort_end")) / 3.6e9
    states = {"on_hold": "HOLD", "to_reprobe": "REPROBE", "released": "RELEASE", "scrapped": "SCRAP"}
    return rows.groupBy("site", "pattern_class").agg(
        F.count("*").alias("wafers"), F.count_if(F.col("disposition").isNull()).alias("undecided"),
        *(F.count_if(F.col("disposition") == value).alias(name) for name, value in states.items()), F.median(hours).alias("median_hours_to_first"))


def disposition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of the review work per site and pattern class."""
    g = gold(spark, data_dir)
    return backlog(g.patterns, g.sessions, accepted_events(spark, data_dir, g))
