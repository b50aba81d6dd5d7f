"""Silver tables: ingested feeds cleaned and typed.

Each ``clean_*`` DataFrame function takes the rows an ingest kept; each
query function of ``(spark, data_dir)`` reads the raw feed in batch, applies
the feed's drop rules exactly as the stream ingest does, and cleans it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.functions.columns import (cpk, lower_trim, parse_iso_utc, upper_trim,
                                          utc_date_of_text, week_start)
from sortfloor.sources.expectations import FEED_RULES, apply_expectations
from sortfloor.sources.feeds import read_raw
from sortfloor.sources.tables import derived_table

# Fixed pre-event window of the parameter baseline (UTC dates, inclusive).
BASELINE_START = "2025-07-28"
BASELINE_END = "2025-08-17"


def kept_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Raw rows of ``feed`` that pass its drop rules (batch form of the ingest)."""
    return apply_expectations(read_raw(spark, data_dir, feed), FEED_RULES[feed])


def clean_dies(raw: DataFrame) -> DataFrame:
    ts = parse_iso_utc("timestamp")
    date = utc_date_of_text("timestamp", ts)
    return raw.select(
        "part_id",
        upper_trim("site").alias("site"),
        "tester_id", "wafer_id", "lot_id",
        upper_trim("foundry").alias("foundry"),
        upper_trim("product").alias("product"),
        ts.alias("timestamp"),
        date.alias("date"),
        week_start(date).alias("week_start"),
        "soft_bin", "hard_bin", "pass_flag", "retest_flag", "program_version",
        "probe_card_id", "handler_id",
        F.col("x_coord").cast("int").alias("die_x"),
        F.col("y_coord").cast("int").alias("die_y"),
    )


def clean_die_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver die table: one row per kept die row, enums standardised, time parsed."""
    return derived_table(spark, data_dir, "clean_die_results",
                         lambda: clean_dies(kept_rows(spark, data_dir, "die_results")))


def joined_params(params: DataFrame, dies: DataFrame) -> DataFrame:
    """Kept parameter rows left-joined to their die on part_id.

    site, product and wafer come from the die when one matches, else from
    the parameter row.  A part_id repeated among dies gives one row per match.
    """
    ts = parse_iso_utc("timestamp")
    p = params.select(
        "part_id",
        upper_trim("param_code").alias("param_code"),
        "value", "lsl", "usl",
        utc_date_of_text("timestamp", ts).alias("date"),
        upper_trim("site").alias("p_site"),
        upper_trim("product").alias("p_product"),
        F.col("wafer_id").alias("p_wafer_id"),
    )
    d = dies.select("part_id", F.col("site").alias("d_site"), F.col("product").alias("d_product"),
                    F.col("wafer_id").alias("d_wafer_id"))
    j = p.join(d, "part_id", "left")
    return j.select(
        "part_id", "date",
        F.coalesce("d_site", "p_site").alias("site"),
        F.coalesce("d_product", "p_product").alias("product"),
        F.coalesce("d_wafer_id", "p_wafer_id").alias("wafer_id"),
        "param_code", "value", "lsl", "usl",
    )


def baseline_of(joined: DataFrame, start: str = BASELINE_START, end: str = BASELINE_END) -> DataFrame:
    """Mean and population standard deviation per (site, product, param_code)."""
    return (joined
            .filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy("site", "product", "param_code")
            .agg(F.avg("value").alias("baseline_mean"),
                 F.stddev_pop("value").alias("baseline_std")))


def score_params(joined: DataFrame, baseline: DataFrame) -> DataFrame:
    """z-score, Cpk and limit breach of each measurement against its baseline.

    The baseline holds one row per (site, product, param_code) and so grows
    with the number of enum values, not with the data; the join is left to
    adaptive execution, which broadcasts it from its measured size.
    """
    j = joined.join(baseline, ["site", "product", "param_code"], "left")
    v, lsl, usl = F.col("value"), F.col("lsl"), F.col("usl")
    std = F.col("baseline_std")
    return j.select(
        "part_id", "date", "site", "product", "wafer_id", "param_code", "value", "lsl", "usl",
        F.when(std.isNotNull() & (std != 0), (v - F.col("baseline_mean")) / std).alias("zscore"),
        cpk(v, lsl, usl, std).alias("cpk"),
        (F.coalesce(v < lsl, F.lit(False)) | F.coalesce(v > usl, F.lit(False))).alias("limit_breach"),
    )


def param_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements with their die's site, product and wafer; joined once, then read by all that need them."""
    return derived_table(spark, data_dir, "joined_params", lambda: joined_params(
        kept_rows(spark, data_dir, "param_results"), clean_die_results(spark, data_dir)))


def param_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-event baseline of each parameter per site and product."""
    return baseline_of(param_joined(spark, data_dir))


def clean_param_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver parameter table scored against the pre-event baseline."""
    joined = param_joined(spark, data_dir)
    return score_params(joined, baseline_of(joined))


def clean_changes(raw: DataFrame) -> DataFrame:
    ts = parse_iso_utc("change_time")
    date = utc_date_of_text("change_time", ts)
    return raw.select(
        ts.alias("change_time"),
        date.alias("date"),
        week_start(date).alias("week_start"),
        upper_trim("site").alias("site"),
        "tester_id",
        lower_trim("change_type").alias("change_type"),
        "scope", "ecr_id", "details",
    )


def clean_equip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver (and gold) equipment change log."""
    return clean_changes(kept_rows(spark, data_dir, "equip_changes"))


def clean_master(raw: DataFrame) -> DataFrame:
    return raw.select(
        "lot_id", "wafer_id",
        upper_trim("product").alias("product"),
        upper_trim("foundry").alias("foundry"),
        "dies_per_wafer_expected", "start_date",
        upper_trim("site_planned").alias("site_planned"),
    )


def clean_wafer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lot and wafer reference."""
    return clean_master(kept_rows(spark, data_dir, "wafer_master"))


def clean_labels(raw: DataFrame) -> DataFrame:
    return raw.select("wafer_id", "reviewed_pattern", "reviewer",
                      parse_iso_utc("review_time").alias("review_time"))


def clean_wafer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver engineer review labels; no case folding of the pattern text."""
    return clean_labels(kept_rows(spark, data_dir, "wafer_labels"))
