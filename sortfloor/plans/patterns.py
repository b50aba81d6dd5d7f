"""Pattern gold: one row per wafer (per label row) with context, class, cause and scores.

``predictions`` is any frame with one row per wafer holding pattern_class,
pattern_confidence, anomaly_score and is_anomalous.  Without one, the exact
rule-based form is used: the rule class with confidence 1.0 and the
chi-square dispersion ratio as anomaly score, anomalous at 3.0 or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.functions.columns import likely_cause
from sortfloor.plans.clean import clean_die_results, clean_wafer_labels, clean_wafer_master
from sortfloor.plans.features import WaferFeatures
from sortfloor.plans.geometry import Keep, geometry, keeper
from sortfloor.sources.tables import derived_table

NO_PATTERN = ("None", "Random")
RULE_ANOMALY_THRESHOLD = 3.0

PATTERN_COLUMNS = (
    "wafer_id", "lot_id", "site", "product", "foundry", "tester_id", "probe_card_id", "handler_id",
    "program_version", "sort_start", "sort_date", "week_start", "dies_tested", "dies_pass",
    "dies_retested", "wafer_yield", "pattern_class", "likely_cause", "pattern_confidence",
    "anomaly_score", "is_anomalous", "rule_pattern_class", "fail_rate", "edge_fail_rate",
    "spatial_chi2_ratio", "n_clustered_fail", "reviewed_pattern",
)


def rule_predictions(spatial: DataFrame) -> DataFrame:
    """Exact-form predictions computed on the feature rows themselves."""
    score = F.col("spatial_chi2_ratio")
    return spatial.select(
        "*",
        F.col("rule_pattern_class").alias("pattern_class"),
        F.lit(1.0).alias("pattern_confidence"),
        score.alias("anomaly_score"),
        F.coalesce(score >= RULE_ANOMALY_THRESHOLD, F.lit(False)).alias("is_anomalous"),
    )


def pattern_rows(sessions: DataFrame, spatial: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Sessions joined to spatial features and predictions, with likely cause.

    Keeps center_fail_rate as well, for the wafer detail view.
    """
    if predictions is None:
        scored = rule_predictions(spatial)
    else:
        p = predictions.select("wafer_id", "pattern_class", "pattern_confidence", "anomaly_score",
                               "is_anomalous")
        scored = spatial.join(p, "wafer_id")
    s = sessions.select("wafer_id", "lot_id", "site", "product", "foundry", "tester_id", "probe_card_id",
                        "handler_id", "program_version", "sort_start", "sort_date", "week_start",
                        "dies_tested", "dies_pass", "dies_retested", "wafer_yield")
    j = s.join(scored, "wafer_id")
    return j.withColumn("likely_cause", likely_cause("pattern_class"))


def patterns_of(rows: DataFrame) -> DataFrame:
    return rows.select(*PATTERN_COLUMNS)


class PatternGold(WaferFeatures):
    """Geometry, features and the pattern rows of one set of cleaned dies and labels."""

    def __init__(self, dies: DataFrame, labels: DataFrame, keep: Keep, predictions: DataFrame | None = None):
        super().__init__(dies, keep)
        self.labels = labels
        self.spatial = keep("wafer_spatial_features", lambda: self.spatial_features(labels))
        self.rows = pattern_rows(self.sessions, self.spatial, predictions)
        self.patterns = patterns_of(self.rows)

    def feature_matrix_rows(self) -> DataFrame:
        return self.keep("wafer_feature_matrix", lambda: self.feature_matrix(self.labels))


def gold(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> PatternGold:
    return PatternGold(clean_die_results(spark, data_dir), clean_wafer_labels(spark, data_dir), keeper(spark, data_dir),
                       predictions)


def wafer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer pattern gold table (rule-based predictions)."""
    return derived_table(spark, data_dir, "wafer_patterns", lambda: gold(spark, data_dir).patterns)


def weekly(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("week_start", "site", "product", "pattern_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("wafer_count"),
        F.count_if(F.col("is_anomalous")).cast("bigint").alias("anomalous_wafer_count"),
        F.round(F.avg("wafer_yield"), 4).alias("avg_wafer_yield"),
        F.sum(F.col("dies_tested") - F.col("dies_pass")).cast("bigint").alias("dies_failed"),
    )


def pattern_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly wafer counts, anomalous wafers, yield and failed dies by class."""
    return weekly(wafer_patterns(spark, data_dir))


def summary(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("pattern_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("wafers"),
        F.count_if(F.col("is_anomalous")).cast("bigint").alias("anomalous"),
        F.round(F.avg("pattern_confidence"), 4).alias("avg_confidence"),
        F.round(F.avg("anomaly_score"), 4).alias("avg_anomaly_score"),
        F.round(F.avg("wafer_yield"), 4).alias("avg_yield"),
    )


def pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern class: wafers, anomalous wafers, mean confidence, score and yield."""
    return summary(wafer_patterns(spark, data_dir))


def root_cause(patterns: DataFrame, pattern_class: str = "Edge-Ring") -> DataFrame:
    return (patterns.filter(F.col("pattern_class") == pattern_class)
            .groupBy("tester_id", "probe_card_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("wafers"))
            .orderBy(F.col("wafers").desc(), "tester_id", "probe_card_id"))


def edge_ring_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-Ring wafers per tester and probe card, most first."""
    return root_cause(wafer_patterns(spark, data_dir))


def edge_ring_testers_in_range(spark: SparkSession, data_dir: str, start_date: str = "2025-08-18",
                               end_date: str = "2025-08-27") -> DataFrame:
    """Testers and probe cards producing Edge-Ring wafers in a date range."""
    p = wafer_patterns(spark, data_dir)
    return (p.filter((F.col("pattern_class") == "Edge-Ring")
                     & F.col("sort_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
            .groupBy("tester_id", "probe_card_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("edge_ring_wafers"),
                 F.round(F.avg("wafer_yield") * 100, 2).alias("avg_wafer_yield_pct"))
            .orderBy(F.col("edge_ring_wafers").desc(), "tester_id", "probe_card_id"))


def weekly_pattern_mix(spark: SparkSession, data_dir: str, site: str = "AUS", product: str = "MX-7") -> DataFrame:
    """Weekly pattern mix of one site and product."""
    p = wafer_patterns(spark, data_dir)
    return (p.filter((F.col("site") == site) & (F.col("product") == product))
            .groupBy("week_start", "pattern_class")
            .agg(F.count(F.lit(1)).cast("bigint").alias("wafers"),
                 F.round(F.avg("wafer_yield") * 100, 2).alias("avg_wafer_yield_pct"))
            .orderBy("week_start", F.col("wafers").desc(), "pattern_class"))


def wafers_by_pattern_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer count and mean yield per pattern class."""
    return (wafer_patterns(spark, data_dir).groupBy("pattern_class")
            .agg(F.count(F.lit(1)).cast("bigint").alias("wafers"),
                 F.round(F.avg("wafer_yield"), 4).alias("avg_wafer_yield")))


def top_edge_ring_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tester and probe card pairs tied for the most Edge-Ring wafers."""
    counts = (wafer_patterns(spark, data_dir).filter(F.col("pattern_class") == "Edge-Ring")
              .groupBy("tester_id", "probe_card_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("edge_ring_wafers")))
    top = counts.agg(F.max("edge_ring_wafers")).scalar()
    return counts.filter(F.col("edge_ring_wafers") == top)


def patterned(patterns: DataFrame) -> DataFrame:
    return patterns.filter(~F.col("pattern_class").isin(*NO_PATTERN))


def patterned_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafers whose map shows a systematic pattern, newest first."""
    return (patterned(wafer_patterns(spark, data_dir))
            .select("wafer_id", "site", "product", "tester_id", "probe_card_id", "sort_date", "pattern_class",
                    "likely_cause", "wafer_yield", "anomaly_score", "is_anomalous")
            .orderBy(F.col("sort_date").desc(), "wafer_id"))


def unknown_pattern_anomalies(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Anomalous wafers the classifier calls None or Random, highest score first."""
    p = wafer_patterns(spark, data_dir)
    out = (p.filter(F.col("is_anomalous") & F.col("pattern_class").isin(*NO_PATTERN))
           .select("wafer_id", "site", "tester_id", "pattern_class", "anomaly_score", "wafer_yield")
           .distinct()
           .orderBy(F.col("anomaly_score").desc(), "wafer_id"))
    return out.limit(n) if n is not None else out


def alerts(patterns: DataFrame, min_wafers: int = 3, min_rate: float = 0.25) -> DataFrame:
    """Daily Edge-Ring rate of each probe card; a card is flagged by its number and its share of Edge-Ring wafers."""
    ring = F.col("pattern_class") == "Edge-Ring"
    wafers = patterns.where("sort_date IS NOT NULL").dropDuplicates(["wafer_id"])
    found = wafers.groupBy("sort_date", "probe_card_id").agg(
        F.count(F.lit(1)).alias("wafers"), F.count_if(ring).alias("edge_ring_wafers"),
        F.sort_array(F.collect_set(F.when(ring, F.col("tester_id")))).alias("edge_ring_testers"))
    rate = F.col("edge_ring_wafers") / F.col("wafers")
    return found.select("sort_date", "probe_card_id", "wafers", "edge_ring_wafers", rate.alias("edge_ring_rate"), "edge_ring_testers",
                        ((F.col("edge_ring_wafers") >= min_wafers) & (rate >= min_rate)).alias("is_alert"))


def edge_ring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe cards by day with an alert where Edge-Ring wafers pile up, to catch a bad card on its first day."""
    return alerts(wafer_patterns(spark, data_dir))


def reconcile(plan: DataFrame, sessions: DataFrame, dies: DataFrame) -> DataFrame:
    """Planned against sorted wafers, one row for each wafer of either side.

    Of several plans for a wafer the latest start counts, then the greatest
    size, the smallest site and the smallest lot.
    """
    size = F.when(F.col("dies_per_wafer_expected") > 0, F.col("dies_per_wafer_expected"))
    best = F.min_by(F.struct("lot_id", "site_planned", "start_date", size.alias("dies_expected")), F.struct(
        -F.unix_date("start_date"), -F.col("dies_per_wafer_expected"), "site_planned", "lot_id"))
    planned = plan.groupBy("wafer_id").agg(best.alias("p"))
    cells = dies.select("wafer_id", "die_x", "die_y").distinct().groupBy("wafer_id").agg(F.count(F.lit(1)).alias("dies_sorted"))
    done = sessions.select("wafer_id", F.struct("lot_id", "site", "sort_date").alias("s")).join(cells, "wafer_id", "left")
    both = planned.join(done, "wafer_id", "full").withColumn("dies_sorted", F.coalesce("dies_sorted", F.lit(0)))
    status = (F.when(F.col("p").isNull(), "unplanned").when(F.col("s").isNull(), "not_sorted")
              .when(F.col("p.dies_expected").isNull(), "size_unknown")
              .when(F.col("dies_sorted") < F.col("p.dies_expected"), "short").otherwise("complete"))
    return both.select(
        "wafer_id", F.when(F.col("p").isNull(), F.col("s.lot_id")).otherwise(F.col("p.lot_id")).alias("lot_id"),
        F.col("p.site_planned").alias("planned_site"), F.col("s.site").alias("sorted_site"), "p.start_date", "s.sort_date",
        "p.dies_expected", "dies_sorted", status.alias("status"), (F.col("p.site_planned") != F.col("s.site")).alias("site_moved"))


def wafer_plan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which wafers were never sorted, sorted without a plan, cut short, or sorted at another site than planned."""
    dies = clean_die_results(spark, data_dir)
    return reconcile(clean_wafer_master(spark, data_dir), geometry(spark, data_dir).sessions, dies)
