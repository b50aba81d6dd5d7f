"""Wafer sort sessions, the die-level wafer map and per-wafer spatial features.

Sessions, the die map and the features are written as tables when they are
first needed, and everything that builds on them reads those.  The die map
is sorted by wafer, so one wafer's dies are a small part of its files.  A
wafer holds a bounded number of grid cells (a disc of a few hundred dies),
so no wafer group can grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import radial_zone, ring_of, safe_div, sector_of, share, week_start
from sortfloor.plans.clean import clean_die_results, clean_wafer_labels
from sortfloor.sources.tables import derived_table

Keep = Callable[[str, Callable[[], DataFrame]], DataFrame]


def keep_nothing(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """For small tables that are cheaper to build again than to store."""
    return build()

SESSION_ATTRS = ("lot_id", "site", "product", "foundry", "tester_id", "probe_card_id",
                 "handler_id", "program_version")

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def sessions(dies: DataFrame) -> DataFrame:
    """One row per wafer: context of its first probed die, times, counts, grid geometry.

    The context columns come from the row with the smallest timestamp, ties
    and NULL times broken by the smallest part_id (NULL times rank last).
    """
    order = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("part_id"))
    first = F.min_by(F.struct(*SESSION_ATTRS), order)
    agg = dies.groupBy("wafer_id").agg(
        first.alias("_first"),
        F.min("timestamp").alias("sort_start"),
        F.max("timestamp").alias("sort_end"),
        F.min("date").alias("sort_date"),
        F.count(F.lit(1)).alias("dies_tested"),
        F.count_if(F.col("pass_flag")).alias("dies_pass"),
        F.count_if(F.col("retest_flag")).alias("dies_retested"),
        F.min("die_x").alias("_x0"), F.max("die_x").alias("_x1"),
        F.min("die_y").alias("_y0"), F.max("die_y").alias("_y1"),
    )
    return agg.select(
        "wafer_id", *[F.col(f"_first.{a}").alias(a) for a in SESSION_ATTRS],
        "sort_start", "sort_end", "sort_date", week_start("sort_date").alias("week_start"),
        F.col("dies_tested").cast("bigint").alias("dies_tested"),
        F.col("dies_pass").cast("bigint").alias("dies_pass"),
        F.col("dies_retested").cast("bigint").alias("dies_retested"),
        F.round(safe_div(F.col("dies_pass"), F.col("dies_tested")), 4).alias("wafer_yield"),
        ((F.col("_x0") + F.col("_x1")) / 2.0).alias("center_x"),
        ((F.col("_y0") + F.col("_y1")) / 2.0).alias("center_y"),
        ((F.col("_x1") - F.col("_x0")) / 2.0).alias("radius_dies"),
    )


def wafer_map(dies: DataFrame, sess: DataFrame) -> DataFrame:
    """Die-level map: normalised radius (4 dp), angle, radial zone and bin label."""
    s = sess.select("wafer_id", F.col("lot_id").alias("s_lot_id"), F.col("site").alias("s_site"),
                    F.col("product").alias("s_product"), F.col("tester_id").alias("s_tester_id"),
                    F.col("probe_card_id").alias("s_probe_card_id"), F.col("sort_date").alias("s_sort_date"),
                    "center_x", "center_y", "radius_dies")
    j = dies.join(s, "wafer_id")
    dx = F.col("die_x") - F.col("center_x")
    dy = F.col("die_y") - F.col("center_y")
    ratio = F.sqrt(dx * dx + dy * dy) / F.nullif(F.col("radius_dies"), F.lit(0.0))
    return j.select(
        "wafer_id", F.col("s_lot_id").alias("lot_id"), F.col("s_site").alias("site"),
        F.col("s_product").alias("product"), F.col("s_tester_id").alias("tester_id"),
        F.col("s_probe_card_id").alias("probe_card_id"), F.col("s_sort_date").alias("sort_date"),
        "die_x", "die_y",
        F.round(ratio, 4).alias("r_norm"),
        F.atan2(dy, dx).alias("theta"),
        radial_zone(ratio).alias("radial_zone"),
        "hard_bin", "soft_bin", "pass_flag", "retest_flag",
        F.when(F.col("pass_flag"), F.lit("Pass")).otherwise(F.col("hard_bin")).alias("bin_label"),
    )


def zone_features(dies_map: DataFrame) -> DataFrame:
    """Fail rate overall and per ring, and angular concentration of edge and interior fails."""
    fail = ~F.col("pass_flag")
    ring = ring_of(F.col("r_norm"))
    r = F.col("r_norm")

    def ring_rate(i: int):
        return F.avg(F.when(ring == i, F.when(fail, 1.0).otherwise(0.0)))

    def concentration(cond):
        c = F.avg(F.when(fail & cond, F.cos("theta")))
        s = F.avg(F.when(fail & cond, F.sin("theta")))
        return F.sqrt(c * c + s * s)

    return dies_map.groupBy("wafer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_dies"),
        F.count_if(fail).cast("bigint").alias("n_fail"),
        share(fail).alias("fail_rate"),
        ring_rate(0).alias("center_fail_rate"),
        ring_rate(1).alias("inner_fail_rate"),
        ring_rate(2).alias("outer_fail_rate"),
        ring_rate(3).alias("edge_fail_rate"),
        concentration(r >= 0.75).alias("edge_fail_angular_conc"),
        concentration((r >= 0.2) & (r < 0.75)).alias("inner_fail_angular_conc"),
    )


def chi2_dispersion(dies_map: DataFrame) -> DataFrame:
    """Chi-square dispersion of fail counts over the 25 ring-sector cells of a wafer."""
    ring = ring_of(F.col("r_norm"))
    sector = F.when(ring == 0, F.lit(0)).otherwise(sector_of(F.col("theta")))
    cells = (dies_map.groupBy("wafer_id", ring.alias("ring"), sector.alias("sector"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("pass_flag")).alias("k")))
    w = Window.partitionBy("wafer_id")
    p = F.sum("k").over(w) / F.sum("n").over(w)
    n, k = F.col("n"), F.col("k")
    expected = n * F.col("p")
    term = (k - expected) * (k - expected) / F.nullif(expected * (F.lit(1.0) - F.col("p")), F.lit(0.0))
    return (cells.withColumn("p", p)
            .groupBy("wafer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_cells"),
                 F.sum(term).alias("_chi2"))
            .select("wafer_id", "n_cells",
                    (F.col("_chi2") / F.nullif(F.col("n_cells") - 1, F.lit(0))).alias("spatial_chi2_ratio")))


def clustered_fails(dies_map: DataFrame) -> DataFrame:
    """Failing cells with two or more failing rows among their eight neighbours.

    Each failing row is sent to its own cell and its eight neighbour cells;
    one aggregate on (wafer, x, y) then counts neighbour rows per cell.  The
    aggregate keys contain ``wafer_id``, so it runs inside the wafer
    partitioning: 9 rows per failing die, no self-join and no pairs.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in NEIGHBOUR_OFFSETS])
    fails = dies_map.filter(~F.col("pass_flag")).select("wafer_id", "die_x", "die_y", "r_norm")
    sent = fails.select("wafer_id", "r_norm", "die_x", "die_y", F.explode(offsets).alias("o")).select(
        "wafer_id",
        (F.col("die_x") + F.col("o.dx")).alias("cx"),
        (F.col("die_y") + F.col("o.dy")).alias("cy"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0)).alias("own"),
        "r_norm",
    )
    cells = sent.groupBy("wafer_id", "cx", "cy").agg(
        F.count_if(F.col("own")).alias("own_rows"),
        F.count_if(~F.col("own")).alias("neighbour_rows"),
        F.max(F.when(F.col("own"), F.col("r_norm"))).alias("r_norm"),
    )
    return (cells.filter((F.col("own_rows") > 0) & (F.col("neighbour_rows") >= 2))
            .select("wafer_id", F.col("cx").cast("int").alias("die_x"),
                    F.col("cy").cast("int").alias("die_y"), "r_norm"))


def cluster_shape(clustered: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, mean radius and elongation of clustered fails, and their excess over random."""
    stats = clustered.groupBy("wafer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("r_norm").alias("clustered_mean_r"),
        F.var_pop("die_x").alias("_vx"), F.var_pop("die_y").alias("_vy"),
        F.covar_pop("die_x", "die_y").alias("_cxy"),
    )
    j = zones.select("wafer_id", "n_fail", "fail_rate").join(stats, "wafer_id", "left")
    p = F.col("fail_rate")
    q = F.lit(1.0) - p
    expected = F.col("n_fail") * (F.lit(1.0) - F.pow(q, 8) - F.lit(8.0) * p * F.pow(q, 7))
    n_cl = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    vx, vy, cxy = F.col("_vx"), F.col("_vy"), F.col("_cxy")
    half = (vx - vy) / 2.0
    h = F.sqrt(half * half + cxy * cxy)
    mid = (vx + vy) / 2.0
    return j.select(
        "wafer_id",
        n_cl.alias("n_clustered_fail"),
        (n_cl / F.greatest(expected, F.lit(1.0))).alias("cluster_excess"),
        "clustered_mean_r",
        ((mid + h) / F.greatest(mid - h, F.lit(0.05))).alias("clustered_elongation"),
    )


def rule_class() -> Column:
    """First matching rule gives the wafer-map class; a comparison with NULL never matches."""
    c = F.col
    center_ref = F.greatest(c("inner_fail_rate"), c("outer_fail_rate"), c("edge_fail_rate"))
    return (F.when(c("fail_rate") >= 0.5, "Near-full")
            .when((c("n_clustered_fail") < 5)
                  | ((c("spatial_chi2_ratio") < 2.0) & (c("cluster_excess") < 2.0)),
                  F.when(c("fail_rate") >= 0.08, "Random").otherwise("None"))
            .when(c("clustered_mean_r") >= 0.75,
                  F.when(c("edge_fail_angular_conc") >= 0.5, "Edge-Loc").otherwise("Edge-Ring"))
            .when((c("clustered_elongation") >= 15) & (c("n_clustered_fail") >= 6), "Scratch")
            .when((c("center_fail_rate") >= center_ref) & (c("clustered_mean_r") < 0.4), "Center")
            .when((c("inner_fail_angular_conc") < 0.35) & c("clustered_mean_r").between(0.3, 0.75), "Donut")
            .otherwise("Loc"))


class WaferGeometry:
    """The spatial tables of one set of cleaned die rows.

    ``keep`` stores a table under a name, or finds it stored, and returns
    its rows; it gets a function that builds them.
    """

    def __init__(self, dies: DataFrame, keep: Keep = keep_nothing):
        self.keep = keep
        self.sessions = keep("wafer_sort_sessions", lambda: sessions(dies))
        self.map = keep("wafer_map_dies", lambda: wafer_map(dies, self.sessions).repartition("wafer_id").sortWithinPartitions("wafer_id"))
        self.zones = zone_features(self.map)
        self.chi2 = chi2_dispersion(self.map)
        self.clustered = clustered_fails(self.map)
        self.shape = cluster_shape(self.clustered, self.zones)

    def unrounded(self) -> DataFrame:
        return self.keep("wafer_features_unrounded", lambda: self.zones.join(self.chi2.drop("n_cells"), "wafer_id")
                         .join(self.shape.drop("n_fail", "fail_rate"), "wafer_id"))

    def rule_classes(self) -> DataFrame:
        return self.unrounded().select("wafer_id", rule_class().alias("rule_pattern_class"))

    def spatial_features(self, labels: DataFrame) -> DataFrame:
        """Rounded features, rule class and review label (one row per label row)."""
        with_class = self.unrounded().withColumn("rule_pattern_class", rule_class())
        lab = labels.select("wafer_id", "reviewed_pattern")
        j = with_class.join(lab, "wafer_id", "left")
        r = F.round
        return j.select(
            "wafer_id", "n_dies", "n_fail",
            r("fail_rate", 4).alias("fail_rate"),
            r("center_fail_rate", 4).alias("center_fail_rate"),
            r("inner_fail_rate", 4).alias("inner_fail_rate"),
            r("outer_fail_rate", 4).alias("outer_fail_rate"),
            r("edge_fail_rate", 4).alias("edge_fail_rate"),
            r("edge_fail_angular_conc", 3).alias("edge_fail_angular_conc"),
            r("inner_fail_angular_conc", 3).alias("inner_fail_angular_conc"),
            r("spatial_chi2_ratio", 2).alias("spatial_chi2_ratio"),
            "n_clustered_fail",
            r("cluster_excess", 2).alias("cluster_excess"),
            r("clustered_mean_r", 3).alias("clustered_mean_r"),
            r("clustered_elongation", 2).alias("clustered_elongation"),
            "rule_pattern_class", "reviewed_pattern",
        )


def keeper(spark: SparkSession, data_dir: str) -> Keep:
    """Keeps tables that follow from the feeds in ``data_dir``."""
    return lambda name, build: derived_table(spark, data_dir, name, build)


def geometry(spark: SparkSession, data_dir: str) -> WaferGeometry:
    return WaferGeometry(clean_die_results(spark, data_dir), keeper(spark, data_dir))


def wafer_sort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wafer sort session."""
    return geometry(spark, data_dir).sessions


def wafer_map_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Die-level wafer map with radius, angle, zone and bin label."""
    return geometry(spark, data_dir).map


def wafer_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-wafer fail rates by ring and angular concentration of fails."""
    return geometry(spark, data_dir).zones


def ring_sector_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square dispersion of fails over ring-sector cells."""
    return geometry(spark, data_dir).chi2


def clustered_fail_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing dies with at least two failing neighbours."""
    return geometry(spark, data_dir).clustered


def cluster_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered-fail count, excess over random, mean radius and elongation."""
    return geometry(spark, data_dir).shape


def rule_pattern_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based wafer-map class."""
    return geometry(spark, data_dir).rule_classes()


def wafer_spatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer feature table with rule class and engineer label."""
    return derived_table(spark, data_dir, "wafer_spatial_features", lambda: geometry(spark, data_dir).spatial_features(
        clean_wafer_labels(spark, data_dir)))
