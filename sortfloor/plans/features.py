"""Model inputs: radial profile, rotation-invariant sector ranks, blob shape, feature matrix.

Every frame here is a per-wafer aggregate of the die map and keeps the
wafer partitioning of the die map, so none adds a shuffle of die rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import sector_of
from sortfloor.operators.blobs import fail_blobs_of
from sortfloor.plans.clean import clean_die_results, clean_wafer_labels
from sortfloor.plans.geometry import Keep, WaferGeometry, keep_nothing, keeper

RADIAL_BANDS = 10
SECTOR_RINGS = ((0.35, 0.65), (0.65, 0.82), (0.82, 1.01))
SCALAR_FEATURES = ("fail_rate", "center_fail_rate", "inner_fail_rate", "outer_fail_rate", "edge_fail_rate",
                   "edge_fail_angular_conc", "inner_fail_angular_conc", "spatial_chi2_ratio",
                   "n_clustered_fail", "cluster_excess", "clustered_mean_r", "clustered_elongation")
RADIAL_FEATURES = tuple(f"radial_fr_{i}" for i in range(RADIAL_BANDS))
SECTOR_FEATURES = tuple(
    name for i in range(len(SECTOR_RINGS))
    for name in [f"ring{i}_sector_rank{j}" for j in range(8)] + [f"ring{i}_peak_ratio"])
BLOB_FEATURES = ("cc_count_ge3", "cc_largest_size", "cc_largest_frac", "cc_largest_elongation",
                 "cc_largest_length", "cc_largest_mean_r")
FEATURE_COLUMNS = SCALAR_FEATURES + RADIAL_FEATURES + SECTOR_FEATURES + BLOB_FEATURES


def radial_profile_of(dies_map: DataFrame) -> DataFrame:
    """Fail share in ten equal bands of the rounded normalised radius."""
    rows = dies_map.filter(F.col("r_norm").isNotNull())
    band = F.least(F.lit(RADIAL_BANDS - 1), F.floor(F.col("r_norm") * RADIAL_BANDS).cast("int"))
    fail = F.when(~F.col("pass_flag"), 1.0).otherwise(0.0)
    return rows.groupBy("wafer_id").agg(
        *[F.avg(F.when(band == i, fail)).alias(f"radial_fr_{i}") for i in range(RADIAL_BANDS)])


def sector_ranks_of(dies_map: DataFrame) -> DataFrame:
    """Per ring, the eight sector fail rates sorted descending (zero padded) and peak ratio."""
    r = F.col("r_norm")
    ring = None
    for i, (lo, hi) in enumerate(SECTOR_RINGS):
        cond = (r >= lo) & (r < hi)
        ring = F.when(cond, i) if ring is None else ring.when(cond, i)
    rows = dies_map.withColumn("ring", ring).filter(F.col("ring").isNotNull())
    cells = (rows.groupBy("wafer_id", "ring", sector_of(F.col("theta")).alias("sector"))
             .agg(F.avg(F.when(~F.col("pass_flag"), 1.0).otherwise(0.0)).alias("rate")))
    per_ring = cells.groupBy("wafer_id", "ring").agg(
        F.sort_array(F.collect_list("rate"), asc=False).alias("rates"))
    wide = per_ring.groupBy("wafer_id").agg(
        *[F.first(F.when(F.col("ring") == i, F.col("rates")), ignorenulls=True).alias(f"_r{i}")
          for i in range(len(SECTOR_RINGS))])
    out: list[Column] = [F.col("wafer_id")]
    for i in range(len(SECTOR_RINGS)):
        arr = F.col(f"_r{i}")
        for j in range(8):
            out.append(F.when(arr.isNotNull(), F.coalesce(F.get(arr, j), F.lit(0.0)))
                       .alias(f"ring{i}_sector_rank{j}"))
        total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
        out.append((F.get(arr, 0) / F.greatest(total / 8.0, F.lit(0.001))).alias(f"ring{i}_peak_ratio"))
    return wide.select(*out)


def largest_blob_of(blobs: DataFrame) -> DataFrame:
    """Size, share, count of blobs >= 3 and shape of each wafer's largest blob.

    Blob covariance comes from window aggregates over the blob's cells (the
    partition keys include ``wafer_id``, so no shuffle); the main-axis length
    is the spread of the cells' projections on the leading eigenvector.  The
    sums are whole numbers, so blobs as wide as they are high are known for sure.
    """
    wb = Window.partitionBy("wafer_id", "blob_x", "blob_y")
    x, y = F.col("die_x").cast("long"), F.col("die_y").cast("long")
    spread = lambda a, b: F.count("*").over(wb) * F.sum(a * b).over(wb) - F.sum(a).over(wb) * F.sum(b).over(wb)
    cells = (blobs.withColumn("pairs", F.nullif(F.count("*").over(wb) * (F.count("*").over(wb) - 1), F.lit(0)))
             .withColumn("nxx", spread(x, x)).withColumn("nyy", spread(y, y)).withColumn("nxy", spread(x, y)))
    sxx, syy, sxy = (F.col(c) / F.col("pairs") for c in ("nxx", "nyy", "nxy"))
    half = (sxx - syy) / 2.0
    root = F.sqrt(half * half + sxy * sxy)
    l1 = (sxx + syy) / 2.0 + root
    l2 = (sxx + syy) / 2.0 - root
    wide = F.col("nxx") >= F.col("nyy")
    vx = F.when(F.col("nxy") != 0, l1 - syy).when(wide, F.lit(1.0)).otherwise(F.lit(0.0))
    vy = F.when(F.col("nxy") != 0, sxy).when(wide, F.lit(0.0)).otherwise(F.lit(1.0))
    norm = F.sqrt(vx * vx + vy * vy)
    cells = cells.withColumn("proj", (x * vx + y * vy) / norm).withColumn("l1", l1).withColumn("l2", l2)
    per_blob = cells.groupBy("wafer_id", "blob_x", "blob_y").agg(
        F.first("blob_size").alias("size"),
        F.first("l1").alias("l1"), F.first("l2").alias("l2"),
        (F.max("proj") - F.min("proj")).alias("length"),
        F.avg("r_norm").alias("mean_r"),
    )
    order = F.struct(F.col("size"), -F.col("blob_x"), -F.col("blob_y"))
    best = F.max_by(F.struct("size", "l1", "l2", "length", "mean_r"), order)
    per_wafer = per_blob.groupBy("wafer_id").agg(
        F.count_if(F.col("size") >= 3).alias("cc_count_ge3"),
        F.sum("size").alias("cells"),
        best.alias("b"),
    )
    big = F.col("b.size") >= 3
    return per_wafer.select(
        "wafer_id",
        F.col("cc_count_ge3").cast("double").alias("cc_count_ge3"),
        F.col("b.size").cast("double").alias("cc_largest_size"),
        (F.col("b.size") / F.col("cells")).cast("double").alias("cc_largest_frac"),
        F.when(big, F.col("b.l1") / F.greatest(F.col("b.l2"), F.lit(0.05))).otherwise(0.0)
        .alias("cc_largest_elongation"),
        F.when(big, F.col("b.length")).otherwise(0.0).alias("cc_largest_length"),
        F.when(big, F.col("b.mean_r")).otherwise(0.0).alias("cc_largest_mean_r"),
    )


class WaferFeatures(WaferGeometry):
    """Geometry plus the model-input frames built on the same partitioned die map."""

    def __init__(self, dies: DataFrame, keep: Keep = keep_nothing):
        super().__init__(dies, keep)
        self.radial = radial_profile_of(self.map)
        self.sectors = sector_ranks_of(self.map)
        self.blobs = fail_blobs_of(self.map)
        self.largest_blob = largest_blob_of(self.blobs)

    def feature_matrix(self, labels: DataFrame) -> DataFrame:
        """One wide row per spatial-feature row: 55 features as doubles, NULL as 0.0."""
        base = self.spatial_features(labels)
        j = (base.join(self.radial, "wafer_id", "left")
             .join(self.sectors, "wafer_id", "left")
             .join(self.largest_blob, "wafer_id", "left"))
        return j.select("wafer_id",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
                        "reviewed_pattern")


def features(spark: SparkSession, data_dir: str) -> WaferFeatures:
    return WaferFeatures(clean_die_results(spark, data_dir), keeper(spark, data_dir))


def radial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-wafer fail rate in ten radial bands."""
    return features(spark, data_dir).radial


def sector_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation-invariant sorted sector fail rates per ring."""
    return features(spark, data_dir).sectors


def fail_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected blobs of failing cells."""
    return features(spark, data_dir).blobs.drop("r_norm")


def largest_blob_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each wafer's largest failing blob."""
    return features(spark, data_dir).largest_blob


def wafer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """55-feature model input with the engineer label."""
    return features(spark, data_dir).feature_matrix(clean_wafer_labels(spark, data_dir))
