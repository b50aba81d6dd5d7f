"""Drift of testers: when wafer yield or a measurement left the product's usual level, and for how long.

Each tester's wafers of a product are followed in time with a cumulative sum
(CUSUM).  The sum ``S = max(0, S + s - slack)`` equals the running total of
``s - slack`` less its lowest value so far, so it needs no loop: totals and
lowest values are taken within each day, and the few rows of day totals carry
them on.  A tester that holds most wafers is thus spread over as many tasks as
it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.plans.clean import param_joined
from sortfloor.plans.geometry import geometry

SERIES = ("tester_id", "product", "measure", "direction")


def wafer_measures(sessions: DataFrame, params: DataFrame) -> DataFrame:
    """Yield and mean parameter values of each wafer with a known start, as ``measure`` and ``x``."""
    about = ["wafer_id", "tester_id", "product", "sort_start"]
    known = sessions.where("sort_start IS NOT NULL")
    means = params.groupBy("wafer_id", F.col("param_code").alias("measure")).agg(F.avg("value").alias("x"))
    found = known.select(*about, F.lit("yield").alias("measure"), (F.col("dies_pass") / F.col("dies_tested")).alias("x")).union(
        known.select(*about).join(means, "wafer_id").select(*about, "measure", "x"))
    return found.where(F.abs("x") < float("inf"))


def excursions(measures: DataFrame, slack: float = 0.5, alarm: float = 5.0) -> DataFrame:
    """Unbroken runs of a positive CUSUM that exceed ``alarm``, for both directions.

    Values are standardised over all wafers of their product; a measure
    that is the same for all of them has no excursions.
    """
    usual = measures.groupBy("product", "measure").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"), F.min("x").alias("least"), F.max("x").alias("most")).where("most > least")
    z = (F.col("x") - F.col("mean")) / F.col("std")
    sides = F.explode(F.create_map(F.lit("up"), z - slack, F.lit("down"), -z - slack)).alias("direction", "step")
    steps = measures.join(usual, ["product", "measure"]).select(
        "tester_id", "product", "measure", "wafer_id", "sort_start", F.unix_date(F.to_date("sort_start")).alias("day"), sides)

    def low(total, day, row):  # of equal totals the latest is the lowest
        return F.struct(total.alias("total"), (-day).alias("day"), (-row).alias("row"))

    day, zero = F.col("day"), F.lit(0)
    so_far = Window.partitionBy(*SERIES, "day").orderBy("sort_start", "wafer_id").rowsBetween(Window.unboundedPreceding, 0)
    within = (steps.withColumn("total", F.sum("step").over(so_far))
              .withColumn("row", F.count("*").over(so_far))
              .withColumn("low", F.min(low(F.col("total"), day, F.col("row"))).over(so_far)))
    earlier = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (within.groupBy(*SERIES, "day").agg(F.max_by("total", "row").alias("total"), F.min("low").alias("low"))
            .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
            .withColumn("low", F.col("low").withField("total", F.col("before") + F.col("low.total")))
            .select(*SERIES, "day", "before", F.min("low").over(earlier).alias("low_before")))
    start = low(F.lit(0.0), F.lit(-2**31 + 1), zero.cast("long"))
    total = F.col("before") + F.col("total")
    lowest = F.least(start, "low_before", F.col("low").withField("total", F.col("before") + F.col("low.total")))
    summed = (within.join(days, [*SERIES, "day"]).withColumn("lowest", lowest)
              .select(*SERIES, "wafer_id", "sort_start", "lowest.day", "lowest.row", (total - F.col("lowest.total")).alias("s")))
    return summed.where("s > 0").groupBy(*SERIES, "day", "row").agg(
        F.min_by("wafer_id", F.struct("sort_start", "wafer_id")).alias("first_wafer_id"), F.min("sort_start").alias("started_at"),
        F.min(F.when(F.col("s") > alarm, F.col("sort_start"))).alias("alarm_at"), F.max("sort_start").alias("ended_at"),
        F.count("*").alias("wafers"), F.max("s").alias("peak")).where(F.col("peak") > alarm).drop("day", "row")


def drift_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excursions of every tester's yield and measurements, as cases for review."""
    return excursions(wafer_measures(geometry(spark, data_dir).sessions, param_joined(spark, data_dir)))
