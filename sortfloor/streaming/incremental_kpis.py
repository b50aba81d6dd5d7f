"""Daily test KPIs kept current as die files stream in.

Each micro-batch applies the die feed's drop rules and cleaning, reduces
its rows to per-(date, site, product, foundry) counts and stores those
partial counts under ``counts/batch=n`` (overwritten when a batch is
replayed, so restarts never double count).  It then recomputes the KPI
rows only for the (site, product, foundry) groups the batch touched, from
their first touched date on, reading 21 earlier daily rows for the
trailing baseline, and writes them with dynamic partition overwrite: only
the partitions of those groups and dates are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortfloor.plans.clean import clean_dies
from sortfloor.plans.yields import KPI_KEYS, kpis_from_counts
from sortfloor.sources.expectations import FEED_RULES, keep_condition
from sortfloor.sources.feeds import stream_raw
from sortfloor.sources.storage import path_exists
from sortfloor.sources.tables import job_dir

GROUP = ("site", "product", "foundry")
COUNT_COLS = ("dies_tested", "dies_pass_fp", "dies_fail", "dies_retest")
KPI_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("site", T.StringType()),
    T.StructField("product", T.StringType()), T.StructField("foundry", T.StringType()),
    T.StructField("dies_tested", T.LongType()), T.StructField("dies_pass_fp", T.LongType()),
    T.StructField("dies_fail", T.LongType()), T.StructField("fpy", T.DoubleType()),
    T.StructField("retest_rate", T.DoubleType()), T.StructField("fpy_baseline_21d", T.DoubleType()),
])


def batch_counts(raw: DataFrame) -> DataFrame:
    dies = clean_dies(raw.filter(keep_condition(FEED_RULES["die_results"])))
    return (dies.filter(F.col("date").isNotNull())
            .groupBy(*KPI_KEYS)
            .agg(F.count(F.lit(1)).alias("dies_tested"),
                 F.count_if(F.col("pass_flag") & ~F.col("retest_flag")).alias("dies_pass_fp"),
                 F.count_if(~F.col("pass_flag")).alias("dies_fail"),
                 F.count_if(F.col("retest_flag")).alias("dies_retest")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_semi")


class IncrementalKpis:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.counts = f"{root}/counts"
        self.kpis = f"{root}/kpis"
        self.checkpoint = f"{root}/_checkpoint"

    def all_counts(self) -> DataFrame:
        return (self.spark.read.parquet(self.counts)
                .groupBy(*KPI_KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLS]))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        part = batch_counts(batch.drop("_source_file")).persist()
        part.write.mode("overwrite").parquet(f"{self.counts}/batch={batch_id}")
        touched = part.groupBy(*GROUP).agg(F.min("date").alias("_from"))
        counts = _null_safe_join(self.all_counts(), touched, GROUP)
        rows = kpis_from_counts(counts)
        # Keep the groups' rows from their first touched date on; the baseline
        # window above already saw the earlier rows it needs.
        starts = touched.select(*[F.col(g).alias(f"_{g}") for g in GROUP], "_from")
        cond = None
        for g in GROUP:
            c = rows[g].eqNullSafe(starts[f"_{g}"])
            cond = c if cond is None else cond & c
        fresh = rows.join(starts, cond).filter(F.col("date") >= F.col("_from")).select(*rows.columns)
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*GROUP, "date").parquet(self.kpis))
        part.unpersist()

    def run(self, landing_dir: str, max_files_per_trigger: int | None = None) -> None:
        dies = stream_raw(self.spark, landing_dir, "die_results", max_files_per_trigger)
        q = (dies.writeStream.foreachBatch(self.update)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def table(self) -> DataFrame:
        if not path_exists(self.spark, self.kpis):
            return self.spark.createDataFrame([], KPI_SCHEMA)
        return self.spark.read.schema(KPI_SCHEMA).parquet(self.kpis).select(*[f.name for f in KPI_SCHEMA.fields])


def daily_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the die files of ``data_dir`` through the incremental KPI table and return it."""
    job = IncrementalKpis(spark, job_dir(spark, "daily_kpis", data_dir))
    job.run(data_dir)
    return job.table()

