"""Gold tables: daily yield KPIs, bin mix, parameter drift, throughput, cost impact.

All of these aggregate die or parameter rows down to a (day or week) x
(site, product, ...) grain.  Aggregations use map-side partial aggregation,
so a hot tester or site only makes its group's partial counts, never a
large single task.  Windows run only on the aggregated daily rows, whose
number is bounded by the calendar and the enum values, not by the dies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import safe_div, share
from sortfloor.operators.topn import top_n_other
from sortfloor.plans.clean import clean_die_results, clean_param_results

KPI_KEYS = ("date", "site", "product", "foundry")
BASELINE_ROWS = 21
PASS_BINS = ("HB_001", "HB_002")
DRIFT_PARAMS = ("PT_0210", "PT_0217", "PT_0103")
IMPACT_PRODUCT = "MX-7"
COST_PER_LOST_DIE = 15.0
COST_PER_RETEST = 0.35


def last_n_days(df: DataFrame, n: int, date_col: str = "date") -> DataFrame:
    """Rows within the last ``n`` days of data, anchored on the newest date.

    The anchor is a scalar subquery over ``df``; nothing is collected.
    """
    anchor = df.agg(F.max(date_col)).scalar()
    return df.filter(F.col(date_col) >= F.date_sub(anchor, n - 1))


def daily_kpis(dies: DataFrame, baseline_rows: int = BASELINE_ROWS) -> DataFrame:
    """First-pass yield and retest rate per (date, site, product, foundry).

    ``fpy_baseline_21d`` is the mean of the unrounded fpy of the preceding
    ``baseline_rows`` daily rows of the same (site, product, foundry): rows,
    not calendar days.
    """
    daily = (dies.filter(F.col("date").isNotNull())
             .groupBy(*KPI_KEYS)
             .agg(F.count(F.lit(1)).alias("dies_tested"),
                  F.count_if(F.col("pass_flag") & ~F.col("retest_flag")).alias("dies_pass_fp"),
                  F.count_if(~F.col("pass_flag")).alias("dies_fail"),
                  F.count_if(F.col("retest_flag")).alias("dies_retest")))
    return kpis_from_counts(daily, baseline_rows)


def kpis_from_counts(daily: DataFrame, baseline_rows: int = BASELINE_ROWS) -> DataFrame:
    """Ratios and trailing baseline from per-day counts (also used incrementally)."""
    w = (Window.partitionBy("site", "product", "foundry").orderBy("date")
         .rowsBetween(-baseline_rows, -1))
    fpy = safe_div(F.col("dies_pass_fp"), F.col("dies_tested"))
    return (daily
            .withColumn("_fpy", fpy)
            .withColumn("_base", F.avg("_fpy").over(w))
            .select(*KPI_KEYS,
                    F.col("dies_tested").cast("bigint").alias("dies_tested"),
                    F.col("dies_pass_fp").cast("bigint").alias("dies_pass_fp"),
                    F.col("dies_fail").cast("bigint").alias("dies_fail"),
                    F.round("_fpy", 4).alias("fpy"),
                    F.round(safe_div(F.col("dies_retest"), F.col("dies_tested")), 4).alias("retest_rate"),
                    F.round("_base", 4).alias("fpy_baseline_21d")))


def daily_test_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily test KPIs with the trailing 21-row baseline."""
    return daily_kpis(clean_die_results(spark, data_dir))


def bin_mix(dies: DataFrame, n: int = 5, exclude: tuple[str, ...] = PASS_BINS) -> DataFrame:
    counts = (dies.filter(F.col("week_start").isNotNull() & ~F.col("hard_bin").isin(*exclude))
              .groupBy("week_start", "site", "product", "hard_bin")
              .agg(F.count(F.lit(1)).alias("die_count")))
    return top_n_other(counts, ["week_start", "site", "product"], "hard_bin", "die_count", n=n)


def weekly_bin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly failure-bin counts: top five hard bins per group, the rest as Other."""
    return bin_mix(clean_die_results(spark, data_dir))


def drift(scored: DataFrame, params: tuple[str, ...] = DRIFT_PARAMS) -> DataFrame:
    return (scored.filter(F.col("date").isNotNull() & F.col("param_code").isin(*params))
            .groupBy("date", "site", "product", "param_code")
            .agg(F.round(F.avg("zscore"), 4).alias("mean_z"),
                 F.round(share(F.col("limit_breach")), 4).alias("pct_limit_breach")))


def param_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean z-score and limit-breach rate of the monitored parameters."""
    return drift(clean_param_results(spark, data_dir))


def throughput(dies: DataFrame) -> DataFrame:
    """Units per hour: per tester and day, then an unweighted mean over testers."""
    per_tester = (dies.filter(F.col("timestamp").isNotNull())
                  .groupBy("date", "site", "product", "tester_id")
                  .agg(F.count(F.lit(1)).alias("dies"),
                       ((F.unix_timestamp(F.max("timestamp")) - F.unix_timestamp(F.min("timestamp")))
                        / 3600.0).alias("hours")))
    uph = F.when(F.col("hours") > 0, F.col("dies") / F.col("hours"))
    return (per_tester.groupBy("date", "site", "product")
            .agg(F.round(F.avg(uph), 2).alias("avg_units_per_hour"),
                 F.sum("dies").cast("bigint").alias("dies_tested")))


def throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per hour per site and product."""
    return throughput(clean_die_results(spark, data_dir))


def impact(kpis: DataFrame, product: str = IMPACT_PRODUCT,
           cost_per_die: float = COST_PER_LOST_DIE, cost_per_retest: float = COST_PER_RETEST) -> DataFrame:
    """Cumulative lost dies and cost per site against each day's baseline."""
    base, tested, pass_fp = F.col("fpy_baseline_21d"), F.col("dies_tested"), F.col("dies_pass_fp")
    lost = F.when(base.isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0.0), F.round(base * tested) - pass_fp)).cast("bigint")
    shortfall = F.when(base.isNull(), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), base * tested - pass_fp))
    cost = F.round(F.lit(cost_per_die) * shortfall + F.lit(cost_per_retest) * F.col("retest_rate") * tested, 2)
    daily = (kpis.filter(F.col("product") == product)
             .groupBy("date", "site")
             .agg(F.sum(lost).alias("lost"), F.round(F.sum(cost), 2).alias("cost")))
    w = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "date", "site",
        F.sum("lost").over(w).cast("bigint").alias("cumulative_lost_dies"),
        F.round(F.sum("cost").over(w), 2).alias("cumulative_cost_usd"),
    )


def impact_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative lost dies and cost per site for MX-7."""
    return impact(daily_test_kpis(spark, data_dir))


BRIDGE_COLUMNS = (("sites", "site"), ("products", "product"), ("foundries", "foundry"),
                  ("tester_ids", "tester_id"), ("wafer_ids", "wafer_id"), ("lot_ids", "lot_id"))


def bridge(dies: DataFrame) -> DataFrame:
    """Date range and sorted distinct values of six dimensions, in one row.

    Values are de-duplicated by a distributed aggregate first, so the final
    arrays are built only from distinct values, one dimension per group.
    """
    dims = (("date", "date"),) + BRIDGE_COLUMNS
    stacked = ", ".join(f"'{name}', CAST({c} AS STRING)" for name, c in dims)
    per_dim = (dies.selectExpr(f"stack({len(dims)}, {stacked}) AS (dim, value)")
               .filter(F.col("value").isNotNull())
               .distinct()
               .groupBy("dim").agg(F.array_sort(F.collect_list("value")).alias("vals"),
                                   F.min("value").alias("lo"), F.max("value").alias("hi")))
    empty = F.array().cast("array<string>")

    def pick(name: str, field: str) -> Column:
        return F.first(F.when(F.col("dim") == name, F.col(field)), ignorenulls=True)

    return per_dim.agg(
        F.to_date(pick("date", "lo")).alias("min_date"),
        F.to_date(pick("date", "hi")).alias("max_date"),
        *[F.coalesce(pick(name, "vals"), empty).alias(name) for name, _ in BRIDGE_COLUMNS])


def filter_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the date range and the distinct values of six dimensions."""
    return bridge(clean_die_results(spark, data_dir))


def _one_row(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.agg(value.alias(name))


def counter_dies_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dies tested in the last 30 days of data."""
    per_day = (clean_die_results(spark, data_dir).filter(F.col("date").isNotNull())
               .groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    return _one_row(last_n_days(per_day, 30), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint"),
                    "total_dies_30d")


def counter_fpy_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of daily fpy rows over the last 14 days of data."""
    return _one_row(last_n_days(daily_test_kpis(spark, data_dir), 14),
                    F.round(F.avg("fpy"), 4), "avg_fpy_14d")


def counter_retest_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of daily retest-rate rows over the last 14 days of data."""
    return _one_row(last_n_days(daily_test_kpis(spark, data_dir), 14),
                    F.round(F.avg("retest_rate"), 4), "avg_retest_rate_14d")


def counter_uph_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per hour over the last seven days of data."""
    return _one_row(last_n_days(throughput_daily(spark, data_dir), 7),
                    F.round(F.avg("avg_units_per_hour"), 2), "avg_uph_7d")
