"""The seven metric views and the governed questions answered over them.

Every question is a ``MetricView.query`` (one aggregate over one gold
table) plus, where asked, a window or a date anchor on the aggregated rows.
Date anchors are scalar subqueries over the view's source; global windows
run only on already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.functions.columns import dollar_text, period_tag
from sortfloor.operators.metric_view import MetricView
from sortfloor.plans import clean, yields
from sortfloor.plans.patterns import wafer_patterns

EVENT_START = "2025-08-18"
EVENT_END = "2025-08-27"

TEST_YIELD_DIMS = {"Date": "date", "Site": "site", "Product": "product", "Foundry": "foundry"}
TEST_YIELD_MEASURES = {
    "Total Dies Tested": "SUM(dies_tested)",
    "Dies Passed First Pass": "SUM(dies_pass_fp)",
    "Dies Failed": "SUM(dies_fail)",
    "First Pass Yield": "SUM(dies_pass_fp) / SUM(dies_tested)",
    "Retest Rate": "SUM(retest_rate * dies_tested) / SUM(dies_tested)",
    "FPY Baseline 21d": "AVG(fpy_baseline_21d)",
}
FAILURE_BIN_DIMS = {"Week Start": "week_start", "Site": "site", "Product": "product", "Hard Bin": "hard_bin"}
FAILURE_BIN_MEASURES = {"Die Count": "SUM(die_count)"}
PARAM_DRIFT_DIMS = {"Date": "date", "Site": "site", "Product": "product", "Parameter Code": "param_code"}
PARAM_DRIFT_MEASURES = {"Mean Z-Score": "AVG(mean_z)", "Limit Breach Rate": "AVG(pct_limit_breach)"}
THROUGHPUT_DIMS = {"Date": "date", "Site": "site", "Product": "product"}
THROUGHPUT_MEASURES = {"Average UPH": "AVG(avg_units_per_hour)", "Total Dies Tested": "SUM(dies_tested)"}
IMPACT_DIMS = {"Date": "date", "Site": "site"}
IMPACT_MEASURES = {"Cumulative Lost Dies": "MAX(cumulative_lost_dies)",
                   "Cumulative Cost USD": "MAX(cumulative_cost_usd)"}
CHANGE_DIMS = {"Change Time": "change_time", "Date": "date", "Site": "site", "Tester ID": "tester_id",
               "Change Type": "change_type", "Scope": "scope", "ECR ID": "ecr_id", "Details": "details"}
CHANGE_MEASURES = {"Change Count": "COUNT(1)"}
PATTERN_DIMS = {"Sort Date": "sort_date", "Week Start": "week_start", "Site": "site", "Product": "product",
                "Foundry": "foundry", "Lot ID": "lot_id", "Wafer ID": "wafer_id", "Tester ID": "tester_id",
                "Probe Card ID": "probe_card_id", "Handler ID": "handler_id", "Pattern Class": "pattern_class",
                "Likely Cause": "likely_cause", "Is Anomalous": "is_anomalous"}
PATTERN_MEASURES = {
    "Wafer Count": "COUNT(1)",
    "Patterned Wafer Count": "COUNT_IF(pattern_class NOT IN ('None', 'Random'))",
    "Patterned Wafer Rate": "COUNT_IF(pattern_class NOT IN ('None', 'Random')) / COUNT(1)",
    "Average Wafer Yield": "AVG(wafer_yield)",
    "Dies Tested": "SUM(dies_tested)",
    "Dies Failed": "SUM(dies_tested - dies_pass)",
    "Average Edge Fail Rate": "AVG(edge_fail_rate)",
    "Anomalous Wafer Count": "COUNT_IF(is_anomalous)",
    "Anomalous Wafer Rate": "COUNT_IF(is_anomalous) / COUNT(1)",
    "Average Anomaly Score": "AVG(anomaly_score)",
    "Average Pattern Confidence": "AVG(pattern_confidence)",
}


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_yield_view(kpis: DataFrame) -> MetricView:
    return MetricView("test_yield", kpis, TEST_YIELD_DIMS, TEST_YIELD_MEASURES)


def failure_bins_view(bins: DataFrame) -> MetricView:
    return MetricView("failure_bins", bins, FAILURE_BIN_DIMS, FAILURE_BIN_MEASURES)


def param_drift_view(drift: DataFrame) -> MetricView:
    return MetricView("param_drift", drift, PARAM_DRIFT_DIMS, PARAM_DRIFT_MEASURES)


def throughput_view(tput: DataFrame) -> MetricView:
    return MetricView("throughput", tput, THROUGHPUT_DIMS, THROUGHPUT_MEASURES)


def business_impact_view(impact: DataFrame) -> MetricView:
    return MetricView("business_impact", impact, IMPACT_DIMS, IMPACT_MEASURES)


def equipment_changes_view(changes: DataFrame) -> MetricView:
    return MetricView("equipment_changes", changes, CHANGE_DIMS, CHANGE_MEASURES)


def wafer_patterns_view(patterns: DataFrame) -> MetricView:
    return MetricView("wafer_patterns", patterns, PATTERN_DIMS, PATTERN_MEASURES)


def views(spark: SparkSession, data_dir: str) -> dict[str, MetricView]:
    """All seven views over the gold tables of one data folder (built lazily)."""
    dies = clean.clean_die_results(spark, data_dir)
    kpis = yields.daily_kpis(dies)
    return {
        "test_yield": test_yield_view(kpis),
        "failure_bins": failure_bins_view(yields.bin_mix(dies)),
        "param_drift": param_drift_view(yields.param_drift_daily(spark, data_dir)),
        "throughput": throughput_view(yields.throughput(dies)),
        "business_impact": business_impact_view(yields.impact(kpis)),
        "equipment_changes": equipment_changes_view(clean.clean_equip_changes(spark, data_dir)),
        "wafer_patterns": wafer_patterns_view(wafer_patterns(spark, data_dir)),
    }


def metric_view_query(spark: SparkSession, data_dir: str, view: str = "test_yield",
                      dimensions: tuple[str, ...] = ("Site", "Product"),
                      measures: tuple[str, ...] = ("First Pass Yield", "Retest Rate", "Total Dies Tested"),
                      where: dict | None = None, order_by: tuple[str, ...] = ("`Site`", "`Product`")) -> DataFrame:
    """Answer a measure question over one metric view."""
    return views(spark, data_dir)[view].query(dimensions, measures, where, order_by)


def _kpi_view(spark: SparkSession, data_dir: str) -> MetricView:
    return test_yield_view(yields.daily_test_kpis(spark, data_dir))


def _fpy_cols(prefix_total: str = "total_dies_tested"):
    fpy = F.col("First Pass Yield")
    base = F.col("FPY Baseline 21d")
    return [
        F.round(fpy * 100, 2).alias("fpy_pct"),
        F.round(base * 100, 2).alias("baseline_pct"),
        F.round((fpy - base) * 100, 2).alias("deviation_pts"),
        F.col("Total Dies Tested").cast("bigint").alias(prefix_total),
    ]


def fpy_last_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPY, retest rate and dies over the last 14 days of data, all sites together."""
    kpis = yields.daily_test_kpis(spark, data_dir)
    anchor = kpis.agg(F.max("date")).scalar()
    v = test_yield_view(kpis.filter(F.col("date") > F.date_sub(anchor, 14)))
    out = v.query((), ("First Pass Yield", "Retest Rate", "Total Dies Tested"))
    return out.select(F.round(F.col("First Pass Yield") * 100, 2).alias("fpy_pct"),
                      F.round(F.col("Retest Rate") * 100, 2).alias("retest_pct"),
                      F.col("Total Dies Tested").cast("bigint").alias("total_dies_tested"))


def fpy_vs_baseline_daily(spark: SparkSession, data_dir: str, site: str = "AUS",
                          product: str = "MX-7") -> DataFrame:
    """Daily FPY of one site and product against its 21-row baseline."""
    out = _kpi_view(spark, data_dir).query(
        ("Date", "Site", "Product"),
        ("First Pass Yield", "FPY Baseline 21d", "Total Dies Tested", "Dies Failed", "Retest Rate"),
        where={"Site": site, "Product": product})
    return out.select(F.col("Date").alias("date"), F.col("Site").alias("site"), F.col("Product").alias("product"),
                      *_fpy_cols(),
                      F.col("Dies Failed").cast("bigint").alias("dies_failed"),
                      F.round(F.col("Retest Rate") * 100, 2).alias("retest_pct")).orderBy("date")


def fpy_by_site_in_range(spark: SparkSession, data_dir: str, product: str = "MX-7",
                         start_date: str = EVENT_START, end_date: str = EVENT_END) -> DataFrame:
    """FPY of every site for one product over a date range, worst first."""
    out = _kpi_view(spark, data_dir).query(
        ("Site",), ("First Pass Yield", "FPY Baseline 21d", "Total Dies Tested", "Dies Failed", "Retest Rate"),
        where={"Product": product, "Date": (_d(start_date), _d(end_date))})
    return (out.select(F.col("Site").alias("site"), *_fpy_cols(),
                       F.col("Dies Failed").cast("bigint").alias("total_dies_failed"),
                       F.round(F.col("Retest Rate") * 100, 2).alias("retest_pct"))
            .orderBy(F.col("fpy_pct").asc(), "site"))


def fpy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Die-weighted FPY, retest rate and dies per site over the whole range."""
    out = _kpi_view(spark, data_dir).query(("Site",), ("First Pass Yield", "Retest Rate", "Total Dies Tested"))
    return out.select(F.col("Site").alias("site"), F.round("First Pass Yield", 4).alias("fpy"),
                      F.round("Retest Rate", 4).alias("retest_rate"),
                      F.col("Total Dies Tested").cast("bigint").alias("dies_tested"))


def fpy_by_site_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Die-weighted FPY per site over the last 14 days of data."""
    kpis = yields.last_n_days(yields.daily_test_kpis(spark, data_dir), 14)
    out = test_yield_view(kpis).query(("Site",), ("First Pass Yield", "Total Dies Tested"))
    return out.select(F.col("Site").alias("site"), F.round("First Pass Yield", 4).alias("fpy"),
                      F.col("Total Dies Tested").cast("bigint").alias("dies_tested"))


def fpy_by_period(spark: SparkSession, data_dir: str, start: str = EVENT_START, end: str = EVENT_END) -> DataFrame:
    """Mean daily FPY per site and product before, during and after the incident."""
    kpis = yields.daily_test_kpis(spark, data_dir)
    d, fpy = F.col("date"), F.col("fpy")
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (kpis.groupBy("site", "product")
            .agg(F.round(F.avg(F.when(d < s, fpy)), 4).alias("fpy_before"),
                 F.round(F.avg(F.when(d.between(s, e), fpy)), 4).alias("fpy_incident"),
                 F.round(F.avg(F.when(d > e, fpy)), 4).alias("fpy_after"))
            .orderBy("site", "product"))


def uph_last_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average UPH and dies by site and product over the last 31 days of data."""
    tput = yields.throughput_daily(spark, data_dir)
    anchor = tput.agg(F.max("date")).scalar()
    v = throughput_view(tput.filter(F.col("date") >= F.date_sub(anchor, 30)))
    out = v.query(("Site", "Product"), ("Average UPH", "Total Dies Tested"))
    return (out.select(F.col("Site").alias("site"), F.col("Product").alias("product"),
                       F.round("Average UPH", 1).alias("avg_uph"),
                       F.col("Total Dies Tested").cast("bigint").alias("total_dies_tested"))
            .orderBy("site", "product"))


def uph_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily UPH per site over the whole range."""
    out = throughput_view(yields.throughput_daily(spark, data_dir)).query(("Site",), ("Average UPH",))
    return out.select(F.col("Site").alias("site"), F.round("Average UPH", 2).alias("avg_uph"))


def site_impact_daily_change(spark: SparkSession, data_dir: str, site: str = "AUS") -> DataFrame:
    """Cumulative lost dies and cost of one site by date, with day-over-day changes."""
    out = business_impact_view(yields.impact_cumulative(spark, data_dir)).query(
        ("Date", "Site"), ("Cumulative Lost Dies", "Cumulative Cost USD"), where={"Site": site})
    w = Window.partitionBy("Site").orderBy("Date")
    lost, cost = F.col("Cumulative Lost Dies"), F.col("Cumulative Cost USD")
    return out.select(
        F.col("Date").alias("date"), F.col("Site").alias("site"),
        lost.cast("bigint").alias("cumulative_lost_dies"),
        dollar_text(cost).alias("cumulative_cost_text"),
        (lost - F.lag(lost).over(w)).cast("bigint").alias("daily_lost_dies"),
        F.round(cost - F.lag(cost).over(w), 2).alias("daily_cost_usd"),
    ).orderBy("date")


def impact_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lost dies and cost per site for MX-7 at the end of the range."""
    out = business_impact_view(yields.impact_cumulative(spark, data_dir)).query(
        ("Site",), ("Cumulative Lost Dies", "Cumulative Cost USD"))
    return (out.select(F.col("Site").alias("site"),
                       F.col("Cumulative Lost Dies").cast("bigint").alias("lost_dies"),
                       F.round("Cumulative Cost USD", 0).alias("cost_usd"))
            .orderBy("site"))


def top_bins_weekly_trend(spark: SparkSession, data_dir: str, product: str = "MX-7", n: int = 5) -> DataFrame:
    """Top five failure bins of a product by total count, with weekly counts."""
    v = failure_bins_view(yields.weekly_bin_mix(spark, data_dir))
    weekly = v.query(("Week Start", "Hard Bin"), ("Die Count",), where={"Product": product})
    totals = weekly.groupBy("Hard Bin").agg(F.sum("Die Count").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("Hard Bin").asc())
    top = totals.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n).drop("_rk")
    return (weekly.join(top, "Hard Bin")
            .select(F.col("Week Start").alias("week_start"), F.col("Hard Bin").alias("hard_bin"),
                    F.col("Die Count").cast("bigint").alias("die_count"), F.col("total").cast("bigint").alias("total"))
            .orderBy("week_start", F.col("die_count").desc()))


def week_bin_share(spark: SparkSession, data_dir: str, site: str = "AUS", week_start: str = EVENT_START) -> DataFrame:
    """Failure bins of one week at one site by product, with their share."""
    v = failure_bins_view(yields.weekly_bin_mix(spark, data_dir))
    out = v.query(("Hard Bin", "Product"), ("Die Count",),
                  where={"Site": site, "Week Start": _d(week_start)})
    total = F.sum("Die Count").over(Window.partitionBy())
    return (out.select(F.col("Hard Bin").alias("hard_bin"), F.col("Product").alias("product"),
                       F.col("Die Count").cast("bigint").alias("die_count"),
                       F.round(F.col("Die Count") * 100.0 / total, 2).alias("share_pct"))
            .orderBy(F.col("die_count").desc(), "hard_bin", "product"))


def param_z_by_period(spark: SparkSession, data_dir: str, param_code: str = "PT_0210", site: str = "AUS",
                      product: str = "MX-7") -> DataFrame:
    """Mean z-score and breach rate before, during and after the incident."""
    drift = yields.param_drift_daily(spark, data_dir).filter(
        (F.col("param_code") == param_code) & (F.col("site") == site) & (F.col("product") == product))
    tagged = drift.withColumn("period", period_tag("date", EVENT_START, EVENT_END))
    return (tagged.groupBy("period", "site", "param_code")
            .agg(F.round(F.avg("mean_z"), 3).alias("mean_z"),
                 F.round(F.avg("pct_limit_breach") * 100, 2).alias("limit_breach_pct"))
            .orderBy("period"))


def site_changes_in_range(spark: SparkSession, data_dir: str, site: str = "AUS", start_date: str = "2025-08-01",
                          end_date: str = "2025-08-31") -> DataFrame:
    """Distinct equipment changes at one site in a date range, in time order."""
    v = equipment_changes_view(clean.clean_equip_changes(spark, data_dir))
    dims = ("Change Time", "Site", "Tester ID", "Change Type", "Scope", "ECR ID", "Details")
    out = v.query(dims, (), where={"Site": site, "Date": (_d(start_date), _d(end_date))})
    names = ("change_time", "site", "tester_id", "change_type", "scope", "ecr_id", "details")
    return out.select(*[F.col(f"`{d}`").alias(n) for d, n in zip(dims, names)]).orderBy("change_time")


def incident_report(spark: SparkSession, data_dir: str, site: str = "AUS", product: str = "MX-7",
                    start: str = EVENT_START, end: str = EVENT_END, last: str = "2025-09-01") -> DataFrame:
    """Dies, FPY, HB_021 share, retest rate and PT_0210 mean before, during and after the event."""
    labels = ("pre", "during", "post")
    dies = (clean.clean_die_results(spark, data_dir)
            .filter((F.col("site") == site) & (F.col("product") == product) & F.col("date").isNotNull()
                    & (F.col("date") <= F.lit(last).cast("date")))
            .withColumn("period", period_tag("date", start, end, labels)))
    params = (clean.clean_param_results(spark, data_dir)
              .filter((F.col("site") == site) & (F.col("product") == product) & F.col("date").isNotNull()
                      & (F.col("date") <= F.lit(last).cast("date")) & (F.col("param_code") == "PT_0210"))
              .withColumn("period", period_tag("date", start, end, labels))
              .groupBy("period").agg(F.avg("value").alias("pt0210_mean")))
    per = dies.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("dies"),
        F.avg(F.when(F.col("pass_flag") & ~F.col("retest_flag"), 1.0).otherwise(0.0)).alias("fpy"),
        F.avg(F.when(F.col("hard_bin") == "HB_021", 1.0).otherwise(0.0)).alias("hb021_share"),
        F.avg(F.when(F.col("retest_flag"), 1.0).otherwise(0.0)).alias("retest_rate"))
    return per.join(params, "period", "left").select("period", "dies", "fpy", "hb021_share", "retest_rate",
                                                     "pt0210_mean")
