"""What an equipment change did to its tester: yield and failing bins in the week before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortfloor.plans.clean import clean_die_results, clean_equip_changes

DAYS = 7
DAY = 24 * 3600 * 1_000_000

CHANGE = ("change_time", "site", "tester_id", "change_type", "scope", "ecr_id", "details")


def change_impact(changes: DataFrame, dies: DataFrame, days: int = DAYS) -> DataFrame:
    """Dies, first-pass yield and the failing bin that rose most, ``days`` before and after each distinct change.

    A die meets only the changes of its tester within that time: both sides
    are joined by tester and day, a change being in all days of its two
    windows.  Changes overlap freely, each is judged alone.
    """
    changes = changes.where("change_time IS NOT NULL").select(F.struct(*CHANGE).alias("change")).distinct()
    at = F.unix_micros("change.change_time")
    first, last = (F.floor((at + side * days * DAY) / DAY) for side in (-1, 1))
    near = changes.select("change", at.alias("at"), F.col("change.tester_id").alias("tester_id"), F.upper(F.trim("change.scope")).alias("scope"),
                          F.explode(F.sequence(first, last)).alias("day"))
    tested = F.unix_micros("timestamp")
    rows = dies.where("timestamp IS NOT NULL").select("tester_id", F.floor(tested / DAY).alias("day"), tested.alias("tested"), "product", "hard_bin", "pass_flag", "retest_flag")
    met = rows.join(near, ["tester_id", "day"]).where(
        ((F.col("scope") == "GLOBAL") | (F.col("scope") == F.col("product"))) & (F.col("tested") >= F.col("at") - days * DAY) & (F.col("tested") < F.col("at") + days * DAY))
    after, good = F.col("tested") >= F.col("at"), F.col("pass_flag") & ~F.col("retest_flag")
    fails = F.when(~F.col("pass_flag"), F.col("hard_bin"))
    bins = met.groupBy("change", fails.alias("bin")).agg(
        F.count_if(~after).alias("before"), F.count_if(after).alias("after"), F.count_if(~after & good).alias("good_before"), F.count_if(after & good).alias("good_after"))
    whole = Window.partitionBy("change")
    share = lambda side: F.try_divide(F.col(side), F.sum(side).over(whole))
    rise = bins.withColumn("rise", share("after") - share("before"))
    found = rise.groupBy("change").agg(
        *(F.sum(c).alias(c) for c in ("before", "after", "good_before", "good_after")),
        F.min(F.when(F.col("bin").isNotNull() & (F.col("rise") > 0), F.struct(-F.col("rise"), "bin"))).alias("risen"))
    fpy = lambda side: F.try_divide(F.col(f"good_{side}"), F.col(side))
    return changes.join(found.withColumnRenamed("change", "its"), F.col("change").eqNullSafe(F.col("its")), "left").select(
        "change.*", F.coalesce("before", F.lit(0)).alias("dies_before"), F.coalesce("after", F.lit(0)).alias("dies_after"),
        fpy("before").alias("fpy_before"), fpy("after").alias("fpy_after"), (fpy("after") - fpy("before")).alias("fpy_change"), F.col("risen.bin").alias("risen_bin"))


def equipment_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which equipment or recipe change hurt: yield of its tester in the week before and after, and the bin that rose most."""
    return change_impact(clean_equip_changes(spark, data_dir), clean_die_results(spark, data_dir))


#: What ``equipment_change_impact`` returns, over the clean tables as views.
CHANGE_IMPACT_SQL = """
WITH changes AS (SELECT DISTINCT change_time, site, tester_id, change_type, scope, ecr_id, details FROM clean_equip_changes WHERE change_time IS NOT NULL),
met AS (
  SELECT c.*, d.hard_bin, d.pass_flag, d.pass_flag AND NOT d.retest_flag AS good, d."timestamp" >= c.change_time AS later
  FROM changes c JOIN clean_die_results d ON d.tester_id = c.tester_id AND (lower(trim(c.scope)) = 'global' OR lower(trim(c.scope)) = lower(d.product))
   AND d."timestamp" >= c.change_time - INTERVAL 168 HOUR AND d."timestamp" < c.change_time + INTERVAL 168 HOUR),
totals AS (
  SELECT change_time, site, tester_id, change_type, scope, ecr_id, details, count(*) FILTER (NOT later) AS nb, count(*) FILTER (later) AS na,
         count(*) FILTER (NOT later AND good) AS gb, count(*) FILTER (later AND good) AS ga FROM met GROUP BY ALL),
bins AS (
  SELECT change_time, site, tester_id, change_type, scope, ecr_id, details, hard_bin, count(*) FILTER (NOT later) AS b, count(*) FILTER (later) AS a
  FROM met WHERE NOT pass_flag GROUP BY ALL),
risen AS (
  SELECT t.*, hard_bin, row_number() OVER (PARTITION BY t.change_time, t.site, t.tester_id, t.change_type, t.scope, t.ecr_id, t.details
                                           ORDER BY a::DOUBLE / na - b::DOUBLE / nb DESC, hard_bin) AS place
  FROM totals t JOIN bins USING (change_time, site, tester_id, change_type, scope, ecr_id, details) WHERE na > 0 AND nb > 0 AND a::DOUBLE / na > b::DOUBLE / nb)
SELECT c.*, coalesce(nb, 0) AS dies_before, coalesce(na, 0) AS dies_after, CASE WHEN nb > 0 THEN gb::DOUBLE / nb END AS fpy_before,
       CASE WHEN na > 0 THEN ga::DOUBLE / na END AS fpy_after, CASE WHEN na > 0 AND nb > 0 THEN ga::DOUBLE / na - gb::DOUBLE / nb END AS fpy_change,
       (SELECT any_value(hard_bin) FROM risen r WHERE place = 1 AND r.change_time = c.change_time AND r.tester_id = c.tester_id AND r.site = c.site
         AND r.change_type = c.change_type AND r.scope = c.scope AND r.ecr_id = c.ecr_id AND r.details = c.details) AS risen_bin
FROM changes c LEFT JOIN totals t USING (change_time, site, tester_id, change_type, scope, ecr_id, details)
"""
