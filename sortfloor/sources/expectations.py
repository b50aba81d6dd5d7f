"""Data-quality rules applied when feeds are ingested.

A rule is (name, SQL condition, action).  ``drop`` removes rows whose
condition is not true; ``warn`` keeps them and only counts.  A condition
that evaluates to NULL fails, in both modes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    action: str  # "drop" or "warn"

    def passed(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


# The eleven ingest rules of the five test feeds, with their conditions and
# modes as the published pipeline defines them.
FEED_RULES: dict[str, tuple[Rule, ...]] = {
    "die_results": (
        Rule("valid_part_id", "part_id IS NOT NULL AND wafer_id IS NOT NULL AND lot_id IS NOT NULL", "drop"),
        Rule("valid_die_coords", "x_coord >= 0 AND y_coord >= 0", "drop"),
        Rule("known_site", "site IN ('AUS', 'HSC', 'PNG')", "warn"),
        Rule("known_hard_bin", "hard_bin RLIKE '^HB_[0-9]{3}$'", "warn"),
    ),
    "param_results": (
        Rule("valid_part_id", "part_id IS NOT NULL", "drop"),
        Rule("known_param", "param_code IN ('PT_0210', 'PT_0217', 'PT_0103', 'PT_0301')", "warn"),
        Rule("finite_value", "value IS NOT NULL AND NOT isnan(value)", "drop"),
    ),
    "wafer_master": (
        Rule("valid_wafer", "wafer_id IS NOT NULL AND lot_id IS NOT NULL", "drop"),
        Rule("positive_die_count", "dies_per_wafer_expected > 0", "warn"),
    ),
    "equip_changes": (
        Rule("valid_change", "change_time IS NOT NULL AND tester_id IS NOT NULL", "drop"),
    ),
    "wafer_labels": (
        Rule("valid_label", "wafer_id IS NOT NULL AND reviewed_pattern IS NOT NULL", "drop"),
    ),
}


def keep_condition(rules: tuple[Rule, ...]) -> Column:
    """True for rows that every drop rule lets through."""
    drops = [rule.passed() for rule in rules if rule.action == "drop"]
    return reduce(lambda a, b: a & b, drops, F.lit(True))


def failed_drop_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the drop rules that a row fails, ascending."""
    failed = [F.when(~rule.passed(), F.lit(rule.name)) for rule in rules if rule.action == "drop"]
    return F.array_sort(F.array_compact(F.array_distinct(F.array(*failed))))


def apply_expectations(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows of ``df`` that pass every drop rule; warn rules keep rows."""
    return df.filter(keep_condition(rules))


def passed_counts(rules: tuple[Rule, ...]) -> list[Column]:
    """Aggregates that count the rows each rule lets through, ``p0`` and so on, and all rows, ``n``."""
    return [*(F.count_if(rule.passed()).alias(f"p{i}") for i, rule in enumerate(rules)), F.count(F.lit(1)).alias("n")]


def counted_rules(totals: DataFrame, feed: str, rules: tuple[Rule, ...]) -> DataFrame:
    """The one row of ``passed_counts`` as a row for each rule."""
    parts = ", ".join(f"'{r.name}', '{r.action}', p{i}" for i, r in enumerate(rules))
    return totals.selectExpr(
        f"'{feed}' AS feed",
        f"stack({len(rules)}, {parts}) AS (rule, action, rows_passed)",
        "n",
    ).select(
        "feed", "rule", "action",
        F.col("rows_passed").cast("bigint").alias("rows_passed"),
        (F.col("n") - F.col("rows_passed")).cast("bigint").alias("rows_failed"),
    )


def rule_counts(df: DataFrame, feed: str, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per rule with rows passed and failed, from one scan of ``df``."""
    return counted_rules(df.agg(*passed_counts(rules)), feed, rules)
