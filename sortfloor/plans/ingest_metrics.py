"""Per-rule pass and fail counts of the ingest rules over whole feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sortfloor.sources.expectations import FEED_RULES, rule_counts
from sortfloor.sources.feeds import read_raw


def quality_metrics(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, rule): rows passed and failed, and the rule's action."""
    parts = [rule_counts(df, feed, FEED_RULES[feed]) for feed, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def ingest_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of all eleven ingest rules over every input row of the five feeds."""
    return quality_metrics({feed: read_raw(spark, data_dir, feed) for feed in FEED_RULES})
