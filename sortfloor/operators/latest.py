"""Newest row per key, as an aggregate (no sort of the whole table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``max_by`` is a partial aggregate, so each map task keeps only its own
    newest row per key before the shuffle; a hot key costs one small state
    per task, never a group of all its rows.
    """
    best = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in columns])
