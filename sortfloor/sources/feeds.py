"""Declared schemas of the six raw feeds and a batch reader for them.

Times in the five test feeds arrive as ISO-8601 UTC text with milliseconds
and a trailing ``Z``; a missing time is the text ``NaT``.  Only the
disposition log carries a real timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sortfloor.sources.storage import any_path

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


DIE_RESULTS = _schema(
    ("part_id", S), ("site", S), ("tester_id", S), ("probe_card_id", S), ("handler_id", S),
    ("wafer_id", S), ("lot_id", S), ("foundry", S), ("product", S), ("timestamp", S),
    ("x_coord", I), ("y_coord", I), ("soft_bin", S), ("hard_bin", S), ("pass_flag", B),
    ("retest_flag", B), ("program_version", S),
)

PARAM_RESULTS = _schema(
    ("part_id", S), ("param_code", S), ("value", D), ("lsl", D), ("usl", D),
    ("timestamp", S), ("site", S), ("product", S), ("wafer_id", S),
)

WAFER_MASTER = _schema(
    ("lot_id", S), ("wafer_id", S), ("product", S), ("foundry", S),
    ("dies_per_wafer_expected", L), ("start_date", T.DateType()), ("site_planned", S),
)

EQUIP_CHANGES = _schema(
    ("change_time", S), ("site", S), ("tester_id", S), ("change_type", S),
    ("scope", S), ("ecr_id", S), ("details", S),
)

WAFER_LABELS = _schema(
    ("wafer_id", S), ("reviewed_pattern", S), ("reviewer", S), ("review_time", S),
)

DISPOSITIONS = _schema(
    ("id", L), ("wafer_id", S), ("disposition", S), ("note", S), ("entered_by", S),
    ("entered_at", T.TimestampType()),
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "die_results": DIE_RESULTS,
    "param_results": PARAM_RESULTS,
    "wafer_master": WAFER_MASTER,
    "equip_changes": EQUIP_CHANGES,
    "wafer_labels": WAFER_LABELS,
    "dispositions": DISPOSITIONS,
}

RAW_TABLES = tuple(FEED_SCHEMAS)


def feed_path(landing_dir: str, feed: str) -> str:
    """Glob of one feed in a landing folder: parquet files, or folders of them as Spark writes them."""
    return f"{landing_dir.rstrip('/')}/{feed}*.parquet"


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Batch read of every parquet file or folder of ``feed`` in ``data_dir``.

    The declared schema is applied, so a file that lacks a column reads it as
    null instead of changing the table's shape.
    """
    schema, path = FEED_SCHEMAS[feed], feed_path(data_dir, feed)
    if any_path(spark, path):
        return spark.read.schema(schema).parquet(path)
    _require_folder(spark, data_dir)
    return spark.createDataFrame([], schema)


def stream_raw(spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of what ``read_raw`` reads, file by file."""
    _require_folder(spark, landing_dir)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path(landing_dir, feed))


def _require_folder(spark: SparkSession, path: str) -> None:
    if not any_path(spark, path):
        raise FileNotFoundError(f"no landing folder {path}")
