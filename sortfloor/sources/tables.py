"""Tables that jobs derive from a landing folder once and later jobs read.

A table is a folder of versions.  A new version is written beside the old
ones and counts as soon as it is complete, so it replaces the table whole
and readers of an older version go on undisturbed.  Old versions are left to
the storage's retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from sortfloor.session import shared_dir
from sortfloor.sources.feeds import FEED_SCHEMAS

#: Part of every derived table's version; raise it when the rules that build the tables change.
RULES = 3


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def job_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Where a job over ``data_dir`` keeps what its next run continues from."""
    return f"{shared_dir(spark)}/{purpose}/{sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of the table in ``folder``."""
    files, pattern = _file_system(spark, f"{folder}/v-*/_SUCCESS")
    found = sorted(str(f.getPath().getParent()) for f in files.globStatus(pattern) or ())
    return found[-1] if found else None


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the table's new version and return its rows."""
    path = f"{folder}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def landing_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a feed's file in ``data_dir`` is added, removed or rewritten."""
    files, folder = _file_system(spark, data_dir)
    marks = [f"{RULES}"]
    for entry in files.listStatus(folder):
        if entry.getPath().getName().startswith(tuple(FEED_SCHEMAS)):
            size = files.getContentSummary(entry.getPath()).getLength()
            marks.append(f"{entry.getPath().getName()} {size} {entry.getModificationTime()}")
    return sha1("\n".join(sorted(marks)).encode()).hexdigest()[:16]


def derived_table(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of the current feed files; built only if they have changed since it was written."""
    folder = f"{job_dir(spark, 'tables', data_dir)}/{name}/{landing_version(spark, data_dir)}"
    path = latest_version(spark, folder)
    return spark.read.parquet(path) if path else replace_table(build(), folder)
