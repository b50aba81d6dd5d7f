"""Rows that are written once for later steps."""

import os
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from sortfloor.llm.common import stored


def shuffle_files(spark):
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {file for folder in folders.split(",") for file in Path(folder).glob("**/blockmgr-*/*/shuffle_*.data")}


def test_written_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counted = spark.range(10_000).groupBy((F.col("id") % 100).alias("rest")).count()
    counted.write.format("noop").mode("overwrite").save()
    others = shuffle_files(spark)
    assert others - before
    rows = stored(counted, "counted")
    until = time.time() + 20
    while shuffle_files(spark) - others and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - others
    assert rows.count() == 100
