"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortfloor.session import new_run_dir

#: Whether Spark removes the shuffle files of a query when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the written rows.

    Later steps read the files instead of computing the rows again, also
    when the executors that wrote them are gone.  So nothing needs the
    shuffle files of the write any more, and Spark removes them at its end.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, purpose)}/rows"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
