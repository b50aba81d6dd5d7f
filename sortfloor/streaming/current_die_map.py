"""One current result for every die position, kept up to date while die files stream in.

The newest row of a position is a maximum, so it does not depend on the order
of rows, files or batches, and a row that comes again changes nothing.  Each
micro-batch writes the newest row of the positions it has (overwritten on
replay).  The table is the newest over all batches; from time to time these
are merged into one version, and later runs read that and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.plans.clean import clean_dies
from sortfloor.sources.expectations import FEED_RULES, keep_condition
from sortfloor.sources.ingest import LINEAGE, read_feed
from sortfloor.sources.storage import path_exists
from sortfloor.sources.tables import job_dir, latest_version

POSITION = ("wafer_id", "die_x", "die_y")

#: The greatest of these, compared in this order with null as the lowest, is the newest row.
NEWEST = "timestamp timestamp, part_id string, hard_bin string, soft_bin string, pass_flag boolean, retest_flag boolean"
STORED = f"wafer_id string, die_x int, die_y int, newest struct<{NEWEST}>"


class CurrentDieMap:
    def __init__(self, spark: SparkSession, root: str, merge_after: int = 20):
        self.spark = spark
        self.batches = f"{root}/batches"
        self.merged = f"{root}/merged"
        self.checkpoint = f"{root}/_checkpoint"
        self.merge_after = merge_after

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        dies = clean_dies(batch.drop(*LINEAGE).filter(keep_condition(FEED_RULES["die_results"])))
        newest = F.max(F.struct(*(c.split()[0] for c in NEWEST.split(", ")))).alias("newest")
        dies.groupBy(*POSITION).agg(newest).write.mode("overwrite").parquet(f"{self.batches}/batch={batch_id}")
        if batch_id - self._merged_to()[1] >= self.merge_after:
            self._rows().write.mode("overwrite").parquet(f"{self.merged}/v-{batch_id:020d}")

    def _merged_to(self) -> tuple[str | None, int]:
        """The newest merged version and the last batch in it."""
        path = latest_version(self.spark, self.merged)
        return path, int(path.rsplit("-", 1)[1]) if path else -1

    def _rows(self) -> DataFrame:
        """The newest row of each position over the merged version and the batches after it."""
        path, last = self._merged_to()
        if not path_exists(self.spark, self.batches):
            return self.spark.createDataFrame([], STORED)
        found = self.spark.read.schema(f"{STORED}, batch long").parquet(self.batches).where(F.col("batch") > last).drop("batch")
        if path:
            found = found.union(self.spark.read.schema(STORED).parquet(path))
        return found.groupBy(*POSITION).agg(F.max("newest").alias("newest"))

    def run(self, landing_dir: str, max_files_per_trigger: int = 1000) -> None:
        """Take in the die files that arrived since the last run."""
        stream = read_feed(self.spark, landing_dir, "die_results", max_files_per_trigger)
        (stream.writeStream.foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        """The current result of every die position, with the bin it is shown in."""
        shown = F.when(F.col("newest.pass_flag"), "Pass").otherwise(F.col("newest.hard_bin")).alias("bin_label")
        columns = ("part_id", "timestamp", "hard_bin", "soft_bin", "pass_flag", "retest_flag")
        return self._rows().select(*POSITION, *(f"newest.{c}" for c in columns), shown)


def current_die_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in new die files and return the current result of every die position, for a keyed serving store."""
    job = CurrentDieMap(spark, job_dir(spark, "current_die_map", data_dir))
    job.run(data_dir)
    return job.table()
