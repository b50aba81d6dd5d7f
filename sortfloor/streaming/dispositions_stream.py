"""Each wafer's current disposition, maintained as disposition events stream in.

An event may arrive before the dies of its wafer.  So the stream keeps the
newest event with a valid disposition of every wafer id it meets, and whether
a wafer is known is asked only when the table is read.  The newest event is
a streaming ``max_by`` aggregation: Spark keeps one row of state per wafer in
the checkpointed state store, so a restart resumes without losing or
re-applying events, and a late event never replaces a newer one.  Every
micro-batch emits the wafers it changed (update mode); they are stored
under ``updates/batch=n`` (overwritten on replay) and the current table is
the newest row per wafer over those updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators.latest import latest_per_key
from sortfloor.plans.dispositions import LATEST_COLUMNS, kept_note, valid_value
from sortfloor.plans.patterns import gold
from sortfloor.sources.feeds import stream_raw
from sortfloor.sources.storage import path_exists
from sortfloor.sources.tables import job_dir

ORDER = ("entered_at", "id")
STORED = "wafer_id string, id long, disposition string, note string, entered_by string, entered_at timestamp"


class LatestDispositionStream:
    def __init__(self, spark: SparkSession, root: str, patterns: DataFrame):
        self.spark = spark
        self.root = root
        self.patterns = patterns
        self.updates = f"{root}/updates"
        self.checkpoint = f"{root}/_checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.updates}/batch={batch_id}")

    def run(self, landing_dir: str, max_files_per_trigger: int | None = None) -> None:
        events = stream_raw(self.spark, landing_dir, "dispositions", max_files_per_trigger)
        valid = events.where(valid_value()).select("id", "wafer_id", "disposition", kept_note(), "entered_by", "entered_at")
        state = (valid.groupBy("wafer_id")
                 .agg(F.max_by(F.struct(*LATEST_COLUMNS), F.struct(*ORDER)).alias("_b"))
                 .select("wafer_id", *[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS]))
        q = (state.writeStream.outputMode("update").foreachBatch(self._write)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def table(self) -> DataFrame:
        """The current disposition of every wafer that is known by now."""
        if not path_exists(self.spark, self.updates):  # no event has come yet
            return self.spark.createDataFrame([], STORED)
        newest = latest_per_key(self.spark.read.parquet(self.updates).drop("batch"), "wafer_id", ORDER,
                                LATEST_COLUMNS)
        return newest.join(self.patterns.select("wafer_id"), "wafer_id", "left_semi")


def latest_disposition_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disposition stream over ``data_dir`` and return each wafer's current disposition."""
    job = LatestDispositionStream(spark, job_dir(spark, "newest_dispositions", data_dir), gold(spark, data_dir).patterns)
    job.run(data_dir)
    return job.table()
