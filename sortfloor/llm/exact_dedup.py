"""Exact de-duplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
the text's SHA-256.  A new batch is reduced to its distinct digests, those
the index already holds are removed by a sort-merge anti-join, and the rest
is appended.  All work is done by DataFrame operations.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored
from sortfloor.session import new_run_dir

#: A digest with more than this share of a batch's rows is looked up by broadcast; there are at most 1/share of them.
HOT_SHARE = 1 / 2000


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text column in UTF-8, null counting as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """Digests seen so far, with the document that stands for each.

    ``path`` is a folder that every executor can reach; opening it again
    continues the index.  ``buckets`` must stay the same for its life and
    defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{sha1(path.encode()).hexdigest()[:16]}"
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, copies BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{path}'""")

    def rows(self) -> DataFrame:
        """``digest``, ``keep_id`` and ``copies``: the rows with that text in the batch that brought it."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests of a batch (``doc_id``, ``digest``) that the index lacks.

        Of equal texts in the batch the largest ``doc_id`` stands for all; a
        text that the index holds keeps its document.  Adding a batch again
        changes nothing.
        """
        # Written first, or the join would move below the aggregate and get every copy of a frequent text.
        groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")), "new-digests")
        new = groups.hint("merge").join(self.rows().select("digest"), "digest", "left_anti").select("digest", "keep_id", "copies")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)

    def look_up(self, digests: DataFrame) -> DataFrame:
        """The rows of ``digests`` with the index columns of their digest.

        Texts that make up a large share of ``digests`` are few, so their
        index rows are matched by broadcast, however large the index is; the
        others meet it in a sort-merge join whose groups are small.
        """
        many = digests.count() * HOT_SHARE
        hot = digests.groupBy("digest").count().where(F.col("count") > many).select("digest")
        known = self.rows().join(F.broadcast(hot), "digest", "left_semi")
        rare = digests.join(F.broadcast(hot), "digest", "left_anti")
        return digests.join(F.broadcast(known), "digest").unionByName(rare.hint("merge").join(self.rows(), "digest"))


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and say for each row which document stays.

    Returns ``doc_id``, ``digest``, ``keep_id`` and ``copies``.
    A null text equals the empty text.  A row without ``doc_id`` stays only
    when no row of its text has one.
    """
    digests = stored(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
    index.add(digests)
    return index.look_up(digests)


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` without the rows whose text another row, or the index, already has.

    Keeps all columns, whatever their names.  Of rows repeated with their id
    one stays.
    """
    found = find_copies(docs, index).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    keep = stored(found.groupBy("keep_id", "digest").agg(F.count("*").alias("keep_rows")), "kept-texts")
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_digest("text").alias("row_digest"))
    kept = packed.join(keep, F.col("row_id").eqNullSafe(F.col("keep_id")) & (F.col("row_digest") == F.col("digest")))
    if keep.where("keep_rows > 1").isEmpty():
        return kept.select("row.*")
    once = kept.where("keep_rows = 1").select("row")
    repeated = kept.where("keep_rows > 1").dropDuplicates(["digest"]).select("row")
    return once.unionByName(repeated).select("row.*")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own below the shared folder."""
    return DigestIndex(spark, f"{new_run_dir(spark, 'digest-index')}/digests")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the copy that stays, how many copies there are, and its text's SHA-256.

    Equal texts are those of identical code points; the largest ``doc_id`` of each text stays.
    """
    found = find_copies(read_table(spark, data_dir, "documents"), new_index(spark))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
