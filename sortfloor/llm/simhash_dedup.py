"""Near-duplicate documents by SimHash, found through deletion variants.

Two fingerprints of 64 bits that differ in at most three have a half of 32
bits in which they differ in one bit at most.  So every half is indexed once
for each of its bits, with that bit left out, and fingerprints that share
such a variant meet.  A variant that too many share is split again by the
half that was free, until at most 2,048 fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored
from sortfloor.llm.components import components

#: Fingerprints that share a variant are compared in one task up to this number; it must be at least 2,048.
BUCKET = 4096


def simhash(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: bit by bit, what more than half of their XXH64 values have.

    Words are separated by ASCII white space and A-Z counts as a-z.  A text
    with fewer words has one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    if not words:
        return 0
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, fingerprint long")


def deletion_variants(rows: DataFrame) -> DataFrame:
    """Each fingerprint once for every free bit; ``mask`` has the bits in which those of one bucket agree.

    The free bits, ``width`` from bit ``low`` on, fall into two halves.  A
    variant fixes one half but for one bit and leaves the other half free.
    """
    half, number = F.expr("width div 2"), F.expr("bit div (width div 2)")
    fixed = F.expr("shiftleft(shiftleft(1L, int(width div 2)) - 1, int(low + number * (width div 2))) & ~shiftleft(1L, int(low + bit))")
    return (rows.withColumn("bit", F.explode(F.expr("sequence(0L, width - 1)"))).withColumn("number", number)
            .select("fingerprint", F.col("mask").bitwiseOR(fixed).alias("mask"),
                    (F.col("low") + (1 - F.col("number")) * half).alias("low"), half.alias("width")))


def near(marks: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links as rows of two marks; they connect all of ``marks`` that steps of at most ``distance`` bits connect."""
    while len(marks) > 1:
        first, marks = marks[0], marks[1:]
        reached = [first]
        while reached and len(marks):
            close = np.bitwise_count(marks ^ reached.pop()) <= distance
            if close.any():
                yield np.stack([np.full(close.sum(), first), marks[close]])
                reached.extend(marks[close])
                marks = marks[~close]


def compare_buckets(distance: int):
    """For rows sorted by bucket: links between close fingerprints, and all rows of buckets that are too large.

    A link has its two ends in ``fingerprint`` and ``other``; a row of a
    large bucket has no ``other``.
    """
    def output(links: list[np.ndarray], large: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for parts, names in ((links, ["fingerprint", "other"]), (large, ["fingerprint", "mask", "low", "width"])):
            if parts:
                columns = dict(zip(names, map(pa.array, np.concatenate(parts, axis=1).view(np.int64))))
                length = len(columns["fingerprint"])
                order = ["fingerprint", "other", "mask", "low", "width"]
                yield pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(length, pa.int64())) for n in order], names=order)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = np.empty((4, 0), dtype=np.int64)  # the last one so far, which may go on in the next batch
        too_large = None
        for batch in batches:
            rows = np.concatenate([bucket, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.size:
                continue
            shared = np.stack([rows[0] & rows[1], rows[1]])
            bounds = np.flatnonzero((shared[:, 1:] != shared[:, :-1]).any(axis=0)) + 1
            starts, ends = np.append(0, bounds), np.append(bounds, rows.shape[1])
            links, large = [], []
            for start, end in zip(starts, ends):
                key, last = tuple(shared[:, start]), end == rows.shape[1]
                if key == too_large or end - start > BUCKET:
                    large.append(rows[:, start:end])
                    too_large = key
                elif end - start > 1 and not last:
                    links += near(rows[0, start:end].view(np.uint64), distance)
            bucket = rows[:, starts[-1]:] if key != too_large else rows[:, :0]
            yield from output(links, large)
        yield from output(list(near(bucket[0].view(np.uint64), distance)), [])

    return each


def near_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values which differ in at most ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("halves that differ in one bit at most need a distance of 3 or less")
    spark = marks.sparkSession
    rows = marks.select("fingerprint").distinct().selectExpr("fingerprint", "0L AS mask", "0L AS low", "64L AS width")
    links = None
    while True:
        bucket = [F.col("mask"), F.col("fingerprint").bitwiseAND(F.col("mask"))]
        dealt = deletion_variants(rows).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *bucket).sortWithinPartitions(*bucket)
        found = stored(dealt.mapInArrow(compare_buckets(distance), "fingerprint long, other long, mask long, low long, width long"), "near-fingerprints")
        new = found.where("other IS NOT NULL").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
        links = new if links is None else links.union(new)
        rows = found.where("other IS NULL").select("fingerprint", "mask", "low", "width").distinct()
        if rows.isEmpty():
            return links


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach, itself
    included.  A null text is empty, and texts without words are linked like
    any others.  Rows without ``doc_id`` never name a component that has
    another row.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    roots = components(near_links(marks, distance))
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "fingerprint-roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest ``doc_id``.

    Rows without ``doc_id`` stay, and rows that share one stay together.
    """
    copies = near_groups(docs, shingle, distance).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and the smallest document linked to it by three bits or fewer."""
    groups = near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
