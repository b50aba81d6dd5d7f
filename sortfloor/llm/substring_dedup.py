"""Exact substring de-duplication by merging Burrows-Wheeler transforms.

Finds every string of a given length that starts at two or more places of a
corpus, and removes the bytes that such strings cover.

Equal windows of text have the same smallest hash among their short grams,
so a text is cut into segments of consecutive windows with the same smallest
hash, and only segments that share theirs with another one can repeat.
Those are dealt out by hash.  A task cuts its segments into shards, builds
the transform of each, and merges all of them at once: the interleave of the
shards is refined one character at a time, which after n steps has sorted
all suffixes by their first n characters without comparing any.  Suffixes
that are still in one block then are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored

#: Bytes that are hashed to find the smallest hash of a window.
GRAM = 96

#: Segments have at most this many windows, so texts that repeat one gram don't make long ones.
RUN = 512

#: Bytes of segments that a task merges at once, and the shards it cuts them into.
MERGED_BYTES, SHARDS = 1 << 19, 4


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, put together from hashes of 8, 16, 32 ... bytes."""
    hashes = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    length, parts, at = 8, [], 0
    while length <= GRAM:
        if GRAM & length:
            parts.append((at, hashes))
            at += length
        mixed = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        hashes, length = (mixed + hashes[length:]) * np.uint64(0xD6E8FEB86659FD93), 2 * length
    count = len(data) - GRAM + 1
    total = np.zeros(count, dtype=np.uint64)
    for at, part in parts:
        total = (total ^ part[at:at + count]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return total


def smallest_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest of the gram hashes in each window."""
    width, wanted = 1, window - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def repeated_in(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the ``wanted`` gram hashes occur more than once in a text."""
    marked = np.zeros(1 << 16, dtype=bool)
    marked[wanted & np.uint64(0xFFFF)] = True
    values, counts = np.unique(hashes[marked[hashes & np.uint64(0xFFFF)]], return_counts=True)
    return np.isin(wanted, values[counts > 1])


def segments(docs: DataFrame, window: int) -> DataFrame:
    """The segments of every text of ``docs`` (``doc``, ``text``).

    A segment has its ``start``, its number of ``windows``, their smallest
    hash as ``gram``, and its ``digest``; ``again`` says that the gram occurs
    more than once in the document, so that the segment may repeat itself.
    """
    from xxhash import xxh3_64_intdigest

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode()
                if len(data) < window:
                    continue
                grams = gram_hashes(np.frombuffer(data, dtype=np.uint8))
                hashes = smallest_hashes(grams, window)
                starts = np.append(0, np.flatnonzero(hashes[1:] != hashes[:-1]) + 1)
                ends = np.append(starts[1:], len(hashes))
                if (ends - starts).max() > RUN:
                    starts = np.concatenate([np.arange(s, e, RUN) for s, e in zip(starts, ends)])
                    ends = np.append(starts[1:], len(hashes))
                digests = np.fromiter((xxh3_64_intdigest(data[s:e + window - 1]) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
                rows.append(np.full(len(starts), row))
                columns.append(np.stack([starts, ends - starts, hashes[starts].view(np.int64), digests.view(np.int64),
                                         repeated_in(grams, hashes[starts])]))
            if rows:
                start, windows, gram, digest, again = np.concatenate(columns, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(gram), pa.array(digest), pa.array(again.astype(bool))], names=["doc", "start", "windows", "gram", "digest", "again"])

    fields = docs.select("doc").schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(each, f"doc {fields}, start int, windows int, gram long, digest long, again boolean")


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of some UTF-8 strings, each with an end of its own.

    Returns, for every suffix in sorted order, the letter before it (0 at
    the start of a string, else byte + 1), the row of the suffix that begins
    with that letter, and the suffix's position.  Suffixes are sorted by
    their first eight letters, then those still equal by twice as many.
    """
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8) + np.uint8(1)
    text[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    codes, ended, length = text.astype(np.uint64), text == 0, 1
    while length < 8:
        after = np.where(ended[:-length], 0, codes[length:])  # nothing counts after an end
        codes <<= np.uint64(8 * length)
        codes[:-length] |= after
        ended[:-length] |= ended[length:]
        ended[-length:] = True
        length *= 2
    order = np.argsort(codes, kind="stable")  # ends are in the order of their strings
    new = np.append(True, (codes[order[1:]] != codes[order[:-1]]) | ended[order[1:]])
    rank, equal = np.empty(len(text), dtype=np.int64), np.arange(len(text))
    at = order
    while True:
        rank[at] = equal[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        equal = equal[~(new & np.append(new[1:], True))]
        if not len(equal):
            return text[order - 1], rank[order - 1], order
        at = order[equal]
        keys = (rank[at] << 32) | rank[at + length]
        sorting = np.argsort(keys)
        at, keys = at[sorting], keys[sorting]
        order[equal] = at
        new = np.append(True, keys[1:] != keys[:-1])
        length *= 2


def merged_blocks(letters: np.ndarray, steps: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms that lie one after the other: rows whose suffixes begin like another one's, and their blocks.

    Suffixes are in one block if their first ``depth`` letters are equal.
    Each round puts the letters before a suffix in front of it, eight at once
    if the depth allows, and sorts by them alone, since the suffixes are
    already in order.  A suffix that is alone in its block leaves; all that
    it would lead to are alone as well.
    """
    codes, ended = letters.astype(np.uint64), letters == 0
    moves = [(codes, ended, steps)]
    for bits in (8, 16, 32):
        codes, ended, steps = codes[steps] << np.uint64(bits) | codes, ended | ended[steps], steps[steps]
        moves.append((codes, ended, steps))
    moves[3] = np.unique(codes, return_inverse=True)[1].astype(np.uint64), ended, steps  # leaves room for the place
    rows = np.arange(len(letters), dtype=np.int32)
    block = np.zeros(len(letters), dtype=np.int32)
    for move in [3] * (depth // 8) + [2] * (depth // 4 % 2) + [1] * (depth // 2 % 2) + [0] * (depth % 2):
        codes, ended, steps = moves[move]
        going = ~ended[rows]  # an end is like no other
        rows, block = rows[going], block[going]
        keys = np.sort(codes[rows] << np.uint64(32) | np.arange(len(rows), dtype=np.uint64))
        order, before = keys.astype(np.uint32), keys >> np.uint64(32)
        rows, block = steps[rows[order]], block[order]
        starts = np.ones(len(rows) + 1, dtype=bool)
        starts[1:-1] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        among = ~(starts[:-1] & starts[1:])
        rows, block = rows[among], np.cumsum(starts[:-1], dtype=np.int32)[among]
    return rows, block


def repeated_windows(strings: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each string, which of its windows start at two or more places; a string stands for ``copies`` equal ones."""
    cuts = np.linspace(0, len(strings), min(SHARDS, len(strings)) + 1).astype(int)
    built = [transform(strings[a:b]) for a, b in zip(cuts, cuts[1:])]
    before = np.cumsum([0] + [len(order) for _, _, order in built])
    steps, position = (np.concatenate([part[i] + at for part, at in zip(built, before)]).astype(np.int32) for i in (1, 2))
    rows, block = merged_blocks(np.concatenate([letters for letters, _, _ in built]), steps, window)
    sizes = np.array([len(s) + 1 for s in strings])
    first = np.cumsum(sizes) - sizes
    often = np.repeat(copies >= 2, sizes)
    often[position[rows]] = True
    return [often[f:f + max(0, n - window)] for f, n in zip(first, sizes)]


def merge_segments(window: int):
    """For segments sorted by ``gram``: the ranges of windows of each that repeat."""
    names = ["gram", "digest", "first", "after"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def close() -> pa.RecordBatch:
            found = repeated_windows([r[3] for r in held], np.array([r[2] for r in held]), window)
            rows = []
            for (gram, digest, _, _), often in zip(held, found):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], often.view(np.int8), [0]]))).reshape(-1, 2)
                rows += [(gram, digest, int(a), int(b)) for a, b in edges]
            columns = zip(*rows) if rows else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= MERGED_BYTES and row[0] != held[-1][0]:
                    yield close()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield close()

    return each


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``doc``, ``first`` and ``after``: ranges of bytes of ``docs`` (``doc``, ``text``) that repeated windows cover."""
    found = stored(segments(docs, window), "text-segments")
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
                                       F.max("again").alias("again")).where("n > 1 OR again")
    shared = stored(found.drop("again").join(grams.selectExpr("gram", "low != high OR again AS mixed"), "gram"), "shared-segments")
    # Equal segments are merged once; where all segments of a gram are equal, all their windows repeat.
    texts = (shared.where("mixed").groupBy("gram", "digest")
             .agg(F.min(F.struct("doc", "start", "windows")).alias("one"), F.count("*").alias("copies"))
             .groupBy("one.doc").agg(F.collect_list(F.struct("gram", "digest", "copies", "one.start", "one.windows")).alias("parts")))
    data = F.encode("text", "UTF-8")
    cut = docs.join(texts, "doc").select(data.alias("data"), F.explode("parts").alias("p")).selectExpr(
        "p.gram", "p.digest", "p.copies", f"substring(data, p.start + 1, p.windows + {window - 1}) AS part")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (cut.repartition(parts, "gram").sortWithinPartitions("gram", "digest")
              .mapInArrow(merge_segments(window), "gram long, digest long, first int, after int"))
    some = shared.where("mixed").join(merged, ["gram", "digest"]).selectExpr("doc", "start + first AS first", f"start + after + {window - 1} AS after")
    whole = shared.where("NOT mixed").selectExpr("doc", "start AS first", f"start + windows + {window - 1} AS after")
    return some.union(whole)


REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of ``doc_id``, ``text`` and sorted ``ranges``: what is left of each text without them."""
    names = [field.split()[0] for field in REMOVED.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
            data, at, spans = (text or "").encode(), 0, 0
            kept = []
            for r in ranges or ():
                if r["first"] > at or not spans:  # else it continues the span before
                    kept.append(data[at:r["first"]])
                    spans += 1
                at = max(at, r["after"])
            left = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), len(data) - len(left), spans, sha256(left).hexdigest(), left))
        columns = zip(*rows) if rows else ([],) * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 4 + (pa.string(), pa.binary()))], names=names)


def drop_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte of ``docs`` that a string of ``window`` bytes covers which also starts anywhere else.

    Texts count as UTF-8, a null text as an empty one, and no string crosses
    from one document into the next.  All copies of a string go, overlapping
    ones included.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans``, and what is left as ``kept_sha256`` and ``kept`` (bytes,
    since a cut may fall inside a character).  Rows that repeat whole are
    copies of each other.
    """
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")).alias("doc"), "text")
    ranges = repeated_ranges(keyed, window).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "after"))).alias("ranges"))
    return keyed.join(ranges, "doc", "left").select("doc.id", "text", "ranges").mapInArrow(remove_ranges, REMOVED)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats in strings of 200 bytes, and the SHA-256 of the rest."""
    return drop_repeats(read_table(spark, data_dir, "documents")).drop("kept")
