"""Find benchmark passages in training documents and remove them.

The windows of ten words that the benchmark's items hold are hashed into a
set that is broadcast.  Every document is scanned window by window; a hit is
compared word by word with the item's window before it counts.  Documents
are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

#: Stands between two documents; no text in UTF-8 has this byte.
BETWEEN = b"\xff"

#: Bytes of documents that are scanned at a time.
CHUNK = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text; a null text has none."""
    return (text or "").encode().translate(LOWERED).split()


class WindowSet:
    """The windows of some benchmark items, found by hash and confirmed by their words.

    ``items`` are pairs of id and text.  An item of fewer than ``n`` words,
    but not none, is one window.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], n: int):
        self.numbers: dict[bytes, int] = {BETWEEN: -2}
        self.names: list[str] = []
        texts, starts, lengths, owners = [], [], [], []
        at = 0
        for name, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers)) for word in words_of(text)]
            if ids:
                count = max(1, len(ids) - n + 1)
                starts.append(np.arange(at, at + count))
                lengths.append(np.full(count, min(n, len(ids))))
                owners.append(np.full(count, len(self.names)))
                texts.append(np.array(ids, dtype=np.int64))
                self.names.append(name)
                at += len(ids)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        self.words, start, length, owner = map(join, (texts, starts, lengths, owners))
        self.lengths = np.unique(length).tolist()
        self.factor = 0x9E3779B97F4A7C15
        while not self._index(start, length, owner):  # different windows with one hash: take another hash
            self.factor += 2

    def _index(self, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> bool:
        """Group equal windows; False if windows that differ have the same hash."""
        marks = np.zeros(len(start), dtype=np.uint64)
        for size in self.lengths:
            own = length == size
            marks[own] = self.hashes(self.words, size)[start[own]]
        order = np.lexsort((owner, marks))
        marks, start, length, owner = marks[order], start[order], length[order], owner[order]
        self.marks, first, group = np.unique(marks, return_index=True, return_inverse=True)
        self.start, self.length = start[first], length[first]
        if (length != self.length[group]).any():
            return False
        for i in range(max(self.lengths, default=0)):
            longer = length > i
            if (self.words[start[longer] + i] != self.words[self.start[group[longer]] + i]).any():
                return False
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])
        self.owner, self.owned = owner[new], np.searchsorted(group[new], np.arange(len(self.marks) + 1))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.marks >> np.uint64(44)] = True
        return True

    def hashes(self, ids: np.ndarray, size: int) -> np.ndarray:
        """The hash of each ``size`` words in a row."""
        ids = ids.astype(np.uint64)
        count = max(0, len(ids) - size + 1)
        found = np.full(count, size, dtype=np.uint64)
        for i in range(size):
            found = (found + ids[i:i + count]) * np.uint64(self.factor)
            found ^= found >> np.uint64(32)
        return found

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a window of the set begins in ``ids``, and which."""
        places, windows = [], []
        for size in self.lengths:
            marks = self.hashes(ids, size)
            place = np.flatnonzero(self.seen[marks >> np.uint64(44)])
            window = np.minimum(np.searchsorted(self.marks, marks[place]), len(self.marks) - 1)
            same = (self.marks[window] == marks[place]) & (self.length[window] == size)
            place, window = place[same], window[same]
            for i in range(size):
                same = self.words[self.start[window] + i] == ids[place + i]
                place, window = place[same], window[same]
            places.append(place)
            windows.append(window)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        return join(places), join(windows)

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text: the number of its words, those that a window covers, and the items of these windows."""
        data = (b" " + BETWEEN + b" ").join((text or "").encode().translate(LOWERED) for text in texts)
        ids = np.fromiter(map(self.numbers.get, data.split(), repeat(-1)), dtype=np.int64)
        ends = np.append(np.flatnonzero(ids == -2), len(ids))
        place, window = self.occurrences(ids)
        steps = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(steps, place, 1)
        np.add.at(steps, place + self.length[window], -1)
        covered = np.cumsum(steps) > 0
        of = np.searchsorted(ends, place)
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(len(texts) + 1))
        begin = 0
        for i, end in enumerate(ends.tolist()):
            own = order[bounds[i]:bounds[i + 1]]
            names = {self.names[k] for w in np.unique(window[own]) for k in self.owner[self.owned[w]:self.owned[w + 1]]} if len(own) else set()
            yield end - begin, np.flatnonzero(covered[begin:end]) if len(own) else np.zeros(0, dtype=np.int64), names
            begin = end + 1


def runs_of(words: np.ndarray, text: str | None) -> list[dict[str, int]]:
    """Ascending word numbers as runs of consecutive ones, with the characters where each begins and ends."""
    if not len(words):
        return []
    cut = np.flatnonzero(np.diff(words) > 1)
    spans = [m.span() for m in WORD.finditer(text)]
    return [{"first": a, "last": b, "start": spans[a][0], "end": spans[b][1]}
            for a, b in zip(words[np.append(0, cut + 1)].tolist(), words[np.append(cut, -1)].tolist())]


def mark(rows: DataFrame, windows: WindowSet) -> DataFrame:
    """``rows`` (see ``find``) with the hits of ``windows`` added to those they have."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            edges = np.unique([*np.searchsorted(size, np.arange(0, size.max(initial=0), CHUNK)), len(batch)] if len(batch) else [])
            for at, end in zip([0, *edges], edges):
                part = batch.slice(at, end - at)
                texts = part.column("text").to_pylist()
                counts, runs, items = [], [], []
                for text, old, names, (count, hit, new) in zip(texts, part.column("runs").to_pylist(), part.column("items").to_pylist(),
                                                               shared.value.scan(texts)):
                    if old:
                        hit = np.union1d(hit, np.concatenate([np.arange(r["first"], r["last"] + 1) for r in old]))
                    counts.append(count)
                    runs.append(runs_of(hit, text))
                    items.append(sorted(new.union(names)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), pa.array(counts, pa.int64()), pa.array(runs, part.column("runs").type),
                     pa.array(items, part.column("items").type)], names=["row", "text", "n_words", "runs", "items"])

    return rows.mapInArrow(each, rows.schema)


def find(docs: DataFrame, benchmark: DataFrame, n: int = 10, part_chars: int = 16_000_000) -> DataFrame:
    """Each row of ``docs``, with any columns, as ``row``, and what it has of the texts of ``benchmark``.

    ``n_words`` counts the words of ``text``; ``runs`` are the stretches of
    words, numbered from 0, that some window of ``n`` words of an item covers
XX are the ``item_id`` of all items with
    such a window, sorted as strings.  Null texts have no words.  An item
    without id is called by the empty string; items that share an id are one.
    An empty benchmark hits nothing.

    A benchmark of more than ``part_chars`` characters is dealt into parts
    that are broadcast one after another, each in a scan of its own, so the
    memory that a task needs doesn't grow with the benchmark.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() AS array<struct<first: long, last: long, start: long, end: long>>)").alias("runs"),
                       F.expr("cast(array() AS array<string>)").alias("items"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = mark(rows, WindowSet(((r["item_id"], r["text"]) for r in own.toLocalIterator()), n))
        if parts > 1:
            rows = stored(rows, "benchmark-hits")
    return rows.drop("text")


def n_hit() -> F.Column:
    """How many words the runs of a row found cover."""
    return F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)


def remove(docs: DataFrame, benchmark: DataFrame, n: int = 10, drop_from: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    A document goes if at least the share ``drop_from`` of its words stands
    in benchmark windows.  From the others each such stretch of words is cut
    out; what stands around it stays, and so do all other columns.
    """
    found = find(docs, benchmark, n).where((n_hit() == 0) | (n_hit() < F.lit(drop_from) * F.col("n_words")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("runs.end"))
    ends = F.concat(F.col("runs.start"), F.array(F.length("row.text").cast("long")))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(F.col("row.text"), (a + 1).cast("int"), (b - a).cast("int"))), "")
    return found.select(F.col("row").withField("text", F.when(F.size("runs") > 0, rest).otherwise(F.col("row.text"))).alias("row")).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a ten-word window of the table ``benchmark``, and from which items."""
    found = find(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
