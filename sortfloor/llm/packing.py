"""Pack documents into fixed-length token sequences by vector best-fit.

Every sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths).  A piece of text goes to the open sequence
that has room in all three and is left with the smallest weighted residual
norm.  Each task tokenizes its documents and packs them window by window, so
memory stays bounded; the few sequences that no task could fill are packed
again together.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored

#: The split pattern that the byte-level vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast tokenizer takes time that grows with the square of such a run.
LONG_SPACE = re.compile(r"\s{1000}")

SEQUENCES = ("sequence_id long, n_tokens long, ids binary, "
             "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>")


@lru_cache(maxsize=2)
def fast_tokenizer(vocabulary: str):
    """The byte-level tokenizer of a rank file: one base64 token and its id per line."""
    import tiktoken

    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def sturdy_tokenizer(vocabulary: str):
    """The same tokenizer from its JSON file: about eight times slower, but with no limit on the length of a run."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{vocabulary}.json")


@lru_cache(maxsize=2)
def special_token(vocabulary: str) -> re.Pattern:
    """Matches the texts that have an id of their own, such as an end-of-text mark."""
    with open(f"{vocabulary}.json", encoding="utf-8") as file:  # the tokenizer itself would stay in memory, and few texts need it
        found = [re.escape(token["content"]) for token in json.load(file)["added_tokens"]]
    return re.compile("|".join(found) or "(?!)")


def token_ids(vocabulary: str, text: str) -> list[int]:
    """The ids that the JSON file's tokenizer gives a text, special tokens that stand in it included."""
    if LONG_SPACE.search(text) or special_token(vocabulary).search(text):
        return sturdy_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
    return fast_tokenizer(vocabulary).encode_ordinary(text)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float]) -> np.ndarray:
    """The sequence (0, 1, ...) of each piece, pieces taken from long to short."""
    tokens, documents, attention = capacity
    place = np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    room = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), dtype=np.int64)
    scale = np.sqrt(np.array(weights)) / np.array(capacity, dtype=float)
    used = opened = 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:, :opened] - need[:, None]
        fits = np.flatnonzero(left.min(axis=0) >= 0) if opened else ()
        if len(fits):
            norm = ((left[:, fits] * scale[:, None]) ** 2).sum(axis=0)
            at = fits[norm.argmin()]
            room[:, at] = left[:, at]
        else:
            at, used, opened = opened, used + 1, opened + 1
            room[:, at], names[at] = np.array([tokens, documents, attention]) - need, used - 1
        place[i] = names[at]
        if room[0, at] < shortest or room[1, at] < 1 or room[2, at] < shortest**2:  # nothing fits any more
            opened -= 1
            room[:, at], names[at] = room[:, opened], names[opened]
    return place


class Packer:
    """Tokenizes and packs the documents of one task.

    ``window`` tokens are packed at a time.  Sequences filled to less than
    ``full`` are taken apart and packed again with the next window.
    """

    def __init__(self, vocabulary: str, separator: int, capacity: tuple[int, int, int], weights: tuple[float, float, float],
                 window: int, full: float):
        self.vocabulary, self.separator, self.capacity, self.weights = vocabulary, separator, capacity, weights
        self.window, self.full = window, full

    def pieces(self, doc_id: int | None, text: str | None) -> Iterator[tuple]:
        """``doc_id``, piece, start and ids: full pieces, after a shorter first one if the length asks for it."""
        ids = np.array([*token_ids(self.vocabulary, text or ""), self.separator], dtype="<u4")
        most = min(self.capacity[0], int(self.capacity[2] ** 0.5))
        start, end = 0, len(ids) % most or most
        piece = 0
        while start < len(ids):
            yield doc_id, piece, start, ids[start:end]
            start, end, piece = end, end + most, piece + 1

    def packed(self, pieces: list[tuple], last: bool) -> tuple[list[list[tuple]], list[tuple]]:
        """Filled sequences, and the pieces left for the next window."""
        place = best_fit(np.array([len(p[3]) for p in pieces], dtype=np.int64), self.capacity, self.weights)
        sequences: list[list[tuple]] = [[] for _ in range(place.max(initial=-1) + 1)]
        for piece, at in zip(pieces, place):
            sequences[at].append(piece)
        done = [s for s in sequences if last or sum(len(p[3]) for p in s) >= self.full * self.capacity[0]]
        rest = [p for s in sequences for p in s if not last and sum(len(q[3]) for q in s) < self.full * self.capacity[0]]
        if sum(len(p[3]) for p in rest) > self.window // 2:  # hardly any sequence fills up
            return sequences, []
        return done, rest

    def documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences of rows with ``doc_id`` and ``text``."""
        texts = (row for batch in batches for row in zip(*batch.columns))
        yield from self.sequences((self.pieces(doc_id.as_py(), text.as_py()) for doc_id, text in texts), TaskContext.get().partitionId() << 32)

    def again(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """New sequences of the pieces of others."""
        def pieces(row: dict) -> Iterator[tuple]:
            ids = np.frombuffer(row["ids"], dtype="<u4")
            for p in row["pieces"]:
                yield p["doc_id"], p["piece"], p["start"], ids[p["offset"]:p["offset"] + p["length"]]

        rows = (row for batch in batches for row in batch.to_pylist())
        yield from self.sequences(map(pieces, rows), (1 << 62) + (TaskContext.get().partitionId() << 32))

    def sequences(self, groups: Iterable[Iterable[tuple]], number: int) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for group in groups:
            new = list(group)
            waiting += new
            size += sum(len(p[3]) for p in new)
            if size >= self.window:
                done, waiting = self.packed(waiting, last=False)
                size = sum(len(p[3]) for p in waiting)
                yield from self.rows(done, number)
                number += len(done)
        yield from self.rows(self.packed(waiting, last=True)[0], number)

    @staticmethod
    def rows(sequences: list[list[tuple]], number: int) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(sequences), 1000):
            part = sequences[at:at + 1000]
            flat = [p for s in part for p in s]
            counts = np.array([len(s) for s in part])
            lengths = np.array([len(p[3]) for p in flat], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            before = np.concatenate([[0], np.cumsum(lengths)])
            offset = before[:-1] - np.repeat(before[ends[:-1]], counts)
            column = lambda values, kind: pa.array(values, type=kind)
            pieces = pa.StructArray.from_arrays(
                [column([p[0] for p in flat], pa.int64()), column([p[1] for p in flat], pa.int32()),
                 column([p[2] for p in flat], pa.int64()), column(lengths, pa.int64()), column(offset, pa.int64())],
                names=["doc_id", "piece", "start", "length", "offset"])
            yield pa.RecordBatch.from_arrays(
                [column(np.arange(number + at, number + at + len(part)), pa.int64()),
                 column(np.diff(before[ends]), pa.int64()),
                 column([b"".join(p[3].tobytes() for p in s) for s in part], pa.binary()),
                 pa.ListArray.from_arrays(column(ends, pa.int32()), pieces)],
                names=["sequence_id", "n_tokens", "ids", "pieces"])


def pack(docs: DataFrame, vocabulary: str | None = None, separator: int = 0, tokens: int = 2048, documents: int = 2048,
         attention: int = 2048**2, weights: tuple[float, float, float] = (1.0, 0.01, 0.01), window: int = 8_000_000,
         full: float = 0.995) -> DataFrame:
    """Sequences of at most ``tokens`` tokens that hold every document once.

    A document is its text's tokens and then ``separator``; a null text is
    empty, so it still gives one token.  Longer documents are cut into full
    pieces, the first of which may be shorter.  ``documents`` and
    ``attention`` (the sum of the pieces' squared lengths) bound a sequence
    too; the defaults leave tokens alone to decide.  Returns ``sequence_id``,
    ``n_tokens``, ``ids`` (little-endian, 32 bits each) and ``pieces``, which
    says where each piece of a document lies.  Rows repeated are packed as
    often as they occur; an empty table gives no sequence.

    ``vocabulary`` is the path of the tokenizer's two files without their
    endings ``.tiktoken`` and ``.json``, by default that of ``byte_bpe_50k``
    in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    packer = Packer(vocabulary, separator, (tokens, documents, attention), weights, window, full)
    packed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packer.documents, SEQUENCES), "packed-sequences")
    filled = F.col("n_tokens") >= full * tokens
    left = packed.where(~filled).agg(F.sum("n_tokens")).first()[0] or 0
    rest = packed.where(~filled).repartition(-(-left // window) or 1)
    return packed.where(filled).union(rest.mapInArrow(packer.again, SEQUENCES))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens, with a CRC-32 of its token ids."""
    pieces = pack(read_table(spark, data_dir, "documents")).select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.expr("substring(ids, cast(4 * p.offset + 1 AS int), cast(4 * p.length AS int))")
    return pieces.select("p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset")
