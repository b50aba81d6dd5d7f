"""Document fingerprints that can be edited: a homomorphic multiset hash.

Every paragraph is hashed to a wide vector and a document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo a power of two.  So the
order of paragraphs doesn't matter, and a paragraph is inserted or deleted
by adding or subtracting its vector.  Four lanes of 64 bits tell whether two
documents have the same paragraphs; 128 lanes of 32 bits, to which every
three-word shingle adds 1 or -1 in one lane, tell how alike they are.  No text
is long enough for these to wrap.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SAME_LANES, LIKE_LANES, SHINGLE = 4, 128, 3


@dataclass(frozen=True)
class Fingerprint:
    """The summed lanes; ``+`` and ``-`` insert and delete the paragraphs of another fingerprint."""

    same: np.ndarray
    like: np.ndarray

    @classmethod
    def of(cls, paragraphs: Iterable[str]) -> Fingerprint:
        same = np.zeros(SAME_LANES, dtype=np.uint64)
        like = np.zeros(LIKE_LANES, dtype=np.int64)
        for paragraph in paragraphs:
            data = paragraph.encode()
            same += np.frombuffer(blake2b(data, digest_size=8 * SAME_LANES).digest(), dtype="<u8")
            words = data.split()
            if words:
                marks = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
                n = max(1, len(marks) - SHINGLE + 1)
                mixed = np.zeros(n, dtype=np.uint64)
                for i in range(min(SHINGLE, len(marks))):
                    mixed = (mixed ^ marks[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                lanes = np.bincount((mixed >> np.uint64(8)) % np.uint64(2 * LIKE_LANES), minlength=2 * LIKE_LANES)
                like += lanes[:LIKE_LANES] - lanes[LIKE_LANES:]
        return cls(same, like.astype(np.int32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.same + other.same, self.like + other.like)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.same - other.same, self.like - other.like)

    def likeness(self, other: Fingerprint) -> float:
        """0 to 1: about the share of shingles that both have; 1 for equal fingerprints."""
        if np.array_equal(self.same, other.same):
            return 1.0
        a, b = self.like.astype(float), other.like.astype(float)
        size = np.sqrt((a @ a) * (b @ b))
        return float(np.clip(a @ b / size, 0, 1)) if size else 0.0

    def __str__(self) -> str:
        return b64encode(self.same.astype("<u8").tobytes() + self.like.astype("<i4").tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        data = b64decode(text)
        return cls(np.frombuffer(data[:8 * SAME_LANES], dtype="<u8"), np.frombuffer(data[8 * SAME_LANES:], dtype="<i4"))


def paragraphs(text: str | None) -> list[str]:
    """The lines of a text; none if it is null or empty."""
    return text.split("\n") if text else []


def spliced(text: str, mark: Fingerprint, at: int, tail: str) -> tuple[str, Fingerprint]:
    """``text`` with everything from ``at`` on replaced by ``tail``, and its fingerprint.

    Only the paragraphs that change are hashed.
    """
    line = text.rfind("\n", 0, at) + 1
    new = text[:at] + tail
    return new, mark - Fingerprint.of(paragraphs(text)[text.count("\n", 0, line):]) + Fingerprint.of(new[line:].split("\n") if new else [])


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row of ``docs``; a null text is empty, and an empty table gives no rows."""
    @F.pandas_udf("string")
    def mark(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: str(Fingerprint.of(paragraphs(text))))

    return docs.select("doc_id", mark(F.coalesce("text", F.lit(""))).alias("fingerprint"))
