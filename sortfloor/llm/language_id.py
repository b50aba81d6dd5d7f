"""Language identification with string kernels.

Two texts are as alike as the n-grams that occur in both (a blended-spectrum
presence kernel).  The kernel is approximated by its values against a few
landmark texts (Nyström), and one ridge regression per language is fitted on
those.  Everything after the n-grams is linear, so landmarks and regressions
fold into one matrix and scoring a batch is a single matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sortfloor.llm.common import read_table, stored

#: N-grams of 1 to 4 bytes are hashed to this many features.
LONGEST = 4
FEATURES = 1 << 16

#: What a text without letters, or without text, is called.
UNKNOWN = "und"

HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"

#: Tasks over which the training sample, which is bounded, is spread.
PARTS = 8

#: Rows whose texts a task holds as Python strings, and returns, at a time.
SCORED = 1024

#: Texts whose n-gram bits a task unpacks at a time; each takes 256 KB.
UNPACKED = 64

LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text or ""))


def mark_ngrams(text: str | None, present: np.ndarray) -> None:
    """Set ``present`` to 1 at the features of the text's n-grams; upper case counts as lower case."""
    data = np.frombuffer((text or "").lower().encode(), dtype=np.uint8).astype(np.uint32)
    grams = data
    present[grams] = 1
    for n in range(2, LONGEST + 1):
        grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
        present[(grams * np.uint32(2654435769) + np.uint32(n * 40503)) >> np.uint32(16)] = 1


@dataclass
class LanguageModel:
    """One column of weights and one bias per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Regression values (about 1 for the right language, -1 for others) of rows of 0 and 1."""
        length = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return present @ self.weights / length + self.bias


def unit(present: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1, scaled in place to length 1."""
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    return present


def ngram_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``order`` and the packed n-gram bits of each text."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            part, packed = batch.slice(at, 256), []
            for text in part.column("text"):
                present = np.zeros(FEATURES, dtype=np.uint8)
                mark_ngrams(text.as_py(), present)
                packed.append(np.packbits(present).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("order"), pa.array(packed, pa.binary())], names=["lang", "order", "bits"])


def rows_of(bits: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(bits), dtype=np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32)


def likeness(texts: list[bytes], others: list[bytes]) -> np.ndarray:
    """Kernel values of texts (rows) and others (columns), both as packed n-gram bits; few are unpacked at a time."""
    values = np.empty((len(texts), len(others)), dtype=np.float32)
    for at in range(0, len(others), UNPACKED):
        columns = unit(rows_of(others[at:at + UNPACKED])).T
        for row in range(0, len(texts), UNPACKED):
            values[row:row + UNPACKED, at:at + UNPACKED] = unit(rows_of(texts[row:row + UNPACKED])) @ columns
    return values


def train(docs: DataFrame, sample: int = 4000, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``sample`` rows, the same number for each language if it has them.

    Rows without ``lang`` or without letters teach nothing, and equal texts
    count once.  The rows are chosen by a hash of the text, so the same table
    gives the same model.  Only the landmarks reach the driver; the regression
    needs no more than sums of products over the sample, which tasks return.
    """
    nothing = LanguageModel([], np.zeros((FEATURES, 0), dtype=np.float32), np.zeros(0))
    labelled = docs.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}")).select("text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()}
    if not counts:
        return nothing
    each = max(1, sample // len(counts))
    # Of a language with n rows, those whose hash is in the lowest 2 * each / n of all hashes; then the first of these.
    wide = labelled.withColumn("order", F.xxhash64("text"))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * each / n))))
    near = wide.where(F.pmod("order", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    near = near.groupBy("order", "lang").agg(F.first("text").alias("text"))
    first = near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("place") <= each)
    chosen = stored(first.repartition(PARTS), "language-sample")
    texts = ["text", "lang", "order"]
    marked = chosen.where(F.col("place") <= max(1, landmarks // len(counts))).select(*texts).mapInArrow(ngram_bits, "lang string, order long, bits binary")
    marks = marked.orderBy("lang", "order").select("bits").toArrow()["bits"].to_pylist()
    if not marks:
        return nothing
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    kernel = unit(rows_of(marks))
    values, vectors = np.linalg.eigh((kernel @ kernel.T).astype(np.float64))
    sound = values > 1e-6 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    shared = docs.sparkSession.sparkContext.broadcast((marks, whiten, languages))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, whiten, languages = shared.value
        total = 0.0
        for batch in ngram_bits(batches):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                target = np.array(part.column("lang").to_pylist(), dtype=object)[:, None] == np.array(languages, dtype=object)[None, :]
                seen = likeness(part.column("bits").to_pylist(), marks) @ whiten
                both = np.concatenate([seen, np.where(target, 1.0, -1.0), np.ones((len(part), 1))], axis=1)
                total = total + both.T @ both
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = sum(np.frombuffer(r["sums"]) for r in chosen.select(*texts).mapInArrow(products, "sums binary").collect())
    size, count = whiten.shape[1], len(languages)
    sums = sums.reshape(size + count + 1, -1)
    n, centre, mean = sums[-1, -1], sums[-1, :size] / sums[-1, -1], sums[-1, size:-1] / sums[-1, -1]
    inner = sums[:size, :size] - n * np.outer(centre, centre)
    cross = sums[:size, size:-1] - n * np.outer(centre, mean)
    beta = np.linalg.solve(inner + ridge * np.eye(size), cross)
    return LanguageModel(languages, (kernel.T @ (whiten @ beta)).astype(np.float32), mean - centre @ beta)


def scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``lang_pred``, ``score``, and whether its text has ``letters``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    text_at = [c.lower() for c in docs.columns].index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in (whole.slice(at, SCORED) for whole in batches for at in range(0, len(whole), SCORED)):
            names = np.full(len(batch), UNKNOWN, dtype=object)
            scores = np.zeros(len(batch))
            texts = batch.column(0).field(text_at).to_pylist()
            letters = [has_letter(text) for text in texts]
            known = np.flatnonzero(letters).tolist() if model.languages else []
            for at in range(0, len(known), 64):
                rows = known[at:at + 64]
                present = np.zeros((len(rows), FEATURES), dtype=np.float32)
                for i, row in enumerate(rows):
                    mark_ngrams(texts[row], present[i])
                values = model.scores(present)
                best = values.argmax(axis=1)
                names[rows] = np.array(model.languages, dtype=object)[best]
                scores[rows] = np.clip((values[np.arange(len(rows)), best] + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(letters, pa.bool_())],
                                             names=["row", "lang_pred", "score", "letters"])

    rows = docs.select(F.struct("*").alias("row"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("letters")).schema
    return rows.mapInArrow(each, schema)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as ``row``, whose columns may have any names, with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    return scored(docs, model).drop("letters")


def keep_known(docs: DataFrame, model: LanguageModel, least: float = 0.4, short: int = 40) -> DataFrame:
    """``docs`` without the texts that are in no language that the model knows.

    These are texts that are null or have no letter, and those whose best
    language scores below ``least``.  Texts in other languages, code and
    encoded data score 0.3 to 0.4; of held-out texts in a known language about
    one in 4,000 does.  A text of fewer than ``short`` characters says too
    little and stays.  So do all texts with letters when the model has learned
    no language.
    """
    sure = (F.col("score") >= least) | (F.length("row.text") < short) if model.languages else F.lit(True)
    return scored(docs, model).where(F.col("letters") & sure).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of the table that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(f"NOT ({HELD_OUT})"))
    found = predict(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").selectExpr("doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score")
