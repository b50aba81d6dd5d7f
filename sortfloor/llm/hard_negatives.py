"""Hard negatives for contrastive training, found by a vertical scan (BOND).

The vectors lie in blocks, one array for each dimension.  An anchor reads
the dimensions in descending order of its own magnitudes.  What the unread
ones can still add lies between two bounds, from each dimension's smallest
and largest value in the block, so more and more candidates drop out until
the scores of the rest are exact.  Anchors pass through the blocks as a
stream; no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sortfloor.llm.common import stored

#: Dimensions that are read between two looks at the bounds.
STEP = 8

#: Scaled components are cut to this size, so that a score of up to 512 dimensions fits in 64 bits.
LARGEST = 1 << 27

SCORES = "array<struct<score: long, id: long>>"


class Block:
    """Vectors by dimension, as whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.most = (f(self.columns, axis=1, initial=0) for f in (np.min, np.max))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that ``keep`` leaves, with their exact scores.

        ``keep`` sees the least and the largest score that each row can still reach.
        """
        size = min(len(anchor), len(self.columns))  # missing dimensions are 0
        anchor = anchor[:size]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least[:size], anchor * self.most[:size]
        low, high = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
        scores = np.zeros(len(rows), dtype=np.int64)
        for at in range(0, size, STEP):
            read = order[at:at + STEP]
            for d in read:
                scores += anchor[d] * self.columns[d][rows]
            done = at + len(read)
            kept = keep(scores + low[done], scores + high[done])
            if not kept.all():
                rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores

    def positives(self, anchor: np.ndarray, own: int, label: int, count: int) -> list[tuple[int, int]]:
        """Score and id of the best rows of the anchor's label, without the anchor."""
        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), dtype=bool)

        return self.best(*self.scan(anchor, np.flatnonzero((self.labels == label) & (self.ids != own)), keep), count)

    def negatives(self, anchor: np.ndarray, label: int, windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, score and id of the best rows of other labels in it."""
        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), dtype=bool)
            for least, most in windows:
                inside = low[(low >= least) & (high <= most)]
                if len(inside) > count:
                    least = np.partition(inside, -count)[-count]
                kept |= (high >= least) & (low <= most)
            return kept

        rows, scores = self.scan(anchor, np.flatnonzero(self.labels != label), keep)
        inside = ((scores >= least) & (scores <= most) for least, most in windows)
        return [self.best(rows[w], scores[w], count) for w in inside]

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
        order = np.lexsort((self.ids[rows], -scores))[:count]
        return list(zip(scores[order].tolist(), self.ids[rows[order]].tolist()))


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """Each component times ``scale``, rounded down; shorter vectors end in zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(size), size.max(initial=0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = np.clip(flat, -LARGEST, LARGEST).astype(np.int64)
    return out


def through_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, scale: float, found: Callable, kind: str) -> DataFrame:
    """Send all ``anchors`` through every block of ``rows`` and return what ``found`` (of type ``kind``) says of each.

    Rows are dealt to blocks by id; of rows that share one, the first by label and vector counts.
    """
    nothing = F.lit(None).cast(SCORES).alias("positives")
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("anchor"), "id", "label", "vector", nothing)
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("anchor"), "id", "label", "vector",
                          "positives" if "positives" in anchors.columns else nothing)
    dealt = own.union(sent).repartitionById(blocks, "block").sortWithinPartitions("anchor", "id", "label", "vector")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block = [], None
        for batch in batches:
            split = int(np.searchsorted(batch.column("anchor").to_numpy(), 1))
            if split:
                parts.append(batch.select(["id", "label", "vector"]).slice(0, split))
            batch = batch.slice(split)
            if not len(batch) or not parts:
                continue
            if block is None:
                table = pa.Table.from_batches(parts).combine_chunks()
                ids = table["id"].to_numpy()
                first = np.append(True, ids[1:] != ids[:-1])
                vectors = whole_numbers(table["vector"].combine_chunks(), scale)
                block = Block(ids[first], table["label"].to_numpy()[first], vectors[first])
            ids, results = batch.column("id").to_pylist(), []
            vectors = whole_numbers(batch.column("vector"), scale)
            for own_id, label, vector, positives in zip(ids, batch.column("label").to_pylist(), vectors, batch.column("positives").to_pylist()):
                results.append(found(block, vector, own_id, label, positives))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(results, out.field("found").type)], names=["id", "found"])

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = rows.sparkSession.createDataFrame([], f"id long, found {kind}").schema
    out = to_arrow_schema(schema)
    return dealt.mapInArrow(each, schema)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
         block_rows: int = 65_536) -> DataFrame:
    """Rows that are nearly as like an anchor as its positives, but have another label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` says
    which rows are anchors.  A score is the inner product of two embeddings
    whose components are multiplied by ``scale`` and rounded down.  Higher
    scores come first, ties by smaller ``vec_id``.  An anchor's positives are
    its first ``positives`` other rows of the same label.  For each of them
    come the first ``negatives`` rows of other labels whose score is from
    ``low`` to ``high`` percent of the positive's.

    Rows without id, label or embedding take no part, nor do those with a
    component that is null or not finite.  Of rows that share an id, the
    first by label and embedding counts.  Shorter embeddings end in zeros.
    An empty table gives no rows.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                                       anchor.alias("chosen"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("chosen").alias("anchors")).first()
    # Every block gets all anchors, so beyond what memory asks for there are no more blocks than keep that below the table's own size.
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-counts["all"] // block_rows), min(parallel, counts["all"] // max(counts["anchors"], 1)))
    anchors = stored(rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")

    first = lambda found, count, *keys: (
        found.withColumn("rank", F.row_number().over(Window.partitionBy("id", *keys).orderBy(F.desc("score"), "other"))).where(F.col("rank") <= count))
    near = through_blocks(rows, anchors, blocks, scale, lambda block, vector, own, label, _: [
        {"score": s, "id": i} for s, i in block.positives(vector, own, label, positives)], SCORES)
    near = first(near.select("id", F.inline("found").alias("score", "other")), positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("score", F.col("other").alias("id"))).alias("positives"))

    def window(score: int) -> tuple[int, int]:
        return -(-low * score // 100), high * score // 100

    def between(block: Block, vector: np.ndarray, own: int, label: int, its: list[dict]) -> list[dict]:
        best = block.negatives(vector, label, [window(p["score"]) for p in its], negatives)
        return [{"positive_id": p["id"], "positive_score": p["score"], "score": s, "other": i} for p, some in zip(its, best) for s, i in some]

    hard = through_blocks(rows, stored(anchors.join(near, "id"), "anchors-with-positives"), blocks, scale, between,
                          "array<struct<positive_id: long, positive_score: long, score: long, other: long>>")
    hard = first(hard.select("id", F.inline("found").alias("positive_id", "positive_score", "score", "other")), negatives, "positive_id")
    return hard.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
