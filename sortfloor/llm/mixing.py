"""Mix sources to target weights.

The words of each source, its documents end to end, are cut into blocks of
fixed length.  Every output shard draws how many blocks it takes from each
source, and the n-th block that a source gives is found through a
pseudorandom permutation of its block numbers, so a source is used up once
before any of it repeats.  All work is done by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sortfloor.llm.common import read_table, stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

#: Primes that step through the blocks; each is coprime to any block count below it.
STEPS = (2**41 - 21, 2**42 - 11, 2**43 - 57, 2**44 - 17, 2**45 - 55, 2**46 - 21, 2**47 - 115, 2**48 - 59)

#: Documents of one source that a single task numbers, about.
CHUNK_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target``: the words that the mix takes from each source.

    Sources in code point order, null last, weigh ``weights`` in turn.  They
    share ``share`` times all words by weight; none gives more than ``most``
    times its own words, and what it can't give goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    full_first = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Words per weight if exactly the sources before this one give all they can: largest where that is so.
    level = weighed.withColumn("level", left / weight_left)
    return (level.withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def document_starts(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``: the words of its source before each document.

    Documents are numbered in chunks of hashed ids, so a source with most of
    the rows is spread over many tasks; chunk totals give the chunks' starts.
    """
    chunks = sizes.count() // CHUNK_ROWS + 1
    dealt = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))
    before = lambda *keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.withColumn("inside", F.coalesce(
        F.sum("size").over(before("source", "chunk", order=("doc_id", "text_hash"))), F.lit(0)))
    chunk_starts = (dealt.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
                    .withColumn("chunk_start", F.coalesce(F.sum("words").over(before("source", order=("chunk",))), F.lit(0)))
                    .select(F.col("source").alias("of"), F.col("chunk").alias("in_chunk"), "chunk_start"))
    return (inside.join(chunk_starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("in_chunk")))
            .select("doc_id", "text_hash", "source", "size", (F.col("chunk_start") + F.col("inside")).alias("start")))


def shard_draws(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """How many blocks each output shard takes from each source: its ``first`` and the one ``after`` its last.

    Each place of a shard draws a source with the targets as probabilities,
    which makes a shard's counts multinomial.  The running counts are then
    scaled so that all shards together take just the source's target.
    """
    spark = targets.sparkSession
    passes = F.floor(F.round("target") / F.col("source_size"))
    slots = passes * F.ceil(F.col("source_size") / block_words) + F.ceil((F.round("target") - passes * F.col("source_size")) / block_words)
    blocks = targets.where("source_size > 0").select("source", "source_size", "target", slots.alias("slots"),
                            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("number"))
    total = blocks.agg(F.sum("slots")).first()[0] or 0
    shards = -(-total // shard_blocks)
    bounds = (blocks.select(F.sum("slots").over(Window.orderBy("number")).alias("bound"))
              .agg(F.array_sort(F.collect_list("bound"))).scalar())
    places = spark.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total, 1))).alias("ball"))
    drawn = (places.withColumn("bounds", bounds)
             .select("shard", (1 + F.size(F.filter("bounds", lambda b: b <= F.col("ball")))).alias("number")))
    # One more draw for every source, so that a source too small to be drawn has a place.
    sure = blocks.select(F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(max(shards, 1))).alias("shard"), "number")
    counts = drawn.unionByName(sure.select("shard", F.col("number").cast("int"))).groupBy("number", "shard").count()
    so_far = Window.partitionBy("number").orderBy("shard")
    running = counts.select("number", "shard", "count", F.sum("count").over(so_far).alias("until"),
                            F.sum("count").over(Window.partitionBy("number")).alias("drawn"))
    scaled = lambda c: F.floor(c.cast("decimal(38,0)") * F.col("slots") / F.col("drawn")).cast("long")
    return (running.join(blocks, "number")
            .select("source", "source_size", "target", "shard", scaled(F.col("until") - F.col("count")).alias("first"), scaled(F.col("until")).alias("after"))
            .where("first < after"))


def permuted(place: Column, among: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``among`` - 1, chosen by ``key``, sends ``place``."""
    choice = F.pmod(F.xxhash64(*key), F.lit(len(STEPS)))
    step = reduce(lambda rest, i: F.when(choice == i, F.lit(STEPS[i])).otherwise(rest), range(1, len(STEPS)), F.lit(STEPS[0]))
    shift = F.pmod(F.xxhash64(*key, F.lit(1)), among)
    wide = lambda c: c.cast("decimal(18,0)")
    return ((wide(place) * wide(step) + wide(shift)) % wide(among)).cast("long")


def taken_spans(sizes: DataFrame, targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The words of each document that the mix takes.

    One row for every stretch: ``doc_id``, ``text_hash``, ``pass`` (how often
    the source had been used up before), ``shard``, ``first`` word and
    ``words``.  The last block that a source gives is cut so that the source
    meets its target to the word.
    """
    # Few rows stand for many blocks each, so they are spread by shard before the blocks are listed.
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = stored(shard_draws(targets, block_words, shard_blocks, seed), "shard-draws").repartition(parts, "source", "shard")
    all_blocks = F.ceil(F.col("source_size") / block_words)
    slots = (draws.withColumn("slot", F.explode(F.sequence("first", F.col("after") - 1)))
             .withColumn("blocks", all_blocks)
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
             .withColumn("place", F.col("slot") % F.col("blocks"))
             # The last block, which may be short, keeps its place; the others are permuted.
             .withColumn("block", F.when(F.col("place") == F.col("blocks") - 1, F.col("place")).otherwise(
                 permuted(F.col("place"), F.greatest(F.col("blocks") - 1, F.lit(1)), F.col("source"), F.col("pass"), F.lit(seed))))
             .withColumn("left", F.round("target").cast("long") - F.col("pass") * F.col("source_size") - F.col("place") * block_words)
             .where("left > 0")
             .select("source", "block", "pass", "shard", F.least("left", F.lit(block_words)).alias("take")))
    pieces = (document_starts(sizes.where("size > 0"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumnRenamed("source", "of").withColumnRenamed("block", "its_block"))
    from_word = F.greatest(F.col("start"), F.col("block") * block_words)
    to_word = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("take"))
    # Blocks grow with the documents although they come from a small table, so neither side may be broadcast.
    return (slots.hint("merge").join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("its_block")))
            .select("doc_id", "text_hash", "pass", "shard", (from_word - F.col("start")).alias("first"), (to_word - from_word).alias("words"))
            .where("words > 0"))


class SourceMix:
    """What a mix takes from a table of documents (``doc_id``, ``text``, ``source``).

    A null text has no words and a null source is a source of its own.  Rows
    that repeat a document's id and text count once, and each of them is
    returned alike.  An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                 block_words: int = 128, shard_blocks: int = 65_536, seed: int = 20):
        self.docs = docs
        size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
        self.rows = stored(docs.select("doc_id", self._hash(), "source", size.alias("size")), "mix-sizes")
        self.sizes = self.rows.distinct()
        self.targets = stored(source_targets(self.sizes, weights, share, most), "mix-targets")
        self.spans = taken_spans(self.sizes, self.targets, block_words, shard_blocks, seed)

    @staticmethod
    def _hash() -> Column:
        return F.xxhash64("text").alias("text_hash")

    def _by_document(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnsRenamed({"doc_id": "its_id", "text_hash": "its_hash"})
        same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash"))
        return left.join(right, same, how)

    def taken(self) -> DataFrame:
        """``doc_id``, ``source``, ``size`` and ``taken``: a document's words and those that the mix takes, repeats counted."""
        words = self.spans.groupBy("doc_id", "text_hash").agg(F.sum("words").alias("words"))
        return self._by_document(self.rows, words, "left").select(
            "doc_id", "source", "size", F.coalesce("words", F.lit(0)).alias("taken"))

    def documents(self, lengths: Sequence[str] = ()) -> DataFrame:
        """The mixed documents with all their columns; those named ``lengths`` are set to the new text's characters.

        A document is returned once for each pass that takes words of it: its
        whole text, or the words taken in their order.
        """
        span = F.struct("first", "words")
        passes = (self.spans.groupBy("doc_id", "text_hash", "pass")
                  .agg(F.sort_array(F.collect_list(span)).alias("spans"), F.sum("words").alias("words")))
        packed = self.docs.select("doc_id", self._hash(), F.struct("*").alias("row"))
        sizes = self._by_document(passes, self.sizes.select("doc_id", "text_hash", "size"), "inner")
        found = self._by_document(packed, sizes.select("doc_id", "text_hash", "spans", (F.col("words") == F.col("size")).alias("whole")), "inner")
        words = F.regexp_extract_all("row.text", F.lit(WORD_AND_SPACE), F.lit(0))
        parts = F.transform("spans", lambda s: F.array_join(F.slice(words, (s["first"] + 1).cast("int"), s["words"].cast("int")), ""))
        row = F.col("row").withField("text", F.when(F.col("whole"), F.col("row.text")).otherwise(F.array_join(parts, "")))
        mixed = found.select(row.alias("row"))
        for name in lengths:
            mixed = mixed.select(F.col("row").withField(name, F.length("row.text").cast("long")).alias("row"))
        return mixed.select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes when its source, weighed 3, 1, 2 in turn, meets its target.

    The mix holds one and a half times the words of all documents, and no source more than twice its own.
    """
    mix = SourceMix(read_table(spark, data_dir, "documents"))
    sources = mix.targets.withColumnRenamed("source", "of")
    return mix.taken().join(sources, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "size", "source_size", "target", "taken")
