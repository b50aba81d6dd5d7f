"""Prepare a table of documents for training: clean, de-duplicate, mix and pack.

Each stage takes the documents that the stage before it kept and returns
what it keeps of them with the same columns; the last one returns packed
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortfloor.llm import exact_dedup, language_id, mixing, packing, simhash_dedup
from sortfloor.llm.common import read_table, stored


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the texts that are in no language, by a model learned from the documents that name theirs."""
    return language_id.keep_known(docs, language_id.train(docs.where(f"NOT ({language_id.HELD_OUT})")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked by three bits or fewer."""
    return simhash_dedup.drop_near_copies(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that every source gives its share of the words."""
    return mixing.SourceMix(docs).documents(lengths=["n_chars"])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 tokens, with the place of every document in them."""
    return packing.pack(docs)


STAGES = [
    ("keep known languages", keep_languages),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each over the written rows of the one before."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
