"""From raw documents to training sequences.

Each stage takes the documents its predecessor kept and returns documents with the same columns;
the last returns packed pieces. ``run`` writes every stage's result as Parquet and reads it back,
so a stage that fails or loses its executors starts again from a file, not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake import store
from pitlake.llm import mixing, packing, quality, simhash, suffixes


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go; cutoffs come from the labels table."""
    return quality.keep_good(docs, store.read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 200 bytes and more that stand in several places are cut from all of them."""
    return suffixes.cut_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its target weight, and shuffled."""
    return mixing.mix(docs).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses a document."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = store.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
