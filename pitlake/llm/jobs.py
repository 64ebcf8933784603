"""Each corpus operator applied to a whole table: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm import html_text, importance, language, mixing, packing, quality, setsketch, simhash, suffixes, urls
from pitlake.store import read_table


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored web page, without what surrounds it."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by the listed rules and by rules mined from labels, which
    are taken by page id: low quality or toxic is bad."""
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), labels)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return suffixes.repeat_report(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens cut into power-of-two sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, shuffled."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select("doc.*", "copy")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts per document and whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.identify(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id among its near-duplicates."""
    return simhash.label_documents(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return importance.rank_documents(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest doc_id among each document's near-duplicates by shared word pairs."""
    return setsketch.label_documents(read_table(spark, tables_dir, "documents"))
