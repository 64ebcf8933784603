"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of all characters over its present share. A
document appears as often as a Poisson variable with that mean says, drawn by inverting the
distribution at a number hashed from the document itself, so that a rerun draws the same and no
document's count depends on another's. The copies are then spread over the whole output in
random order.

Null sources form one source; null texts have no characters and follow their source's rate. A
source without any characters keeps a rate of 1. Rows that repeat exactly get the same count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake import store
from pitlake.llm.stats import poisson, uniform

#: Without given weights a source's target share goes with its size to this power: large sources
#: shrink, small ones grow.
FLATTEN = 0.7
SEED = 7


def _source(source: Column) -> Column:
    return F.struct(source.isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name"))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``source`` and ``rate``, such that the expected output has as many characters as the
    input. ``weights``: target weight by source; sources it doesn't name get none."""
    sizes = (docs.select(_source(F.col("source")).alias("of"), F.length("text").alias("n"))
             .groupBy("of").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("size")))
    if weights:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(table, F.col("of.name")).cast("double"), F.lit(0.0))
    else:
        weight = F.pow("size", F.lit(FLATTEN))
    sizes = store.write_table(sizes.withColumn("weight", weight), "mixing_sizes")
    size, weight = sizes.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit(size or 0.0) / F.col("size")
    return sizes.select("of", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` replicated to the target weights and shuffled: ``doc`` (all input columns) and
    ``copy``, counted from 1."""
    rates = store.write_table(repetition_rates(docs, weights), "mixing_rates")
    # A row's place in the table keeps exact repeats apart when copies are spread. It is taken before
    # any shuffle, so a task that runs again sends each copy where it went before.
    drawn = (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
             .withColumn("of", _source(F.col("doc.source")))
             .join(rates, "of", "left"))
    n = poisson(F.col("rate"), uniform(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")))
    copies = (drawn.select("doc", "row", n.alias("n")).where("n > 0")
              .select("doc", "row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")))
    place = F.xxhash64(F.lit(seed), "row", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc", "copy")
