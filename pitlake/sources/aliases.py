"""Mapping report labels to states and sectors through the alias table.

Power labels match an alias exactly. Monthly labels match the longest alias contained in the
cleaned label (ties to the lower file order). The substring match is an equi-join: each
distinct label is expanded into its substrings of the lengths that aliases have, and joined on
equality with the aliases, so no label is ever paired with every alias and the work grows in
line with a label's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_aliases(aliases: DataFrame, source: str) -> DataFrame:
    return aliases.where(F.col("feed") == source).select("alias", "ordinal", "targets")


def exact_targets(aliases: DataFrame, source: str) -> DataFrame:
    """(alias, target): for an alias listed more than once, the highest ordinal decides."""
    a = feed_aliases(aliases, source)
    return a.groupBy("alias").agg(F.max_by(F.get(F.col("targets"), 0), F.col("ordinal")).alias("target"))


def longest_alias_targets(labels: DataFrame, aliases: DataFrame, source: str, label_col: str = "label") -> DataFrame:
    """(label, targets) for each distinct label containing an alias; others are absent."""
    distinct = labels.select(F.col(label_col).alias("label")).where(F.length("label") > 0).distinct()
    a = feed_aliases(aliases, source)
    lengths = a.where(F.length("alias") > 0).agg(F.collect_set(F.length("alias"))).scalar()
    sized = distinct.withColumn("_n", F.explode(lengths)).where(F.length("label") >= F.col("_n"))
    subs = sized.withColumn("_i", F.explode(F.sequence(F.lit(1), F.length("label") - F.col("_n") + 1))) \
                .select("label", F.expr("substring(label, _i, _n)").alias("alias"))
    hits = subs.join(a, "alias")
    order = F.struct(F.length("alias"), -F.col("ordinal"))
    return hits.groupBy("label").agg(F.max_by("targets", order).alias("targets"))
