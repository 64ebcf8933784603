"""Consecutive numbers for the rows of a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store


def number_rows(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``rows`` with their places in the given order, from 1, as column ``name``.

    Rows are sorted in ranges and written; a row's place is that in its range after the sizes of all
    ranges before, which are as many numbers as there are partitions. ``rows`` is read twice, once to
    find the ranges, so it should be a written table. Rows that tie are numbered in any order."""
    placed = store.write_table(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "numbered_rows")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(ranges), "range").select("row.*", place.alias(name))
