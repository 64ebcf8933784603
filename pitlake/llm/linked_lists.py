"""Sums along a linked list that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake import store

LAST = 5000  # elements that are summed in one place


def sums_before(elements: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over all elements that come before.

    ``elements``: columns ``id``, ``next`` (null for the last) and values. They form one list.

    Each round draws lots, by hash, and joins every element with a higher lot than both its neighbours to
    the one before it, about a third of the list. Once at most LAST elements are left, they are summed
    in order; then the joined elements get their sums from those they were joined to, last round first.
    Every element is in two joins a round at most, on ids that occur once, so no task grows with a
    branch of the list, and all rounds together move a few times the list."""
    joined = []
    left = store.write_table(elements.select("id", "next", *values), "list_elements")
    while left.count() > LAST:
        def lot(of: str) -> Column:
            return F.when(F.col(of).isNotNull(), F.xxhash64(of, F.lit(len(joined))))

        rising = F.coalesce(lot("id") < lot("next"), F.lit(False))
        a, b = left.where(rising).alias("a"), left.where(~rising).alias("b")
        both = F.col("a.id").isNotNull() & F.col("b.id").isNotNull()
        table = store.write_table(
            a.join(b, F.col("a.next") == F.col("b.id"), "full").select(
                F.coalesce("a.id", "b.id").alias("id"),
                F.when(F.col("b.id").isNotNull(), F.col("b.next")).otherwise(F.col("a.next")).alias("next"),
                *[(F.coalesce(f"a.{v}", F.lit(0)) + F.coalesce(f"b.{v}", F.lit(0))).alias(v) for v in values],
                F.when(both, F.struct("b.id", *[F.col(f"a.{v}").alias(v) for v in values])).alias("gone")),
            "list_elements")
        joined.append(table.where("gone is not null").select(
            F.col("id").alias("to"), F.col("gone.id").alias("gone"),
            *[F.col(f"gone.{v}").alias(f"{v}_to") for v in values]))
        left = table.drop("gone")
    done = _walk(left, values)
    for table in reversed(joined):
        done = store.write_table(done.unionByName(
            table.join(done, F.col("to") == F.col("id"))
            .select(F.col("gone").alias("id"), *[(F.col(v) + F.col(f"{v}_to")).alias(v) for v in values])), "list_sums")
    return done


def _walk(elements: DataFrame, values: list[str]) -> DataFrame:
    rows = {r["id"]: r for r in elements.collect()}
    first = set(rows) - {r["next"] for r in rows.values()}
    at, sums, out = next(iter(first), None), [0] * len(values), []
    while at is not None:
        out.append((at, *sums))
        sums = [s + rows[at][v] for s, v in zip(sums, values)]
        at = rows[at]["next"]
    return elements.sparkSession.createDataFrame(out, elements.select("id", *values).schema)
