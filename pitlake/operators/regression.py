"""Least squares within groups, from sums that merge across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store

#: A regressor is redundant if the others explain all but this share of its variance.
REDUNDANT = 1e-9
NARROW = 3


def moments(rows: DataFrame, group: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Per group, the number of rows, the range of each of ``xs`` and all means and covariances: one aggregation,
    whatever the group's size. Rows must have no nulls."""
    pairs = combinations_with_replacement(range(len(xs)), 2)
    return rows.groupBy(*group).agg(
        F.count("*").alias("_n"), F.avg(y).alias("_y"), *[F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs)],
        *[F.min(x).alias(f"_lo{i}") for i, x in enumerate(xs)], *[F.max(x).alias(f"_hi{i}") for i, x in enumerate(xs)],
        *[F.covar_pop(x, y).alias(f"_c{i}") for i, x in enumerate(xs)],
        *[F.covar_pop(xs[i], xs[j]).alias(f"_v{i}_{j}") for i, j in pairs])


def pooled(parts: DataFrame, group: Sequence[str], n_xs: int) -> DataFrame:
    """:func:`moments` of groups that consist of several parts, from the moments of the parts: covariances within
    parts plus those of their means. A part that belongs to many groups is summed up only once."""
    whole = Window.partitionBy(*group)
    means = ["_y", *[f"_m{i}" for i in range(n_xs)]]
    apart = parts.select("*", *[(F.sum(F.col("_n") * F.col(m)).over(whole) / F.sum("_n").over(whole)).alias(f"_all{m}")
                                for m in means])

    def joint(within: str, a: str, b: str) -> Column:
        between = (F.col(a) - F.col(f"_all{a}")) * (F.col(b) - F.col(f"_all{b}"))
        return (F.sum(F.col("_n") * (F.col(within) + between)) / F.sum("_n")).alias(within)

    return apart.groupBy(*group).agg(
        F.sum("_n").alias("_n"), *[F.first(f"_all{m}").alias(m) for m in means],
        *[F.min(f"_lo{i}").alias(f"_lo{i}") for i in range(n_xs)], *[F.max(f"_hi{i}").alias(f"_hi{i}") for i in range(n_xs)],
        *[joint(f"_c{i}", f"_m{i}", "_y") for i in range(n_xs)],
        *[joint(f"_v{i}_{j}", f"_m{i}", f"_m{j}") for i, j in combinations_with_replacement(range(n_xs), 2)])


def least_squares(rows: DataFrame, group: Sequence[str], y: str, xs: Sequence[str], min_rows: int) -> DataFrame:
    """Coefficients of ``y`` on a constant and ``xs`` per group: columns ``const`` and those of ``xs``.

    Groups with fewer than ``min_rows`` rows and those without a unique solution, where a regressor is
    constant or follows from others, give no row. Rows must have no nulls."""
    return solve(moments(rows, group, y, xs), group, xs, min_rows)


def solve(sums: DataFrame, group: Sequence[str], xs: Sequence[str], min_rows: int) -> DataFrame:
    """:func:`least_squares` from the :func:`moments` of each group.

    The regressors' correlations are taken apart into triangles (Cholesky), whose diagonal tells how much of each
    regressor the ones before it leave unexplained. Spark would merge all steps into one expression that
    doubles with each regressor; beyond NARROW of them each step is written down, one row per group."""
    out = sums.select("*", *[F.sqrt(f"_v{i}_{i}").alias(f"_s{i}") for i in range(len(xs))]).where(F.col("_n") >= min_rows)
    for i in range(len(xs)):
        out = out.where(F.col(f"_lo{i}") != F.col(f"_hi{i}"))

    def product(a: list[Column], b: list[Column]) -> Column:
        total = F.lit(0.0)
        for p, q in zip(a, b):
            total = total + p * q
        return total

    def low(i: int, until: int) -> list[Column]:
        return [F.col(f"_l{i}_{m}") for m in range(until)]

    def step(df: DataFrame) -> DataFrame:
        return store.checkpoint(df) if len(xs) > NARROW else df

    out = step(out)
    for j in range(len(xs)):
        out = out.withColumn(f"_d{j}", F.lit(1.0) - product(low(j, j), low(j, j))).where(F.col(f"_d{j}") > REDUNDANT)
        out = out.withColumn(f"_l{j}_{j}", F.sqrt(f"_d{j}"))
        for i in range(j + 1, len(xs)):
            related = F.try_divide(F.col(f"_v{j}_{i}"), F.col(f"_s{i}") * F.col(f"_s{j}"))
            rest = related - product(low(i, j), low(j, j))
            out = out.withColumn(f"_l{i}_{j}", F.try_divide(rest, F.col(f"_l{j}_{j}")))
        out = step(out)
    for i in range(len(xs)):
        known = product(low(i, i), [F.col(f"_f{m}") for m in range(i)])
        out = out.withColumn(f"_f{i}", F.try_divide(F.try_divide(F.col(f"_c{i}"), F.col(f"_s{i}")) - known,
                                                    F.col(f"_l{i}_{i}")))
    out = step(out)
    for i in reversed(range(len(xs))):
        later = range(i + 1, len(xs))
        known = product([F.col(f"_l{m}_{i}") for m in later], [F.col(f"_b{m}") for m in later])
        out = out.withColumn(f"_b{i}", F.try_divide(F.col(f"_f{i}") - known, F.col(f"_l{i}_{i}")))
    out = step(out)
    slopes = [F.try_divide(F.col(f"_b{i}"), F.col(f"_s{i}")) for i in range(len(xs))]
    const = F.col("_y") - product(slopes, [F.col(f"_m{i}") for i in range(len(xs))])
    return out.select(*group, const.alias("const"), *[s.alias(x) for s, x in zip(slopes, xs)])
