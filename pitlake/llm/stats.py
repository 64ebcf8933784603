"""Exact tail probabilities and hash-seeded draws as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorial(n: Column) -> Column:
    """Stirling's series at n + 10, brought back down to n; accurate to about 1e-12."""
    x = n + F.lit(10.0)
    series = (x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3)))
              + 1 / (1260 * F.pow(x, F.lit(5))))
    back = F.lit(0.0)
    for k in range(1, 11):
        back = back + F.log(n + F.lit(float(k)))
    return series - back


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), where k < n p; 1.0 otherwise, since no test needs it.

    The sum runs down from k, each term from the one above it. Terms further than 40 standard
    deviations below are zero in double precision."""
    n, k = n.cast("double"), k.cast("double")
    top = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
           + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, F.ceil(40 * F.sqrt(n * p) + 40)).cast("int")

    def add(acc, j):
        t = acc["t"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    total = F.aggregate(F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
                        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")), add, lambda acc: acc["s"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(top) * total))


def uniform(*seed: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, u: Column) -> Column:
    """The Poisson count with mean ``rate`` whose distribution function first exceeds ``u``.

    The sum starts 12 standard deviations and 20 below the mean, where the distribution is zero
    in double precision, so that large means neither underflow nor take long."""
    spread = 12 * F.sqrt(rate) + 20
    low = F.greatest(F.lit(0.0), F.floor(rate - spread).cast("double"))
    first = F.exp(low * F.log(rate) - rate - log_factorial(low))
    steps = F.sequence(F.lit(0), F.ceil(2 * spread).cast("int"))

    def add(acc, j):
        return F.struct((acc["t"] * rate / (low + j + 1)).alias("t"), (acc["s"] + acc["t"]).alias("s"),
                        (acc["n"] + (acc["s"] + acc["t"] <= u).cast("int")).alias("n"))

    start = F.struct(first.alias("t"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    return F.when(rate > 0, low.cast("int") + F.aggregate(steps, start, add, lambda acc: acc["n"])).otherwise(0)
