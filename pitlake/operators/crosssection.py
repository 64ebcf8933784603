"""Cross-sectional statistics per date: z-scores, average ranks, long/short weights,
blends and rank correlations.

Every window here is partitioned by a date (and factor), so a partition holds one cross
section of companies, never a company's history or the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.operators.timeseries import zscore

LONG_PCT = 0.7
SHORT_PCT = 0.3
LEG_WEIGHT = 0.5
MIN_SIGNALS = 5
MIN_IC_PAIRS = 3


def average_rank(col: str, *partition: str) -> Column:
    """Ascending rank where tied values share the mean of their positions.

    ``rank()`` is the first position of a tie group and a running count over the default
    range frame is its last position; their mean is the average rank.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(col).asc())
    return (F.rank().over(w) + F.count(F.lit(1)).over(w)) / 2.0


def percentile_rank(signals: DataFrame, group: Sequence[str], value: str = "signal") -> DataFrame:
    """Adds pct = average rank / n and n_signals per group."""
    w = Window.partitionBy(*group)
    return signals.withColumn("pct", average_rank(value, *group) / F.count(F.lit(1)).over(w)) \
                  .withColumn("n_signals", F.count(F.lit(1)).over(w))


def long_short_weights(ranked: DataFrame, group: Sequence[str], keep_small: bool = False) -> DataFrame:
    """On groups with 5+ signals: pct >= 0.7 shares +0.5, pct <= 0.3 shares -0.5, others 0.

    Legs are not rescaled, so ties can empty one leg or both. Groups with fewer signals are left out, or
    with ``keep_small`` get null weights.
    """
    w = Window.partitionBy(*group)
    is_long = F.col("pct") >= F.lit(LONG_PCT)
    is_short = F.col("pct") <= F.lit(SHORT_PCT)
    n_long = F.sum(is_long.cast("int")).over(w)
    n_short = F.sum(is_short.cast("int")).over(w)
    traded = F.col("n_signals") >= MIN_SIGNALS
    weight = (F.when(is_long, F.lit(LEG_WEIGHT) / n_long)
              .when(is_short, F.lit(-LEG_WEIGHT) / n_short)
              .otherwise(F.lit(0.0)))
    if keep_small:
        return ranked.withColumn("weight", F.when(traded, weight))
    return ranked.where(traded).withColumn("weight", weight)


def spearman(pairs: DataFrame, group: Sequence[str], x: str, y: str,
             min_pairs: int = MIN_IC_PAIRS) -> DataFrame:
    """Spearman correlation of ``x`` and ``y`` per group: the Pearson correlation of their
    average ranks. Rows with a null side are dropped first; groups with fewer than
    ``min_pairs`` rows or a constant side give no row."""
    both = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = both.select(*group, x, y, average_rank(x, *group).alias("_rx"))
    ranked = ranked.withColumn("_ry", average_rank(y, *group))
    agg = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_pop("_rx", "_ry").alias("_cov"),
        F.stddev_pop("_rx").alias("_sx"), F.stddev_pop("_ry").alias("_sy"),
        (F.min(x) == F.max(x)).alias("_cx"), (F.min(y) == F.max(y)).alias("_cy"))
    ok = (F.col("n_pairs") >= min_pairs) & ~F.col("_cx") & ~F.col("_cy")
    return agg.where(ok).select(*group, (F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("ic"), "n_pairs")


def summary_ratio(mean: Column, sd: Column, n: Column, flat: Column) -> Column:
    """mean / sample sd, null when n < 2 or the values are all equal."""
    return F.when((n >= 2) & ~flat, mean / sd)


def ic_summary(ic: DataFrame, group: Sequence[str], value: str = "ic") -> DataFrame:
    """mean_ic, ic_ir = mean / sample sd, t_stat = ic_ir * sqrt(n), n_periods per group."""
    x = F.col(value)
    agg = ic.where(x.isNotNull()).groupBy(*group).agg(
        F.avg(x).alias("mean_ic"), F.stddev_samp(x).alias("_sd"), F.count(x).alias("n_periods"),
        (F.min(x) == F.max(x)).alias("_flat"))
    ir = summary_ratio(F.col("mean_ic"), F.col("_sd"), F.col("n_periods"), F.col("_flat"))
    return agg.select(*group, "mean_ic", ir.alias("ic_ir"),
                      (ir * F.sqrt(F.col("n_periods"))).alias("t_stat"), "n_periods")


def cross_section_zscore(pit: DataFrame) -> DataFrame:
    """z of each value across tickers per feature_date and feature_name."""
    return pit.select("ticker", "feature_date", "feature_name", "value",
                      zscore("value", "feature_date", "feature_name").alias("z"))


def weight_lookup(weights: Mapping[str, float]) -> Column:
    if not weights:
        raise ValueError("factor weights must not be empty")
    pairs = []
    for name, w in weights.items():
        pairs += [F.lit(name), F.lit(float(w))]
    return F.create_map(*pairs)


def ordered_sum(name: str, value: Column) -> Column:
    """The sum of ``value`` in order of ``name``: companies with equal inputs then get equal scores
    to the last digit, and rank as ties."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(name).alias("name"), value.alias("value"))))
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + F.coalesce(x["value"], F.lit(0.0)))


def factor_blend(panel: DataFrame, weights: Mapping[str, float], date_col: str = "feature_date",
                 name_col: str = "feature_name") -> DataFrame:
    """score = sum of weight * z per date and ticker, z taken across tickers per date and
    feature; repeated values are averaged first, unweighted features add 0. Scores come out shuffled by ticker."""
    lookup = weight_lookup(weights)
    folded = panel.groupBy(date_col, "ticker", name_col).agg(F.avg("value").alias("value"))
    z = folded.withColumn("z", zscore("value", date_col, name_col))
    w = F.try_element_at(lookup, F.col(name_col))
    return store.deal(z, "ticker").groupBy(date_col, "ticker").agg(ordered_sum(name_col, w * F.col("z")).alias("score"))
