"""Time windows over daily state series and monthly industry series.

Data stays long, one row per entity and period. Windows are partitioned by entity and ordered
by a day number or a month number with range frames, so offsets stay correct across gaps.
Each entity's series is aggregated to one row per period before any window, so a window
partition grows with the length of the calendar, not with the number of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import as_date, month_index

ROLLING_DAYS = 28
ROLLING_MIN_DAYS = 14
YOY_DAYS = 365
# Silver history read before the start of a feature run: the daily recipe needs
# 365 + 27 days, the monthly ones 14 months.
LOOKBACK_DAYS = 430


def silver_slice(silver: DataFrame, source: str, metric: str | None, start=None, end=None,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Current silver rows of one source (and metric) from ``start - lookback`` to ``end``."""
    df = silver.where(F.col("source") == source)
    if metric is not None:
        df = df.where(F.col("metric") == metric)
    if start is not None:
        df = df.where(F.col("observation_date") >= F.lit(as_date(start) - dt.timedelta(days=lookback_days)))
    if end is not None:
        df = df.where(F.col("observation_date") <= F.lit(as_date(end)))
    return df


# ---------------------------------------------------------------- daily series


def daily_panel(silver_rows: DataFrame) -> DataFrame:
    """Mean value and latest publication per state and observed day."""
    return silver_rows.groupBy(F.col("entity").alias("state"), "observation_date").agg(
        F.avg("value").alias("value"), F.max("published_date").alias("published_date"))


def _dense_days(panel: DataFrame) -> DataFrame:
    """Every calendar day from each state's first to last observation, value null on gaps.

    Gap days are generated from each observation up to the next one, so the calendar needs
    no join and stays on the state partitioning of the windows that follow.
    """
    w = Window.partitionBy("state").orderBy("observation_date")
    nxt = F.lead("observation_date").over(w)
    spans = panel.select("state", "observation_date", "value", "published_date",
                         F.coalesce(F.date_sub(nxt, 1), F.col("observation_date")).alias("_until"))
    days = spans.withColumn("day", F.explode(F.sequence("observation_date", "_until")))
    first = F.col("day") == F.col("observation_date")
    return days.select("state", "day",
                       F.when(first, F.col("value")).alias("value"),
                       F.when(first, F.col("published_date")).alias("published_date"),
                       first.alias("observed"))


def _with_rolling(dense: DataFrame, days: int, min_days: int) -> DataFrame:
    w = (Window.partitionBy("state").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    n = F.count("value").over(w)
    return dense.withColumn("n_days", n.cast("int")).withColumn(
        "mean", F.when(F.col("n_days") >= min_days, F.avg("value").over(w)))


def rolling_mean(panel: DataFrame, days: int = ROLLING_DAYS, min_days: int = ROLLING_MIN_DAYS) -> DataFrame:
    """Trailing mean over calendar days d-27..d, defined when 14 or more days have values."""
    r = _with_rolling(_dense_days(panel), days, min_days)
    return r.where(F.col("mean").isNotNull()).select("state", "day", F.col("mean").alias("value"), "n_days")


def daily_yoy(panel: DataFrame, days: int = ROLLING_DAYS, min_days: int = ROLLING_MIN_DAYS,
              yoy_days: int = YOY_DAYS) -> DataFrame:
    """mean(d) / mean(d - 365) - 1 on observed days, 365 days even across 29 February.

    The base day needs no observation of its own, only a defined rolling mean.
    """
    r = _with_rolling(_dense_days(panel), days, min_days)
    w = Window.partitionBy("state").orderBy(F.unix_date("day")).rangeBetween(-yoy_days, -yoy_days)
    base = F.max("mean").over(w)
    out = r.withColumn("_base", base)
    out = out.where(F.col("observed") & F.col("mean").isNotNull() & F.col("_base").isNotNull()
                    & (F.col("_base") != 0))
    return out.select("state", "day", (F.col("mean") / F.col("_base") - 1).alias("yoy"), "published_date")


# -------------------------------------------------------------- monthly series


def monthly_panel(silver_rows: DataFrame) -> DataFrame:
    """Per industry: sums per observation_date, then the sum on the latest date of each month,
    dated at month end. published_date comes only from rows dated exactly at month end."""
    at_end = F.col("observation_date") == F.last_day("observation_date")
    per_day = silver_rows.groupBy("source", F.col("entity").alias("industry"), "observation_date").agg(
        F.sum("value").alias("value"),
        F.max(F.when(at_end, F.col("published_date"))).alias("_pub"))
    return per_day.groupBy("source", "industry", F.last_day("observation_date").alias("month_end")).agg(
        F.max_by("value", "observation_date").alias("value"),
        F.max("_pub").alias("published_date"))


def _month_window(offset: int):
    return (Window.partitionBy("source", "industry").orderBy(month_index(F.col("month_end")))
            .rangeBetween(-offset, -offset))


def _at(offset: int):
    return F.max("value").over(_month_window(offset))


def _growth(now, base):
    return F.when(base.isNotNull() & (base != 0) & now.isNotNull(), now / base - 1)


def monthly_measures(panel: DataFrame) -> DataFrame:
    """Adds yoy = v(m)/v(m-12) - 1 and accel = g(m) - g(m-1), g(m) = v(m)/v(m-1) - 1.

    Each needs its months present and nonzero bases; a missing month leaves them null.
    """
    v0 = F.col("value")
    out = panel.select("*", _at(12).alias("_v12"), _at(1).alias("_v1"), _at(2).alias("_v2"))
    g0 = _growth(v0, F.col("_v1"))
    g1 = _growth(F.col("_v1"), F.col("_v2"))
    return out.select("source", "industry", "month_end", "value", "published_date",
                      _growth(v0, F.col("_v12")).alias("yoy"), (g0 - g1).alias("accel"))


def monthly_yoy(panel: DataFrame) -> DataFrame:
    m = monthly_measures(panel)
    return m.where(F.col("yoy").isNotNull()).select("source", "industry", "month_end", "yoy")


def mom_acceleration(panel: DataFrame) -> DataFrame:
    m = monthly_measures(panel)
    return m.where(F.col("accel").isNotNull()).select("source", "industry", "month_end", "accel")


def zscore(col: str, *partition: str):
    """(x - mean) / population sd over the partition, skipping nulls; 0 when all values are
    equal, null when x is null."""
    w = Window.partitionBy(*partition)
    x = F.col(col)
    flat = F.max(x).over(w) == F.min(x).over(w)
    z = (x - F.avg(x).over(w)) / F.stddev_pop(x).over(w)
    return F.when(x.isNull(), None).when(flat, F.lit(0.0)).otherwise(z)


def monthly_composite(measures: DataFrame) -> DataFrame:
    """z(yoy) + z(accel) across all industries of a source and month, before any filter, so
    industries without companies still shape the scores. Emitted where yoy exists."""
    z = measures.select("*", zscore("yoy", "source", "month_end").alias("z_yoy"),
                        zscore("accel", "source", "month_end").alias("_z_accel"))
    z = z.where(F.col("yoy").isNotNull()).withColumn("z_accel", F.coalesce("_z_accel", F.lit(0.0)))
    return z.select("source", "industry", "month_end", "z_yoy", "z_accel",
                    (F.col("z_yoy") + F.col("z_accel")).alias("composite"), "published_date")
