"""Feature recipes: current silver to dated feature vintages per company.

Values are computed per basket (state or industry) and only then copied to the companies of
that basket, so the windows and z-scores run on the small basket series and the fan-out join
is the last step. The company list is a dimension table bounded by the number of listed
companies; the adaptive planner broadcasts it once its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import as_date
from pitlake.operators import timeseries as ts
from pitlake.sources.feeds import EWAY_METRIC, FREIGHT_METRIC, POWER_METRIC
from pitlake.sources.listings import has_value

FEATURE_COLUMNS = ["ticker", "feature_date", "feature_name", "value", "published_date",
                   "as_of_date", "source", "source_version"]
SOURCE_VERSION = "v1"
POWER_FEATURE = "posoco_industrial_yoy"
MONTHLY_PREFIX = {"gst": "gst_eway", "railway": "railway_freight"}
MONTHLY_METRIC = {"gst": EWAY_METRIC, "railway": FREIGHT_METRIC}
#: Every feature that the built-in recipes make.
FEATURE_NAMES = (POWER_FEATURE, *(f"{prefix}_{measure}" for prefix in MONTHLY_PREFIX.values()
                                  for measure in ("yoy", "mom_accel", "composite")))


def _stamp(df: DataFrame, run_date, source: str) -> DataFrame:
    return df.select("ticker", "feature_date", "feature_name", "value", "published_date",
                     F.lit(as_date(run_date)).alias("as_of_date"), F.lit(source).alias("source"),
                     F.lit(SOURCE_VERSION).alias("source_version"))


FANOUT_PARTS = 16


def _copy_to_members(rows: DataFrame, members: DataFrame, basket: str, day: str) -> DataFrame:
    """Each row copied to every member of its basket. The join is on basket and a part of the
    calendar, with the member list repeated for each part, so that the copies of a basket holding
    many companies are made by many tasks even when the list is too large to broadcast.

    Both sides are small beside the copies; sized by their own bytes, one task would make all of them."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(FANOUT_PARTS - 1)))
    dealt = store.deal(rows.withColumn("_part", F.pmod(F.hash(day), F.lit(FANOUT_PARTS))), basket, "_part")
    repeated = store.deal(members.withColumn("_part", parts), basket, "_part")
    return dealt.join(repeated, [basket, "_part"]).drop("_part")


def state_fanout(daily: DataFrame, universe: DataFrame) -> DataFrame:
    """Each state's row copied to every company whose current state equals it exactly."""
    members = universe.where(has_value(F.col("state"))).select("ticker", "state")
    return _copy_to_members(daily, members, "state", "day").select(
        "ticker", "state", *[c for c in daily.columns if c != "state"])


def sector_fanout(monthly: DataFrame, universe: DataFrame) -> DataFrame:
    """Each industry's row copied to every company whose current sector equals it exactly."""
    members = universe.where(has_value(F.col("sector"))).select("ticker", F.col("sector").alias("industry"))
    return _copy_to_members(monthly, members, "industry", "month_end").select("ticker", *monthly.columns)


def power_feature_rows(silver: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """Daily yoy of the 28-day mean per company, before stamping."""
    rows = ts.silver_slice(silver, "posoco", POWER_METRIC, start, end)
    yoy = ts.daily_yoy(ts.daily_panel(rows))
    yoy = yoy.where(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    fan = state_fanout(yoy, universe)
    return fan.select("ticker", F.col("day").alias("feature_date"), F.lit(POWER_FEATURE).alias("feature_name"),
                      F.col("yoy").alias("value"), "published_date")


def power_features(silver: DataFrame, universe: DataFrame, start, end, run_date) -> DataFrame:
    """Smoothed daily industrial power yoy per company, stamped as feature vintages."""
    return _stamp(power_feature_rows(silver, universe, start, end), run_date, "posoco")


def monthly_composite_table(silver: DataFrame, source: str, start=None, end=None) -> DataFrame:
    """Panel, yoy, acceleration and composite of one monthly source per industry and month."""
    return with_composite(ts.silver_slice(silver, source, MONTHLY_METRIC[source], start, end))


def with_composite(rows: DataFrame) -> DataFrame:
    """:func:`monthly_composite_table` of silver rows that are already chosen."""
    measures = ts.monthly_measures(ts.monthly_panel(rows))
    comp = ts.monthly_composite(measures).select("source", "industry", "month_end", "composite")
    return measures.join(comp, ["source", "industry", "month_end"], "left")


def monthly_feature_rows(silver: DataFrame, universe: DataFrame, source: str, start, end) -> DataFrame:
    """yoy, mom_accel and composite per company and month end, before stamping.

    An industry emits month m only when it has an observation dated at m's month end."""
    table = monthly_composite_table(silver, source, start, end)
    table = table.where(F.col("month_end").between(F.lit(as_date(start)), F.lit(as_date(end))))
    fan = sector_fanout(monthly_values(table, source), universe)
    return fan.select("ticker", F.col("month_end").alias("feature_date"), "feature_name", "value",
                      "published_date")


def monthly_values(table: DataFrame, source: str, *more: str) -> DataFrame:
    """One row per industry, month and feature that has a value and a publication; ``more``: further columns
    to keep."""
    prefix = MONTHLY_PREFIX[source]
    kept = [*more, "industry", "month_end", "published_date"]
    long = table.where(F.col("published_date").isNotNull()).select(*kept, F.explode(F.array(
        F.struct(F.lit(f"{prefix}_yoy").alias("feature_name"), F.col("yoy").alias("value")),
        F.struct(F.lit(f"{prefix}_mom_accel").alias("feature_name"), F.col("accel").alias("value")),
        F.struct(F.lit(f"{prefix}_composite").alias("feature_name"), F.col("composite").alias("value")),
    )).alias("_f")).select(*kept, "_f.feature_name", "_f.value")
    return long.where(F.col("value").isNotNull())


def monthly_features(silver: DataFrame, universe: DataFrame, source: str, start, end, run_date) -> DataFrame:
    return _stamp(monthly_feature_rows(silver, universe, source, start, end), run_date, source)


def eway_features(silver, universe, start, end, run_date) -> DataFrame:
    return monthly_features(silver, universe, "gst", start, end, run_date)


def freight_features(silver, universe, start, end, run_date) -> DataFrame:
    return monthly_features(silver, universe, "railway", start, end, run_date)


# ------------------------------------------------------------- recipe registry

Recipe = Callable[[DataFrame, DataFrame, dt.date, dt.date, dt.date], DataFrame]

RECIPES: dict[str, Recipe] = {
    "posoco": power_features,
    "gst": eway_features,
    "railway": freight_features,
}


def register_recipe(source: str, recipe: Recipe) -> None:
    """Adds a user recipe ``(silver, universe, start, end, run_date) -> feature rows``."""
    RECIPES[source] = recipe


def run_recipe(silver: DataFrame, universe: DataFrame, source: str, start, end, run_date,
               lookback_days: int = ts.LOOKBACK_DAYS) -> DataFrame:
    """Runs the recipe of ``source`` on its silver rows from ``start - lookback`` to ``end``.

    The output is checked against the feature contract: rows with a null key, a null
    publication date or a non-finite value are dropped. Unknown sources raise ``KeyError``.
    """
    recipe = RECIPES[source]
    lo = as_date(start) - dt.timedelta(days=lookback_days)
    rows = silver.where((F.col("source") == source)
                        & F.col("observation_date").between(F.lit(lo), F.lit(as_date(end))))
    out = recipe(rows, universe, as_date(start), as_date(end), as_date(run_date))
    finite = ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    ok = (F.col("ticker").isNotNull() & F.col("feature_date").isNotNull() & F.col("feature_name").isNotNull()
          & F.col("published_date").isNotNull() & F.col("value").isNotNull() & finite)
    return out.select(*FEATURE_COLUMNS).where(ok)
