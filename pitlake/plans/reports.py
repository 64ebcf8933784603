"""Read-side reports over the stores: leaderboards with company details, dashboard counts,
the factor catalogue and source health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.dates import as_date
from pitlake.operators.pit import latest_signal, pit_read, signal_leaderboard
from pitlake.operators.upsert import feature_upsert

BAR_WIDTH = 50.0


def signal_enrichment(features: DataFrame, universe: DataFrame, as_of, factor: str) -> DataFrame:
    """Leaderboard rows with the company's name, sector and state (null when unlisted)."""
    board = signal_leaderboard(features, as_of, factor)
    return board.join(universe.select("ticker", "name", "sector", "state"), "ticker", "left").select(
        "rank", "ticker", "value", "name", "sector", "state")


def signal_peer_scale(features: DataFrame, as_of, factor: str) -> DataFrame:
    """Bar length (|value| over the largest |value|, times 50, capped at 50), sign, and whether
    ``as_of`` is later than the newest feature date on the board."""
    board = latest_signal(features, as_of, factor)
    top = board.agg(F.max(F.abs("value")).alias("peak"), F.max("feature_date").alias("newest"))
    peak = F.when(F.col("peak") == 0, F.lit(1.0)).otherwise(F.col("peak"))
    bar = F.least(F.lit(BAR_WIDTH), F.abs("value") / peak * BAR_WIDTH)
    stale = F.lit(as_date(as_of)) > F.col("newest")
    return board.crossJoin(F.broadcast(top)).select("ticker", "value", bar.alias("bar"), F.signum("value").cast("int").alias("sign"),
                        stale.alias("stale"))


def feature_daily_counts(features: DataFrame) -> DataFrame:
    """Rows per feature date and name in the vintage store, all vintages counted."""
    store = feature_upsert(features)
    return store.groupBy("feature_date", "feature_name").agg(F.count(F.lit(1)).alias("n_rows")) \
                .orderBy("feature_date", "feature_name")


def factor_catalogue(features: DataFrame, as_of) -> DataFrame:
    """Public feature names with the newest feature date and the number of companies."""
    pit = pit_read(features, as_of)
    return pit.groupBy("feature_name").agg(F.max("feature_date").alias("latest_feature_date"),
                                           F.countDistinct("ticker").alias("n_tickers"))


def source_health(silver: DataFrame) -> DataFrame:
    """Row count and latest observation date per source of current silver."""
    return silver.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.max("observation_date").alias("latest_observation"))
