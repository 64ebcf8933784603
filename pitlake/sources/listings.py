"""The company list: current rows, baskets and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F




def has_value(col):
    return col.isNotNull() & (col != "")


def universe_scan(universe: DataFrame) -> DataFrame:
    """One row: the number of companies and their sorted tickers.

    The list is bounded by the number of listed companies."""
    return universe.agg(F.count("ticker").alias("n_tickers"),
                        F.array_sort(F.collect_set("ticker")).alias("tickers"))


def basket_members(universe: DataFrame) -> DataFrame:
    """Sorted tickers of every state and every sector; null and empty baskets skipped."""
    kinds = F.explode(F.array(
        F.struct(F.lit("state").alias("kind"), F.col("state").alias("basket")),
        F.struct(F.lit("sector").alias("kind"), F.col("sector").alias("basket")),
    ))
    rows = universe.select("ticker", kinds.alias("_k")).select("ticker", "_k.kind", "_k.basket")
    rows = rows.where(has_value(F.col("basket")))
    return rows.groupBy("kind", "basket").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))


def universe_search(universe: DataFrame, query: str) -> DataFrame:
    """Companies whose ticker, name, sector or state contains the trimmed, lower-cased query."""
    q = query.strip().lower()
    out = universe.select("ticker", "name", "sector", "state")
    if not q:
        return out
    hit = None
    for c in ("ticker", "name", "sector", "state"):
        m = F.lower(F.coalesce(F.col(c), F.lit(""))).contains(q)
        hit = m if hit is None else hit | m
    return out.where(hit)
