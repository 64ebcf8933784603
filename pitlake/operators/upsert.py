"""Keyed last-write-wins merges for the silver, feature, signal and company tables.

Each merge is one hash aggregation on the table key. ``max_by`` over a write-order struct
takes the updated columns from the latest write and ``min_by`` takes the kept columns from
the earliest one, so the result does not depend on input order, exact repeats count once,
and merging the output again with any input rows changes nothing. Spark combines partial
aggregates map-side, so replayed observations are folded before the shuffle; features and signals,
which are many and seldom replayed, are shuffled by name and date first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake import store


def merge_latest(df: DataFrame, keys: Sequence[str | Column], latest: Sequence[str],
                 first: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: ``latest`` columns from the greatest ``order``, ``first`` columns from
    the smallest."""
    o = F.struct(*order)
    aggs = [F.max_by(F.struct(*latest), o).alias("_latest")]
    if first:
        aggs.append(F.min_by(F.struct(*first), o).alias("_first"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [out[c] for c in out.columns if c not in ("_latest", "_first")]
    cols.append("_latest.*")
    if first:
        cols.append("_first.*")
    return out.select(*cols)


def merge_writes(rows: DataFrame, keys: Sequence[str | Column], latest: Sequence[str], first: Sequence[str],
                 order: Sequence[str], dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per key from writes and stored rows alike.

    ``order`` columns are among ``latest``. Each merged row also keeps ``first_write``, the order of
    its earliest write, so a stored row can be merged again with any writes, old or new: it speaks
    for its latest write through its own columns and for its first through ``first_write``.

    Where few writes repeat a key, folding them before the shuffle only sorts whole input files in memory.
    With ``dealt_by``, some of the keys, rows are shuffled by those first and merged after."""
    if dealt_by:
        rows = store.deal(rows, *dealt_by)
    wrote = F.struct(*order)
    if "first_write" in rows.columns:
        began = F.coalesce(F.col("first_write"), wrote)
    else:
        began = wrote
    out = rows.withColumn("first_write", began).groupBy(*keys).agg(
        F.max_by(F.struct(*latest), wrote).alias("_latest"),
        F.min_by(F.struct(*first, "first_write"), F.col("first_write")).alias("_first"))
    return out.select(*[out[c] for c in out.columns if c not in ("_latest", "_first")], "_latest.*", "_first.*")


def dimension_entries(dimensions: Column) -> Column:
    """Dimensions as a key-sorted array of entries, so key order never matters."""
    return F.array_sort(F.map_entries(dimensions))


def with_entity_metric(observations: DataFrame) -> DataFrame:
    """Adds ``entity`` (state or industry) and ``metric`` from the dimensions map."""
    d = F.col("dimensions")
    return observations.withColumn(
        "entity", F.coalesce(F.try_element_at(d, F.lit("state")), F.try_element_at(d, F.lit("industry")))
    ).withColumn("metric", F.try_element_at(d, F.lit("metric")))


SILVER_COLUMNS = ["source", "observation_date", "entity", "metric", "value", "unit",
                  "published_date", "bronze_uri", "ingested_at"]


def silver_upsert(observations: DataFrame) -> DataFrame:
    """Current silver: one row per source, date and dimension set.

    value, published_date, bronze_uri and ingested_at come from the latest write (ties broken
    by value, then bronze_uri); unit comes from the earliest write. ``observations`` may hold
    rows of an earlier result; for that, results also carry dimensions and first_write.
    """
    obs = observations.withColumn("_dims", dimension_entries(F.col("dimensions")))
    merged = merge_writes(
        obs,
        keys=["source", "observation_date", "_dims"],
        latest=["value", "published_date", "bronze_uri", "ingested_at"],
        first=["unit"],
        order=["ingested_at", "value", "bronze_uri"],
    )
    dims = F.map_from_entries(F.col("_dims"))
    return merged.select(
        "source", "observation_date",
        F.coalesce(F.try_element_at(dims, F.lit("state")),
                   F.try_element_at(dims, F.lit("industry"))).alias("entity"),
        F.try_element_at(dims, F.lit("metric")).alias("metric"),
        "value", "unit", "published_date", "bronze_uri", "ingested_at", dims.alias("dimensions"), "first_write",
    )


#: A silver write from any job: its key, values, and the order in which writes of one key count.
SILVER_KEYS = ["source", "observation_date", "entity", "metric"]
SILVER_ORDER = ["fetched_at", "file_id", "table_no", "row_no", "value", "bronze_uri"]
SILVER_WRITE = [*SILVER_KEYS, "unit", "published_date", *SILVER_ORDER]


def merge_silver(writes: DataFrame) -> DataFrame:
    """One row per observation from writes, stored rows or both: values of the latest write, unit of
    the first. A later row of a file wins over an earlier one."""
    return merge_writes(writes, SILVER_KEYS, ["published_date", *SILVER_ORDER], ["unit"], SILVER_ORDER)


def observation_writes(observations: DataFrame) -> DataFrame:
    """Observations as silver writes; they come from no file, so their value and uri break ties."""
    nowhere = [F.lit(None).cast(kind).alias(c) for c, kind in
               (("file_id", "bigint"), ("table_no", "int"), ("row_no", "int"))]
    return with_entity_metric(observations).select(
        *SILVER_KEYS, "unit", "published_date", F.col("ingested_at").alias("fetched_at"), *nowhere, "value", "bronze_uri")


FEATURE_STORE_COLUMNS = ["ticker", "feature_date", "feature_name", "value", "published_date",
                         "as_of_date", "source", "source_version", "ingested_at"]


def feature_upsert(writes: DataFrame, dealt_by: Sequence[str] = ("feature_name", "feature_date")) -> DataFrame:
    """The feature vintage store: a new published_date adds a vintage; the same key updates
    value, as_of_date and ingested_at and keeps source and source_version of the first write.
    ``writes`` may hold rows of an earlier result. Rows equal in ``dealt_by`` come out in one
    partition."""
    merged = merge_writes(
        writes,
        keys=["feature_name", "feature_date", "ticker", "published_date"],
        latest=["value", "as_of_date", "ingested_at"],
        first=["source", "source_version"],
        order=["ingested_at", "value", "as_of_date"],
        dealt_by=dealt_by,
    )
    return merged.select(*FEATURE_STORE_COLUMNS, "first_write")


def signals_from_features(features: DataFrame) -> DataFrame:
    """Signal writes in the signal table's shape, one per stored feature write."""
    return features.select(
        "ticker",
        F.col("feature_date").alias("signal_date"),
        F.col("feature_name").alias("signal_name"),
        "published_date",
        F.col("value").alias("score"),
        F.col("source_version").alias("model_version"),
        F.col("ingested_at").alias("created_at"),
    )


def signal_upsert(writes: DataFrame) -> DataFrame:
    """The signal table: the same key updates score and created_at, keeping model_version.
    ``writes`` may hold rows of an earlier result."""
    merged = merge_writes(
        writes,
        keys=["signal_name", "signal_date", "ticker", "published_date"],
        latest=["score", "created_at"],
        first=["model_version"],
        order=["created_at", "score"],
        dealt_by=["signal_name", "signal_date"],
    )
    return merged.select("ticker", "signal_date", "signal_name", "published_date", "score",
                         "model_version", "created_at", "first_write")


def universe_upsert(listings: DataFrame) -> DataFrame:
    """Current company list: per ticker, the listing row with the greatest updated_at."""
    merged = merge_latest(
        listings,
        keys=["ticker"],
        latest=["name", "sector", "state", "updated_at"],
        first=[],
        order=["updated_at", "name", "sector", "state"],
    )
    return merged.select("ticker", "name", "sector", "state", "updated_at")
