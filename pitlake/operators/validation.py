"""Record contracts: split writes into accepted and rejected rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.keys import observation_key
from pitlake.operators.upsert import dimension_entries, with_entity_metric

REQUIRED_SILVER = ["source", "observation_date", "published_date", "value", "unit", "bronze_uri"]


def validate_observations(observations: DataFrame) -> DataFrame:
    """Every observation write with ``accepted`` and the first failing check as ``reason``:
    missing_field, bad_value (NaN or infinite), bad_dimensions (needs a metric and exactly one
    of state or industry, all non-empty)."""
    df = with_entity_metric(observations)
    d = F.col("dimensions")
    missing = None
    for c in REQUIRED_SILVER:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    v = F.col("value")
    bad_value = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    state, industry = F.try_element_at(d, F.lit("state")), F.try_element_at(d, F.lit("industry"))
    metric = F.try_element_at(d, F.lit("metric"))
    one_entity = (state.isNotNull().cast("int") + industry.isNotNull().cast("int")) == 1
    non_empty = (F.coalesce(state, industry) != "") & (metric != "")
    good_dims = F.coalesce(d.isNotNull() & metric.isNotNull() & one_entity & non_empty, F.lit(False))
    reason = (F.when(missing, "missing_field").when(bad_value, "bad_value")
              .when(~good_dims, "bad_dimensions"))
    return df.select("source", "observation_date", "entity", "metric", "value", "bronze_uri", "ingested_at",
                     reason.isNull().alias("accepted"), reason.alias("reason"))


def observation_keys(observations: DataFrame) -> DataFrame:
    """One row per observation key with its hash and the number of writes."""
    df = observations.withColumn("_dims", dimension_entries(F.col("dimensions")))
    g = df.groupBy("source", "observation_date", "_dims").agg(F.count(F.lit(1)).alias("n_writes"))
    dims = F.map_from_entries("_dims")
    return g.select("source", "observation_date",
                    F.coalesce(F.try_element_at(dims, F.lit("state")), F.try_element_at(dims, F.lit("industry"))).alias("entity"),
                    F.try_element_at(dims, F.lit("metric")).alias("metric"),
                    observation_key(F.col("source"), F.col("observation_date"), dims).alias("obs_key"), "n_writes")
