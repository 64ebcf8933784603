"""Merge laws: stored rows merged again with any earlier writes stay as they are."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from pitlake.operators import upsert
from tests.builders import D, FEATURE_SCHEMA, OBS_SCHEMA, ts


def replays(rows):
    return [list(c) for n in range(len(rows) + 1) for c in combinations(rows, n)]


def holds(merge, first, rows):
    stored = merge(first)
    for replay in replays(rows):
        df = first.sparkSession.createDataFrame(replay, first.schema)
        assert merge(stored.unionByName(df, allowMissingColumns=True)).collect() == stored.collect()
    return stored.first()


def observation(hour, value, unit, dims=None):
    return ("gst", D("2024-01-31"), D("2024-02-12"), dims or {"industry": "Metals", "metric": "eway_count"}, value, unit,
            f"u{hour}", ts("2024-02-12", hour))


def test_silver_keeps_first_unit_and_latest_value(spark):
    rows = [observation(1, 5.0, "count"), observation(2, 7.0, "thousand", {"metric": "eway_count", "industry": "Metals"}),
            observation(3, 6.0, "million")]
    row = holds(upsert.silver_upsert, spark.createDataFrame(rows, OBS_SCHEMA), rows)
    assert (row.value, row.unit, row.bronze_uri, row.entity, row.metric) == (6.0, "count", "u3", "Metals", "eway_count")


def test_a_late_write_from_before_the_first_takes_its_place(spark):
    rows = [observation(2, 7.0, "count"), observation(3, 6.0, "million")]
    stored = upsert.silver_upsert(spark.createDataFrame(rows, OBS_SCHEMA))
    late = spark.createDataFrame([observation(1, 5.0, "lakh")], OBS_SCHEMA)
    row = upsert.silver_upsert(stored.unionByName(late, allowMissingColumns=True)).first()
    assert (row.value, row.unit) == (6.0, "lakh")


def test_features_and_signals(spark):
    rows = [("AAA", D("2024-01-31"), "f", float(v), D("2024-02-12"), D("2024-02-12"), f"s{v}", f"v{v}", ts("2024-02-12", v))
            for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    row = holds(upsert.feature_upsert, df, rows)
    assert (row.value, row.source, row.source_version) == (3.0, "s1", "v1")
    signals = upsert.signals_from_features(df)
    row = holds(upsert.signal_upsert, signals, [tuple(r) for r in signals.collect()])
    assert (row.score, row.model_version) == (3.0, "v1")


def test_features_are_merged_by_as_many_tasks_as_the_session_shuffles_over(spark):
    """Equal names and dates compress to almost nothing, so tasks sized by bytes would leave all rows to one."""
    rows = spark.range(40_000).selectExpr(
        "concat('T', id % 500) ticker", "date_add(date'2024-01-01', cast(id div 500 as int)) feature_date", "'f' feature_name",
        "1.0D value", "date'2024-06-01' as_of_date", "date'2024-06-01' published_date", "'s' source", "'v1' source_version",
        "timestamp'2024-06-01' ingested_at").unionByName(spark.createDataFrame([], FEATURE_SCHEMA))
    sizes = upsert.feature_upsert(rows, ["feature_date"]).groupBy(F.spark_partition_id()).count().collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in sizes) == 40_000
    assert len(sizes) > tasks // 2
