"""Properties of whole jobs: no look-ahead, independence from partitioning, and plan shape."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pitlake import jobs
from pitlake.operators import pit
from pitlake.plans import backtest as bt
from pitlake.store import read_table
from tests.compare import _norm

PLAN_BANNED = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_later_vintages_never_change_earlier_asof_rows(spark, sf001):
    feats = read_table(spark, sf001, "feature_vintages")
    cut = "2024-03-01"
    early = feats.where(F.col("published_date") <= F.lit(cut).cast("date"))
    assert rows(pit.signal_asof_join(feats, "2023-01-01", cut)) == rows(pit.signal_asof_join(early, "2023-01-01", cut))
    assert rows(pit.pit_read(feats, cut)) == rows(pit.pit_read(early, cut))


def test_backtest_periods_ignore_vintages_published_later(spark, sf001):
    feats = read_table(spark, sf001, "feature_vintages")
    closes = read_table(spark, sf001, "daily_closes")
    uni = jobs.current_listings(spark, sf001)
    end = "2024-01-01"
    early = feats.where(F.col("published_date") <= F.lit(end).cast("date"))
    a = bt.backtest_periods(feats, closes, uni, "2023-02-01", end, ["gst_eway_composite"])
    b = bt.backtest_periods(early, closes, uni, "2023-02-01", end, ["gst_eway_composite"])
    assert rows(a) == rows(b)


@pytest.mark.parametrize("name", ["pit_read", "monthly_composite", "daily_yoy", "information_coefficient"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("name", ["ingest_audit", "power_csv_ingest", "eway_table_ingest", "daily_yoy",
                                  "monthly_composite", "signal_asof_join", "price_asof_join",
                                  "information_coefficient", "multifactor_ic", "release_quality_gate",
                                  "observation_key", "power_features"])
def test_plans_stay_in_the_jvm_and_avoid_pairwise_joins(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not PLAN_BANNED.search(plan), PLAN_BANNED.search(plan).group(0)


def test_pit_read_pushes_the_publication_filter_to_the_scan(spark, sf001):
    df = jobs.pit_read(spark, sf001, as_of="2024-06-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(published_date), LessThanOrEqual(published_date" in plan
