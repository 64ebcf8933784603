"""Incremental jobs end where one batch run over all input ends."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from pitlake.operators.upsert import silver_upsert
from pitlake.plans import features as feat
from pitlake.streaming import incremental as inc
from pitlake.warehouse import StateTable, current_features
from tests.builders import  OBS_SCHEMA, D, listings, ts

HEADER = "date,state,energy_met_mu,peak_demand_met_mw\n"


def land(df, root, n):
    df.coalesce(1).write.option("maxRecordsPerFile", n).parquet(root)


def test_incremental_features_equal_batch_features(spark):
    start = D("2023-01-01")
    obs = []
    for i in range(420):
        d = start + dt.timedelta(days=i)
        obs.append(("posoco", d, d + dt.timedelta(days=1), {"state": "S", "metric": "energy_met_mu"}, 100.0 + i,
                    "MU", "u", ts(d.isoformat(), 5)))
    for m in range(15):
        me = (dt.date(2023 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1))
        for ind, base in (("Metals", 100), ("Cement", 50)):
            obs.append(("gst", me, me + dt.timedelta(days=12), {"industry": ind, "metric": "eway_value_cr"},
                        float(base + m * (2 if ind == "Metals" else 1)), "INR_cr", "u", ts(me.isoformat(), 6)))
    df = spark.createDataFrame(obs, OBS_SCHEMA)
    uni = listings(spark, [("AAA", "A", "Metals", "S"), ("BBB", "B", "Cement", "S")])
    root = tempfile.mkdtemp(prefix="stream-")
    land(df.orderBy("ingested_at"), f"{root}/landing", 150)
    table = inc.incremental_features(spark, f"{root}/landing", df.schema, uni, f"{root}/store", f"{root}/ckpt", "2023-01-01", "2024-12-31")
    cols = ["ticker", "feature_date", "feature_name", "value", "published_date", "source", "source_version"]
    got = sorted(current_features(table).select(*cols).collect())
    silver = silver_upsert(df)
    want = []
    for src in ("posoco", "gst"):
        want += feat.run_recipe(silver, uni, src, "2023-01-01", "2024-12-31", "2025-01-01").select(*cols).collect()
    assert got == sorted(want)
    commits = table.log().count()
    assert commits >= 2

    # The same files again, as from a lost checkpoint and on a later day: nothing is computed or dated anew.
    before = sorted(table.latest().drop("first_write").collect())
    inc.incremental_features(spark, f"{root}/landing", df.schema, uni, f"{root}/store", f"{root}/ckpt2", "2023-01-01", "2024-12-31")
    assert table.log().count() == commits
    assert sorted(table.latest().drop("first_write").collect()) == before


def test_features_survive_a_batch_that_dies_before_its_silver_is_recorded(spark, monkeypatch):
    obs = [("gst", end, end + dt.timedelta(days=12), {"industry": ind, "metric": "eway_value_cr"}, value + m, "INR_cr",
            "u", ts(end.isoformat(), 6))
           for m in range(14) for ind, value in (("Metals", 100.0), ("Cement", 50.0))
           for end in [dt.date(2023 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)]]
    df = spark.createDataFrame(obs, OBS_SCHEMA)
    uni = listings(spark, [("AAA", "A", "Metals", "S"), ("BBB", "B", "Cement", "S")])
    root = tempfile.mkdtemp(prefix="stream-")
    land(df, f"{root}/landing", 100)
    args = (spark, f"{root}/landing", df.schema, uni, f"{root}/store", f"{root}/ckpt", "2023-01-01", "2024-12-31")
    record = StateTable.record

    def dies(table, *rest, **more):
        if table.root.endswith("silver"):
            raise OSError("executor lost")
        record(table, *rest, **more)

    monkeypatch.setattr(StateTable, "record", dies)
    with pytest.raises(StreamingQueryException):
        inc.incremental_features(*args)
    written = sorted(StateTable(spark, f"{root}/store/features").latest().drop("first_write").collect())
    monkeypatch.undo()
    table = inc.incremental_features(*args)
    assert written and sorted(table.latest().drop("first_write").collect()) == written
