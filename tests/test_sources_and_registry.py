"""Landed-file scans, bronze pruning and the source and recipe registries."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitlake.plans import features as feat
from pitlake.plans import ingest as ing
from pitlake.sources import reports as rep
from tests.builders import D, FILE_SCHEMA, report_file


def test_landed_files_are_read_with_folder_lineage(spark):
    root = Path(tempfile.mkdtemp(prefix="landed-"))
    for source, day, name, data in [("posoco", "2024-01-02", "a.csv", b"date,state\n"),
                                    ("gst", "2024-01-01", "b.pdf", b"%PDF-1.7"),
                                    ("gst", "2024-02-01", "c.csv", b"commodity\n")]:
        folder = root / source / f"dt={day}"
        folder.mkdir(parents=True)
        (folder / name).write_bytes(data)
    df = rep.scan_landed_files(spark, str(root))
    got = {(r.source, r.period_date, r.filename, r.published_date) for r in df.collect()}
    assert got == {("posoco", D("2024-01-02"), "a.csv", D("2024-01-03")),
                   ("gst", D("2024-01-01"), "b.pdf", D("2024-02-12")),
                   ("gst", D("2024-02-01"), "c.csv", D("2024-03-12"))}
    pruned = df.where((F.col("source") == "gst") & (F.col("period_date") >= D("2024-02-01")))
    assert [r.filename for r in pruned.collect()] == ["c.csv"]
    fmt = rep.format_routing(df.withColumn("file_id", F.monotonically_increasing_id()))
    assert {(r.filename, r.format) for r in fmt.collect()} == {("a.csv", "csv"), ("b.pdf", "pdf"), ("c.csv", "csv")}


def test_bronze_keeps_latest_landing_per_key(spark):
    rows = [report_file(1, "posoco", "2024-01-01", "x", filename="a.csv"),
            report_file(2, "posoco", "2024-01-01", "yy", filename="a.csv", fetched=dt.datetime(2024, 2, 1)),
            report_file(3, "posoco", "2024-01-01", "", filename="b.csv")]
    bronze = rep.bronze_table(spark.createDataFrame(rows, FILE_SCHEMA))
    got = {(r.filename, r.file_id, r.n_bytes) for r in bronze.collect()}
    assert got == {("a.csv", 2, 2), ("b.csv", 3, 0)}


def test_unknown_source_and_recipe_raise(spark):
    with pytest.raises(KeyError):
        ing.source_parser("no_such_feed")
    empty = spark.createDataFrame([], "source string, observation_date date, entity string, metric string, "
                                      "value double, unit string, published_date date, bronze_uri string")
    with pytest.raises(KeyError):
        feat.run_recipe(empty, empty, "no_such_feed", "2024-01-01", "2024-12-31", "2025-01-01")


def test_registered_recipe_runs_with_lookback_and_contract(spark):
    def level_recipe(silver, universe, start, end, run_date):
        return silver.select(F.lit("AAA").alias("ticker"), F.col("observation_date").alias("feature_date"),
                             F.lit("level").alias("feature_name"), "value", "published_date",
                             F.lit(run_date).alias("as_of_date"), F.lit("demo").alias("source"),
                             F.lit("v1").alias("source_version"))

    feat.register_recipe("demo", level_recipe)
    silver = spark.createDataFrame(
        [("demo", D("2023-01-01"), "x", "m", 1.0, "u", D("2023-01-02"), "b"),
         ("demo", D("2024-06-01"), "x", "m", float("nan"), "u", D("2024-06-02"), "b"),
         ("demo", D("2024-07-01"), "x", "m", 3.0, "u", D("2024-07-02"), "b")],
        "source string, observation_date date, entity string, metric string, value double, unit string, "
        "published_date date, bronze_uri string")
    out = feat.run_recipe(silver, silver, "demo", "2024-01-01", "2024-12-31", "2025-01-01").collect()
    # the 2023 row is inside the 430-day look-back; the NaN value fails the feature contract
    assert sorted((r.feature_date, r.value) for r in out) == [(D("2023-01-01"), 1.0), (D("2024-07-01"), 3.0)]
