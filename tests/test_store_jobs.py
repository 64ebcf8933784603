"""Jobs that merge into kept tables and read them back, on small made-up reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitlake import jobs
from pitlake.warehouse import Warehouse
from tests.builders import ALIAS_SCHEMA, CELL_SCHEMA, D, FILE_SCHEMA, LISTING_SCHEMA, OBS_SCHEMA, report_file, ts

HEADER = "date,state,energy_met_mu,peak_demand_met_mw\n"


def rows_of(df):
    """Sorted rows; doubles to 10 digits, as Spark adds them up in any order."""
    return sorted(str([round(x, 10) + 0.0 if isinstance(x, float) else x for x in r]) for r in df.collect())


def write(folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def power_tables(spark, folder):
    def day(n, text, file_id, fetched, name="a.csv"):
        return report_file(file_id, "posoco", f"2024-03-0{n}", HEADER + text, name, ts(fetched), f"2024-03-0{n + 1}")
    files = [day(1, "2024-03-01,North,10,1\n", 1, "2024-03-02"), day(1, "2024-03-01,North,11,1\n", 2, "2024-03-09"),
             day(2, "2024-03-02,South,20,\n", 3, "2024-03-03"), day(3, " 2024-03-03 ,North,30,3\n", 4, "2024-03-04"),
             report_file(5, "posoco", "2024-06-01", HEADER + "2024-06-01,North,99,9\n")]
    def seen(day, state, metric, value, unit, at):
        return ("posoco", D(day), D(day), {"state": state, "metric": metric}, value, unit, "old", ts(at))
    stored = [seen("2024-03-01", "North", "energy_met_mu", 1.0, "GWh", "2025-01-01"),  # newer than any file
              seen("2024-03-04", "North", "energy_met_mu", 4.0, "MU", "2024-03-05"),
              seen("2024-06-01", "North", "energy_met_mu", 5.0, "MU", "2024-06-05")]
    return write(folder, report_files=spark.createDataFrame(files, FILE_SCHEMA),
                 cell_rows=spark.createDataFrame([], CELL_SCHEMA), observations=spark.createDataFrame(stored, OBS_SCHEMA),
                 label_aliases=spark.createDataFrame([("posoco", s, i, [s]) for i, s in enumerate(("North", "South"))],
                                                     ALIAS_SCHEMA))


def test_a_run_over_dates_wins_over_stored_values(spark, tmp_path):
    tables = power_tables(spark, tmp_path / "in")
    def values(**more):
        return {(str(r.observation_date), r.entity, r.metric[:4]): (r.value, r.unit)
                for r in jobs.ingest_dates(spark, tables, **more).collect()}
    old = {("2024-03-04", "North", "ener"): (4.0, "MU"), ("2024-06-01", "North", "ener"): (5.0, "MU")}
    want = old | {("2024-03-01", "North", "ener"): (10.0, "GWh"), ("2024-03-01", "North", "peak"): (1.0, "MW"),
                  ("2024-03-02", "South", "ener"): (20.0, "MU")}  # 3 March: the date has spaces, the file is set aside
    kept = str(tmp_path / "kept")
    assert values() == values(store_dir=kept) == values(store_dir=kept) == want
    assert values(force=True)["2024-03-01", "North", "ener"] == (11.0, "GWh")
    assert Warehouse(spark, kept).silver.log().where("input_rows = 3").count() == 2
    none = values(start="2023-01-01", end="2023-02-01")
    assert none == old | {("2024-03-01", "North", "ener"): (1.0, "GWh")}
    with pytest.raises(KeyError):
        jobs.ingest_dates(spark, tables, source="unknown")


def test_reports_to_backtest_in_any_order_and_again(spark, sf0001, tmp_path):
    kept = str(tmp_path / "kept")
    once = jobs.reports_to_backtest(spark, sf0001, store_dir=kept)
    rows = rows_of(once)
    assert len(rows) == 7 * 22 and once.where("n_signals >= 5").count() > 0
    features = rows_of(Warehouse(spark, kept).features.latest().drop("ingested_at", "first_write"))
    assert rows_of(jobs.reports_to_backtest(spark, sf0001, store_dir=kept)) == rows
    assert rows_of(Warehouse(spark, kept).features.latest().drop("ingested_at", "first_write")) == features
    # The same tables with the files in another order.
    names = ("cell_rows", "label_aliases", "listings", "daily_closes")
    other = write(tmp_path / "in", **{n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}, report_files=spark.read
                  .parquet(f"{sf0001}/report_files.parquet").repartition(5, "filename").sortWithinPartitions(F.desc("file_id")))
    assert rows_of(jobs.reports_to_backtest(spark, other)) == rows
    # Research on the kept features gives the same as the job did.
    one = jobs.factor_backtest(spark, sf0001, store_dir=kept)
    assert rows_of(one) == rows_of(once.where(F.col("factor") == jobs.BACKTEST_FACTOR).drop("factor"))


def test_factors_from_press_releases(spark, tmp_path):
    months = [f"{y}-{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    tons = {m: (10.0 + i, 20.0 + 2 * i, 5.0) for i, m in enumerate(months)}
    pages, skipped = [], "2022-06"
    for i, m in enumerate(months):
        name = D(f"{m}-01").strftime("%B %Y")
        coal, steel, salt = tons[m]
        text = f"Loading during {name}: {coal} MT in Coal, {steel} MT in Steel"  # made up
        text += "." if m == skipped else f", {salt} MT in Salt."
        pages.append((i, D(f"{m}-01"), "release", 100 + i, "u", text))
    tables = write(
        tmp_path / "in",
        release_pages=spark.createDataFrame(
            pages, "page_id long, month date, kind string, document_id long, url string, html string"),
        release_manifest=spark.createDataFrame([(i, f"{m},{100 + i}") for i, m in enumerate(months)], "line_no int, line string"),
        label_aliases=spark.createDataFrame([("railway", "coal", 1, ["Power"]), ("railway", "steel", 2, ["Metals"])], ALIAS_SCHEMA),
        listings=spark.createDataFrame([("AAA", "A", "Metals", "X", ts("2020-01-01"))], LISTING_SCHEMA))
    got = {(str(r.feature_date)[:7], r.feature_name.split("_", 2)[2]): r for r in jobs.release_to_features(spark, tables).collect()}
    yoy = {m for m, name in got if name == "yoy"}
    assert yoy == {m for m in months[12:] if m != "2023-06"}  # a year after the skipped month
    for m in yoy:
        before = f"{int(m[:4]) - 1}{m[4:]}"
        assert got[m, "yoy"].value == pytest.approx(tons[m][1] / tons[before][1] - 1)
    assert got["2023-02", "yoy"].published_date == D("2023-03-03")


def test_feature_page_filters_before_the_limit(spark, sf0001):
    every = jobs.feature_page(spark, sf0001).collect()
    assert len(every) == 500 and [r.rank for r in every] != sorted(r.rank for r in every)
    ticker, name = every[0].ticker, "gst_eway_yoy"
    assert rows_of(jobs.feature_page(spark, sf0001, ticker=ticker)) == rows_of(jobs.feature_tail(spark, sf0001, ticker=ticker))
    one = jobs.feature_page(spark, sf0001, feature_name=name, limit=7).collect()
    assert len(one) == 7 and {r.feature_name for r in one} == {name}
