"""Tables kept across runs: a rerun or replay changes nothing, and jobs build on each other."""

from __future__ import annotations

import datetime as dt

from pitlake import jobs, store
from pitlake.warehouse import TICKER_SHARES, Warehouse
from tests.builders import D, FEATURE_SCHEMA, FILE_SCHEMA, report_file, ts


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_ingest_in_ranges_then_features_and_signals(spark, sf0001, tmp_path):
    kept = str(tmp_path / "kept")
    whole = rows_of(jobs.ingest_range(spark, sf0001))
    first = jobs.ingest_range(spark, sf0001, end="2023-06-30", store_dir=kept)
    assert 0 < first.count() < len(whole)
    assert rows_of(jobs.ingest_range(spark, sf0001, store_dir=kept)) == whole
    house = Warehouse(spark, kept)
    commits = house.silver.log().count()
    assert rows_of(jobs.ingest_range(spark, sf0001, store_dir=kept)) == whole
    assert house.silver.log().count() == commits  # nothing new, nothing written
    assert rows_of(jobs.ingest_range(spark, sf0001, "2024-01-01", "2024-03-31", force=True, store_dir=kept)) == whole
    assert house.silver.log().count() > commits

    once = rows_of(jobs.eway_features(spark, sf0001, store_dir=kept))
    assert once and rows_of(jobs.eway_features(spark, sf0001, store_dir=kept)) == once
    signals = jobs.signal_upsert(spark, sf0001, store_dir=kept)
    assert signals.count() == len(once)


def test_new_publication_keeps_the_old_vintage(spark, tmp_path):
    features = Warehouse(spark, str(tmp_path)).features
    house = Warehouse(spark, str(tmp_path))
    day = D("2024-01-31")

    def compute(*values):
        rows = [("AAA", day, "f", v, D("2024-03-01"), D(published), "s", "v1", ts("2024-03-01")) for v, published in values]
        df = spark.createDataFrame(rows, FEATURE_SCHEMA).drop("ingested_at")
        house.add_features(df, spark.createDataFrame([("s", day)], "source string, feature_date date"))
        return sorted((r.value, r.published_date, r.current) for r in features.latest().collect())

    early, late = dt.date(2024, 2, 12), dt.date(2024, 2, 20)
    assert compute((1.0, "2024-02-12")) == [(1.0, early, True)]
    assert compute((2.0, "2024-02-20")) == [(1.0, early, False), (2.0, late, True)]
    assert compute((2.0, "2024-02-20")) == [(1.0, early, False), (2.0, late, True)]
    assert compute() == [(1.0, early, False), (2.0, late, False)]  # the date no longer gives a value


def test_a_month_is_written_by_few_tasks_and_equal_rows_keep_their_dates(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path))
    days = [D("2024-01-01") + dt.timedelta(days=i) for i in range(60)]
    computed = spark.createDataFrame([("s", day) for day in days], "source string, feature_date date")

    def compute(run, changed):
        rows = [(f"T{t}", day, "f", changed if t == 0 else 1.0, D(run), day, "s", "v1", ts(run)) for day in days for t in range(40)]
        house.add_features(spark.createDataFrame(rows, FEATURE_SCHEMA).drop("ingested_at"), computed, keep_equal=True)
        return {(r.ticker == "T0", r.value, str(r.as_of_date), r.current) for r in house.features.latest().collect()}

    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert compute("2024-03-01", 1.0) == {(True, 1.0, "2024-03-01", True), (False, 1.0, "2024-03-01", True)}
        assert compute("2024-03-05", 2.0) == {(True, 2.0, "2024-03-05", True), (False, 1.0, "2024-03-01", True)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    for version in (tmp_path / "features").glob("v-*"):
        assert len(list(version.glob("*/*.parquet"))) <= 2 * TICKER_SHARES  # January and February
    assert {r.feature_rows for r in house.features.log().collect()} == {60 * 40}


def test_what_a_row_says_already_is_not_shuffled_twice(spark, tmp_path, monkeypatch):
    """Of two companies computed three times, one changes in the second run."""
    shuffled, deal = [], store.deal
    monkeypatch.setattr(store, "deal", lambda df, *keys: deal(shuffled.append(df) or df, *keys))
    house, day = Warehouse(spark, str(tmp_path)), D("2024-01-31")
    computed = spark.createDataFrame([("s", day)], "source string, feature_date date")
    for run, value in (("2024-03-01", 1.0), ("2024-03-02", 2.0), ("2024-03-03", 2.0)):
        rows = [(t, day, "f", v, D(run), day, "s", "v1", ts(run)) for t, v in (("AAA", 1.0), ("BBB", value), ("CCC", None))]
        house.add_features(spark.createDataFrame(rows, FEATURE_SCHEMA).drop("ingested_at"), computed, keep_equal=True)
    sent = shuffled[-1]
    assert "known" not in sent.columns
    assert {r.ticker for r in sent.where("first_write is not null").collect()} == {"BBB", "CCC"}  # without a value, nothing is equal
    got = {r.ticker: (r.value, str(r.as_of_date), r.first_write.value, str(r.first_write.as_of_date), r.first_write.current)
           for r in house.features.latest().collect()}
    assert got == {"AAA": (1.0, "2024-03-01", 1.0, "2024-03-01", True), "BBB": (2.0, "2024-03-02", 1.0, "2024-03-01", True),
                   "CCC": (None, "2024-03-03", None, "2024-03-01", True)}


def test_kept_payloads_change_only_where_files_are_new(spark, tmp_path):
    def land(*files):
        spark.createDataFrame(list(files), FILE_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/in/report_files.parquet")
        return {r.filename: r.n_bytes for r in jobs.bronze_sink(spark, f"{tmp_path}/in", store_dir=kept).collect()}

    kept = str(tmp_path / "kept")
    one, two = report_file(1, "posoco", "2024-01-01", "abc", "a"), report_file(2, "posoco", "2024-02-01", "de", "b")
    newer = report_file(3, "posoco", "2024-02-01", "defgh", "b", ts("2024-02-05"))
    log = Warehouse(spark, kept).bronze.log
    assert land(one, two) == {"a": 3, "b": 2} and log().count() == 2
    assert land(one, two) == {"a": 3, "b": 2} and log().count() == 2
    assert land(one, newer, two) == {"a": 3, "b": 5} and log().count() == 3  # February only
    assert land(two) == {"a": 3, "b": 5} and log().count() == 3
    read = jobs.bronze_scan(spark, f"{tmp_path}/in", "posoco", "2024-02-01", "2024-02-29", store_dir=kept).collect()
    assert [(r.filename, r.n_bytes) for r in read] == [("b", 5)]
    assert jobs.bronze_scan(spark, f"{tmp_path}/in", "gst", store_dir=kept).count() == 0
