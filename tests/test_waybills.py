"""A user's own feed through the registry, on workbooks made up for the test."""

from __future__ import annotations

import pytest

from pitlake import jobs
from pitlake.plans import ingest
from tests.builders import D, FILE_SCHEMA, LISTING_SCHEMA, ts
from tests.test_workbooks import workbook


def sheet(*rows):
    cell = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(f'<row r="{i}">' + "".join(cell.format("ABC"[k], i, v) for k, v in enumerate(row)) + "</row>"
                   for i, row in enumerate(rows, 1))


def landed(i, month, published, data):
    return (i, "waybill", D(month), f"{i}.xlsx", f"u{i}", ts(published), D(published), data)


def test_parser_and_recipe_are_found_by_name(spark, tmp_path):
    head = ("Assessable value (Rs cr)", "State")
    old = workbook([sheet(("Waybills",), head, ("1,000", "Goa "), ("-", "Goa"), ("0", "Assam"))], [])
    new = workbook([sheet(head, ("900", "Goa"), ("7", "Assam")), sheet(head, ("600", "Goa")), sheet(("Notes",), ("5",))], [])
    files = [landed(1, "2023-02-01", "2023-03-12", old), landed(2, "2024-02-01", "2024-03-12", new),
             landed(3, "2024-03-01", "2024-04-12", new[:80])]
    spark.createDataFrame(files, FILE_SCHEMA).write.parquet(f"{tmp_path}/workbook_files.parquet")
    companies = [("AAA", "A", "S", "Goa", ts("2020-01-01")), ("BBB", "B", "S", "Assam", ts("2020-01-01"))]
    spark.createDataFrame(companies, LISTING_SCHEMA).write.parquet(f"{tmp_path}/listings.parquet")
    got = jobs.own_source_features(spark, str(tmp_path)).collect()
    assert [(r.ticker, r.feature_date, r.feature_name, r.value, r.published_date) for r in got] == [
        ("AAA", D("2024-02-29"), "waybill_yoy", 0.5, D("2024-03-12"))]
    parsed = ingest.parse_all(spark.createDataFrame(files, FILE_SCHEMA), None, None, ["waybill"])
    assert [(r.file_id, r.reason) for r in parsed.invalid.collect()] == [(3, "unreadable_workbook")]


def test_unknown_name_is_an_error():
    with pytest.raises(KeyError):
        ingest.source_parser("no such feed")
