"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

D = dt.date.fromisoformat

FILE_SCHEMA = ("file_id long, source string, period_date date, filename string, uri string, "
               "fetched_at timestamp, published_date date, content binary")
ALIAS_SCHEMA = "feed string, alias string, ordinal int, targets array<string>"
CELL_SCHEMA = "uri string, table_no int, row_no int, cells array<string>"
FEATURE_SCHEMA = ("ticker string, feature_date date, feature_name string, value double, as_of_date date, "
                  "published_date date, source string, source_version string, ingested_at timestamp")
OBS_SCHEMA = ("source string, observation_date date, published_date date, dimensions map<string,string>, "
              "value double, unit string, bronze_uri string, ingested_at timestamp")
LISTING_SCHEMA = "ticker string, name string, sector string, state string, updated_at timestamp"
CLOSE_SCHEMA = "quote_date date, symbol string, close double, fetched_at timestamp"


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(D(day), dt.time(hour))


def report_file(file_id, source, period, text, filename=None, fetched=None, published=None):
    period_d = D(period)
    ext = "csv"
    name = filename or f"{source}_{period}.{ext}"
    data = text if isinstance(text, bytes) else text.encode("utf-8")
    return (file_id, source, period_d, name, f"mem://{source}/dt={period}/{name}",
            fetched or ts(period, 12), D(published) if published else period_d, data)


def aliases(spark, rows):
    return spark.createDataFrame([(f, a, i, t) for i, (f, a, t) in enumerate(rows)], ALIAS_SCHEMA)


def listings(spark, rows):
    return spark.createDataFrame([(t, n, sec, st, ts("2020-01-01")) for t, n, sec, st in rows], LISTING_SCHEMA)
