"""CSV report payloads to observations.

Payloads are decoded and split inside each file row with higher-order functions, so a file is
parsed where it was read and only parsed records are shuffled. Columns bind by each file's own
header names, so reordered headers never swap values. Records split on LF or CRLF and fields
on commas outside double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.text import clean_label, parse_number, strip_space
from pitlake.sources.aliases import exact_targets, longest_alias_targets
from pitlake.sources.feeds import FEEDS, Feed
from pitlake.sources.reports import payload_format

# A comma followed by an even number of double quotes up to the end of the record.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BLANK = r"(?U)^\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def unquote(field: Column) -> Column:
    """A double-quoted field without its quotes, doubled quotes read as one."""
    inner = F.regexp_extract(field, r'(?U)^\s*"(.*)"\s*$', 1)
    quoted = field.rlike(r'(?U)^\s*".*"\s*$')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    return F.transform(F.split(record, FIELD_SPLIT, -1), unquote)


def decoded_files(files: DataFrame, source: str) -> DataFrame:
    """CSV-routed landings of one feed with their text, validity and non-blank records."""
    fmt = payload_format(F.col("source"), F.col("content"))
    df = files.where((F.col("source") == source) & (fmt == "csv"))
    text = F.coalesce(F.col("content"), F.lit(bytearray())).cast("string")
    df = df.withColumn("_valid", F.is_valid_utf8(text))
    body = F.regexp_replace(text, "^\ufeff", "")
    records = F.filter(F.split(body, "\r?\n"), lambda r: ~r.rlike(BLANK))
    return df.withColumn("_records", F.when(F.col("_valid"), records))


def csv_rows(decoded: DataFrame) -> DataFrame:
    """One row per data record of valid files: header names (trimmed, lower-cased), fields and
    row_no counting data records from 1."""
    header = F.transform(split_fields(F.get(F.col("_records"), 0)), lambda h: F.lower(strip_space(h)))
    df = decoded.where(F.col("_valid") & (F.size("_records") > 1)).withColumn("header", header)
    body = F.slice(F.col("_records"), 2, F.size("_records") - 1)
    df = df.select("*", F.posexplode(body).alias("_pos", "_record"))
    return df.withColumn("row_no", (F.col("_pos") + 1).cast("int")).withColumn("fields", split_fields(F.col("_record")))


def cell(name: str) -> Column:
    """The field under header ``name``, null when the file has no such column."""
    idx = F.array_position(F.col("header"), name).cast("int")
    return F.get(F.col("fields"), idx - 1)


def _metric_rows(df: DataFrame, feed: Feed, strip_rupee: bool) -> DataFrame:
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(u).alias("unit"),
                                 parse_number(cell(m), strip_rupee).alias("value"))
                        for m, u in feed.metrics])
    return df.withColumn("_m", F.explode(metrics)).select("*", "_m.metric", "_m.unit", "_m.value").drop("_m")


def _quarantine_invalid(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("_valid")).select("file_id", "uri", F.lit("invalid_utf8").alias("reason"))


def labelled_records(files: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(decoded files, their records with ``label`` as it is compared to aliases).

    Power labels keep their case; records also get ``observation_date``, null unless it is a valid
    yyyy-MM-dd. E-way labels fall back to the hsn column when the commodity cell is empty."""
    decoded = decoded_files(files, source)
    rows = csv_rows(decoded)
    if FEEDS[source].daily:
        date_txt = cell("date")
        return decoded, rows.withColumn("label", strip_space(cell("state"))).withColumn(
            "observation_date", F.when(date_txt.rlike(ISO_DATE), F.try_to_date(date_txt, "yyyy-MM-dd")))
    label = commodity = cell("commodity")
    if source == "gst":
        label = F.when(commodity.isNull() | (commodity == ""), cell("hsn")).otherwise(commodity)
    return decoded, rows.withColumn("label", clean_label(label))


def power_csv_flagged(files: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metric rows of every matched record, files quarantined before parsing).

    Rows carry ``_bad``: a kept row (its state matched an alias) whose date is not a valid
    yyyy-MM-dd quarantines its whole file. The check is a maximum over each file's rows, so
    the payloads are parsed once; a file is one report, so a window partition stays small.
    Metric cells that are not numbers stay as null values, so a quarantined file is visible
    even when none of its cells parse."""
    feed = FEEDS["posoco"]
    decoded, rows = labelled_records(files, feed.source)
    kept = rows.join(exact_targets(aliases, feed.source).withColumnRenamed("alias", "label"), "label")
    kept = kept.withColumnRenamed("target", "state").withColumn(
        "_bad", F.max(F.col("observation_date").isNull()).over(Window.partitionBy("file_id")))
    out = _metric_rows(kept, feed, strip_rupee=False)
    out = out.select("file_id", "uri", "row_no", "state", "metric", "value", "unit", "observation_date",
                     "published_date", "fetched_at", "_bad")
    return out, _quarantine_invalid(decoded)


def quarantined_files(flagged: DataFrame) -> DataFrame:
    return flagged.where("_bad").select("file_id", "uri").distinct().withColumn("reason", F.lit("bad_row_date"))


def power_csv_ingest(files: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observations, quarantined files) of daily power CSV payloads."""
    flagged, invalid = power_csv_flagged(files, aliases)
    rows = flagged.where(~F.col("_bad") & F.col("value").isNotNull()).drop("_bad")
    return rows, invalid.unionByName(quarantined_files(flagged))


def monthly_csv_ingest(files: DataFrame, aliases: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(per-file sector sums, quarantined files) of monthly e-way or freight CSV payloads.

    Labels match the longest contained alias; every target of a freight alias receives the full value.
    """
    feed = FEEDS[source]
    decoded, rows = labelled_records(files, source)
    targets = longest_alias_targets(rows, aliases, source)
    matched = rows.join(targets, "label")
    sector = F.get(F.col("targets"), 0) if source == "gst" else F.explode("targets")
    matched = matched.withColumn("industry", sector)
    vals = _metric_rows(matched, feed, strip_rupee=feed.strip_rupee).where(F.col("value").isNotNull())
    out = vals.groupBy("file_id", "uri", "industry", "metric", "unit", "period_date", "published_date",
                       "fetched_at").agg(F.sum("value").alias("value"))
    out = out.select("file_id", "uri", "industry", "metric", "value", "unit",
                     F.last_day("period_date").alias("observation_date"), "published_date", "fetched_at")
    return out, _quarantine_invalid(decoded)
