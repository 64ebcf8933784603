"""Archive to current silver: every landed payload is routed by its bytes, parsed by its
feed's CSV or table parser, and merged into one observation per key.

Merge order is the file's fetched_at, then file_id, then the row's position in the file, so
a later landing wins, and within one file a later row wins (two labels of one state leave
the later row). The unit is taken from the earliest write. The merge is an associative
aggregation, so a rerun, a replay or an incremental batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.operators.upsert import SILVER_KEYS, SILVER_ORDER, merge_silver
from pitlake import store
from pitlake.sources.csv_reports import monthly_csv_ingest, power_csv_flagged
from pitlake.sources.reports import payload_format
from pitlake.sources.tables import monthly_table_ingest, power_table_ingest

SILVER_OUT = ["source", "observation_date", "entity", "metric", "value", "unit", "published_date", "bronze_uri"]
# Columns of a silver write: its key, values, and the order the merge uses.
WRITE_COLUMNS = ["source", "observation_date", "entity", "metric", "value", "unit", "published_date",
                 "bronze_uri", "fetched_at", "file_id", "table_no", "row_no", "parser", "parser_key"]


@dataclass
class Parsed:
    """Parser output: ``rows`` in silver shape (``WRITE_COLUMNS``) plus a boolean ``_bad``
    marking rows of files quarantined after parsing, and ``invalid``, the files quarantined
    before parsing (file_id, uri, reason). Rows with a null value are dropped as writes."""

    rows: DataFrame
    invalid: DataFrame

    @property
    def writes(self) -> DataFrame:
        """One row per parsed observation, before merging."""
        return self.rows.where(~F.col("_bad") & F.col("value").isNotNull()).select(*WRITE_COLUMNS)

    @property
    def quarantined(self) -> DataFrame:
        """Every quarantined file with its reason."""
        bad = self.rows.where("_bad").select("file_id", F.col("bronze_uri").alias("uri")).distinct()
        return self.invalid.unionByName(bad.withColumn("reason", F.lit("bad_row_date")))

    def materialised(self) -> Parsed:
        """The same output written as tables once, so that writes, audit and quarantine list do not
        parse the payloads again."""
        return Parsed(store.write_table(self.rows, "parsed_rows", partition_by=["source"]),
                      store.write_table(self.invalid, "invalid_files"))


def _shape(df, source, entity, parser, by_uri, table_no=None, row_no=None):
    bad = F.col("_bad") if "_bad" in df.columns else F.lit(False)
    return df.select(bad.alias("_bad"),
        F.lit(source).alias("source"), "observation_date", F.col(entity).alias("entity"), "metric", "value",
        "unit", "published_date", F.col("uri").alias("bronze_uri"), "fetched_at", "file_id",
        (F.col(table_no) if table_no else F.lit(0)).cast("int").alias("table_no"),
        (F.col(row_no) if row_no else F.lit(0)).cast("int").alias("row_no"),
        F.lit(parser).alias("parser"),
        # csv parsers report per file_id, table parsers per uri
        (F.col("uri") if by_uri else F.col("file_id").cast("string")).alias("parser_key"))


def parse_power(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame) -> Parsed:
    flagged, invalid = power_csv_flagged(files, aliases)
    tables = power_table_ingest(cell_rows, files, aliases)
    rows = _shape(flagged, "posoco", "state", "csv", False, row_no="row_no").unionByName(
        _shape(tables, "posoco", "state", "table", True, "table_no", "row_no"))
    return Parsed(rows, invalid)


def parse_monthly(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame, source: str) -> Parsed:
    rows, invalid = monthly_csv_ingest(files, aliases, source)
    tables = monthly_table_ingest(cell_rows, files, aliases, source)
    shaped = _shape(rows, source, "industry", "csv", False).unionByName(
        _shape(tables, source, "industry", "table", True))
    return Parsed(shaped, invalid)


# Feed name -> parser of its payloads into silver writes. Users add their own with
# :func:`register_source`.
Parser = Callable[[DataFrame, DataFrame, DataFrame], Parsed]
SOURCES: dict[str, Parser] = {
    "posoco": parse_power,
    "gst": lambda files, cells, aliases: parse_monthly(files, cells, aliases, "gst"),
    "railway": lambda files, cells, aliases: parse_monthly(files, cells, aliases, "railway"),
}


def register_source(name: str, parser: Parser) -> None:
    """Adds a payload parser ``(files, cell_rows, aliases) -> Parsed`` under ``name``.

    Its rows must carry the silver columns plus the lineage and order columns of
    ``WRITE_COLUMNS`` and ``_bad``; the shared merge then applies."""
    SOURCES[name] = parser


def source_parser(name: str) -> Parser:
    """The parser registered under ``name``; unknown names raise ``KeyError``."""
    return SOURCES[name]


def parse_all(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame,
              sources: list[str] | None = None) -> Parsed:
    """Parsed observation writes of every landing, in silver shape, with their merge order."""
    parts = [source_parser(s)(files.where(F.col("source") == s), cell_rows, aliases)
             for s in (sources or list(SOURCES))]
    rows, invalid = parts[0].rows, parts[0].invalid
    for p in parts[1:]:
        rows = rows.unionByName(p.rows)
        invalid = invalid.unionByName(p.invalid)
    return Parsed(rows.select("_bad", *WRITE_COLUMNS), invalid)


def one_payload_each(files: DataFrame, refresh: bool) -> DataFrame:
    """One landing per source, period and filename: the first, as it was stored then, or to ``refresh``
    the last. Only what tells landings apart is compared; payloads are read once, for those chosen."""
    chosen = (F.max if refresh else F.min)(F.struct("fetched_at", "file_id"))
    ids = files.groupBy("source", "period_date", "filename").agg(chosen.alias("c")).select("c.file_id")
    return files.join(ids, "file_id", "left_semi")


def replace_stored(rows: DataFrame) -> DataFrame:
    """One row per observation from stored silver rows and those of this run (``this_run`` true): the run's
    values count, however new the stored ones are, and the unit stored first stays."""
    new = F.coalesce("this_run", F.lit(False))
    latest = ["published_date", *SILVER_ORDER]
    return rows.groupBy(*SILVER_KEYS).agg(
        F.max_by(F.struct(*latest), new).alias("_latest"),
        F.min_by(F.struct("unit", "first_write"), new).alias("_first")).select(*SILVER_KEYS, "_latest.*", "_first.*")


def silver_from_state(state: DataFrame) -> DataFrame:
    return state.select(*SILVER_OUT)


def ingest_range(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current silver (with merge order columns) from every landed payload."""
    return merge_silver(parse_all(files, cell_rows, aliases).writes)


def ingest_audit(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """The audit of every landing; payloads are parsed once."""
    return audit_from(files, parse_all(files, cell_rows, aliases).materialised())


def audit_from(files: DataFrame, parsed: Parsed) -> DataFrame:
    """Per landing: format, rows its parser produced, distinct silver keys among them, and
    whether it was quarantined or gave nothing."""
    per_key = parsed.writes.groupBy("parser", "parser_key").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.count_distinct("source", "observation_date", "entity", "metric").alias("stored_keys"))
    fmt = payload_format(F.col("source"), F.col("content"))
    landings = files.select("file_id", "uri", "source", "period_date", fmt.alias("format"))
    landings = landings.withColumn("parser", F.when(F.col("format") == "csv", "csv").otherwise("table")) \
                       .withColumn("parser_key", F.when(F.col("format") == "csv", F.col("file_id").cast("string"))
                                   .otherwise(F.col("uri")))
    q = parsed.quarantined.select("file_id", F.lit(True).alias("quarantined")).distinct()
    out = landings.join(per_key, ["parser", "parser_key"], "left").join(q, "file_id", "left")
    n = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("bigint")
    return out.select("file_id", "uri", "source", "period_date", "format", n.alias("parsed_rows"),
                      F.coalesce(F.col("stored_keys"), F.lit(0)).cast("bigint").alias("stored_keys"),
                      F.coalesce(F.col("quarantined"), F.lit(False)).alias("quarantined"), (n == 0).alias("empty"))


def audit_totals(audit: DataFrame) -> DataFrame:
    """Per-run totals: files, parsed rows, files that gave nothing, quarantined files."""
    return audit.agg(F.count(F.lit(1)).alias("n_files"), F.sum("parsed_rows").alias("parsed_rows"),
                     F.sum(F.col("empty").cast("int")).alias("empty_files"),
                     F.sum(F.col("quarantined").cast("int")).alias("quarantined_files"))
