"""A monthly waybill feed as a user would add it: a payload parser and a feature recipe.

Neither is built in. ``register`` puts both under the source's name, after which ingest and
feature jobs find them there like those of any other feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.text import parse_number, strip_space
from pitlake.plans import features, ingest
from pitlake.sources.tables import read_workbooks

SOURCE, METRIC, UNIT, FEATURE = "waybill", "waybill_value_cr", "INR_cr", "waybill_yoy"
STATE, VALUE = "State", "Assessable value (Rs cr)"


def parse(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame) -> ingest.Parsed:
    """One observation per file and state: the sum of its values over all sheets with both columns.
    Payloads that are no readable workbook are listed as invalid."""
    cells = store.write_table(read_workbooks(files), "waybill_cells")
    head = (cells.where(F.array_contains("cells", STATE)).groupBy("file_id", "table_no")
            .agg(F.min_by("cells", "row_no").alias("head"), F.min("row_no").alias("head_row"))
            .where(F.array_contains("head", VALUE)))
    rows = cells.join(head, ["file_id", "table_no"]).where("row_no > head_row").select(
        "file_id", strip_space(F.get("cells", F.array_position("head", STATE).cast("int") - 1)).alias("entity"),
        parse_number(F.get("cells", F.array_position("head", VALUE).cast("int") - 1), strip_rupee=True).alias("value"))
    sums = rows.where("entity != '' and value is not null").groupBy("file_id", "entity").agg(F.sum("value").alias("value"))
    landed = files.select("file_id", "uri", "period_date", "published_date", "fetched_at")
    shaped = sums.join(landed, "file_id").select(
        F.lit(False).alias("_bad"), F.lit(SOURCE).alias("source"), F.last_day("period_date").alias("observation_date"),
        "entity", F.lit(METRIC).alias("metric"), "value", F.lit(UNIT).alias("unit"), "published_date",
        F.col("uri").alias("bronze_uri"), "fetched_at", "file_id", F.lit(0).alias("table_no"), F.lit(0).alias("row_no"),
        F.lit("workbook").alias("parser"), F.col("file_id").cast("string").alias("parser_key"))
    unread = cells.where("table_no is null").select("file_id", "uri", F.lit("unreadable_workbook").alias("reason"))
    return ingest.Parsed(shaped, unread)


def yoy(silver: DataFrame, universe: DataFrame, start, end, run_date) -> DataFrame:
    """Growth of a state's value over the same month a year before, for each company there."""
    now = silver.where(F.col("metric") == METRIC).select("entity", "observation_date", "value", "published_date")
    base = now.select("entity", F.last_day(F.add_months("observation_date", 12)).alias("observation_date"),
                      F.col("value").alias("base")).where("base != 0")
    grown = now.join(base, ["entity", "observation_date"]).where(
        F.col("observation_date").between(F.lit(start), F.lit(end)))
    companies = universe.select("ticker", F.col("state").alias("entity"))
    return grown.join(companies, "entity").select(
        "ticker", F.col("observation_date").alias("feature_date"), F.lit(FEATURE).alias("feature_name"),
        (F.col("value") / F.col("base") - 1).alias("value"), "published_date", F.lit(run_date).alias("as_of_date"),
        F.lit(SOURCE).alias("source"), F.lit(features.SOURCE_VERSION).alias("source_version"))


def register() -> None:
    ingest.register_source(SOURCE, parse)
    features.register_recipe(SOURCE, yoy)
