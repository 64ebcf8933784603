"""Report labels that no alias maps: what they cost, and which alias they were probably meant to be."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.text import parse_number
from pitlake.sources.aliases import exact_targets, feed_aliases, longest_alias_targets
from pitlake.sources.csv_reports import cell, labelled_records
from pitlake.sources.feeds import EWAY_METRIC, FEEDS, FREIGHT_METRIC, POWER_METRIC
from pitlake.sources.tables import labelled_rows, metric_cells

VOLUME = {"posoco": POWER_METRIC, "gst": EWAY_METRIC, "railway": FREIGHT_METRIC}


def _numbered(rows: DataFrame, source: str, values: list[Column]) -> DataFrame:
    """Labels of rows with a number in any metric, and their volume."""
    volume = [m for m, _ in FEEDS[source].metrics].index(VOLUME[source])
    return rows.where(F.coalesce(*values).isNotNull() & (F.length("label") > 0)).select(
        "label", "file_id", "period_date", values[volume].alias("volume"))


def _unmapped(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    feed = FEEDS[source]
    _, records = labelled_records(files, source)
    if feed.daily:
        # A mapped record without a valid date sets its whole file aside.
        known = exact_targets(aliases, source).select(F.col("alias").alias("label"), F.lit(True).alias("_known"))
        bad = F.max(F.col("_known") & F.col("observation_date").isNull()).over(Window.partitionBy("file_id"))
        records = records.join(known, "label", "left").withColumn("_bad", F.coalesce(bad, F.lit(False))).where("not _bad")
    rows = _numbered(records, source, [parse_number(cell(m), feed.strip_rupee) for m, _ in feed.metrics]).unionByName(
        _numbered(labelled_rows(cell_rows, files, source), source, metric_cells(feed)))
    # Few labels stand for many rows, so they are folded before they are matched.
    per_file = rows.groupBy("label", "file_id", "period_date").agg(F.sum("volume").alias("volume"))
    folded = per_file.groupBy("label").agg(
        F.count_distinct("file_id").alias("n_files"), F.min("period_date").alias("first_period"),
        F.max("period_date").alias("last_period"), F.sum("volume").alias("lost_value"))
    mapped = (exact_targets(aliases, source).select(F.col("alias").alias("label")) if feed.daily
              else longest_alias_targets(folded, aliases, source).select("label"))
    return folded.join(mapped, "label", "left_anti").select(F.lit(source).alias("source"), "*")


def label_gaps(files: DataFrame, cell_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``source, label, n_files, first_period, last_period, lost_value, closest_alias`` per label that the
    parsers drop although its rows hold numbers.

    ``lost_value`` is null if no row has a number for the feed's volume. ``closest_alias`` takes the fewest
    edits of single characters, whatever their case; the alias list is kept by hand, so comparing each
    unmapped label to its feed's aliases stays small."""
    gaps = reduce(DataFrame.unionByName, [_unmapped(files, cell_rows, aliases, source) for source in FEEDS])
    listed = reduce(DataFrame.unionByName, [
        feed_aliases(aliases, source).select(F.lit(source).alias("source"), "alias", "ordinal") for source in FEEDS])
    edits = F.levenshtein(F.lower("label"), F.lower("alias"))
    closest = (gaps.select("source", "label").join(listed.where("alias is not null"), "source").groupBy("source", "label")
               .agg(F.min_by("alias", F.struct(edits, "ordinal", "alias")).alias("closest_alias")))
    return gaps.join(closest, ["source", "label"], "left")
