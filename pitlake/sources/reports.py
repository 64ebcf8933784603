"""Landed report files: expected periods, archive discovery, the bronze table and format
routing by leading bytes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import as_date, month_firsts, publication_date
from pitlake.functions.text import file_extension, file_stem
from pitlake.sources.feeds import FEEDS

PDF_MAGIC = bytearray(b"%PDF")
ZIP_MAGIC = bytearray(b"PK\x03\x04")
BRONZE_COLUMNS = ["source", "period_date", "filename", "uri", "fetched_at", "published_date", "content"]


def payload_format(source: Column, content: Column) -> Column:
    """pdf for %PDF, xlsx for a zip header on a monthly feed, csv otherwise."""
    head = F.substring(F.coalesce(content, F.lit(bytearray())), 1, 4)
    monthly = source.isin([f.source for f in FEEDS.values() if not f.daily])
    return (F.when(head == F.lit(PDF_MAGIC), "pdf")
            .when((head == F.lit(ZIP_MAGIC)) & monthly, "xlsx")
            .otherwise("csv"))


def format_routing(files: DataFrame) -> DataFrame:
    """Format of each landed payload and whether the file extension agrees with it."""
    fmt = payload_format(F.col("source"), F.col("content"))
    return files.select("file_id", "source", "filename", fmt.alias("format")).withColumn(
        "ext_agrees", F.coalesce(file_extension(F.col("filename")) == F.col("format"), F.lit(False)))


def artifact_calendar(files: DataFrame, start, end) -> DataFrame:
    """Expected report periods of every feed present in ``files`` over ``[start, end]``."""
    s, e = as_date(start), as_date(end)
    sources = files.select("source").where(F.col("source").isin(list(FEEDS))).distinct()
    daily = F.col("source").isin([f.source for f in FEEDS.values() if f.daily])
    periods = F.when(daily, F.sequence(F.lit(s), F.lit(e))).otherwise(month_firsts(s, e))
    cal = sources.withColumn("period_date", F.explode(periods))
    return cal.select(
        "source", "period_date",
        publication_date(F.col("source"), F.col("period_date")).alias("published_date"),
        F.when(daily, F.date_format("period_date", "dd-MM-yyyy")).alias("ddmmyyyy"),
        F.when(~daily, F.date_format("period_date", "yyyyMM")).alias("yyyymm"),
        F.concat(F.col("source"), F.lit("/dt="), F.date_format("period_date", "yyyy-MM-dd"), F.lit("/"))
        .alias("bronze_prefix"))


def pending_artifacts(files: DataFrame, start, end, force: bool = False) -> DataFrame:
    """Expected periods without any landing (all of them when forced)."""
    cal = artifact_calendar(files, start, end).select("source", "period_date", "published_date")
    if force:
        return cal
    landed = files.select("source", "period_date")
    return cal.join(landed, ["source", "period_date"], "left_anti")


def latest_landing(files: DataFrame, keys: list[str]) -> DataFrame:
    """The landing with the latest fetched_at (then larger file_id) per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    return files.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def archive_discovery(files: DataFrame) -> DataFrame:
    """One file per source, period and stem, chosen by the feed's extension priority, then
    the latest landing. The payload column is never read."""
    listing = files.select("file_id", "source", "period_date", "filename", "uri", "fetched_at")
    ext = file_extension(F.col("filename"))
    prio = None
    for f in FEEDS.values():
        for i, e in enumerate(f.extension_priority):
            cond = (F.col("source") == f.source) & (ext == e)
            prio = F.when(cond, i) if prio is None else prio.when(cond, i)
    ranked = listing.withColumn("_prio", prio).where(F.col("_prio").isNotNull()) \
                    .withColumn("stem", file_stem(F.col("filename")))
    order = F.struct(-F.col("_prio"), "fetched_at", "file_id")
    best = ranked.groupBy("source", "period_date", "stem").agg(
        F.max_by(F.struct("filename", "uri", "file_id"), order).alias("_b"))
    return best.select("source", "period_date", "stem", "_b.filename", "_b.uri", "_b.file_id")


def bronze_table(files: DataFrame) -> DataFrame:
    """One row per source, period and filename from the latest landing, with the payload.

    Most names land once: their payloads go straight through, and only those of names that landed
    again are shuffled to be ranked."""
    keys = ["source", "period_date", "filename"]
    again = store.write_table(files.groupBy(*keys).count().where("count > 1").select(
        *[F.col(k).alias(f"_{k}") for k in keys]), "landed_again")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    best = files.join(again, same, "left_anti").unionByName(latest_landing(files.join(again, same, "left_semi"), keys))
    return best.select("source", "period_date", "filename", "uri", "file_id", "fetched_at", "published_date",
                       "content", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("n_bytes"))


LANDING = ["source", "period_date", "filename"]


def newest_landings(files: DataFrame) -> DataFrame:
    """Lineage and payload size of the latest landing per source, period and filename. Payloads are
    measured where they are read and never shuffled."""
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    return files.groupBy(*LANDING).agg(F.max(F.struct(
        "fetched_at", "file_id", "uri", "published_date", size.alias("n_bytes"))).alias("l")).select(*LANDING, "l.*")


def scan_landed_files(spark, root: str, sources: list[str] | None = None) -> DataFrame:
    """Raw payloads landed as files under ``<root>/<source>/dt=<yyyy-MM-dd>/<filename>``.

    Each feed's folder is read on its own so that ``dt=`` is discovered as a date partition:
    filters on ``period_date`` prune folders before any payload is read. Feeds without a
    folder contribute nothing."""
    parts = []
    for source in sources or list(FEEDS):
        base = f"{root.rstrip('/')}/{source}"
        try:
            raw = (spark.read.format("binaryFile").option("basePath", base)
                   .schema("path string, modificationTime timestamp, length long, content binary, dt date")
                   .load(f"{base}/dt=*"))
        except AnalysisException:
            continue
        parts.append(raw.select(
            F.lit(source).alias("source"), F.col("dt").alias("period_date"),
            F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"), F.col("path").alias("uri"),
            F.col("modificationTime").alias("fetched_at"),
            publication_date(F.lit(source), F.col("dt")).alias("published_date"), "content"))
    if not parts:
        return spark.createDataFrame([], "source string, period_date date, filename string, uri string, "
                                         "fetched_at timestamp, published_date date, content binary")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_bronze(bronze: DataFrame, source: str | None = None, start=None, end=None) -> DataFrame:
    """Bronze rows with their lineage columns, pruned by source and period range."""
    df = bronze
    if source is not None:
        df = df.where(F.col("source") == source)
    if start is not None:
        df = df.where(F.col("period_date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("period_date") <= F.lit(as_date(end)))
    return df
