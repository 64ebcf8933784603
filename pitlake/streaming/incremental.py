"""Incremental ingest and feature refresh as checkpointed micro-batch streams.

Each micro-batch is merged into the shared tables with the same associative merge the batch
jobs use, so any split of the input into batches, in any order, ends in the batch result, and a
replayed batch changes nothing. There is no watermark: reports of any age are accepted, because
a late revision is exactly what the store exists to absorb.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake import store
from pitlake.functions.dates import as_date, publication_date
from pitlake.operators.timeseries import LOOKBACK_DAYS
from pitlake.operators.upsert import SILVER_WRITE, observation_writes
from pitlake.plans import features as feat
from pitlake.plans import ingest as ing
from pitlake.warehouse import PART, StateTable, Warehouse, part_keys


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    q = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def landed_file_stream(spark: SparkSession, root: str, source: str, files_per_batch: int = 100) -> DataFrame:
    """Raw report files arriving under ``<root>/<source>/dt=<yyyy-MM-dd>/``, as a stream of
    report rows. file_id is a stable hash of the path; fetched_at the file's modification
    time."""
    base = f"{root.rstrip('/')}/{source}"
    raw = (spark.readStream.format("binaryFile").option("basePath", base)
           .option("maxFilesPerTrigger", files_per_batch)
           .schema("path string, modificationTime timestamp, length long, content binary, dt date")
           .load(f"{base}/dt=*"))
    return raw.select(
        F.xxhash64("path").alias("file_id"), F.lit(source).alias("source"), F.col("dt").alias("period_date"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"), F.col("path").alias("uri"),
        F.col("modificationTime").alias("fetched_at"),
        publication_date(F.lit(source), F.col("dt")).alias("published_date"), "content")


def incremental_ingest(spark: SparkSession, files: DataFrame, cell_rows: DataFrame, aliases: DataFrame,
                       root: str, checkpoint: str) -> StateTable:
    """Streams report rows (a streaming DataFrame shaped like the report table, such as a
    Parquet landing folder or :func:`landed_file_stream`) into the silver table of the warehouse at
    ``root``; returns that table. Cell rows and aliases are static tables joined to each batch.
    A batch is parsed once and its writes are kept as a table."""
    house = Warehouse(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        writes = store.write_table(ing.parse_all(batch, cell_rows, aliases).writes.select(*SILVER_WRITE), "batch_writes")
        house.add_silver(writes, batch_id, batch.count())

    _run(files, handle, checkpoint)
    return house.silver


# ------------------------------------------------------------------- features

DAILY_REACH_DAYS = 392
MONTHLY_REACH = (0, 1, 2, 12)


def affected_dates(writes: DataFrame, start, end) -> DataFrame:
    """(source, feature_date) whose features depend on a changed observation: days up to 392
    after a changed power day; month ends +0, +1, +2 and +12 after a changed month, for every
    industry of that source. Dates are made distinct before they are spread, so that the work grows with the
    calendar and not with the observations."""
    writes = writes.select("source", "observation_date").distinct()
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    daily = writes.where(F.col("source") == "posoco").select(
        "source", F.explode(F.sequence("observation_date", F.date_add("observation_date", DAILY_REACH_DAYS)))
        .alias("feature_date"))
    month = writes.where(F.col("source") != "posoco").select(
        "source", F.explode(F.array(*[F.last_day(F.add_months(F.last_day("observation_date"), k))
                                      for k in MONTHLY_REACH])).alias("feature_date"))
    return daily.unionByName(month).where(F.col("feature_date").between(s, e)).distinct()


def incremental_features(spark: SparkSession, landing_dir: str, obs_schema: StructType, universe: DataFrame,
                         root: str, checkpoint: str, start, end, files_per_batch: int = 1) -> StateTable:
    """Streams observation writes into silver and refreshes every affected feature date.

    After each batch, the dates that depend on an observation whose value or publication it changed are
    computed again (with their look-back, reading only the silver partitions it covers) and merged as new
    vintages, so what was published before can still be read. A batch that repeats what is known computes
    nothing. Features are written before the silver they came from is recorded: a batch that dies between
    finds the same changes when it runs again, and rows that come out equal keep their dates. Returns the
    feature table of the warehouse at ``root``; its log and silver's hold the row counts of each batch."""
    house = Warehouse(spark, root)
    obs = spark.readStream.schema(obs_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        n_in, draft = batch.count(), house.draft_silver(observation_writes(batch), batch_id)
        if draft is None:
            return
        affected = store.write_table(affected_dates(house.changed_silver(draft), start, end), "affected_dates")
        spans = affected.groupBy("source").agg(F.min("feature_date").alias("lo"), F.max("feature_date").alias("hi"))
        needed = {row: part_keys(row["source"], row["lo"] - dt.timedelta(days=LOOKBACK_DAYS), row["hi"])
                  for row in spans.collect()}  # at most one row per feed
        if needed:
            silver = house.silver.latest([part for parts in needed.values() for part in parts], draft)
            fresh = None
            for row, parts in needed.items():
                part = feat.run_recipe(silver.where(F.col(PART).isin(parts)).drop(PART), universe, row["source"],
                                       row["lo"], row["hi"], dt.date.today())
                fresh = part if fresh is None else fresh.unionByName(part)
            fresh = fresh.join(F.broadcast(affected), ["source", "feature_date"], "left_semi")
            house.add_features(fresh, affected, batch_id, n_in, keep_equal=True)
        house.silver.record(draft, batch_id, n_in)

    _run(obs, handle, checkpoint)
    return house.features
