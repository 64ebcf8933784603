"""Tables that jobs share from run to run, under one folder that the user names.

``bronze`` holds the latest payload of every report, ``silver`` current observations, ``features`` every
feature vintage, ``signals`` the signal table and ``files`` the audit of each ingested report file. Batch
and streaming jobs merge into the same tables, and merging any rows again changes nothing.

A write replaces only the partitions its rows touch: it writes them to a fresh folder and records
them in a small commit log, and a reader takes the newest committed version of every partition.
Nothing is overwritten or deleted, so a write that dies half-way leaves the previous versions
intact and is simply run again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake import store
from pitlake.operators import upsert
from pitlake.sources import reports

PART = "_part"
LOG_SCHEMA = ("batch_id long, part string, path string, committed_at timestamp, input_rows long, "
              "state_rows long, feature_rows long, schema string")


def part_key(source: Column, date: Column) -> Column:
    """Partition of a state row: its source and the month of its date."""
    return F.concat_ws("|", source, F.date_format(date, "yyyy-MM"))


def part_keys(source: str, start: dt.date, end: dt.date) -> list[str]:
    """Partition keys of one source covering ``[start, end]``."""
    out, m = [], start.year * 12 + start.month - 1
    while m <= end.year * 12 + end.month - 1:
        out.append(f"{source}|{m // 12:04d}-{m % 12 + 1:02d}")
        m += 1
    return out


class Draft(NamedTuple):
    """New versions of some partitions, written but not yet recorded: only who holds the draft reads them."""

    path: str
    schema: str
    parts: list[str]


class StateTable:
    """A table that outlives its session, versioned per partition: batch folders partitioned by ``_part``, and a
    ``_log`` naming, for every partition a batch rewrote, the folder that holds it. One job may
    write at a time; readers are never disturbed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")

    def _current(self) -> dict[str, tuple[str, str]]:
        """Partition -> (folder, schema) of its newest version; metadata, one row per partition."""
        try:
            log = self.log()
            newest = F.max_by(F.struct("path", "schema"), "committed_at")
            rows = log.groupBy("part").agg(newest.alias("v")).collect()
        except AnalysisException:  # no commit yet: the log folder does not exist
            return {}
        return {r["part"]: (r["v"]["path"], r["v"]["schema"]) for r in rows}

    def latest(self, parts: list[str] | None = None, draft: Draft | None = None) -> DataFrame | None:
        """The newest version of every partition, or of ``parts`` only; a ``draft`` counts as newer still."""
        current = self._current()
        if draft is not None:
            current |= dict.fromkeys(draft.parts, (draft.path, draft.schema))
        if parts is not None:
            current = {p: current[p] for p in parts if p in current}
        by_path = defaultdict(list)
        for part, version in current.items():
            by_path[version].append(part)
        out = None
        for (path, schema), ps in sorted(by_path.items()):
            df = (self.spark.read.schema(StructType.fromJson(json.loads(schema))).option("basePath", path)
                  .parquet(path).where(F.col(PART).isin(ps)))
            out = df if out is None else out.unionByName(df)
        return out

    def write(self, df: DataFrame, touched: list[str], batch_id: int) -> Draft:
        """Writes the rows of the ``touched`` partitions (all of them; a touched partition without rows
        becomes empty)."""
        path = f"{self.root}/v-{batch_id:08d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(PART).parquet(path)
        return Draft(path, df.schema.json(), touched)

    def record(self, draft: Draft, batch_id: int, input_rows: int | None = None,
               feature_rows: int | None = None) -> None:
        """Makes the versions of ``draft`` the newest for every reader."""
        schema = StructType.fromJson(json.loads(draft.schema))
        state_rows = self.spark.read.schema(schema).option("basePath", draft.path).parquet(draft.path).count()
        now = dt.datetime.now(dt.timezone.utc)
        entries = [(batch_id, p, draft.path, now, input_rows, state_rows, feature_rows, draft.schema)
                   for p in draft.parts]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def commit(self, df: DataFrame, touched: list[str], batch_id: int, input_rows: int | None = None,
               feature_rows: int | None = None) -> None:
        if touched:
            self.record(self.write(df, touched, batch_id), batch_id, input_rows, feature_rows)

    def draft(self, rows: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame],
              batch_id: int = 0) -> Draft | None:
        """``rows`` merged with the partitions they touch, not yet recorded; None without rows. ``part`` gives
        a row's partition from its key; ``merge`` takes stored and new rows together to one row per key.

        Merged rows are brought together by partition before they are written: tasks that each held some rows
        of every partition would write as many small files as there are tasks times partitions."""
        touched = distinct_parts(rows, part)
        if not touched:
            return None
        stored = self.latest(touched)
        if stored is not None:
            rows = stored.drop(PART).unionByName(rows, allowMissingColumns=True)
        return self.write(merge(rows).withColumn(PART, part).hint("rebalance", F.col(PART)), touched, batch_id)

    def merge(self, rows: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame], batch_id: int = 0,
              input_rows: int | None = None) -> None:
        """Merges ``rows`` into the partitions they touch, as in :meth:`draft`, for every reader."""
        draft = self.draft(rows, part, merge, batch_id)
        if draft is not None:
            self.record(draft, batch_id, input_rows)


def distinct_parts(df: DataFrame, part: Column) -> list[str]:
    """Distinct partition keys of a batch: bounded by sources times months."""
    return sorted(r[0] for r in df.select(part).distinct().collect())


def month_key(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(""))


VINTAGE_KEYS = ["feature_name", "feature_date", "ticker", "published_date"]


TICKER_SHARES = 8
DATED = ["value", "as_of_date", "ingested_at"]


def _own_write() -> Column:
    """The write that a feature row's own columns tell of; every row is current when it is written."""
    return F.struct("ingested_at", "value", "as_of_date", F.lit(True).alias("current"))


def merge_vintages(rows: DataFrame) -> DataFrame:
    """Feature vintages merged like :func:`pitlake.operators.upsert.feature_upsert`, with their partition.
    ``current`` marks what the last computation of a date gave; earlier publications stay for point-in-time reads.

    What a stored row held that is computed ``again`` is its ``known`` value. If the new value equals that, the row
    keeps its dates. Sums taken in another order may differ in their last digits and still count as equal.

    Rows are shuffled once, by month and a share of the companies: a month is merged and written by up to
    TICKER_SHARES tasks, however many tasks the session shuffles over. What repeats a row's own columns, its known
    value and mostly its first write, is added after that."""
    share = F.pmod(F.hash("ticker"), F.lit(TICKER_SHARES))
    dealt = store.deal(rows.withColumn(PART, month_key("feature_date")).withColumn("_share", share), PART, "_share")
    merged = upsert.merge_writes(
        dealt.withColumn("known", F.when(F.col("again"), F.struct(*DATED))).drop("again")
        .withColumn("first_write", F.coalesce("first_write", _own_write())),
        keys=[PART, "_share", *VINTAGE_KEYS],
        latest=[*DATED, "current"], first=["source", "source_version", "known"],
        order=["ingested_at", "value", "as_of_date", "current"])
    same = F.col("current") & (F.abs(F.col("known.value") - F.col("value")) <= 1e-12 * F.greatest(F.abs("value"), F.lit(1.0)))
    return merged.select(*[F.when(same, F.col(f"known.{c}")).otherwise(F.col(c)).alias(c) if c in DATED else c
                           for c in merged.columns if c not in ("_share", "known")])


class Warehouse:
    """The shared tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.bronze, self.silver, self.features, self.signals, self.files = (
            StateTable(spark, f"{root}/{name}") for name in ("bronze", "silver", "features", "signals", "files"))
        self.silver_part = part_key(F.col("source"), F.col("observation_date"))

    def add_payloads(self, files: DataFrame) -> None:
        """Merges landed files that are new or newer than what is stored under their name. Only months that
        have some are written again."""
        new, stored = reports.newest_landings(files), self.bronze.latest()
        if stored is not None:
            known = stored.select(*reports.LANDING, F.struct("fetched_at", "file_id").alias("known"))
            new = new.join(known, reports.LANDING, "left").where(
                F.col("known").isNull() | (F.struct("fetched_at", "file_id") > F.col("known")))
        rows = files.join(store.write_table(new.select("file_id"), "new_landings"), "file_id", "left_semi")
        self.bronze.merge(rows.select("file_id", *reports.BRONZE_COLUMNS),
                          part_key(F.col("source"), F.col("period_date")),
                          lambda both: reports.latest_landing(both, reports.LANDING))

    def add_silver(self, writes: DataFrame, batch_id: int = 0, input_rows: int | None = None) -> None:
        """Merges observation writes in the shape of :data:`pitlake.operators.upsert.SILVER_WRITE`."""
        self.silver.merge(writes, self.silver_part, upsert.merge_silver, batch_id, input_rows)

    def draft_silver(self, writes: DataFrame, batch_id: int = 0) -> Draft | None:
        """What :meth:`add_silver` would record."""
        return self.silver.draft(writes, self.silver_part, upsert.merge_silver, batch_id)

    def changed_silver(self, draft: Draft) -> DataFrame:
        """Observations whose value or publication a draft adds or changes."""
        told = [*upsert.SILVER_KEYS, "value", "published_date"]
        after, before = self.silver.latest(draft.parts, draft), self.silver.latest(draft.parts)
        return after.select(told) if before is None else after.select(told).subtract(before.select(told))

    def add_features(self, rows: DataFrame, computed: DataFrame, batch_id: int = 0, input_rows: int | None = None,
                     keep_equal: bool = False) -> None:
        """Merges freshly computed feature rows. ``computed`` lists the (source, feature_date) they
        were computed for: what an earlier run gave there is no longer current. With ``keep_equal``, rows
        that only repeat what is current keep the dates they were first written with. ``rows`` are
        read once; the log tells how many there were."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = (rows.withColumn("ingested_at", F.lit(now)).withColumn("current", F.lit(True))
                .withColumn("again", F.lit(False)).withColumn("first_write", F.when(F.lit(False), _own_write())))
        touched = distinct_parts(computed, month_key("feature_date"))
        again = F.broadcast(computed.select("source", "feature_date").distinct().withColumn("_again", F.lit(True)))
        stored = self.features.latest(touched)
        if stored is not None:
            redone = F.col("_again").isNotNull()
            stored = (stored.drop(PART).join(again, ["source", "feature_date"], "left")
                      .withColumn("again", F.lit(keep_equal) & redone & F.col("current"))
                      .withColumn("first_write", F.when(F.col("first_write") != _own_write(), F.col("first_write")))
                      .withColumn("current", F.col("current") & ~redone).drop("_again"))
            rows = stored.unionByName(rows)
        if touched:
            draft = self.features.write(merge_vintages(rows), touched, batch_id)
            given = self.features.latest(touched, draft).where("current").join(again, ["source", "feature_date"], "left_semi")
            self.features.record(draft, batch_id, input_rows, given.count())

    def add_signals(self, writes: DataFrame) -> None:
        self.signals.merge(writes, month_key("signal_date"), upsert.signal_upsert)


def current_features(table: StateTable) -> DataFrame | None:
    """What the last computation of every feature date gave."""
    rows = table.latest()
    return None if rows is None else rows.where("current")
