"""Tables extracted from PDF and workbook payloads ("cell rows") to observations.

Each (uri, table_no) is one table. Its header row is found with a window over the table, and
columns are resolved as the leftmost header containing any keyword of a role. Tables are
bounded by the size of a printed report, so a window partition stays small.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.text import clean_label, collapse_space, parse_number
from pitlake.sources.aliases import exact_targets, longest_alias_targets
from pitlake.sources.feeds import FEEDS, Feed
from pitlake.sources.reports import latest_landing, payload_format


def clean_numbers(cell_rows: DataFrame) -> DataFrame:
    """Every cell with its value under the plain rule and the e-way rule."""
    exploded = cell_rows.select("uri", "table_no", "row_no", F.posexplode("cells").alias("cell_no", "text"))
    return exploded.select("uri", "table_no", "row_no", F.col("cell_no").cast("int"), "text",
                           parse_number(F.col("text")).alias("plain"),
                           parse_number(F.col("text"), strip_rupee=True).alias("eway"))


def table_landings(files: DataFrame, source: str, formats: tuple[str, ...]) -> DataFrame:
    """The latest landing of each uri of a feed routed to one of ``formats``."""
    fmt = payload_format(F.col("source"), F.col("content"))
    df = files.where((F.col("source") == source)).withColumn("format", fmt).where(F.col("format").isin(list(formats)))
    df = df.select("file_id", "uri", "source", "period_date", "published_date", "fetched_at", "format")
    return latest_landing(df, ["uri"])


def column_index(header: Column, keywords: tuple[str, ...]) -> Column:
    """1-based position of the leftmost header containing any keyword, 0 when none does."""
    def matches(h):
        out = None
        for k in keywords:
            c = h.contains(k)
            out = c if out is None else out | c
        return F.coalesce(out, F.lit(False))
    return F.array_position(F.transform(header, matches), True).cast("int")


def _tables(cell_rows: DataFrame, landings: DataFrame) -> DataFrame:
    rows = cell_rows.dropDuplicates(["uri", "table_no", "row_no"])
    return rows.join(landings, "uri")


def metric_cells(feed: Feed) -> list[Column]:
    """The number under each metric's column of a :func:`labelled_rows` row, null without such a column."""
    return [F.when(F.col(f"_i{k}") > 0, parse_number(F.get(F.col("cells"), F.col(f"_i{k}") - 1), feed.strip_rupee))
            for k in range(len(feed.metrics))]


def _metric_rows(data: DataFrame, feed: Feed) -> DataFrame:
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(u).alias("unit"), value.alias("value"))
                        for (m, u), value in zip(feed.metrics, metric_cells(feed))])
    return data.withColumn("_m", F.explode(metrics)).select("*", "_m.*").where(F.col("value").isNotNull())


def labelled_rows(cell_rows: DataFrame, files: DataFrame, source: str) -> DataFrame:
    """Data rows of a feed's usable tables with ``label`` as it is compared to aliases.

    Power tables: row 0 is the header; needs a state column, a metric column and 2+ rows. Monthly PDF tables
    use row 0 as the header; workbook sheets use the first row with a header keyword, dropping rows above it,
    and give nothing without one."""
    feed = FEEDS[source]
    w = Window.partitionBy("uri", "table_no")
    if feed.daily:
        t = _tables(cell_rows, table_landings(files, source, ("pdf",))).withColumn("_hrow", F.lit(0))
    else:
        t = _tables(cell_rows, table_landings(files, source, ("pdf", "xlsx")))
        kw_hit = F.exists("cells", lambda c: _contains_any(F.lower(c), feed.sheet_header_keywords))
        first_kw = F.min(F.when(kw_hit, F.col("row_no"))).over(w)
        t = t.withColumn("_hrow", F.when(F.col("format") == "pdf", F.lit(0)).otherwise(first_kw))
        t = t.where(F.col("_hrow").isNotNull())
    header = F.first(F.when(F.col("row_no") == F.col("_hrow"), F.col("cells")), ignorenulls=True).over(w)
    t = t.withColumn("_header", F.transform(header, lambda h: F.lower(F.trim(h) if feed.daily else h)))
    t = t.withColumn("_n", F.count(F.lit(1)).over(w))
    t = t.select("*", column_index(F.col("_header"), feed.label_keywords).alias("_il"),
                 *[column_index(F.col("_header"), kws).alias(f"_i{k}") for k, kws in enumerate(feed.metric_keywords)])
    usable = (F.col("_il") > 0) & ((F.col("_i0") > 0) | (F.col("_i1") > 0))
    data = t.where(usable & (F.col("row_no") > F.col("_hrow")))
    label = F.get(F.col("cells"), F.col("_il") - 1)
    if feed.daily:
        return data.where("_n >= 2").withColumn("label", collapse_space(label))
    return data.where(F.size("cells") >= F.col("_il")).withColumn("label", clean_label(label))


def power_table_ingest(cell_rows: DataFrame, files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Power tables to observations, dated by the file's period."""
    feed = FEEDS["posoco"]
    data = labelled_rows(cell_rows, files, feed.source)
    data = data.join(exact_targets(aliases, feed.source).withColumnRenamed("alias", "label"), "label") \
               .withColumnRenamed("target", "state")
    return _metric_rows(data, feed).select(
        "uri", "table_no", "row_no", "state", "metric", "value", "unit", F.col("period_date").alias("observation_date"),
        "published_date", "file_id", "fetched_at")


def monthly_table_ingest(cell_rows: DataFrame, files: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    """E-way or freight tables to per-file sector sums."""
    data = labelled_rows(cell_rows, files, source)
    matched = data.join(longest_alias_targets(data, aliases, source), "label")
    sector = F.get(F.col("targets"), 0) if source == "gst" else F.explode("targets")
    vals = _metric_rows(matched.withColumn("industry", sector), FEEDS[source])
    out = vals.groupBy("uri", "industry", "metric", "unit", "period_date", "published_date", "file_id",
                       "fetched_at").agg(F.sum("value").alias("value"))
    return out.select("uri", "industry", "metric", "value", "unit", F.last_day("period_date").alias("observation_date"),
                      "published_date", "file_id", "fetched_at")


def _contains_any(col: Column, keywords: tuple[str, ...]) -> Column:
    out = None
    for k in keywords:
        c = col.contains(k)
        out = c if out is None else out | c
    return F.coalesce(out, F.lit(False))


# ------------------------------------------------------------ workbook payloads

CELL_ROW_SCHEMA = "file_id long, uri string, table_no int, row_no int, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _sheet_rows(data: bytes) -> list[list[list[str]]]:
    """Cells of every sheet of one workbook, using cached values, placed by cell reference."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = z.namelist()
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheets = sorted((n for n in names if re.fullmatch(r"xl/worksheets/sheet[0-9]+\.xml", n)),
                        key=lambda n: int(re.findall(r"[0-9]+", n)[-1]))
        out = []
        for name in sheets:
            root = ET.fromstring(z.read(name))
            rows = []
            for row in root.iter(f"{{{_NS['m']}}}row"):
                cells: dict[int, str] = {}
                for c in row.findall("m:c", _NS):
                    m = _REF.match(c.get("r", ""))
                    pos = _column_number(m.group(1)) if m else len(cells)
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        text = "" if v is None or v.text is None else v.text
                        if kind == "s" and text:
                            text = shared[int(text)]
                    cells[pos] = text
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i, "") for i in range(width)])
            out.append(rows)
        return out


def _unzip_batches(batches):
    for pdf in batches:
        out = []
        for file_id, uri, data in zip(pdf["file_id"], pdf["uri"], pdf["content"]):
            try:
                sheets = _sheet_rows(bytes(data))
            except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, KeyError, ValueError, IndexError):
                out.append((file_id, uri, None, None, None))
                continue
            for t_no, rows in enumerate(sheets):
                for r_no, cells in enumerate(rows):
                    out.append((file_id, uri, t_no, r_no, cells))
        yield pd.DataFrame(out, columns=["file_id", "uri", "table_no", "row_no", "cells"])


def read_workbooks(books: DataFrame) -> DataFrame:
    """Cell rows of every sheet of ``books`` (file_id, uri, content). A payload that is no readable
    workbook gives one row without cells. Each task unzips its own files, in Arrow batches."""
    # ship the unzip helpers with the task, so workers need no installed copy of this package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return books.select("file_id", "uri", "content").mapInPandas(_unzip_batches, CELL_ROW_SCHEMA)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cell rows of every sheet of every payload routed as a workbook; ``read_workbooks`` also lists
    the unreadable ones."""
    books = files.where(payload_format(F.col("source"), F.col("content")) == "xlsx")
    return read_workbooks(books).where("table_no is not null")
