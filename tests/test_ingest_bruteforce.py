"""CSV parsers against a plain-Python reading of the same rules over the whole landed archive."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pitlake.sources import csv_reports as csvr
from pitlake.store import read_table

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPLIT = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
QUOTED = re.compile(r'^\s*"(.*)"\s*$', re.S)


def num(text, rupee=False):
    if text is None:
        return None
    s = text.replace(",", "")
    if rupee:
        s = s.replace("₹", "")
    s = s.strip()
    return float(s) if NUM.fullmatch(s) else None


def fields(record):
    out = []
    for f in SPLIT.split(record):
        m = QUOTED.match(f)
        out.append(m.group(1).replace('""', '"') if m else f)
    return out


def fmt(source, content):
    head = (content or b"")[:4]
    if head == b"%PDF":
        return "pdf"
    if head == b"PK\x03\x04" and source in ("gst", "railway"):
        return "xlsx"
    return "csv"


def records(content):
    try:
        text = (content or b"").decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.removeprefix("﻿")
    recs = [r for r in re.split(r"\r?\n", text) if r.strip() != ""]
    if len(recs) < 2:
        return recs, []
    header = [h.strip().lower() for h in fields(recs[0])]
    return header, [fields(r) for r in recs[1:]]


def cell(header, row, name):
    if name not in header:
        return None
    i = header.index(name)
    return row[i] if i < len(row) else None


def load(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def python_power(path):
    al = {}
    for a in sorted((a for a in load(path, "label_aliases") if a["feed"] == "posoco"), key=lambda a: a["ordinal"]):
        al[a["alias"]] = a["targets"][0]
    out = set()
    for f in load(path, "report_files"):
        if f["source"] != "posoco" or fmt("posoco", f["content"]) != "csv":
            continue
        parsed = records(f["content"])
        if parsed is None or not parsed[1]:
            continue
        header, rows = parsed
        kept, bad = [], False
        for n, row in enumerate(rows, 1):
            state = al.get((cell(header, row, "state") or "").strip())
            if state is None:
                continue
            d = (cell(header, row, "date") or "").strip()
            try:
                day = dt.date.fromisoformat(d) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) else None
            except ValueError:
                day = None
            if day is None:
                bad = True
            kept.append((n, state, day, row))
        if bad:
            continue
        for n, state, day, row in kept:
            for metric in ("energy_met_mu", "peak_demand_met_mw"):
                v = num(cell(header, row, metric))
                if v is not None:
                    out.add((f["file_id"], n, state, metric, round(v, 9), day))
    return out


def python_monthly(path, source):
    aliases = [a for a in load(path, "label_aliases") if a["feed"] == source]
    sums = defaultdict(float)
    for f in load(path, "report_files"):
        if f["source"] != source or fmt(source, f["content"]) != "csv":
            continue
        parsed = records(f["content"])
        if parsed is None or not parsed[1]:
            continue
        header, rows = parsed
        for row in rows:
            label = cell(header, row, "commodity")
            if source == "gst" and (label is None or label == ""):
                label = cell(header, row, "hsn")
            label = " ".join((label or "").split()).lower()
            hits = [a for a in aliases if a["alias"] in label and label]
            if not hits:
                continue
            best = max(hits, key=lambda a: (len(a["alias"]), -a["ordinal"]))
            targets = best["targets"][:1] if source == "gst" else best["targets"]
            metrics = ("eway_count", "eway_value_cr") if source == "gst" else ("freight_mt", "freight_revenue_cr")
            for m in metrics:
                v = num(cell(header, row, m), rupee=source == "gst")
                if v is None:
                    continue
                for t in targets:
                    sums[(f["file_id"], t, m)] += v
    return {(k[0], k[1], k[2], round(v, 6)) for k, v in sums.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import tables_root

    return str(tables_root() / request.param)


def test_power_csv_matches_python(spark, tables):
    rows, _ = csvr.power_csv_ingest(read_table(spark, tables, "report_files"), read_table(spark, tables, "label_aliases"))
    got = {(r.file_id, r.row_no, r.state, r.metric, round(r.value, 9), r.observation_date) for r in rows.collect()}
    assert got == python_power(tables)


@pytest.mark.parametrize("source", ["gst", "railway"])
def test_monthly_csv_matches_python(spark, tables, source):
    rows, _ = csvr.monthly_csv_ingest(read_table(spark, tables, "report_files"),
                                      read_table(spark, tables, "label_aliases"), source)
    got = {(r.file_id, r.industry, r.metric, round(r.value, 6)) for r in rows.collect()}
    assert got == python_monthly(tables, source)
