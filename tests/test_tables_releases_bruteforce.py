"""Table parsers, the archive merge and release extraction against plain-Python readings of
the same rules over whole tables."""

from __future__ import annotations

import calendar
import re
from collections import defaultdict

import pytest

from pitlake.plans import ingest as ing
from pitlake.sources import tables as tab
from pitlake.store import read_table
from tests.test_ingest_bruteforce import fmt, load, num, python_monthly, python_power

FEEDS = {
    "posoco": (("state", "states/uts", "uts"), (("energy met", "energy"), ("peak met", "peak demand", "max demand")),
               ("energy_met_mu", "peak_demand_met_mw"), ()),
    "gst": (("commodity", "hsn", "description", "goods"),
            (("count", "no. of", "number", "ewb"), ("value", "amount", "assessable")),
            ("eway_count", "eway_value_cr"), ("commodity", "hsn", "description")),
    "railway": (("commodity", "commodities", "goods"),
                (("loading", "tonne", "mt", "quantity"), ("revenue", "earning", "freight earn")),
                ("freight_mt", "freight_revenue_cr"), ("commodit", "goods")),
}


def leftmost(header, keys):
    for i, h in enumerate(header):
        if any(k in h for k in keys):
            return i
    return None


def landings(path, source, formats):
    best = {}
    for f in load(path, "report_files"):
        if f["source"] == source and fmt(source, f["content"]) in formats:
            cur = best.get(f["uri"])
            if cur is None or (f["fetched_at"], f["file_id"]) > (cur["fetched_at"], cur["file_id"]):
                best[f["uri"]] = f
    return best


def tables_of(path, uris):
    out = defaultdict(dict)
    for r in load(path, "cell_rows"):
        if r["uri"] in uris:
            out[(r["uri"], r["table_no"])][r["row_no"]] = r["cells"]
    return out


def python_power_tables(path):
    al = {}
    for a in sorted((a for a in load(path, "label_aliases") if a["feed"] == "posoco"), key=lambda a: a["ordinal"]):
        al[a["alias"]] = a["targets"][0]
    files = landings(path, "posoco", ("pdf",))
    labels, metric_keys, metrics, _ = FEEDS["posoco"]
    out = set()
    for (uri, t), rows in tables_of(path, files).items():
        if 0 not in rows or len(rows) < 2:
            continue
        header = [h.strip().lower() for h in rows[0]]
        si = leftmost(header, labels)
        idx = [leftmost(header, k) for k in metric_keys]
        if si is None or all(i is None for i in idx):
            continue
        for n, cells in rows.items():
            if n == 0:
                continue
            label = " ".join(cells[si].split()) if si < len(cells) else None
            state = al.get(label) if label is not None else None
            if state is None:
                continue
            for m, i in zip(metrics, idx):
                v = num(cells[i]) if i is not None and i < len(cells) else None
                if v is not None:
                    out.add((uri, t, n, state, m, v, files[uri]["period_date"]))
    return out


def python_monthly_tables(path, source):
    aliases = [a for a in load(path, "label_aliases") if a["feed"] == source]
    files = landings(path, source, ("pdf", "xlsx"))
    labels, metric_keys, metrics, sheet_keys = FEEDS[source]
    sums = defaultdict(float)
    for (uri, t), rows in tables_of(path, files).items():
        if fmt(source, files[uri]["content"]) == "pdf":
            hrow = 0 if 0 in rows else None
        else:
            hits = [n for n, c in rows.items() if any(any(k in x.lower() for k in sheet_keys) for x in c)]
            hrow = min(hits) if hits else None
        if hrow is None:
            continue
        header = [h.lower() for h in rows[hrow]]
        li = leftmost(header, labels)
        idx = [leftmost(header, k) for k in metric_keys]
        if li is None or all(i is None for i in idx):
            continue
        for n, cells in rows.items():
            if n <= hrow or len(cells) < li + 1:
                continue
            label = " ".join(cells[li].split()).lower()
            hits = [a for a in aliases if label and a["alias"] in label]
            if not hits:
                continue
            best = max(hits, key=lambda a: (len(a["alias"]), -a["ordinal"]))
            targets = best["targets"][:1] if source == "gst" else best["targets"]
            for m, i in zip(metrics, idx):
                v = num(cells[i], rupee=source == "gst") if i is not None and i < len(cells) else None
                if v is None:
                    continue
                for tgt in targets:
                    sums[(uri, tgt, m)] += v
    return {(k[0], k[1], k[2], round(v, 6)) for k, v in sums.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import tables_root

    return str(tables_root() / request.param)


def test_power_tables_match_python(spark, tables):
    out = tab.power_table_ingest(read_table(spark, tables, "cell_rows"), read_table(spark, tables, "report_files"),
                                 read_table(spark, tables, "label_aliases")).collect()
    got = {(r.uri, r.table_no, r.row_no, r.state, r.metric, r.value, r.observation_date) for r in out}
    assert got == python_power_tables(tables)


@pytest.mark.parametrize("source", ["gst", "railway"])
def test_monthly_tables_match_python(spark, tables, source):
    out = tab.monthly_table_ingest(read_table(spark, tables, "cell_rows"), read_table(spark, tables, "report_files"),
                                   read_table(spark, tables, "label_aliases"), source).collect()
    got = {(r.uri, r.industry, r.metric, round(r.value, 6)) for r in out}
    assert got == python_monthly_tables(tables, source)


def test_archive_merge_matches_python(spark, tables):
    files = {f["file_id"]: f for f in load(tables, "report_files")}
    by_uri = {}
    for f in files.values():
        cur = by_uri.get(f["uri"])
        if cur is None or (f["fetched_at"], f["file_id"]) > (cur["fetched_at"], cur["file_id"]):
            by_uri[f["uri"]] = f
    writes = []
    for fid, n, state, m, v, day in python_power(tables):
        f = files[fid]
        writes.append((("posoco", day, state, m), (f["fetched_at"], fid, 0, n), v, f["uri"]))
    for uri, t, n, state, m, v, day in python_power_tables(tables):
        f = by_uri[uri]
        writes.append((("posoco", day, state, m), (f["fetched_at"], f["file_id"], t, n), v, uri))
    for source in ("gst", "railway"):
        for fid, ind, m, v in python_monthly(tables, source):
            f = files[fid]
            day = f["period_date"].replace(day=calendar.monthrange(f["period_date"].year, f["period_date"].month)[1])
            writes.append(((source, day, ind, m), (f["fetched_at"], fid, 0, 0), v, f["uri"]))
        for uri, ind, m, v in python_monthly_tables(tables, source):
            f = by_uri[uri]
            day = f["period_date"].replace(day=calendar.monthrange(f["period_date"].year, f["period_date"].month)[1])
            writes.append(((source, day, ind, m), (f["fetched_at"], f["file_id"], 0, 0), v, uri))
    want = {}
    for key, order, v, uri in writes:
        if key not in want or order > want[key][0]:
            want[key] = (order, round(v, 6), uri)
    state = ing.ingest_range(read_table(spark, tables, "report_files"), read_table(spark, tables, "cell_rows"),
                             read_table(spark, tables, "label_aliases"))
    got = {(r.source, r.observation_date, r.entity, r.metric): (round(r.value, 6), r.bronze_uri)
           for r in ing.silver_from_state(state).collect()}
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


def python_text(html):
    s = re.sub(r"<[^>]*>", " ", html)
    s = re.sub(r"&nbsp;|&amp;", " ", s)
    return re.sub(r"\s+", " ", s)
