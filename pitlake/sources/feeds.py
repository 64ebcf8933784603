"""The three report feeds as configuration: cadence, publication lag, metrics and the header
keywords used to find columns. All three share one ingest path driven by these settings."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    source: str
    daily: bool
    # days after the report day (daily) or after the month end (monthly)
    publication_lag_days: int
    # CSV metric column -> unit, in output order
    metrics: tuple[tuple[str, str], ...]
    # extension preference when several files describe one period
    extension_priority: tuple[str, ...]
    # header keywords: label column, then one tuple per metric in ``metrics`` order
    label_keywords: tuple[str, ...]
    metric_keywords: tuple[tuple[str, ...], ...]
    # keywords that mark the header row of a workbook sheet (monthly feeds)
    sheet_header_keywords: tuple[str, ...] = field(default=())
    strip_rupee: bool = False


POWER = Feed(
    source="posoco",
    daily=True,
    publication_lag_days=1,
    metrics=(("energy_met_mu", "MU"), ("peak_demand_met_mw", "MW")),
    extension_priority=("csv", "pdf"),
    label_keywords=("state", "states/uts", "uts"),
    metric_keywords=(("energy met", "energy"), ("peak met", "peak demand", "max demand")),
)

EWAY = Feed(
    source="gst",
    daily=False,
    publication_lag_days=12,
    metrics=(("eway_count", "count"), ("eway_value_cr", "INR_cr")),
    extension_priority=("xlsx", "pdf", "csv"),
    label_keywords=("commodity", "hsn", "description", "goods"),
    metric_keywords=(("count", "no. of", "number", "ewb"), ("value", "amount", "assessable")),
    sheet_header_keywords=("commodity", "hsn", "description"),
    strip_rupee=True,
)

FREIGHT = Feed(
    source="railway",
    daily=False,
    publication_lag_days=3,
    metrics=(("freight_mt", "MT"), ("freight_revenue_cr", "INR_cr")),
    extension_priority=("pdf", "xlsx", "csv"),
    label_keywords=("commodity", "commodities", "goods"),
    metric_keywords=(("loading", "tonne", "mt", "quantity"), ("revenue", "earning", "freight earn")),
    sheet_header_keywords=("commodit", "goods"),
)

FEEDS = {f.source: f for f in (POWER, EWAY, FREIGHT)}

# Metric each feature recipe reads.
POWER_METRIC = "energy_met_mu"
EWAY_METRIC = "eway_value_cr"
FREIGHT_METRIC = "freight_mt"


def feed(source: str) -> Feed:
    """The feed named ``source``; unknown names raise ``KeyError``."""
    return FEEDS[source]
