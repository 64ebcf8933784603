"""The order in which features of different size are merged into the kept store."""

from __future__ import annotations

import pytest

from pitlake import jobs


def test_daily_features_are_merged_last(spark, tmp_path, monkeypatch):
    """Each merge writes what is stored for the same months again."""
    merged = []
    monkeypatch.setattr(jobs, "ingest_range", lambda *args, **options: None)
    for name in ("power_features", "eway_features", "freight_features"):
        monkeypatch.setattr(jobs, name, lambda *args, name=name, **options: merged.append(name))
    with pytest.raises(ValueError, match="no features"):
        jobs.reports_to_backtest(spark, "unread", store_dir=str(tmp_path))
    assert sorted(merged) == ["eway_features", "freight_features", "power_features"]
    assert merged[-1] == "power_features"
