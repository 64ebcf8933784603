"""Positions and quarantine lists agree with the jobs they describe."""

from __future__ import annotations

import pytest

from pitlake import jobs


def test_changes_of_positions_add_up_to_turnover(spark, sf001):
    periods = {r.period_start: r for r in jobs.factor_backtest(spark, sf001).collect()}
    held = {}
    for r in jobs.backtest_positions(spark, sf001).collect():
        held.setdefault(r.period_start, {})[r.ticker] = r.weight
        assert r.carried == (periods[r.period_start].n_signals < 5)
    before = {}
    for start in sorted(periods):
        now = held.get(start, {})
        changed = sum(abs(now.get(t, 0) - before.get(t, 0)) for t in now.keys() | before.keys())
        assert changed == pytest.approx(periods[start].turnover)
        before = now
    assert held


def test_quarantined_files_give_no_rows(spark, sf001):
    found = jobs.csv_quarantine(spark, sf001).collect()
    ids = {r.file_id for r in found}
    assert found and len(ids) == len(found)
    for parse in (jobs.csvr.power_csv_ingest(jobs._files(spark, sf001), jobs._aliases(spark, sf001))[0],
                  *(jobs.csvr.monthly_csv_ingest(jobs._files(spark, sf001), jobs._aliases(spark, sf001), s)[0]
                    for s in ("gst", "railway"))):
        assert not ids & {r.file_id for r in parse.select("file_id").distinct().collect()}
