"""End-to-end jobs: ingest, feature recipes, backtests, research and reports."""
