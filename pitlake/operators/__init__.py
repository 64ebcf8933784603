"""Relational building blocks: upserts, point-in-time reads, as-of joins, time windows and
cross-sectional statistics. Each takes and returns DataFrames."""
