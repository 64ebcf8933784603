"""Incremental jobs on Structured Streaming: arriving report files to silver, and arriving
observations to recomputed feature vintages."""
