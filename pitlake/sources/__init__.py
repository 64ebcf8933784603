"""Readers that turn landed report payloads, extracted tables, press releases, vendor prices
and the company list into typed DataFrames."""
