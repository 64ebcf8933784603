"""Preparing text corpora for model training: filters, deduplication, mixing, packing, formatting.

Every operator takes DataFrames and returns DataFrames; ``pitlake.llm.jobs`` applies each one
to a whole table with production parameters. Columns an operator needs are read by name;
other columns of the input, whatever they are called, are carried or ignored, never mixed up
with the operator's own.
"""
