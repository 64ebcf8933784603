"""Press-release extraction, manifest parsing and observation keys."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from pitlake.functions.keys import observation_key
from tests.builders import D, OBS_SCHEMA, ts

PAGE_SCHEMA = "page_id long, month date, kind string, document_id long, url string, html string"


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_observation_key_matches_python_json_hash(spark):
    dims = {"metric": "eway_count", "industry": "Métals \"x\""}
    df = spark.createDataFrame([("gst", D("2025-03-31"), dims)], "source string, d date, m map<string,string>")
    got = df.select(observation_key(F.col("source"), F.col("d"), F.col("m")).alias("k")).first().k
    text = "gst|2025-03-31|" + json.dumps(dims, sort_keys=True, separators=(",", ":"))
    assert got == hashlib.md5(text.encode("utf-8")).hexdigest()
