"""Connected components, and the splitting of keys that hold most rows."""

from __future__ import annotations

import random

import pytest

from pitlake.llm.components import beside_smallest, connect
from pitlake.llm.suffixes import repeated_anchors


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)]  # a chain
    links += [(5000, 5001 + i) for i in range(200)] + [(7, 7), (-3, 5100)]  # a node with many links
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = [(r.node, r.root) for r in connect(spark.createDataFrame(links, "a bigint, b bigint")).collect()]
    alone = {7} - {x for a, b in links if a != b for x in (a, b)}
    assert len(got) == len(set(got))
    assert dict(got) == {x: r for x, r in root.items() if x not in alone}


def test_no_links(spark):
    assert connect(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.fixture
def small_splits(spark):
    """Makes a few hundred kilobytes count as too much for one task, and keeps joins from broadcasting."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_node_with_very_many_links_is_split(spark, small_splits):
    links = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 3 > 0, 5, id) AS a", "id * 7919 AS b")
    assert "skew=true" in final_plan(beside_smallest(links))


def test_very_common_anchor_is_split(spark, small_splits):
    anchors = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 5, id div 2) AS gram", "xxhash64(id) AS around", "id AS key", "id * 256 AS at")
    assert "skew=true" in final_plan(repeated_anchors(anchors))
