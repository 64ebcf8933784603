"""The prefix tree of conversations: what their common openings would save a trainer or a server.

Conversations that begin with the same turns share a path from the root; every distinct sequence of
first turns is a node. Processed once instead of once for each conversation, a node saves its last
turn's words as many times as further conversations pass through it.

Figures of whole subtrees come from an Euler tour, not from a walk over levels, so that a conversation
of thousands of turns costs no more rounds than a short one. The tour enters and leaves every node once,
children in order of their smallest conversation. Sums along it, taken where a node is entered and where
it is left, differ by what lies in its subtree. A node is named after its smallest conversation, so
one conversation's own nodes follow each other down its path. Their arcs are summed within the
conversation, up to where others branch off; only these stretches, at most two for each conversation,
remain for the list ranking across the cluster.

Turns are ordered by turn, nulls first, and by content where numbers repeat; null roles and texts count
as empty. Rows without a conv_id belong to no conversation. Contents are told apart by 128-bit hashes.
An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.llm.linked_lists import sums_before
from pitlake.llm.ordered import number_rows

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 13  # bits: 8192 successive ids at most are written as one text
NODE = ["depth", "key"]


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's path, from the root at depth 0: ``conv_id, depth, key, up`` (the parent's
    key), ``words`` of the last turn, and whether the conversation ``ends`` there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", *[F.lit(0).cast(t).alias(c) for c, t in said.dtypes[1:]])
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "a", "b")
    return (roots.unionByName(said).withColumn("depth", F.row_number().over(order).cast("bigint") - 1)
            .withColumn("key", F.struct(F.bit_xor(F.xxhash64("depth", "a", "b")).over(order).alias("a"),
                                        F.bit_xor(F.xxhash64("b", "depth", "a")).over(order).alias("b")))
            .select("conv_id", "depth", "key", F.lag("key").over(order).alias("up"), "words",
                    F.lead("depth").over(order).isNull().alias("ends")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by node and chunk; a node's chunks may reach over several batches."""
    node, sha = None, None
    for batch in batches:
        out = []
        for key, rows in groupby(zip(*(batch.column(i).to_pylist() for i in range(4))), lambda r: r[:3]):
            if key != node:
                if node:
                    out.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256()
                sha.update(next(rows)[3].encode())
            for row in rows:
                sha.update(b"," + row[3].encode())
        if out:
            yield _as_batch(out)
    if node:
        yield _as_batch([(*node, sha.hexdigest())])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["depth", "a", "b", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their ids in order, joined by commas. Ids are
    joined in chunks first, so that a node with very many is hashed from few rows."""
    return (paths.where("ends").groupBy(*NODE, F.shiftright("conv_id", CHUNK).alias("chunk"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .select("depth", "key.a", "key.b", "chunk", "ids")
            .repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk")
            .select("depth", "a", "b", "ids")
            .mapInArrow(_digest, "depth bigint, a bigint, b bigint, ends_sha256 string")
            .select("depth", F.struct("a", "b").alias("key"), "ends_sha256"))


def find_nodes(paths: DataFrame) -> DataFrame:
    """One row a node: ``conv_id, depth, parent_conv_id, n_convs, saved`` (by this node alone) and
    ``ends_sha256``."""
    nodes = store.write_table(
        paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                 F.first("words").alias("words"), F.first("up").alias("up")), "trie_nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up"),
                           F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "up"], "left").join(end_digests(paths), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Euler tour in stretches, and where each node's arcs lie on it.

    The first, for ``sums_before``: ``id, next, leaves, saved``. A stretch is named by the conversation
    and the depth of the node that it begins by leaving, or -1 where it begins by entering the
    conversation's first own node. The second: ``nodes`` with ``n_children``, the stretch ``left_in`` and
    the sums within the stretch up to the arcs that enter and leave the node."""
    # First own nodes, in order of parent and conversation: neighbours with one parent are siblings.
    branches = store.write_table(nodes.where("parent_conv_id is null or parent_conv_id != conv_id")
                                 .select("conv_id", "parent_conv_id", "depth"), "trie_branches")
    branches = store.write_table(number_rows(branches, F.col("parent_conv_id"), F.col("depth"), F.col("conv_id")),
                                 "trie_branches")
    hooks = branches.where("parent_conv_id is not null").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_branches"))

    down = Window.partitionBy("conv_id").orderBy("depth")
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    every = Window.partitionBy("conv_id")
    last = F.lead("depth").over(down).isNull()
    placed = store.write_table(
        nodes.join(hooks, ["conv_id", "depth"], "left")
        .withColumn("n_children", F.coalesce("n_branches", F.lit(0)) + F.when(last, 0).otherwise(1))
        .withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint"))
        .withColumn("branching", F.when(F.col("first").isNotNull(), F.col("depth")))
        .withColumn("left_in", F.coalesce(F.last("branching", True).over(up), F.lit(-1)))
        .withColumn("next_up", F.coalesce(F.lag("left_in").over(up), F.lit(-1)))
        .withColumns({f"{v}_in": F.sum(v).over(down) - F.col(v) for v in ("leaves", "saved")})
        .withColumns({f"{v}_out": F.when(F.col("left_in") == -1, F.sum(v).over(every)).otherwise(0)
                      for v in ("leaves", "saved")})
        .withColumns({f"{v}_all": F.sum(v).over(every) for v in ("leaves", "saved")}), "trie_tour")

    def stretch(conv: str, depth: Column) -> Column:
        return F.struct(F.col(conv).alias("conv_id"), depth.cast("bigint").alias("at"))

    # A stretch ends where others branch off, and goes on with the first of them ...
    before = placed.where("first is not null").select(
        stretch("conv_id", F.col("next_up")).alias("id"), stretch("first", F.lit(-1)).alias("next"))
    # ... or with the conversation's first own node left: then come its next sibling or the parent.
    following = branches.select((F.col("place") - 1).alias("place"), F.col("conv_id").alias("next_conv"),
                                F.col("parent_conv_id").alias("next_parent"), F.col("depth").alias("next_depth"))
    sibling = (F.col("next_parent") == F.col("parent_conv_id")) & (F.col("next_depth") == F.col("depth"))
    after = (placed.where("parent_conv_id is null or parent_conv_id != conv_id").select("conv_id", "left_in")
             .join(branches, "conv_id").join(following, "place", "left")
             .select(stretch("conv_id", F.col("left_in")).alias("id"),
                     F.when(sibling, stretch("next_conv", F.lit(-1)))
                     .when(F.col("parent_conv_id").isNotNull(), stretch("parent_conv_id", F.col("depth") - 1))
                     .alias("next")))
    sums = placed.where("parent_conv_id is null or parent_conv_id != conv_id").select(
        stretch("conv_id", F.lit(-1)).alias("id"), "leaves_all", "saved_all")
    stretches = before.unionByName(after).join(sums, "id", "left").select(
        "id", "next", *[F.coalesce(f"{v}_all", F.lit(0)).alias(v) for v in ("leaves", "saved")])
    return stretches, placed


def subtree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per node: ``conv_id`` (its smallest conversation), ``depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256``; leaves and savings are those of its whole subtree.

    ``turns``: conv_id, turn, role, text. ``conversations``: conv_id of all conversations, where some may
    have no turns; these end at the root."""
    paths = store.write_table(prefixes(turns, turns if conversations is None else conversations), "trie_paths")
    stretches, placed = tour(store.write_table(find_nodes(paths), "trie_nodes"))
    sums = sums_before(stretches, ["leaves", "saved"]).select(
        F.col("id.conv_id").alias("conv_id"), F.col("id.at").alias("at"), "leaves", "saved")
    entered = sums.where("at = -1").select("conv_id", *[F.col(v).alias(f"{v}_1") for v in ("leaves", "saved")])
    left = sums.select("conv_id", F.col("at").alias("left_in"),
                       *[F.col(v).alias(f"{v}_2") for v in ("leaves", "saved")])
    out = placed.join(entered, "conv_id").join(left, ["conv_id", "left_in"])

    def within(value: str) -> Column:
        return F.col(f"{value}_2") + F.col(f"{value}_out") - F.col(f"{value}_1") - F.col(f"{value}_in")

    return out.select("conv_id", "depth", "parent_conv_id", "n_convs",
                      F.col("n_children").cast("bigint").alias("n_children"), within("leaves").alias("n_leaves"),
                      within("saved").alias("saved_tokens"), "ends_sha256")
