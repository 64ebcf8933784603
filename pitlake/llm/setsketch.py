"""Near-duplicate documents by the shingles they share, found with SetSketch registers.

A document is the set of its word shingles; two documents are linked if their sets' Jaccard similarity
is PERCENT or more. A sketch of REGISTERS numbers stands for each set. A register is the smallest of the
exponentially distributed hash values of all shingles, kept as the step it falls into on a scale whose
steps shrink by BASE; the larger of two registers is that of the sets' union. Similar sets agree in
many registers, so sets that agree in all registers of one of BANDS bands are compared: first by their
sketches, from whose registers above, below and equal the likeliest similarity follows, then, if it is
not clearly too small, by their shingles. Of sets at the least similarity, five in a million share no band.

Equal sets are folded before. Groups of thousands of near copies aren't compared pair by pair:

1. In each bucket (sets that share a band) all are compared to the one that shares the most buckets with
   others, as the text that copies were made from does. That connects nearly all of a group.
2. Only buckets whose sets are not yet connected are looked at again. There, the sketch of each set outside
   the bucket's largest group is compared to all others, in blocks of bounded size. It tells which groups
   may hold a partner; their shingles are then compared, likeliest first, until one partner is found.

Null texts and texts without words have an empty set and are linked with nothing. Texts with fewer words
than a shingle are one shingle. Repeated rows are copies. Rows without a doc_id take part; a group without
any id has a null component_id. Columns other than doc_id and text don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pitlake import store
from pitlake.llm.batches import for_texts
from pitlake.llm.components import connect

SHINGLE_WORDS = 2
PERCENT = 80
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
BASE = 1.001
MARGIN = 0.1  # four to six standard deviations of the estimate
CLOSE = PERCENT / 100 - MARGIN
BLOCK = 1024  # sketches of a bucket held at once
WEIGHT = 1 << 22  # shingles of a group held at once
PIECE = 1 << 20  # bytes of a text split into words at once

SPACE = re.compile(rb"[\x20\x09-\x0D]")
_random = np.random.default_rng(13)
FACTORS = _random.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32) | np.uint32(1)
TERMS = _random.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32)


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles, sorted."""
    text, at, found = text or b"", 0, [np.zeros(0, np.uint64)]
    while at < len(text):
        end = SPACE.search(text, at + PIECE)
        end = end.start() if end else len(text)
        parts = text[at:end].lower().split()  # bytes: ASCII letters and white space only
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts)))
        at = end
    word = np.concatenate(found)
    n = max(min(len(word), 1), len(word) - words + 1)
    out = word[:n]
    for i in range(1, min(words, len(word))):
        out = (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word[i:i + n]
    return np.unique(out)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set."""
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (FACTORS * short[i:i + 512] + TERMS).min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / (1 << 32))
    return np.clip(np.floor(1 - np.log(smallest) / log(BASE)), 0, (1 << 16) - 1).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets of known sizes, from rows of registers.

    With shares u and v of the sizes, a register is higher in a with probability u - v * J, higher in b
    with v - u * J, and equal with J, but for the scale's steps. The likelihood of the three counts
    is highest at the smaller root of a quadratic equation."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = REGISTERS - above - below
    u = n_a / (n_a + n_b)
    v = 1 - u
    p = u * u * (equal + below) + v * v * (equal + above)
    return (p - np.sqrt(np.maximum(0, p * p - 4 * REGISTERS * (u * v) ** 2 * equal))) / (2 * REGISTERS * u * v)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, sketches = [], [], []
        for text in batch.column(2):
            hashes = shingles(text.as_py())
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            sizes.append(len(hashes))
            sketches.append(sketch(hashes).tobytes() if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(sketches, pa.binary())], ["doc_id", "text_key", "key", "n", "sketch"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches don't rule them out."""
    for batch in batches:
        a, b, n_a, n_b = (batch.column(i).to_numpy() for i in range(4))
        near = similarity(_matrix(batch.column(4)), _matrix(batch.column(5)), n_a, n_b) >= CLOSE
        yield pa.RecordBatch.from_arrays([pa.array(a[near]), pa.array(b[near])], ["a", "b"])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' full sets are similar enough. Rows of one ``a`` often follow each other."""
    out, last, left = [], None, None
    for x, y in zip(a, b):
        if (x := x.as_py()) != last:
            last, left = x, shingles(x)
        out.append(_linked(left, shingles(y.as_py())))
    return pa.array(out, pa.bool_())


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], pa.RecordBatch]]:
    """Rows come ordered by bucket, block and part: a block's own rows (part 0) are held while those to
    compare to them (part 1) pass by. Gives both, whenever some pass."""
    held, of = [], None
    for batch in batches:
        at = 0
        for (bucket, block, part), rows in groupby(zip(*(batch.column(i).to_pylist() for i in range(3)))):
            rows = batch.slice(at, sum(1 for _ in rows))
            at += rows.num_rows
            if of != (bucket, block):
                held, of = [], (bucket, block)
            if part == 0:
                held.append(rows)
            elif held:
                yield held, rows


def _pairs(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names)


def _near_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets and the other groups of their bucket that may hold a partner, by their sketches."""
    last, known = None, ()
    for held, rows in _passing(batches):
        if held is not last:
            last, known = held, tuple(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (4, 5)) + (
                np.concatenate([_matrix(b.column(6)) for b in held]), held[0].column(7)[0].as_py())
        sizes, groups, sketches, largest = known
        node, n, group = (rows.column(i).to_numpy() for i in (3, 4, 5))
        matrix, found = _matrix(rows.column(6)), []
        for i in range(len(node)):
            # Of two groups that aren't the largest, one is compared to the other.
            able = np.flatnonzero(((groups == largest) | (groups < group[i]))
                                  & (100 * np.minimum(sizes, n[i]) >= PERCENT * np.maximum(sizes, n[i])))
            near = similarity(matrix[i:i + 1], sketches[able], np.full(len(able), n[i]), sizes[able]) >= CLOSE
            found += [(node[i], g) for g in np.unique(groups[able[near]])]
        yield _pairs(found, ["node", "root"])


def _one_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link of each set with the group it is held against, if there is any, by full sets."""
    last, nodes, sets, sizes, sketches = None, [], [], np.zeros(0), np.zeros(0)
    for held, rows in _passing(batches):
        if held is not last:
            last, nodes = held, [x for b in held for x in b.column(3).to_pylist()]
            sets = [shingles(t.as_py()) for b in held for t in b.column(4)]
            sizes, sketches = np.array([len(s) for s in sets]), np.array([sketch(s) for s in sets])
        found = []
        for node, text in zip(rows.column(3).to_pylist(), rows.column(4)):
            own = shingles(text.as_py())
            near = similarity(sketch(own)[None], sketches, np.full(len(sets), len(own)), sizes)
            for i in np.argsort(-near, kind="stable"):
                if near[i] < CLOSE:
                    break
                if _linked(own, sets[i]):
                    found.append((node, nodes[i]))
                    break
        yield _pairs(found, ["a", "b"])


class Sets:
    """The distinct shingle sets of ``docs`` (doc_id, text), and the links between them."""

    def __init__(self, docs: DataFrame) -> None:
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        keyed = for_texts(texts).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        kind = dict(docs.dtypes)["doc_id"]
        self.docs = store.write_table(keyed.mapInArrow(
            _describe, f"doc_id {kind}, text_key bigint, key binary, n bigint, sketch binary"), "sketches")
        self.sets = store.write_table(
            self.docs.where("n > 0").groupBy("key").agg(
                F.min(F.struct("doc_id", "text_key")).alias("text_of"), F.min("doc_id").alias("first_id"),
                F.first("n").alias("n"), F.first("sketch").alias("sketch"))
            .withColumn("node", F.monotonically_increasing_id()), "sketched_sets")
        size = 2 * ROWS
        bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", size * i + 1, size)) for i in range(BANDS)])
        every = self.sets.select("node", F.explode(bands).alias("bucket"))
        shared = store.write_table(every.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
        self.members = store.write_table(every.join(shared, "bucket"), "bucket_members")
        wanted = self.sets.join(self.members.select("node").distinct(), "node", "left_semi")
        same = keyed["doc_id"].eqNullSafe(F.col("text_of.doc_id")) & (keyed["text_key"] == F.col("text_of.text_key"))
        self.texts = store.write_table(
            keyed.join(wanted.select("node", "text_of"), same).groupBy("node").agg(F.first("text").alias("text")),
            "set_texts")

    def central_links(self) -> DataFrame:
        """Links of each bucket's sets to the one with the most company."""
        company = self.members.groupBy("node").agg(F.sum("size").alias("company"))
        centres = store.write_table(self.members.join(company, "node").groupBy("bucket").agg(
            F.max_by("node", F.struct("company", "node")).alias("centre")), "bucket_centres")
        pairs = (self.members.join(centres, "bucket").where("node != centre")
                 .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
        for x in ("a", "b"):
            pairs = pairs.join(self.sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                                                F.col("sketch").alias(f"sketch_{x}")), x)
        likely = pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_likely, "a bigint, b bigint")
        pairs = store.write_table(likely, "likely_pairs")
        for x in ("a", "b"):
            pairs = pairs.join(self.texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")), x)
        return store.write_table(pairs.where(_similar("text_a", "text_b")).select("a", "b"), "set_links")

    def near_groups(self, roots: DataFrame) -> DataFrame:
        """``node, root``: sets that share a bucket with a set of another group, and that group if it may
        hold a partner. ``roots``: node, root of all members."""
        grouped = self.members.join(roots, "node")
        groups = grouped.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        largest = store.write_table(
            groups.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"),
                                         F.count("*").alias("groups")).where("groups > 1"), "open_buckets")
        rows = grouped.join(largest, "bucket").join(self.sets.select("node", "n", "sketch"), "node")
        blocks, values = F.ceil(F.col("size") / BLOCK), ["node", "n", "root", "sketch", "largest"]
        found = _dealt(rows.withColumn("blocks", blocks), "bucket", values, rows.withColumn("blocks", blocks).where(
            "root != largest")).mapInArrow(_near_groups, "node bigint, root bigint")
        return store.write_table(found.distinct(), "near_groups")

    def further_links(self, roots: DataFrame) -> DataFrame:
        """Links between the groups of ``roots`` (node, root of all members), one at least for each
        set and group that have any."""
        near = self.near_groups(roots)
        weights = (roots.join(near.select("root").distinct(), "root").join(self.sets.select("node", "n"), "node")
                   .groupBy("root").agg(F.ceil(F.sum("n") / WEIGHT).alias("blocks")))
        weights = store.write_table(weights, "group_blocks")
        held = roots.join(weights, "root").join(self.texts, "node")
        passing = near.join(weights, "root").join(self.texts, "node")
        return store.write_table(_dealt(held, "root", ["node", "text"], passing).mapInArrow(
            _one_partner, "a bigint, b bigint"), "set_links")

    def groups(self) -> DataFrame:
        """``node, root`` of all sets that share a bucket with another."""
        alone = self.members.select("node").distinct()

        def grouped(links: DataFrame) -> DataFrame:
            return store.write_table(alone.join(connect(links), "node", "left").select(
                "node", F.coalesce("root", "node").alias("root")), "set_groups")

        links = self.central_links()
        roots = grouped(links)
        further = self.further_links(roots)
        return grouped(links.unionByName(further)) if further.take(1) else roots


def _dealt(held: DataFrame, key: str, values: list[str], passing: DataFrame) -> DataFrame:
    """Rows for ``_passing``: those held lie in one of their key's ``blocks``, those passing in each."""
    own = held.select(key, F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(0).alias("part"), *values)
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    rows = own.unionByName(passing.select(key, every.alias("block"), F.lit(1).alias("part"), *values))
    return rows.repartition(key, "block").sortWithinPartitions(key, "block", "part")


def label_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs``: the smallest doc_id that can be
    reached over links, and whether it is the row's own."""
    found = Sets(docs)
    grouped = found.sets.join(found.groups(), "node", "left").select(
        "key", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = store.write_table(grouped.join(smallest, "root").select("key", "component_id"), "set_classes")
    linked = found.docs.where("n > 0").join(classes, "key").select("doc_id", "n", "component_id")
    rows = linked.unionByName(found.docs.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id")))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                       F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
