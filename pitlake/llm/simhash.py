"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

Two 64-bit fingerprints within ``MAX_BITS`` = 2 bits differ in at most two of their eight bytes,
so at least six positional bytes agree. The index posts every distinct fingerprint under each
choice of six positions and their bytes: a pair shares a posting exactly if its tally of equal
positional bytes reaches six. Pairs are thus filtered by count without being listed, and a
posting holds at most 65,536 fingerprints, as only two bytes vary, however common its bytes are.
Inside a posting, members within two bits are linked and reported as one link per member to its
group's smallest; links are then joined into components.

Documents with equal fingerprints are folded before the index, so thousands of copies cost no
more than one. Null texts count as empty; texts without words have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitlake import store
from pitlake.llm.batches import for_texts
from pitlake.llm.components import connect

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned integer."""
    # Lower-casing and splitting bytes touches ASCII letters and ASCII white space only.
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line, n = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    # One text at a time as a Python string: a batch of long texts is held once, not twice.
    return pa.array(np.fromiter((simhash(t.as_py()) for t in text), dtype=np.uint64, count=len(text)).view(np.int64))


def _linked(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of one posting that lie within MAX_BITS of another, and the smallest member each
    is connected to inside the posting."""
    members = np.unique(members)
    n = len(members)
    if n <= 512:
        a, b = np.nonzero(np.triu(np.bitwise_count(members[:, None] ^ members[None, :]) <= MAX_BITS, 1))
    else:
        # Only 16 bits vary: look each of the 136 neighbours up instead of comparing all pairs.
        vary = np.bitwise_or.reduce(members ^ members[0])
        bits = [np.uint64(1 << i) for i in range(64) if int(vary) >> i & 1]
        flips = [*bits, *(x | y for x, y in combinations(bits, 2))]
        found = []
        for flip in flips:
            at = np.minimum(np.searchsorted(members, members ^ flip), n - 1)
            hit = np.flatnonzero((members[at] == members ^ flip) & (at > np.arange(n)))
            found.append((hit, at[hit]))
        a, b = (np.concatenate(x) for x in zip(*found))
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(n))
    return members[moved], members[root[moved]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_linked(x.values.to_numpy(zero_copy_only=False).view(np.uint64)) for x in batch.column(0)]
        a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``prints`` (distinct, column fp) within
    MAX_BITS bits of each other, directly or through others of a posting."""
    postings = []
    for i, (p, q) in enumerate(combinations(range(8), 2)):
        same = ((1 << 64) - 1) ^ (0xFF << 8 * p) ^ (0xFF << 8 * q)
        same -= (same >> 63) << 64  # as Spark's signed bigint
        postings.append(F.struct(F.lit(i).cast("tinyint").alias("positions"),
                                 F.col("fp").bitwiseAND(F.lit(same)).alias("bytes")))
    # Fingerprints are few bytes, so the adaptive planner would leave them, and the work of posting each 28
    # times, to one or two tasks; a stated number of partitions it keeps.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.repartition(tasks).select("fp", F.explode(F.array(*postings)).alias("key"))
            .groupBy("key").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
            .select("members").mapInArrow(_links, "a bigint, b bigint").distinct())


def near_groups(prints: DataFrame) -> DataFrame:
    """``fp, doc_id`` per document to ``fp, component_id`` per distinct fingerprint: the smallest
    doc_id reachable (null if none of its documents has an id)."""
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connect(near_links(first.select("fp")))
    grouped = store.write_table(first.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left")
                                .withColumn("root", F.coalesce("root", "fp")), "simhash_roots")
    # Written before the join, so that a group of very many fingerprints can be split over several tasks.
    smallest = store.write_table(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash_groups")
    return grouped.join(smallest, "root").select("fp", "component_id", "first_id", "root")


def hex_print(fp: Column) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def label_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs`` (doc_id, text).

    Fingerprints are written first, as the index, the groups and the result all read them."""
    prints = store.write_table(for_texts(docs).select("doc_id", fingerprint("text").alias("fp")), "simhash")
    groups = near_groups(prints).select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", hex_print(F.col("fp")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with the columns
    of ``docs``. Rows that repeat an id and text exactly count as one document; where a group has
    no ids at all, one of its rows stays."""
    rows = for_texts(docs).select(F.struct("*").alias("doc")).withColumn("fp", fingerprint("doc.text"))
    prints = store.write_table(rows.select("doc.doc_id", "fp"), "simhash")
    # The first document of a group, by id and then by fingerprint.
    chosen = (near_groups(prints).groupBy("root")
              .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "fp")).alias("k"))
              .select(F.col("k.fp").alias("fp"), F.col("k.first_id").alias("first_id")))
    chosen = store.write_table(chosen, "simhash_chosen")
    stay = rows.join(chosen, (rows["fp"] == chosen["fp"]) & rows["doc.doc_id"].eqNullSafe(chosen["first_id"]))
    return stay.select("doc", rows["fp"]).groupBy("fp").agg(F.first("doc").alias("doc")).select("doc.*")
