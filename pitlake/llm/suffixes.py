"""Exact removal of passages that occur more than once, by suffix sorting in buckets.

Every byte covered by a ``LENGTH``-byte string that also starts elsewhere, in the same text or
another, is removed. To find these strings, all suffixes that may share their first LENGTH bytes
are brought together and sorted, bucket by bucket:

1. A suffix's bucket is set by its anchor: of all ``GRAM``-byte strings within its first LENGTH
   bytes, the one with the smallest hash. Equal strings have equal anchors at equal distance.
   Neighbouring suffixes mostly share an anchor, so a text is known by a few anchors per LENGTH
   bytes, each with a hash of all the bytes its suffixes cover. Anchors that occur once need no
   sorting, nor do those whose surroundings are the same wherever they occur.
2. For the rest, one copy of each distinct surrounding is sent to the anchor's bucket and laid
   out so that anchors stand below each other. Sorting takes every ``STEP``-th column first: the
   order of the suffixes that start there, and how far each agrees with the one before, form the
   cover sample. A suffix in between is then placed by the up to STEP - 1 bytes before the next
   sampled column and that column's order, so ties of hundreds of bytes are never compared again.
   (Suffixes are aligned by their anchors, their distances are multiples of the row length, and
   one residue is a difference cover of these.) A task holds a few buckets at a time.
3. Buckets with more than ``CROWD`` distinct surroundings, such as the edge of a passage quoted
   everywhere, are not brought together: their suffixes are counted by hash across the cluster.

Null texts count as empty; texts shorter than LENGTH bytes lose nothing. Rows with equal text get
equal results. Surroundings and texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitlake import store
from pitlake.llm.batches import for_texts

LENGTH = 200
GRAM = 40
STARTS = LENGTH - GRAM + 1  # suffixes that can share an anchor
STEP = 5
CROWD = 20_000
BLOCK = 1 << 18  # bytes hashed at once
ROWS = 1 << 14  # surroundings sorted at once, but for a larger bucket
_random = np.random.default_rng(20)
LETTERS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1
PLACE = (1 << 19) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, BLOCK + LENGTH + 1)
INVERSE = _powers(pow(BASE, -1, 1 << 64), BLOCK + LENGTH + 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(block: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any stretch follows."""
    out = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(LETTERS[block] * POWERS[:len(block)], out=out[1:])
    return out


def _anchors(block: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all suffixes in a block of pieces that stop at ``ends``: hash of the anchor,
    hash of what its suffixes cover, first suffix, number of suffixes after it, and distance from
    the first suffix to the anchor."""
    n = len(block) - LENGTH + 1
    sums = _sums(block)
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * INVERSE[:len(block) - GRAM + 1])
    # The place in the low bits makes the leftmost of equal grams the smallest.
    low = (grams & np.uint64(~PLACE & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= STARTS:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:n], low[STARTS - width:][:n])
    anchor = (low & np.uint64(PLACE)).astype(np.int64)
    for end in ends:  # no suffix runs over the end of its piece
        anchor[max(0, end - LENGTH + 1):end] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    more = np.diff(first, append=n) - 1
    keep = anchor[first] >= 0
    first, more = first[keep], more[keep]
    to = anchor[first] - first
    around = (sums[first + more + LENGTH] - sums[first]) * INVERSE[first]
    around = _mix(around + _mix((more << 8 | to).astype(np.uint64)))
    return grams[anchor[first]], around, first, more, to


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks: bytes, ends of pieces, and each piece's text and place there. A text
    longer than a block goes on in the next, overlapping so that no suffix is lost or repeated."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def block():
        lengths = np.array([len(b) for _, _, b in held])
        return (np.frombuffer(b"".join(b for _, _, b in held), dtype=np.uint8), np.cumsum(lengths),
                np.array([i for i, _, _ in held]), np.array([at for _, at, _ in held]))

    for i, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, BLOCK // 2):
            part = text[at:at + BLOCK // 2 + LENGTH - 1]
            if size + len(part) > BLOCK:
                yield block()
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield block()


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for block, ends, owner, places in _pieces(texts):
            gram, around, first, more, to = _anchors(block, ends)
            piece = np.searchsorted(ends, first, side="right")
            at = first - np.concatenate([[0], ends])[piece] + places[piece]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (gram.view(np.int64), around.view(np.int64), keys[owner[piece]],
                                       at << 16 | more << 8 | to)], ["gram", "around", "key", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor, from the one row that stands for its text."""
    for batch in batches:
        doc, stands, texts, wanted = (batch.column(i) for i in range(4))
        chosen = [i for i, (a, b) in enumerate(zip(doc.to_pylist(), stands.to_pylist())) if a == b]
        rows = [(w, texts[i].as_py()) for i in chosen for w in wanted[i].as_py()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([w[c] for w, _ in rows], pa.int64()) for c in ("gram", "around", "n", "at")]
                + [pa.array([t[(w["at"] >> 16):(w["at"] >> 16) + (w["at"] >> 8 & 255) + LENGTH] for w, t in rows],
                            pa.binary())], ["gram", "around", "n", "at", "bytes"])


def repeated_starts(bucket: np.ndarray, at: np.ndarray, around: list[bytes]) -> np.ndarray:
    """Which suffixes share their first LENGTH bytes with one of another row of their bucket, as
    [row, column]; an anchor stands at column STARTS - 1."""
    m, width = len(bucket), STARTS + LENGTH + STEP
    lengths = np.array([len(b) for b in around])
    first, more = STARTS - 1 - (at & 255), at >> 8 & 255
    text = np.zeros((m, width), dtype=np.uint8)
    where = np.repeat(np.arange(m) * width + first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    text.reshape(-1)[where] = np.frombuffer(b"".join(around), dtype=np.uint8)
    out = np.zeros((m, STARTS), dtype=bool)
    names = np.unique(bucket, return_inverse=True)[1].astype(">u4").view(np.uint8).reshape(m, 4)
    for column in range(STEP - 1, STARTS + STEP - 1, STEP):
        suffixes = np.ascontiguousarray(np.hstack([names, text[:, column:column + LENGTH]]))
        order = np.argsort(suffixes.view(f"V{4 + LENGTH}").ravel())
        ranked = suffixes[order]
        differ = ranked[1:] != ranked[:-1]
        agree = np.where(differ.any(axis=1), differ.argmax(axis=1), 4 + LENGTH)
        before = np.zeros(m, dtype=np.uint64)
        for start in range(column, max(-1, column - STEP), -1):
            if start < column:
                before |= text[order, start].astype(np.uint64) << np.uint64(8 * (column - start - 1))
            if start >= STARTS:
                continue
            tie = np.cumsum(np.concatenate([[0], agree < 4 + LENGTH - (column - start)])).astype(np.uint64)
            valid = np.flatnonzero((first[order] <= start) & (start <= (first + more)[order]))
            _, kind, count = np.unique((tie << np.uint64(32) | before)[valid], return_inverse=True, return_counts=True)
            out[order[valid], start] = count[kind] > 1
    return out


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by bucket; whole buckets are sorted together, about ROWS rows at once."""
    held: list[pa.RecordBatch] = []

    def sort(rows: pa.Table) -> pa.RecordBatch:
        bucket, around, n, at = (rows.column(i).to_numpy() for i in range(4))
        found = repeated_starts(bucket, at, rows.column(4).to_pylist())
        found[n > 1] = True  # the same surroundings elsewhere
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket), pa.array(around), pa.array([r.tobytes() for r in np.packbits(found, axis=1)], pa.binary())],
            ["gram", "around", "starts"])

    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            held.append(batch.slice(i, ROWS))
            rows = pa.Table.from_batches(held)
            bucket = rows.column(0).to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole >= ROWS:
                yield sort(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield sort(pa.Table.from_batches(held))


def _hash_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For crowded buckets: two hashes of the first LENGTH bytes of every suffix."""
    for batch in batches:
        rows: list[tuple] = []
        for gram, around, n, at, text in zip(*(c.to_pylist() for c in batch.columns)):
            column = STARTS - 1 - (at & 255)
            for i in range((at >> 8 & 255) + 1):
                digest = hashlib.blake2b(text[i:i + LENGTH], digest_size=16).digest()
                rows.append((gram, around, n, column + i, digest))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
            ["gram", "around", "n", "start", "digest"])


def _pack_starts(starts: Column) -> Column:
    """Suffix columns as the bits that _sort_buckets gives."""
    size = -(-STARTS // 8)
    bits = F.transform(F.sequence(F.lit(0), F.lit(8 * size - 1)),
                       lambda i: F.when(F.array_contains(starts, i.cast("bigint")), "1").otherwise("0"))
    return F.unhex(F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda b: F.lpad(F.conv(F.array_join(F.slice(bits, b * 8 + 1, 8), ""), 2, 16), 2, "0")), ""))


RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                     StructField("n_spans", LongType()), StructField("kept_sha256", StringType()),
                     StructField("kept", StringType())])


@F.arrow_udf(RESULT)
def _remove(text: pa.Array, at: pa.Array, starts: pa.Array) -> pa.Array:
    rows = []
    for t, places, masks in zip(text, at, starts):
        t, places, masks, spans = t.as_py(), places.as_py(), masks.as_py(), 0
        kept, n = t, len(t)
        if places:
            change = np.zeros(n + 1, dtype=np.int32)
            for place, mask in zip(places, masks):
                first, more, to = place >> 16, place >> 8 & 255, place & 255
                if mask is None:
                    change[first] += 1
                    change[first + more + LENGTH] -= 1
                else:
                    bits = np.unpackbits(np.frombuffer(mask, np.uint8))[STARTS - 1 - to:][:more + 1]
                    hit = first + np.flatnonzero(bits)
                    change[hit] += 1
                    change[hit + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        rows.append((n, n - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
    types = [pa.int64()] * 3 + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], RESULT.names)


def repeated_anchors(anchors: DataFrame) -> DataFrame:
    """The rows of ``anchors`` whose anchor (gram) is found more than once, with ``same``: whether its
    surroundings are the same everywhere.

    The list of such anchors is written before the join: only if both sides come straight from a shuffle can
    the adaptive planner split a very common anchor over several tasks."""
    often = (anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
             .where("n > 1").select("gram", (F.col("a") == F.col("b")).alias("same")))
    return anchors.join(store.write_table(often, "common_anchors"), "gram")


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc``, all columns of ``docs`` (doc_id, text and any others), and ``r``: n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept. ``kept`` is the remaining text;
    where a cut went through a character, the character's other bytes are left out of it."""
    text = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    rows = for_texts(docs).select(F.struct("*").alias("doc")).select("doc", F.xxhash64(text).alias("key"), text.alias("text"))
    anchors = rows.select("key", "text").mapInArrow(_list_anchors, "gram bigint, around bigint, key bigint, at bigint")
    # Written between join and grouping: grouping on the join's partitions would tie each anchor,
    # however common, to one task.
    repeated = store.write_table(repeated_anchors(anchors), "repeated_anchors")
    shared = store.write_table(
        repeated.groupBy("gram", "around", "key", "at", "same").agg(F.count("*").alias("n")), "distinct_anchors")
    unlike = shared.where("not same")
    kinds = unlike.groupBy("gram", "around").agg(F.sum("n").alias("n"), F.min(F.struct("key", "at")).alias("w"))
    crowded = store.write_table(
        kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where(F.col("kinds") > crowd).select("gram"), "crowded")
    wanted = kinds.groupBy(F.col("w.key").alias("key")).agg(
        F.collect_list(F.struct("gram", "around", "n", F.col("w.at").alias("at"))).alias("wanted"))
    stands = rows.groupBy("key").agg(F.min("doc.doc_id").alias("stands"))
    fields = "gram bigint, around bigint, n bigint, at bigint, bytes binary"
    around = (rows.join(wanted.join(stands, "key"), "key")
              .select("doc.doc_id", "stands", "text", "wanted").mapInArrow(_cut, fields))
    ordered = around.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    found = ordered.mapInArrow(_sort_buckets, "gram bigint, around bigint, starts binary")
    if crowded.take(1):
        each = store.write_table(around.join(crowded, "gram", "left_semi").mapInArrow(
            _hash_starts, "gram bigint, around bigint, n bigint, start bigint, digest binary"), "crowded_suffixes")
        again = each.groupBy("digest").agg(F.sum("n").alias("total")).where("total > 1").select("digest")
        found = found.unionByName(each.join(again, "digest").groupBy("gram", "around").agg(
            _pack_starts(F.collect_list("start")).alias("starts")))
    marks = (shared.where("same").select("key", "at", F.lit(None).cast("binary").alias("starts"))
             .unionByName(unlike.join(found, ["gram", "around"]).select("key", "at", "starts"))
             .groupBy("key").agg(F.collect_list(F.struct("at", "starts")).alias("m")))
    return rows.join(marks, "key", "left").select(
        "doc", _remove("text", F.col("m.at"), F.transform("m", lambda x: x["starts"])).alias("r"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc.doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, and n_chars, where there is such a
    column, brought up to date. Null texts stay null."""
    changed = {"text": F.when(F.col("doc.text").isNotNull(), F.col("r.kept")), "n_chars": F.length("r.kept")}
    return remove_repeats(docs).select(*[
        changed.get(c, F.col("doc")[c]).cast(kind).alias(c) for c, kind in docs.dtypes])
