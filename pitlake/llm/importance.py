"""Importance resampling: draws the documents that look most like a target corpus.

Texts are described by their runs of one to three words, hashed into buckets. A bucket that is more
frequent in the target than in the documents gains, one that is rarer loses; a document's weight is
the sum over its runs. Documents are drawn without replacement in proportion to their likelihood
ratio: each weight gets random noise, seeded by the document's id, and the highest scores are drawn.

Each text is scanned once. Its words, lower-cased and parted by single spaces, run through one CRC
whose value is kept after every word. The CRC of any run of words then follows from two of these
values: the one before the run, moved on by the run's length, cancels out of the one at its end. The
shift is linear over GF(2), so it is a few table lookups for all runs of a text at once.

Null and empty texts have no runs and weight 0. Repeated rows are drawn each on its own, a null doc_id
has noise of its own and loses ties. An empty table gives an empty result; with an empty target every
bucket's gain depends on the documents alone. Columns other than doc_id and text don't matter.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitlake import store
from pitlake.llm.batches import for_texts
from pitlake.llm.ordered import number_rows

BUCKETS = 10_000
LONGEST = 3  # words in a run
PERCENT = 5
MIN_WORDS = 20  # shorter documents are weighed but never drawn
SEED = 42
PIECE = 1 << 20  # bytes of a text split into words at once

#: Letters in lower case; ASCII characters that are neither letters nor digits part words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _next(crc: np.ndarray) -> np.ndarray:
    """Moved on by one zero byte."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
    return crc


def _look_up(table: np.ndarray, crc: np.ndarray, *of: np.ndarray) -> np.ndarray:
    out = table[(*of, 0, crc & 255)]
    for byte in range(1, 4):
        out = out ^ table[(*of, byte, crc >> np.uint32(8 * byte) & 255)]
    return out


def _shifts() -> tuple[np.ndarray, list[np.ndarray]]:
    """By [byte of the CRC, its value]: the CRC moved on by 0 to 63 bytes, and by 64, 128, 256 ..."""
    few = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    while len(few) <= 64:
        few.append(_next(few[-1]))
    many = [few.pop()]
    while len(many) < 30:
        many.append(_look_up(many[-1], many[-1]))
    return np.array(few), many


FEW, MANY = _shifts()


def shift(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """CRCs moved on by ``n`` bytes each."""
    out = _look_up(FEW, crc, n & 63)
    for i in range(int(n.max(initial=0) >> 6).bit_length()):
        far = np.flatnonzero(n >> 6 + i & 1)
        out[far] = _look_up(MANY[i], out[far])
    return out


def _words(text: bytes) -> Iterator[list[bytes]]:
    text, at = text.translate(LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def run_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of words."""
    step, n_words, found = zlib.crc32, 0, [np.zeros(0, np.uint16)]
    crcs, ends = np.zeros(1, np.uint32), np.zeros(1, np.int64)  # after each word; each is led by a space
    for words in _words(text or b""):
        if not words:
            continue
        running = accumulate(words, lambda crc, word: step(word, step(b" ", crc)), initial=int(crcs[-1]))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        # The last words of the piece before are kept, for runs that reach over.
        known = len(crcs)
        crcs = np.concatenate([crcs[:-1], np.fromiter(running, np.uint32, len(words) + 1)])
        ends = np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
        n_words += len(words)
        before = shift(crcs, np.ones(len(crcs), np.int64)) ^ np.uint32(zlib.crc32(b" "))
        for n in range(1, LONGEST + 1):
            last = np.arange(max(known, n), len(crcs))
            run = crcs[last] ^ shift(before[last - n], ends[last] - ends[last - n] - 1)
            found.append((run % np.uint32(buckets)).astype(np.uint16))
        crcs, ends = crcs[-LONGEST:], ends[-LONGEST:]
    return n_words, np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [run_buckets(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
             pa.array([b.tobytes() for _, b in found], pa.binary())], ["doc_id", "n_words", "runs"])


def describe(texts: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs`` from ``doc_id, text``; runs: two bytes for the bucket of each run."""
    kind = dict(texts.dtypes)["doc_id"]
    return for_texts(texts).select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _describe, f"doc_id {kind}, n_words bigint, runs binary")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for runs in batch.column(0):
            total += np.bincount(np.frombuffer(runs.as_buffer(), np.uint16), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(described: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket: BUCKETS numbers, however many texts."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in (described.select("runs").mapInArrow(_count, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row["bucket"]] = row["n"]
    return counts


def gains(target: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's shares of the target and of the documents."""
    all_target, all_docs = float(target.sum() + BUCKETS), float(docs.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_docs / ((s + 1.0) * all_target)))
                     for t, s in zip(target.tolist(), docs.tolist())], np.int64)


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` per row of ``docs`` (doc_id, text);
    ``target``: column text."""
    described = store.write_table(describe(docs), "importance_runs")
    wanted = describe(target.select(F.lit(0).alias("doc_id"), "text"))
    gain = gains(bucket_counts(wanted), bucket_counts(described))

    @F.arrow_udf(LongType())
    def weigh(runs: pa.Array) -> pa.Array:
        return pa.array([int(gain[np.frombuffer(r.as_buffer(), np.uint16)].sum()) for r in runs], pa.int64())

    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return (described.select("doc_id", "n_words", (F.length("runs") / 2).cast("bigint").alias("n_features"),
                             weigh("runs").alias("weight"))
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: documents drawn are ranked from 1, others have null.

    Of the documents with MIN_WORDS words and more, ``percent`` in a hundred are drawn."""
    scored = store.write_table(score_documents(docs, target).withColumn("able", F.col("n_words") >= MIN_WORDS),
                               "importance_scores")
    wanted = scored.where("able").count() * percent // 100
    placed = number_rows(scored, F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("able") & (F.col("place") <= wanted), F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose doc_id was drawn, with all their columns."""
    drawn = rank_documents(docs.select("doc_id", "text"), target, percent).where(F.col("rank").isNotNull())
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
