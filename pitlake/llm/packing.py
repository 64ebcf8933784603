"""Packing by powers of two: sequences that never cross a document and need no padding.

A document's token ids, closed by one end id, are cut into pieces whose lengths are powers of
two: as many of the full length as fit, then the binary digits of what is left. Each piece is a
sequence of its own. Pieces of one length share a bucket, from which a trainer draws batches of
equal sequences.

Null texts count as empty and give one piece that holds the end id. A repeated row is packed as
a document of its own. The work is one pass over the table, without a shuffle; a piece's
``sequence_id`` follows from its place in the input.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import for_texts

LENGTH = 1024
END_ID = 0
VOCABULARY = "byte_bpe_50k"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merging takes tiktoken time that grows with the square of a word's length.
LONG_WORD = re.compile(r"\S{1000}|\s{1000}")
#: The vocabulary's special token, which is one id wherever a text holds its name.
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def _fast(folder: str):
    import tiktoken

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _steady(folder: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """tiktoken and tokenizers give the same ids for this vocabulary; the first is four times as
    fast, the second knows the special token, holds up on endless words and is only loaded for these."""
    if SPECIAL in text or LONG_WORD.search(text):
        return _steady(folder).encode(text, add_special_tokens=False).ids
    return _fast(folder).encode_ordinary(text)


def piece_lengths(n: int, length: int = LENGTH) -> list[int]:
    """``n`` as full lengths and then falling powers of two."""
    rest = n % length
    return [length] * (n // length) + [1 << b for b in range(length.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    bucket`` and, if asked for, the ids themselves.

    ``length`` is a power of two. ``tokenizer_dir`` defaults to TOKENIZER_DIR on each worker."""
    fields = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", folder), END_ID], dtype="<u4")
                start = 0
                for n in piece_lengths(len(ids), length):
                    part = ids[start:start + n]
                    for column, value in zip(rows, (doc_id, start, n, zlib.crc32(part.tobytes()), len(ids), part)):
                        column.append(value)
                    start += n
            types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)

    out = for_texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, fields + ", ids array<int>" * with_ids)
    return out.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"),
                      F.log2("length").cast("int").alias("bucket"))
