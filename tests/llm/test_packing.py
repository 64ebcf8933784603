"""Packing against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from pitlake.llm import packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_every_id_in_one_piece(docs_of, words):
    from tokenizers import Tokenizer
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a", words(3000), words(3000), "x" * 30000, " " * 5000, "é\U0001F600 \n\n 12,5", "y " * 2047,
             "An end <|endoftext|> in the middle"]
    got = packing.pack(docs_of(texts), with_ids=True).collect()
    assert len({r.sequence_id for r in got}) == len(got) and all(r.offset == 0 for r in got)
    for i, text in enumerate(texts):
        ids = tok.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == ids
        assert all(r.doc_tokens == len(ids) and r.length & (r.length - 1) == 0 and r.length == len(r.ids) <= 1024
                   and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)


def test_empty(docs_of):
    assert packing.pack(docs_of([])).count() == 0
