"""Document fingerprints that tell which passages two versions do not share.

A text is cut into passages at line ends and at word gaps chosen by the letters before them, so
that an edit only changes the passages it touches. A passage that stands in the text again counts
again: its digest is made with the number of times it came before. The digests go into an
invertible Bloom lookup sketch: each is added to three cells, which keep a count, the xor of
digests and the xor of their checks. Subtracting two sketches cancels what both hold; peeling
cells that are left with a single digest recovers the rest. If a difference is too large for the
sketch, both are made anew at twice the size until it peels, so the likeness is always exact for
the passages, repeats included: shared over all.

The fingerprint is the smallest sketch in base64, equal for equal texts. Null texts count as
empty; two empty texts are alike (1.0), an empty and another are not (0.0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pitlake.llm.batches import for_texts

CELLS = 24
PASSAGE_WORDS = 8  # on average
COPIES = 3
SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
IN_MEMORY = 1 << 19  # cells subtracted at once
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def passages(text: bytes) -> np.ndarray:
    """64-bit digests of a text's passages and their repeats, all distinct, in order of value."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    b = np.frombuffer(text, dtype=np.uint8)
    gaps = np.flatnonzero(SPACE[b])
    mark = np.zeros(len(gaps), dtype=np.int64)
    for back, factor in ((1, 7), (2, 31), (3, 113)):
        mark += b[np.maximum(gaps - back, 0)].astype(np.int64) * factor
    cuts = gaps[(b[gaps] == 10) | (mark % PASSAGE_WORDS == 0)].tolist()
    parts = filter(None, (text[i:j].strip() for i, j in zip([0, *cuts], [*cuts, len(text)])))
    digests = np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64))
    before = (np.arange(len(digests)) - np.searchsorted(digests, digests)).astype(np.uint64)
    return np.sort(np.where(before > 0, _mix(digests + before * SALTS[0]), digests))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def _places(row: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, in as many parts of its row's sketch."""
    part = cells // COPIES
    return np.stack([row * cells + i * part + (_mix(digest ^ SALTS[i]) % np.uint64(part)).astype(np.int64)
                     for i in range(COPIES)])


class Sketches:
    """One sketch per row, side by side in flat arrays."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * cells, dtype=np.int32)
        self.digest = np.zeros(rows * cells, dtype=np.uint64)
        self.check = np.zeros(rows * cells, dtype=np.uint64)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        check = _mix(digest)
        for at in _places(row, digest, self.cells):
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.digest, at, digest)
            np.bitwise_xor.at(self.check, at, check)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.digest ^= other.digest
        self.check ^= other.check

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out what can be recovered: rows and digests found; and rows not emptied."""
        rows, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        look = np.flatnonzero(self.count)
        while len(look):
            pure = look[(np.abs(self.count[look]) == 1) & (self.check[look] == _mix(self.digest[look]))]
            if not len(pure):
                break
            found = np.stack([(pure // self.cells).astype(np.uint64), self.digest[pure]])
            _, first = np.unique(found, axis=1, return_index=True)
            row, digest, sign = pure[first] // self.cells, self.digest[pure[first]], self.count[pure[first]]
            self.add(row, digest, -sign)
            rows.append(row)
            digests.append(digest)
            look = np.unique(_places(row, digest, self.cells))
        left = np.unique(np.flatnonzero((self.count != 0) | (self.digest != 0)) // self.cells)
        return np.concatenate(rows), np.concatenate(digests), left

    def texts(self) -> list[str]:
        packed = np.zeros(len(self.count), dtype=[("n", "<i4"), ("digest", "<u8"), ("check", "<u4")])
        packed["n"], packed["digest"], packed["check"] = self.count, self.digest, self.check & np.uint64(0xFFFFFFFF)
        size = self.cells * packed.itemsize
        data = packed.tobytes()
        return [base64.b64encode(data[i:i + size]).decode() for i in range(0, len(data), size)]


def sketch(sets: list[np.ndarray], cells: int) -> Sketches:
    made = Sketches(len(sets), cells)
    if sets:
        made.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets))
    return made


def differing(a: list[np.ndarray], b: list[np.ndarray], cells: int = CELLS) -> list[np.ndarray]:
    """For each pair of passage sets, the digests only one of the two holds."""
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(a)
    todo = np.arange(len(a))
    while len(todo):
        failed = []
        step = max(1, IN_MEMORY // cells)
        for i in range(0, len(todo), step):
            part = todo[i:i + step]
            left = sketch([a[k] for k in part], cells)
            left.subtract(sketch([b[k] for k in part], cells))
            row, digest, stuck = left.peel()
            order = np.argsort(row, kind="stable")
            found = np.split(digest[order], np.searchsorted(row[order], np.arange(1, len(part))))
            for k, d in zip(part, found):
                out[k] = d
            failed.append(part[stuck])
        todo, cells = np.concatenate(failed), cells * 2
    return out


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shared passages over all passages of each pair."""
    both = np.array([len(x) + len(y) for x, y in zip(a, b)], dtype=float)
    apart = np.array([len(d) for d in differing(a, b)], dtype=float)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compares each ``text`` with an ``edited`` version of it and with another text, ``other``.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, n_differing``: near_ columns are the likeness to the edited and the other text,
    n_differing the number of passages recovered between text and edited version."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "n_differing"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                text, edited, other = ([(x or "").encode("utf-8", "surrogatepass") for x in part.column(i).to_pylist()]
                                       for i in (1, 2, 3))
                a, b, c = ([passages(t) for t in texts] for texts in (text, edited, other))
                apart = np.array([len(d) for d in differing(a, b)], dtype=np.int64)
                both = np.array([len(x) + len(y) for x, y in zip(a, b)])
                near = np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(t.decode("utf-8", "surrogatepass")) for t in text], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in edited]), pa.array(sketch(a, CELLS).texts()),
                    pa.array(sketch(b, CELLS).texts()), pa.array(near), pa.array(likeness(a, c)), pa.array(apart)], names)

    kind = versions.schema["doc_id"].dataType.simpleString()
    return for_texts(versions).select("doc_id", "text", "edited", "other").mapInArrow(
        compare, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, n_differing bigint")
