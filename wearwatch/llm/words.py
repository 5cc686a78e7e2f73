"""Vectorised words, hashes and word windows over Arrow batches of texts.

A word is a run of bytes other than space and the ASCII controls 0x09 to 0x0D. All
functions work on the joined UTF-8 bytes of many texts at once, so no Python string is
built per word. Hashes have 64 bits: two different windows share one with a chance of about
n * n / 2**65 among n windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x5851F42D4C957F2D
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BYTE_BASE), ("down", pow(_BYTE_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of several texts in reading order.

    start, end: byte range in `data`; doc: index of the text; hash: 64-bit word hash;
    first: index of each text's first word, with the number of words at the end.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a text column and the offset of each text; null reads as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), at + rows, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of a column; `lower` folds A-Z first."""
    data, offsets = text_buffers(column)
    if lower:
        data = _LOWER[data]
    size = len(data)
    space = _SPACE[data]
    before = np.ones(size + 1, dtype=bool)
    before[1:] = space
    before[offsets] = True
    inside = ~space
    start = np.flatnonzero(inside & before[:size])
    after = np.ones(size + 1, dtype=bool)
    after[:size] = space
    after[offsets] = True
    end = np.flatnonzero(inside & after[1:]) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, doc, span_hashes(data, start, end), first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` words inside one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    code = words.hash[:n].copy()
    for step in range(1, size):
        code *= WORD_BASE
        code += words.hash[step : step + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return at, mix(code[at])


def covered(n_words: int, at: np.ndarray, size: int) -> np.ndarray:
    """Mask of the words that lie in a window starting at one of `at`."""
    change = np.zeros(n_words + 1, dtype=np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(at + size, n_words), -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of per-word (or per-byte) values for each text."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space, as an Arrow string column."""
    size = len(words.data)
    start, end, doc = words.start[keep], words.end[keep], words.doc[keep]
    inner = np.zeros(len(start), dtype=bool)
    inner[:-1] = doc[1:] == doc[:-1]
    data = words.data.copy()
    data[end[inner]] = 0x20
    step = np.zeros(size + 2, dtype=np.int8)
    step[start] += 1
    step[end + inner] -= 1
    mask = np.cumsum(step[:size], dtype=np.int8).astype(bool)
    offsets = np.zeros(size + 1, dtype=np.int64)
    np.cumsum(mask, out=offsets[1:])
    offsets = offsets[words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[mask])
    ).cast(pa.string())


def in_text(doc: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal codes of the same text."""
    return code ^ mix(doc.astype(np.uint64) + np.uint64(1))


def repeated(codes: np.ndarray) -> np.ndarray:
    """Mask of the values that occur twice or more."""
    order = np.argsort(codes)
    same = np.diff(codes[order]) == 0
    mask = np.zeros(len(codes), dtype=bool)
    mask[order[1:]] |= same
    mask[order[:-1]] |= same
    return mask
