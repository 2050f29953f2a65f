"""Vectorised word splitting and hashing over Arrow string columns.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  Hashes are computed with numpy over whole blocks of text, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        _tables[:] = [_powers(_BASE, max(n, BLOCK_BYTES)), _powers(_INVERSE, max(n, BLOCK_BYTES))]
    return _tables[0], _tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Block:
    """Consecutive rows of a text column with their words (or other spans)."""

    row: int              # first row of the block
    rows: int
    data: np.ndarray      # UTF-8 bytes of the rows, one after another
    starts: np.ndarray    # byte position of each word in ``data``
    ends: np.ndarray
    hashes: np.ndarray    # 64-bit hash of each word
    doc: np.ndarray       # row of each word, counted from ``row``
    first: np.ndarray     # number of words before each row, and the total at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; long inputs go piece by piece, cut between spans."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        stop = ends[to - 1]
        power, inverse = _power_tables(int(stop - begin) + 1)
        total = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[begin:stop]] * power[:stop - begin], out=total[1:])
        a, b = starts[at:to] - begin, ends[at:to] - begin
        out[at:to] = (total[b] - total[a]) * inverse[a]
        at = to
    return mix(out)


# Classes of bytes: white space is 0, and a span never mixes two classes.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# Letters and digits (with every non-ASCII byte) apart from runs of punctuation.
TERMS = WORDS.copy()
TERMS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2


def blocks(texts: pa.Array, lower: bool = False, classes: np.ndarray = WORDS, pieces: bool = False) -> Iterator[Block]:
    """The rows of a string column without nulls, in blocks of about one megabyte (or one longer text).

    With ``pieces``, spans cover every byte: a word with the white space before
    it, and white space that ends a row as a span of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        to = min(to, n)
        data = everything[offsets[row]:offsets[to]]
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        bounds = offsets[row:to + 1] - offsets[row]
        kind = classes[data]
        inside = kind != 0
        # A row starts and ends words even where its neighbour has no white space.
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1] & (kind[1:] == kind[:-1])
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        after = np.zeros(len(data), bool)
        after[:-1] = before[1:]
        last = inside & (~after | cut[1:])
        if pieces:
            last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        ends = np.flatnonzero(last) + 1
        if pieces:
            starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        first = np.searchsorted(starts, bounds)
        doc = np.repeat(np.arange(to - row), np.diff(first))
        yield Block(row, to - row, data, starts, ends, _hash_spans(data, starts, ends), doc, first)
        row = to


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; callers drop those that cross a row."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= _STEP
        out += hashes[i:i + count]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    for block in blocks(texts, lower=True):
        grams = windows(block.hashes, size)
        for i in range(block.rows):
            a, b = block.first[i], block.first[i + 1]
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            elif b > a:
                yield windows(block.hashes[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
