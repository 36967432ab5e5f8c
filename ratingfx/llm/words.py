"""Words of many texts at once, as 64-bit codes in numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. The code of a word is a polynomial of its bytes modulo
2^64, so all words of a block of texts are coded with a few array passes
instead of one Python call per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Tells for each byte whether it belongs to a word.
_INSIDE = bytes(byte != 32 and not 9 <= byte < 14 for byte in range(256))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + (1 << 16)), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes whose every bit depends on every input bit (a bijection)."""
    x = codes ^ (codes >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts: ``codes[first[i]:first[i + 1]]`` are
    those of text i; ``data[starts[j]:ends[j]]`` are the bytes of word j."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def text_of(self, j: int) -> str:
        return self.data[self.starts[j]:self.ends[j]].tobytes().decode("utf-8", "replace")


def words_of(texts: list[str | None], lower: bool = True) -> Words:
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join([b"", *raw, b""])
    if lower:
        joined = joined.lower()
    data, inside = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_INSIDE), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.add(data, 1, dtype=np.uint64)
    sums *= _power_table(_BASE, len(data))
    np.cumsum(sums, out=sums)
    codes = (sums[ends - 1] - sums[starts - 1]) * _power_table(_INVERSE, len(data))[starts]
    text_starts = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return Words(data, starts, ends, mixed(codes), np.searchsorted(starts, text_starts))


def in_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text each, which keeps
    a task's memory small; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def shingle_codes(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A code for each run of ``width`` words of each text, and where each
    text's codes begin. A text of fewer words has one code for them all; one
    without words has none."""
    n = np.diff(words.first)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = len(words.codes)
    runs = np.zeros(max(0, total - width + 1), np.uint64)
    for k in range(width):
        runs += words.codes[k:k + len(runs)] * factors[k]
    counts = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) + np.repeat(words.first[:-1] - begins[:-1], counts)
    out = np.empty(len(at), np.uint64)
    fits = at < len(runs)
    out[fits] = runs[at[fits]]
    for i in np.flatnonzero((n > 0) & (n < width)):
        own = words.codes[words.first[i]:words.first[i + 1]]
        out[begins[i]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(out), begins
