"""Words and shingles of Arrow text columns as NumPy arrays.

Texts are worked on as UTF-8 bytes, many documents at a time, so no Python
code runs per word. Slices hold a few megabytes of text (or one longer
document), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_table(separators: bytes) -> np.ndarray:
    """A table from byte to lower-cased byte, with 0 for every separator."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words are runs of anything but ASCII white space.
BY_SPACE = byte_table(b"\x00 \t\n\x0b\x0c\r")
# Words are runs of ASCII letters, digits and all non-ASCII characters.
BY_LETTERS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], equal for equal runs wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some documents: byte spans in ``data``, a hash each, and where each document begins."""

    data: np.ndarray      # lower-cased bytes, separators 0
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # uint64
    first: np.ndarray     # index of the first word of each document, and the number of words

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words, by first word, and whether they stay inside one document."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        inside = np.zeros(n, bool)
        if n >= size:
            rolled = np.full(n - size + 1, size, np.uint64)
            for i in range(size):
                rolled = rolled * _STEP + self.hashes[i:n - size + 1 + i]
            out[:n - size + 1] = mix(rolled)
            inside[:] = np.arange(n) + size <= np.repeat(self.first[1:], np.diff(self.first))
        return out, inside

    def text(self, start: int, stop: int) -> str:
        """Words start to stop-1, lower-cased, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in
                         zip(self.starts[start:stop], self.ends[start:stop])).decode("utf-8", "replace")


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of documents that lie back to back in ``data`` at ``offsets``."""
    data = table[data]
    inside = data != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    begins[offsets[full]] = inside[offsets[full]]
    stops[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, run_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null is empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole, offsets.astype(np.int64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) of runs of rows of about ``size`` bytes."""
    if not len(texts):
        return
    data, offsets = flat(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_slices(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first row, last row + 1, words) of runs of rows."""
    for row, stop, data, offsets in slices(texts):
        yield row, stop, split_words(data, offsets, table)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one NumPy array per row."""
    ends = np.cumsum([0, *(len(a) for a in arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
