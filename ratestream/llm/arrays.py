"""Vectorised text helpers for Arrow batches: words, hashes and slices of bounded size.

All positions are byte or word positions within one slice of texts; nothing
here knows about Spark. Hashes are 64-bit polynomial hashes over random byte
values, computed for every position at once from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below ``size``."""
    up, down = _powers(max(SLICE_BYTES * 2, 1 << int(size).bit_length()))
    return up[:size], down[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal contents give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` values from each position on; empty if there are fewer."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = prefix_hash(values)
    return mix((sums[width:] - sums[:-width]) * powers(len(sums))[1][: len(sums) - width])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, back to back, and where each begins; nulls count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``limit`` bytes of text, so work arrays stay small; a longer text stands alone."""
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        if not part.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(part.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        at = 0
        while at < part.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield part.slice(at, to - at)
            at = to


class Words:
    """The words of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``first`` is the index of each
    text's first word (with the total at its end), ``text_of`` the text of each
    word, ``hashes`` a hash of each word's bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        space = SPACE[data]
        size = len(data)
        edge = np.ones(size + 1, bool)
        edge[1:] = edge_after = np.append(space[:-1], True) if size else np.zeros(0, bool)
        edge[offsets] = True
        starts = np.flatnonzero(~space & edge[:-1])
        del edge_after
        edge = np.ones(size + 1, bool)
        edge[:-1] = space
        edge[offsets] = True
        self.starts, self.ends = starts, np.flatnonzero(~space & edge[1:]) + 1
        self.first = np.searchsorted(starts, offsets)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hashes = span_hash(prefix_hash(BYTE_VALUES[data]), self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words that lies in one text."""
        hashes = rolling_hash(self.hashes, width)
        at = np.flatnonzero(np.arange(len(hashes)) + width <= self.first[1:][self.text_of[: len(hashes)]])
        return at, hashes[at]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one span ``[start, end)``."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def least_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, each with its least value."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[new], values[new]


def found_in(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Which keys occur in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys
