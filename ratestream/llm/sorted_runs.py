"""Front-coded runs of sorted byte strings, and merging them without reading known prefixes again.

A run keeps, for each string, how many bytes it shares with the string before
it and only the bytes after those. While runs are merged, each head remembers
how many bytes it shares with the last string put out, so two heads are
compared byte by byte only from there on, and only when these counts are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes two strings share, given that the first ``known`` are equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, tail lengths (both as 16-bit integers) and tails of sorted strings."""
    shared = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    tails = [s[n:] for s, n in zip(strings, shared)]
    return np.array(shared, np.uint16).tobytes(), np.array([*map(len, tails)], np.uint16).tobytes(), b"".join(tails)


def decode(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a run, each with the length it shares with the one before."""
    text, at = b"", 0
    for known, size in zip(np.frombuffer(shared, np.uint16).tolist(), np.frombuffer(sizes, np.uint16).tolist()):
        text = text[:known] + tails[at : at + size]
        at += size
        yield known, text


def merge(runs: Iterable[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree.

    Yields, in sorted order, the number of the run that the next string comes
    from and the length it shares with the string before it in that order.
    """
    runs = list(runs)
    size = max(1, len(runs))
    heads: list[bytes | None] = [None] * size
    known = [0] * size
    for i, run in enumerate(runs):
        known[i], heads[i] = next(run, (0, None))

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; ended runs lose."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = common_prefix(x, y, known[a])
        if x[same : same + 1] <= y[same : same + 1]:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    winners = [0] * size + list(range(size))
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield best, known[best]
        known[best], heads[best] = next(runs[best], (0, None))
        node = (best + size) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2
