"""Words that repeat periodically inside a text, such as a stuck phrase, found with a suffix automaton.

A run is a stretch of words in which words ``period`` apart are equal, at least
``REPEATS`` periods and ``LEAST`` words long, that no neighbouring word continues.

The suffix automaton of the words has one state for all strings that end at the same
places; suffix links join the states to a tree. Words are appended one by one. The
suffixes of what was appended are a path to the tree's root, and each state on it
remembers where it ended last. Access in a link-cut tree recolours the path: it meets
one segment for each distinct last end, so a long path costs little. If a segment's
longest string is at least as long as the distance between its last and its new end,
both occurrences touch: a square, which the string's length extends to the left as far
as the period holds. It is reported where the next word breaks the period.

Only words that can lie in a run go through the automaton. In a run, every word but
those of the last period comes again within a period, so a stretch of words that come
again within a third of its length surrounds each run. This is exact, and leaves out
nearly all ordinary text.

Odd input: a null or empty text has no runs and an empty collapsed text. Very long texts
are handled whole; memory grows with the longest stretch that repeats. Rows are neither
joined nor sorted, so repeated ids and null ids pass through. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream.llm.arrays import Words, covered, mix, slices, utf8

REPEATS = 4
LEAST = 6

RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of each prefix; state 0 is the empty string."""
    link, length, following = [-1], [0], [{}]
    ends, last = [], 0
    for symbol in symbols:
        new, at = len(link), last
        link.append(0)
        length.append(length[last] + 1)
        following.append({})
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] > length[at] + 1:
                split = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                following.append(dict(following[target]))
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = split
                    at = link[at]
                link[target] = target = split
            link[new] = target
        ends.append(new)
        last = new
    return link, length, ends


class LastEnds:
    """Where the strings of each state ended last, kept for whole paths of the suffix-link tree.

    A link-cut tree: each path is a splay tree ordered by depth, and the last end is
    stored once, at the top of its splay tree.
    """

    def __init__(self, link: list[int]):
        self.parent = [max(0, p) for p in link]
        self.left = [0] * len(link)
        self.right = [0] * len(link)
        self.last = [-1] * len(link)

    def _raise(self, x: int) -> None:
        """Splay a state to the top of its path's tree."""
        parent, left, right, last = self.parent, self.left, self.right, self.last

        def rotate(x: int) -> None:
            p = parent[x]
            g = parent[p]
            if left[g] == p and g:
                left[g] = x
            elif right[g] == p and g:
                right[g] = x
            else:
                last[x] = last[p]
            if left[p] == x:
                left[p], right[x], moved = right[x], p, right[x]
            else:
                right[p], left[x], moved = left[x], p, left[x]
            if moved:
                parent[moved] = p
            parent[p], parent[x] = x, g

        while (p := parent[x]) and (left[p] == x or right[p] == x):
            g = parent[p]
            if g and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
            rotate(x)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Give the path from a state to the root a new last end; returns (deepest state, last end before) of each segment it met."""
        parent, right, last = self.parent, self.right, self.last
        segments, below = [], 0
        while state:
            self._raise(state)
            segments.append((state, last[state]))
            if right[state]:
                last[right[state]] = last[state]
            right[state] = below
            below, state = state, parent[state]
        last[below] = end
        return segments


def runs_of(symbols: list[int], after: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a list of words given as numbers; ``after`` is the word behind the list."""
    link, length, states = suffix_automaton(symbols)
    ends, found = LastEnds(link), []
    following = [*symbols[1:], after]
    for end, state in enumerate(states):
        for deepest, before in ends.access(state, end):
            period = end - before
            size = length[deepest] + period
            if before >= 0 and size >= max(LEAST, REPEATS * period) and following[end] != symbols[end + 1 - period]:
                found.append((end + 1 - size, size, period))
    return found


def repeating_stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each stretch that can hold a run; equal words of one text have equal keys."""
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    ahead = np.zeros(len(keys), np.int64)
    ahead[order[again]] = order[again + 1] - order[again]
    at = np.flatnonzero(ahead)
    while True:
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        sizes = np.diff(np.append(first, len(at)))
        size = np.repeat(sizes, sizes)
        keep = (size >= LEAST - 1) & ((REPEATS - 1) * ahead[at] <= size)
        if keep.all():
            return at[first], at[first] + sizes + sizes // (REPEATS - 1)
        at = at[keep]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        data, offsets = utf8(part.column("text"))
        words = Words(data, offsets)
        found = set()
        of = words.text_of.astype(np.uint64)
        for start, end in zip(*repeating_stretches(mix(words.hashes + of * np.uint64(0x9E3779B97F4A7C15)))):
            limit = words.first[words.text_of[start] + 1]
            end = min(end, limit)
            symbols = np.unique(words.hashes[start : end + (end < limit)], return_inverse=True)[1].tolist()
            after = symbols.pop() if end < limit else None
            found.update((int(start) + at, size, period) for at, size, period in runs_of(symbols, after))
        runs = np.array(sorted(found), np.int64).reshape(-1, 3)
        dropped = covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words.hashes))
        text = data.tobytes()
        collapsed = [b" ".join(text[i:j].split()) for i, j in zip(offsets.tolist(), offsets[1:].tolist())]
        of_run = words.text_of[runs[:, 0]]
        for row in np.unique(of_run).tolist():
            kept = (~dropped[words.first[row] : words.first[row + 1]]).tolist()
            collapsed[row] = b" ".join([w for w, k in zip(collapsed[row].split(b" "), kept) if k])
        columns = [runs[:, 0] - words.first[of_run], runs[:, 1], runs[:, 2]]
        ends = np.searchsorted(of_run, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.record_batch({
            "doc_id": part.column("doc_id"),
            "runs": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
        })


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): each text's runs by start and period, and its words, single-spaced, with one period left of each run."""
    return docs.select("doc_id", "text").mapInArrow(_runs, RUNS_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic_runs(docs).select("doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
