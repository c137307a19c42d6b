"""Removing long byte strings that stand earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further ahead in the same one. Sorting every
suffix of the corpus would show all repeats side by side, at many times the
corpus in shuffled data. Here only *anchor* suffixes are sorted. Every window of
``LENGTH`` bytes has one anchor, the place of the least hash of ``GRAM`` bytes in
it, so equal windows have their anchors at the same offset, and neighbouring
windows mostly share theirs.

1. Anchors whose gram stands nowhere else are dropped.
2. Each block of documents sorts its remaining anchor suffixes and sends them
   out as front-coded runs; of equal ones in a block only the earliest is sent.
3. Runs are merged with a loser tree that never compares known prefixes again.
   Suffixes that share enough bytes are neighbours then; the bytes ahead of
   their anchors decide which windows are equal, and all but the earliest go.

Odd input: null and empty texts have no bytes; texts shorter than ``LENGTH`` lose
nothing; an empty table gives an empty result; rows without an id are left out. Extra columns
are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratestream.llm.arrays import BASE, BYTE_VALUES, covered, found_in, mix, rolling_hash, slices, utf8
from ratestream.llm.sorted_runs import decode, front_code, merge
from ratestream.llm.tables import documents, held_elsewhere, in_blocks, shuffle_partitions

LENGTH = 100
GRAM = 32
OFFSETS = LENGTH - GRAM + 1

KEY_SCHEMA = "key long, block int, twice boolean"
RUN_SCHEMA = "bin int, block int, shared binary, sizes binary, tails binary, aheads binary, doc_ids binary, anchors binary, spans binary"
SPAN_SCHEMA = "block int, doc_id long, first long, last long"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


class Anchors:
    """The anchors of a slice of texts: position, gram hash, text, and the first and last window that has each."""

    def __init__(self, part: pa.RecordBatch):
        self.data, self.offsets = utf8(part.column("text"))
        grams = rolling_hash(BYTE_VALUES[self.data], GRAM)
        bits = np.uint64(len(grams).bit_length())
        least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < OFFSETS and len(least):
            step = min(width, OFFSETS - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        sizes = np.diff(self.offsets)
        last_start = np.repeat(self.offsets[1:] - LENGTH, sizes)[: len(least)]
        starts = np.flatnonzero(np.arange(len(least)) <= last_start)
        anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.at = anchor[new]
        self.first = starts[new]
        self.last = starts[np.append(new[1:], len(starts))[: len(new)] - 1]
        self.keys = grams[self.at].view(np.int64)
        self.text_of = np.searchsorted(self.offsets, self.at, "right") - 1


def _block(table: pa.Table) -> int:
    return table["block"][0].as_py() if len(table) else 0


def _gram_keys(docs: pa.Table) -> pa.Table:
    keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *(Anchors(part).keys for part in slices(docs))]), return_counts=True)
    return pa.table({"key": keys, "block": np.full(len(keys), _block(docs), np.int32), "twice": counts > 1})


def _joined_spans(spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Runs of window starts (document, first, last) with neighbouring runs made one."""
    joined: list[list[int]] = []
    for doc, first, last in sorted(spans):
        if joined and joined[-1][0] == doc and first <= joined[-1][2] + 1:
            joined[-1][2] = max(last, joined[-1][2])
        else:
            joined.append([doc, first, last])
    return np.array(joined, np.int64).reshape(-1, 3)


def _sorted_suffixes(bins: int):
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        """One front-coded run for each bin, and the windows whose equal stands earlier in this block."""
        keys = np.sort(shared["key"].to_numpy())
        earliest: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
        repeats = []
        for part in slices(docs.sort_by("doc_id")) if len(keys) else ():
            a = Anchors(part)
            take = np.flatnonzero(found_in(a.keys, keys))
            data = a.data.tobytes()
            begins = a.offsets[a.text_of[take]]
            where = zip(a.keys[take].tolist(), part.column("doc_id").to_numpy()[a.text_of[take]].tolist(), begins.tolist(), a.at[take].tolist(), a.first[take].tolist(), a.last[take].tolist())
            for key, doc, begin, at, first, last in where:
                suffix = data[at : last + LENGTH], data[first:at]
                if suffix in earliest:
                    repeats.append((doc, first - begin, last - begin))
                else:
                    earliest[suffix] = key % bins, doc, at - begin
        rows: dict[int, list] = {_block(docs) % bins: []}
        for (suffix, ahead), (to, doc, at) in earliest.items():
            rows.setdefault(to, []).append((suffix, ahead, doc, at))
        spans, out = _joined_spans(repeats).tobytes(), []
        for to, found in rows.items():
            found.sort()
            suffixes, aheads, ids, at = zip(*found) if found else ((),) * 4
            ahead = b"".join(x[::-1].ljust(OFFSETS, b"\0") + bytes([len(x)]) for x in aheads)
            out.append((to, _block(docs), *front_code(list(suffixes)), ahead, np.array(ids, np.int64).tobytes(), np.array(at, np.int64).tobytes(), spans))
            spans = b""
        types = (pa.int32(), pa.int32(), *(pa.binary(),) * 7)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[x.split()[0] for x in RUN_SCHEMA.split(", ")])

    return run


def _later_windows(shared: np.ndarray, sizes: np.ndarray, aheads: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For suffixes in sorted order and each offset of a window ahead of its anchor: does an earlier suffix have an equal window?

    ``order`` lists the suffixes by document and position.
    """
    later = np.zeros((len(shared), OFFSETS + 2), np.int8)
    hashes = np.zeros(len(shared), np.uint64)
    for offset in range(OFFSETS):
        if offset:
            hashes = mix(hashes * np.uint64(BASE) + BYTE_VALUES[aheads[:, offset - 1]])
        has = order[((LENGTH - offset <= sizes) & (offset <= aheads[:, -1]))[order]]
        same_suffix = np.cumsum(shared < LENGTH - offset).astype(np.uint64)
        _, first = np.unique(mix(hashes[has] + same_suffix[has] * np.uint64(BASE)), return_index=True)
        later[has, offset + 1] = 1
        later[has[first], offset + 1] = 0
    return later


def _merged(runs: pa.Table) -> pa.Table:
    """The windows of all runs of a bin that have an equal one earlier, as runs of window starts."""
    spans = np.frombuffer(b"".join(runs["spans"].to_pylist()), np.int64).reshape(-1, 3)
    passed = np.repeat(runs["block"].to_numpy(), [len(x) // 24 for x in runs["spans"].to_pylist()])
    counts = np.array([len(x) // 8 for x in runs["anchors"].to_pylist()])
    tree = merge(decode(*run) for run in zip(*(runs[c].to_pylist() for c in ("shared", "sizes", "tails"))))
    order = np.fromiter((x for pair in tree for x in pair), np.int64).reshape(-1, 2)
    source, shared = order[:, 0], order[:, 1]
    # The strings of one run come out in their own order.
    by_source = np.argsort(source, kind="stable")
    row = np.empty(len(order), np.int64)
    row[by_source] = np.arange(len(order))
    flat = lambda column, kind: np.frombuffer(b"".join(runs[column].to_pylist()), kind)
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(a, np.uint16).astype(np.int64) + np.frombuffer(b, np.uint16) for a, b in zip(runs["shared"].to_pylist(), runs["sizes"].to_pylist()))])[row]
    doc, at = flat("doc_ids", np.int64)[row], flat("anchors", np.int64)[row]
    later = _later_windows(shared, sizes, flat("aheads", np.uint8).reshape(-1, OFFSETS + 1)[row], np.lexsort((at, doc)))
    edges = np.diff(later, axis=1)
    which, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1]
    block = np.repeat(runs["block"].to_numpy(), counts)[row]
    return pa.table({
        "block": np.concatenate([passed, block[which]]).astype(np.int32),
        "doc_id": np.concatenate([spans[:, 0], doc[which]]),
        "first": np.concatenate([spans[:, 1], at[which] - high + 1]),
        "last": np.concatenate([spans[:, 2], at[which] - low]),
    })


def _remove(docs: pa.Table, spans: pa.Table) -> pa.Table:
    spans = spans.sort_by("doc_id")
    of, first, last = (spans[c].to_numpy() for c in ("doc_id", "first", "last"))
    rows = []
    for part in slices(docs):
        data, offsets = utf8(part.column("text"))
        ids = part.column("doc_id").to_numpy()
        low, high = np.searchsorted(of, ids), np.searchsorted(of, ids, "right")
        take = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange(np.sum(high - low))
        begin = np.repeat(offsets[:-1], high - low)
        inside = last[take] + LENGTH <= np.repeat(np.diff(offsets), high - low)  # not so for another text under the same id
        begin, take = begin[inside], take[inside]
        removed = covered(begin + first[take], begin + last[take] + LENGTH, len(data))
        before = np.append(False, removed)[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        gone, runs = (np.append(0, np.cumsum(x))[offsets] for x in (removed, removed & ~before))
        for i, doc_id in enumerate(ids.tolist()):
            text = data[offsets[i] : offsets[i + 1]]
            kept = (text[~removed[offsets[i] : offsets[i + 1]]] if high[i] > low[i] else text).tobytes()
            rows.append((doc_id, len(text), int(gone[i + 1] - gone[i]), int(runs[i + 1] - runs[i]), hashlib.sha256(kept).hexdigest(), kept))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document's remaining bytes (``kept``), their SHA-256, and how many bytes went in how many runs."""
    blocks = in_blocks(docs)
    texts = blocks.groupBy("block")
    grams = held_elsewhere(texts.applyInArrow(_gram_keys, KEY_SCHEMA))
    bins = shuffle_partitions(docs.sparkSession)
    runs = texts.cogroup(grams.groupBy("block")).applyInArrow(_sorted_suffixes(bins), RUN_SCHEMA)
    spans = runs.groupBy("bin").applyInArrow(_merged, SPAN_SCHEMA)
    return texts.cogroup(spans.groupBy("block")).applyInArrow(_remove, RESULT_SCHEMA)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of earlier text, runs removed, and a digest of what is kept."""
    return remove_repeated_strings(documents(spark, folder)).drop("kept")
