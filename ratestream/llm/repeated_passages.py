"""Removing passages of words that an earlier document already has.

A word goes if it lies in a window of ``WINDOW`` words whose sequence also
starts in a document with a smaller id. Comparing every window of the corpus
would shuffle a row per word. Instead, only short anchors at *cover positions*
are compared first. The cover is a difference cover: for any two positions
there is a shift below the period that takes both to cover positions. So two
equal windows, wherever they stand in their documents, share an anchor at
which both documents were sampled, and only windows around a shared anchor are
extended to their full width and compared.

Odd input: null and empty texts have no words; texts shorter than a window
lose nothing; a passage repeated inside one document stays; an empty table
gives an empty result; rows without an id are left out. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.llm.arrays import Words, covered, found_in, least_by_key, slices, utf8
from ratestream.llm.tables import documents, held_elsewhere, in_blocks

WINDOW = 50
PERIOD = 31
COVER = np.isin(np.arange(PERIOD), (0, 1, 3, 8, 12, 18))
ANCHOR = WINDOW - PERIOD + 1

KEY_SCHEMA = "key long, block int, twice boolean"
WINDOW_SCHEMA = "key long, block int, doc_id long"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor at a cover position of its text."""
    at, hashes = words.windows(ANCHOR)
    take = COVER[(at - words.first[words.text_of[at]]) % PERIOD]
    return at[take], hashes[take].view(np.int64)


def _anchor_keys(table: pa.Table) -> pa.Table:
    found = [_anchors(Words(*utf8(part.column("text"))))[1] for part in slices(table)]
    keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
    block = np.full(len(keys), table["block"][0].as_py() if len(table) else 0, np.int32)
    return pa.table({"key": keys, "block": block, "twice": counts > 1})


def _candidates(part: pa.RecordBatch, shared: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a slice that hold a shared anchor: words, first word, hash, document id."""
    words = Words(*utf8(part.column("text")))
    at, keys = _anchors(words)
    hits = np.zeros(len(words.starts) + PERIOD + 1, np.int64)
    hits[at[found_in(keys, shared)] + 1] = 1
    hits = np.cumsum(hits)
    start, hashes = words.windows(WINDOW)
    take = hits[start + PERIOD] > hits[start]
    start, hashes = start[take], hashes[take].view(np.int64)
    return words, start, hashes, part.column("doc_id").to_numpy()[words.text_of[start]]


def _sorted_keys(table: pa.Table) -> np.ndarray:
    return np.sort(table["key"].to_numpy())


def _window_keys(docs: pa.Table, anchors: pa.Table) -> pa.Table:
    shared, keys, ids = _sorted_keys(anchors), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(shared):
        for part in slices(docs):
            _, _, hashes, doc = _candidates(part, shared)
            hashes, doc = least_by_key(hashes, doc)
            keys.append(hashes)
            ids.append(doc)
    keys, ids = least_by_key(np.concatenate(keys), np.concatenate(ids))
    return pa.table({"key": keys, "block": np.full(len(keys), docs["block"][0].as_py() if len(docs) else 0, np.int32), "doc_id": ids})


def _remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Answers hold the shared anchors (``whole`` false) and the windows that a smaller id in another block has."""
    whole = answers["whole"].to_numpy()
    keys = answers["key"].to_numpy()
    shared, earlier = np.sort(keys[~whole]), np.sort(keys[whole])
    seen = []
    if len(shared):
        for part in slices(docs):
            _, _, hashes, doc = _candidates(part, shared)
            seen.append(least_by_key(hashes, doc))
    own, least = least_by_key(*(np.concatenate(x) for x in zip(*seen))) if seen else (np.zeros(0, np.int64),) * 2
    rows = []
    for part in slices(docs):
        words, start, hashes, doc = _candidates(part, shared)
        gone = found_in(hashes, earlier)
        if len(own):
            gone |= least[np.searchsorted(own, hashes)] < doc
        removed = covered(start[gone], start[gone] + WINDOW, len(words.starts))
        n_removed = np.diff(np.append(0, np.cumsum(removed))[words.first])
        texts = part.column("text").to_pylist()
        for i, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), texts)):
            kept = (text or "").encode().split()
            if n_removed[i]:
                kept = compress(kept, ~removed[words.first[i] : words.first[i + 1]])
            kept = b" ".join(kept)
            rows.append((doc_id, int(words.first[i + 1] - words.first[i]), int(n_removed[i]), hashlib.sha256(kept).hexdigest(), kept.decode()))
    columns = list(zip(*rows)) or [[]] * 5
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's kept words (``kept_text``, joined by blanks), their SHA-256, and how many words went."""
    blocks = in_blocks(docs)
    texts = blocks.groupBy("block")
    anchors = held_elsewhere(texts.applyInArrow(_anchor_keys, KEY_SCHEMA))
    windows = texts.cogroup(anchors.groupBy("block")).applyInArrow(_window_keys, WINDOW_SCHEMA)
    first = F.min("doc_id").over(Window.partitionBy("key"))
    earlier = windows.select("block", "key", (first < F.col("doc_id")).alias("whole")).where("whole")
    answers = anchors.select("block", "key", F.lit(False).alias("whole")).unionByName(earlier)
    return texts.cogroup(answers.groupBy("block")).applyInArrow(_remove, RESULT_SCHEMA)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of what is kept."""
    return remove_repeated_passages(documents(spark, folder)).drop("kept_text")
