"""Packing token sequences of fixed capacity with whole documents, certified by lower bounds.

Documents are tokenised once; only what exceeds a sequence is cut. The pieces are dealt
to blocks of bounded size, and each block is packed by best-fit decreasing: the longest
piece first, into the fullest sequence that still has room.

Dual feasible functions round lengths up or down so that whatever fits into a sequence
still fits after rounding. The sum of the rounded lengths is then a number of sequences
that no packing can stay below, and certifies a block that reaches it. A block with a gap
gives up all its sequences with room left, a certified one only its emptiest, which it may
have for lack of further documents. What was given up is dealt anew and packed again, in
fewer and fewer blocks, until its own bound is reached or a round saves nothing.

Odd input: a null or empty text is one piece with only the mark that ends a document. A
piece longer than the capacity is an error of the caller; ``token_pieces`` makes none. An
empty table gives no rows. Ids may be null or repeat. Columns of the pieces pass through.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm.arrays import slices
from ratestream.llm.bpe_codec import vocabulary_path
from ratestream.llm.tables import documents, stored
from ratestream.llm.token_counts import BLANKS, CONTROLS, REMEMBERED, VOCABULARY, PrefixCounter

CAPACITY = 4096
END = 1
BLOCK = 200_000  # pieces packed by one task
STEPS = 64  # rounding functions of the second kind

PLACES_SCHEMA = "item long, length long, sequence long, offset long, given_up boolean"


class WordIds(dict):
    """Token ids of single words, kept once they were needed."""

    def __init__(self, rules: PrefixCounter):
        self.symbols = rules.symbols
        self.model = rules.encoder.last

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.isascii() and word.isprintable()  # such bytes are their own symbols
        symbols = word if plain else "".join([self.symbols[b] for b in word.encode()])
        self[word] = ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return ids


class WordCodes(dict):
    """Token ids of a vocabulary that encodes word by word; as a mapping, the ids of strings between blanks seen before."""

    def __init__(self, path: str):
        self.rules = PrefixCounter(path)
        self.by_word = WordIds(self.rules)
        with open(path, encoding="utf-8") as file:
            self.special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}

    def __missing__(self, piece: str) -> bytes:
        words = [piece] if piece.isascii() and piece.isalpha() else self.rules.words.findall(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids = b"".join(map(self.by_word.__getitem__, words))
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        rules, ids = self.rules, []
        for part in rules.specials.split(text or "") if "<|" in (text or "") else [text or ""]:
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
            else:
                part = rules.normalize(part)
                ids += map(self.__getitem__, filter(None, BLANKS.split(part)) if CONTROLS.search(part) else part.split())
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_codes(path: str) -> WordCodes:
    """The codes of a vocabulary file, loaded once in each Python worker."""
    return WordCodes(path)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and the mark ``end``, cut into pieces that fit a sequence."""
    mark = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(path)
        for part in (p for batch in batches for p in slices(batch)):
            texts = [codes.encode(t) + mark for t in part.column("text").to_pylist()]
            cuts = [(row, at) for row, ids in enumerate(texts) for at in range(0, len(ids), 4 * capacity)]
            row, at = np.array(cuts, np.int64).T
            ids = [texts[r][a : a + 4 * capacity] for r, a in cuts]
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(row)),
                "piece": (at // (4 * capacity)).astype(np.int32),
                "start": at // 4,
                "length": np.array([len(x) // 4 for x in ids], np.int64),
                "ids": pa.array(ids, pa.binary()),
            })
        codes.clear()  # the worker lives on, and later steps need its memory
        codes.by_word.clear()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``counts[length]`` pieces of each length can stay below."""
    length = np.arange(capacity + 1)
    tokens = np.cumsum(counts * length)
    number = np.cumsum(counts)
    # For each limit up to half the capacity, longer pieces than capacity - limit fill a sequence and shorter ones than limit count nothing.
    limit = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - limit]
    best = int((whole - (-(tokens[capacity - limit] - tokens[limit - 1]) // capacity)).max(initial=-(-int(tokens[-1]) // capacity)))
    # Lengths rounded down to a step, in a scale with one step less, unless they are whole steps.
    for steps in range(1, STEPS):
        parts, rest = np.divmod((steps + 1) * length, capacity)
        rounded = np.where(rest, parts * capacity, steps * length)
        best = max(best, -(-int(counts @ rounded) // (steps * capacity)))
    return best


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given by falling length, and the room left in each sequence."""
    room, with_room = [], [[] for _ in range(capacity + 1)]
    has, sequence, offset = 0, [], []  # bit r of ``has``: some sequence has room for r more tokens
    for length in lengths:
        if fits := has >> length:
            left = (fits & -fits).bit_length() - 1
            number = with_room[length + left].pop()
            if not with_room[length + left]:
                has ^= 1 << (length + left)
        else:
            number, left = len(room), capacity - length
            room.append(capacity)
        sequence.append(number)
        offset.append(capacity - left - length)
        room[number] = left
        with_room[left].append(number)
        has |= 1 << left
    return np.array(sequence, np.int64), np.array(offset, np.int64), np.array(room, np.int64)


def _places(pieces: DataFrame, blocks: int, step: int, capacity: int) -> DataFrame:
    """Pieces (item, length) packed block by block, with those to exchange marked."""

    def pack(block: pa.Table) -> pa.Table:
        lengths, item = (block.column(c).to_numpy() for c in ("length", "item"))
        order = np.lexsort((item, -lengths))
        sequence, offset, room = best_fit_decreasing(lengths[order].tolist(), capacity)
        gap = len(room) > least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        given_up = (room > 0) & (gap | (np.arange(len(room)) == room.argmax()))
        number = (step << 56) + (block.column("block")[0].as_py() << 24) + sequence
        return pa.table({"item": item[order], "length": lengths[order], "sequence": number, "offset": offset, "given_up": given_up[sequence]})

    block = F.pmod(F.xxhash64("item", F.lit(step)), F.lit(blocks)).alias("block")
    return pieces.select("item", "length", block).groupBy("block").applyInArrow(pack, PLACES_SCHEMA)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, the place of each piece's ``length`` tokens; sequences have no holes."""
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    pool, placed, before, step = pieces.select("item", "length"), [], None, 0
    while True:
        blocks = -(-pool.count() // BLOCK)
        if not blocks:
            break
        places = stored(_places(pool, blocks, step, capacity), "places")
        used = places.where("offset = 0").count()
        if before and used >= before[1]:
            placed.append(before[0])
            break
        counts = np.zeros(capacity + 1, np.int64)
        for length, n in places.groupBy("length").count().collect():  # one row for each length up to the capacity
            counts[length] = n
        if blocks == 1 or used == least_sequences(counts, capacity):
            placed.append(places)
            break
        placed.append(places.where("not given_up"))
        exchanged = places.where("given_up")
        before = exchanged, exchanged.where("offset = 0").count()
        pool, step = exchanged.select("item", "length"), step + 1
    if not placed:
        return pieces.drop("item").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = reduce(DataFrame.unionByName, placed).select("item", F.col("sequence").alias("sequence_id"), "offset")
    return pieces.join(places, "item").drop("item")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of ``CAPACITY`` tokens: the place of each piece and a checksum of its ids."""
    pieces = token_pieces(documents(spark, folder), vocabulary_path(VOCABULARY))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
