"""Token sequences of equal length in a random training order, stored for sequential and resumable reads.

Texts are encoded and packed into sequences; each gets a number from its task's
share of the total. A keyed Feistel network over the next power of four permutes
these numbers, and a result beyond the total goes through it again until it is
within (cycle-walking). So every sequence has its own slot in the global order,
without a sort key to draw or a table of places to keep.

Slots are written in ranges of ``PER_SHARD``: record i of shard s is slot
``s * PER_SHARD + i``, and every record has the same size. A reader that stopped at a
slot opens its shard, skips to the record and goes on.

Odd input: null and empty texts add only the mark that ends a text; the last
sequence of each task is filled up with that mark; an empty table gives no
sequences. Extra columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.llm.arrays import mix, slices
from ratestream.llm.bpe_codec import REMEMBERED, VOCABULARY, Encoder, byte_symbols, vocabulary_path
from ratestream.llm.tables import documents, stored
from ratestream.session import run_folder

LENGTH = 2048
PER_SHARD = 8192
ROUNDS = 4
END = "<|endoftext|>"

# Plain text is ASCII and the accented letters U+00C0 to U+00FF, in UTF-8, without the signs U+00D7 and U+00F7.
ACCENTED = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"
WORD = re.compile(rb" ?(?:[A-Za-z]+|%s)+" % ACCENTED)
PLAIN = re.compile(rb"(?:[\x00-\x7f]+|%s)*" % ACCENTED)
# What byte-level vocabularies split it into: shortened words, and letters, digits or signs with the blank before them.
PLAIN_PARTS = re.compile(rb"'(?:[stmd]|re|ve|ll)| ?(?:[A-Za-z]|%s)+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+|\s+(?!\S)|\s+" % ACCENTED)

SHARD_SCHEMA = "slot long, n_tokens int, tokens binary, shard long"


class PartEncoder(Encoder):
    """The encoder, which splits new pieces of plain text itself and also keeps the ids of their parts.

    Most new pieces are single words, which need no splitting.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.model = self.tokenizer.model
        self.symbols = "".join(byte_symbols())
        self.parts: dict[bytes, bytes] = {}

    def tokens(self, part: bytes) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(charmap_decode(part, "strict", self.symbols)[0])]).tobytes()

    def part(self, part: bytes) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        self.parts[part] = ids = self.tokens(part)
        return ids

    def __missing__(self, piece: bytes) -> bytes:
        if WORD.fullmatch(piece):
            ids = self.tokens(piece)
        elif b"<|" in piece or not PLAIN.fullmatch(piece):  # other scripts, or the string of a special token
            return super().__missing__(piece)
        else:
            known = self.parts
            ids = b"".join([known.get(part) or self.part(part) for part in PLAIN_PARTS.findall(piece)])
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> PartEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return PartEncoder(path)


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Each number below ``total`` goes to its own place below ``total``."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for step in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + step) * 0x9E3779B97F4A7C15 % 2**64)) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def sequences(docs: DataFrame, path: str) -> DataFrame:
    """(task, number, n_tokens, tokens): the packed texts of each task; tokens are 16-bit integers, n_tokens leaves out the filling."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(path)
        end = codes.tokenizer.token_to_id(END)
        if codes.size > 1 << 16:
            raise ValueError("the vocabulary has more ids than 16 bits can hold")
        task, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")

        def rows(tokens: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
            data = [row.tobytes() for row in tokens.reshape(-1, LENGTH)]
            return pa.record_batch({"task": np.full(len(data), task, np.int32), "number": number + np.arange(len(data)), "n_tokens": sizes.astype(np.int32), "tokens": pa.array(data, pa.binary())})

        mark = np.array([end], "<u4").tobytes()
        for part in (p for batch in batches for p in slices(batch)):
            ids = np.frombuffer(mark.join([*codes.encode(part.column("text")), b""]), "<u4").astype("<u2")
            rest = np.append(rest, ids)
            whole = len(rest) // LENGTH
            if whole:
                yield rows(rest[: whole * LENGTH], np.full(whole, LENGTH))
                number, rest = number + whole, rest[whole * LENGTH :]
        codes.clear()
        codes.parts.clear()
        if len(rest):
            yield rows(np.append(rest, np.full(LENGTH - len(rest), end, "<u2")), np.array([len(rest)]))

    return docs.select("text").mapInArrow(pack, "task int, number long, n_tokens int, tokens binary")


def write_training_order(docs: DataFrame, path: str, target: str, key: int = 1) -> int:
    """Write the shards of a new training order to the folder ``target``; returns the number of sequences."""
    packed = stored(sequences(docs, path), "sequences")
    sizes = packed.groupBy("task").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("start"))
    total = packed.count()

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), total, key))

    # One row for each task that encoded texts, so the sequences stay where they are.
    placed = packed.join(F.broadcast(starts), "task").select(slot(F.col("start") + F.col("number")).alias("slot"), "n_tokens", "tokens")
    placed = placed.withColumn("shard", F.expr(f"slot div {PER_SHARD}"))
    shards = max(1, -(-total // PER_SHARD))
    placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(target)
    return total


def read_training_order(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """The sequences from a slot on; only its shard and later ones are opened."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path).where((F.col("shard") >= slot // PER_SHARD) & (F.col("slot") >= slot))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences in training order: slot, shard, tokens."""
    target = run_folder(spark, "training-order")
    write_training_order(documents(spark, folder), vocabulary_path(VOCABULARY), target)
    return read_training_order(spark, target)
