"""Finding benchmark questions in documents, also with other numbers, names and units.

Words become a template: numbers, units after numbers and capitalised words inside
a sentence are typed placeholders, other words lose their case and the signs around
them. Windows of five template words of documents and benchmark are joined by hash.
Matches of one question at one place in a document must fill its slots in a
consistent way: equal values in the question have equal values in the document.
A document leaks a question if at least 75% of the question's windows are found.

Before the join, a bit table of fixed size, made from the benchmark, drops windows
that no question can have, so common text is never shuffled.

Odd input: null texts, and questions shorter than a window, match nothing; a
question that is in the benchmark twice is reported under both ids. An empty table
gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm.arrays import BYTE_VALUES, Words, prefix_hash, rolling_hash, slices, span_hash, utf8
from ratestream.llm.tables import documents
from ratestream.sources.tables import read_table

WIDTH = 5
SHARE = 0.75
TABLE_BITS = 23

UNITS = "mm cm m km inches feet yards miles g kg grams pounds ounces ml l liters litres gallons seconds minutes hours days weeks months years dollars cents euros percent degrees mph kmh".split()
NUMBER, UNIT, NAME = np.array([1, 2, 3], np.uint64)

WINDOW_SCHEMA = "id long, at long, key long, slots array<long>"


def _sizes_of(names: list[str]) -> np.ndarray:
    words = Words(*utf8(pa.array([" ".join(names)])))
    return np.sort(words.hashes)


UNIT_HASHES = _sizes_of(UNITS)


def template(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, their template values, and the values that placeholders stand for (0 for plain words)."""
    data, offsets = utf8(column)
    words = Words(data, offsets)
    digit, upper = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90)
    sign = ~(digit | upper | ((data >= 97) & (data <= 122)) | (data >= 128))
    plain = np.append(0, np.cumsum(~sign))
    solid = np.flatnonzero(~sign)
    some = plain[words.ends] > plain[words.starts]  # words of signs alone stay as they are
    starts, ends = words.starts.copy(), words.ends.copy()
    starts[some] = solid[plain[words.starts[some]]]
    ends[some] = solid[plain[words.ends[some]] - 1] + 1
    lower = data + np.uint8(32) * upper
    plain_hash = span_hash(prefix_hash(BYTE_VALUES[lower]), starts, ends)

    digits = np.append(0, np.cumsum(digit))
    number = some & (digits[ends] - digits[starts] == plain[ends] - plain[starts])
    first = np.zeros(len(starts), bool)
    first[words.first[:-1][words.first[:-1] < len(starts)]] = True
    after_number = np.append(False, number[:-1])[: len(number)] & ~first
    unit = after_number & np.isin(plain_hash, UNIT_HASHES)
    stops = np.isin(data[words.ends - 1], np.frombuffer(b".!?:", np.uint8)) if len(starts) else first
    inside = ~first & ~np.append(False, stops[:-1])[: len(stops)]
    name = inside & some & upper[np.minimum(starts, max(0, len(data) - 1))] & ~number if len(starts) else first
    line_start = np.isin(data[np.maximum(words.starts - 1, 0)], np.frombuffer(b"\n", np.uint8)) if len(starts) else first
    name &= ~line_start
    values = np.select([number, unit, name], [NUMBER, UNIT, NAME], plain_hash)
    return words, values, np.where(number | unit | name, plain_hash, np.uint64(0))


def _windows(id_column: str, table: np.ndarray | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words, values, slots = template(part.column("text"))
            keys = rolling_hash(values, WIDTH)
            at = np.flatnonzero(np.arange(len(keys)) + WIDTH <= words.first[1:][words.text_of[: len(keys)]])
            if table is not None:
                bit = keys[at] >> np.uint64(64 - TABLE_BITS)
                at = at[(table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            text = words.text_of[at]
            yield pa.record_batch({
                "id": part.column(id_column).take(pa.array(text)).cast(pa.int64()),
                "at": at - words.first[text],
                "key": keys[at].view(np.int64),
                "slots": pa.ListArray.from_arrays(np.arange(0, WIDTH * len(at) + 1, WIDTH, dtype=np.int32), slots[at[:, None] + np.arange(WIDTH)].view(np.int64).ravel()),
            })

    return run


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for every document that holds a benchmark question."""
    questions = benchmark.select("item_id", "text").mapInArrow(_windows("item_id"), WINDOW_SCHEMA).select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "key", F.col("slots").alias("item_slots")
    )
    # At most 2**TABLE_BITS numbers come to the driver, whatever the size of the benchmark.
    used = questions.select(F.shiftrightunsigned("key", 64 - TABLE_BITS).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bits = np.zeros(1 << TABLE_BITS, np.uint8)
    bits[used] = 1
    found = docs.select("doc_id", "text").mapInArrow(_windows("doc_id", np.packbits(bits, bitorder="little")), WINDOW_SCHEMA)

    pairs = found.join(questions, "key").select(
        F.col("id").alias("doc_id"), "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("place"),
        F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0).alias("filled"),
    )
    place = ["doc_id", "item_id", "place"]
    values = pairs.select(*place, F.explode("filled").alias("slot")).distinct()
    clashes = values.groupBy(*place, "slot.item_slots").count().where("count > 1").select(*place).distinct()
    matched = pairs.join(clashes, place, "left_anti").groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("matched"))
    sizes = questions.groupBy("item_id").agg(F.count_distinct("item_at").alias("size"))
    share = F.col("matched") / F.col("size")
    return matched.join(sizes, "item_id").select("doc_id", "item_id", share.alias("share")).where(F.col("share") >= SHARE)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question: document, question, and the share of it found."""
    return leaked_questions(documents(spark, folder), read_table(spark, folder, "benchmark"))
