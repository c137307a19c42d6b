"""Keeping documents that read like known good ones, by importance resampling.

Two hashed models count words, runs of signs, pairs of neighbours among these, and
stutters: one over documents labelled good (the target), one over the whole corpus (the
raw text); each counts the documents that a word or pair occurs in, so one that repeats
it does not weigh more. A
document's weight is the logarithm of how much likelier the target model makes it.
Only ratios beyond a factor of e that are statistically sure count, so long clean
documents do not gather noise, and only where documents labelled bad point the same
way, so a passage that is merely copied often counts neither for nor against. Each
word has a bucket in two tables and the milder ratio counts, so a rare word that
shares a bucket with a telling one is not blamed.

Documents are then drawn without replacement in proportion to their weights: the
k greatest sums of weight and Gumbel noise stay. k is the number of documents that
the models do not count against.

Odd input: null and empty texts have weight 0 and can stay; without good labels, or
in an empty table, all weights are 0. Every other column is passed through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm.arrays import BYTE_VALUES, SPACE, mix, prefix_hash, slices, span_hash, utf8
from ratestream.llm.tables import documents, stored
from ratestream.sources.tables import read_table

LABELLED_ROWS = 40_000  # at most so many labelled documents are used
BITS = 18  # of a bucket number in each of the two tables
STUTTER = 16  # of so many words or signs in a row, half or more are equal to the last but one
SMOOTHING = 0.5
ERRORS = 2  # standard errors by which counts must differ
SHARPNESS = 4  # weights are raised to this power before drawing
AGAINST = -2.0  # log weights below this count against a document

# Letters, digits and bytes of letters beyond ASCII make words; other bytes make runs of signs.
KIND = np.where(SPACE, 0, 2).astype(np.uint8)
KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two buckets of every different word, run of signs and pair of neighbours of each text, and how many it has."""
    data, offsets = utf8(column)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    kind = KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    at, ends = at[:-1], at[1:]
    word = kind[at] > 0
    at, ends = at[word], ends[word]
    hashes = span_hash(prefix_hash(BYTE_VALUES[data]), at, ends)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(np.searchsorted(at, offsets)))
    inside = text[1:] == text[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[inside]
    same = np.append(0, np.cumsum(hashes[2:] == hashes[:-2]))
    quarters = (same[STUTTER:] - same[:-STUTTER]) * 4 // STUTTER
    stutter = np.flatnonzero(quarters >= 2)
    hashes[stutter + STUTTER + 1] = mix(quarters[stutter].astype(np.uint64))
    text, hashes = np.append(text, text[1:][inside]), np.append(hashes, pairs)
    found = np.unique(text << np.uint64(2 * BITS) | hashes >> np.uint64(64 - 2 * BITS)).view(np.int64)
    buckets = np.stack([found >> BITS & (1 << BITS) - 1, (found & (1 << BITS) - 1) + (1 << BITS)])
    return buckets, np.bincount(found >> 2 * BITS, minlength=len(offsets) - 1)


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each bucket, the log of the target's share over the corpus' share; 0 where it may be chance."""
    good = F.expr("quality = 1 and coalesce(toxic, 0) = 0").cast("int")
    sample = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS).toArrow()
    ids, good = sample["doc_id"].to_numpy(), sample["good"].to_numpy() == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, 2 << BITS), np.int64)
        for part in (p for batch in batches for p in slices(batch)):
            buckets, sizes = features(part.column("text"))
            doc = part.column("doc_id").to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(buckets.ravel(), minlength=2 << BITS)
            for row, labelled in ((1, ids[good]), (2, ids[~good])):
                counts[row] += np.bincount(buckets[:, np.repeat(np.isin(doc, labelled), sizes)].ravel(), minlength=2 << BITS)
        used = np.flatnonzero(counts[0])
        yield pa.record_batch({"bucket": used, "raw": counts[0, used], "target": counts[1, used], "bad": counts[2, used]})

    rows = docs.select("doc_id", "text").mapInArrow(count, "bucket long, raw long, target long, bad long")
    rows = rows.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("raw", "target", "bad"))).toArrow()
    raw, target, bad = np.zeros((3, 2 << BITS))
    for counts, name in ((raw, "raw"), (target, "target"), (bad, "bad")):
        counts[rows["bucket"].to_numpy()] = rows[name].to_numpy()
    expected = raw * target.sum() / max(1, raw.sum())
    ratios = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    sure = (np.abs(ratios) > 1) & (np.abs(expected - target) > ERRORS * np.sqrt(expected + 1))
    agreed = np.log((target + 1) / (bad * target.sum() / max(1, bad.sum()) + 1)) * np.sign(ratios) > 1
    return np.where(sure & agreed, ratios, 0).astype(np.float32)


def with_log_weight(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their ``log_weight``."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels))

    @F.arrow_udf("double")
    def weight(text: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for part in slices(pa.record_batch({"text": text})):
            buckets, sizes = features(part.column("text"))
            both = ratios.value[buckets]
            milder = np.where(np.abs(both[0]) < np.abs(both[1]), both[0], both[1]).astype(float)
            sums.append(np.diff(np.append(0, np.cumsum(milder))[np.append(0, np.cumsum(sizes))]).round(4))
        return pa.array(np.concatenate(sums))

    # Filters stay above a nondeterministic column, so one on the weight does not read the text a second time.
    return docs.withColumn("log_weight", weight.asNondeterministic()("text"))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """The documents drawn, with their ``log_weight``; the same seed draws the same ones."""
    weighted = with_log_weight(docs, labels)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = SHARPNESS * F.least("log_weight", F.lit(0.0)) - F.log(-F.log(uniform))
    share = F.avg((F.col("log_weight") >= AGAINST).cast("double"))
    weights = stored(weighted.select("doc_id", "log_weight"), "log-weights")
    total, stay = weights.agg(F.count("*"), share).first()
    if not total or stay == 1:
        return weighted
    least = weights.agg(F.percentile_approx(key, 1 - stay, 100_000)).first()[0]
    return weighted.where(key >= least)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that stay, with their log weight."""
    return resample(documents(spark, folder), read_table(spark, folder, "labels")).select("doc_id", "log_weight")
