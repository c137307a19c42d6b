"""Documents whose sets of word shingles are nearly equal, found through compressed MinHash registers.

Each set of shingle hashes is cut into ``REGISTERS`` buckets by its leading bits,
and each bucket keeps the number of leading zeros of its least hash and the ten
bits after them: two bytes a register. Four registers make the key of a band.

Copies (equal sets) are one row from the start. A document is first compared with the
least id of each of its bands only. In a group of near copies that is the same document
in most bands, so the number of comparisons follows the number of documents, not the
size of the groups.
Agreeing registers, corrected for chance, estimate the similarity and drop pairs
that are out of question; the others are confirmed on their full sets.

Whatever shares a band but is not in one group after that is compared completely, in
blocks of bounded size: first on the registers, then, where those agree well enough,
on the full sets. A block yields a link for each document, not one for each pair.

Odd input: null texts and texts without words have an empty set and link with
nothing; texts with fewer words than a shingle count as one shingle. An empty
table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm.arrays import Words, mix, prefix_hash, slices, span_hash, utf8
from ratestream.llm.components import components, reached
from ratestream.llm.tables import documents, stored

WIDTH = 5
PERCENT = 75
REGISTERS = 128
PER_BAND = 4
MANTISSA = 10
BLOCK = 512  # documents on each side of a complete comparison
COLUMNS = 4096  # shingles that are counted at a time
FILTER_BITS = 1 << 26  # that mark the documents whose texts are needed

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest long, bands array<long>"


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, sorted by both."""
    data, offsets = utf8(column)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    words = Words(data, offsets)
    at, hashes = words.windows(WIDTH)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < WIDTH))
    whole = span_hash(prefix_hash(words.hashes), words.first[short], words.first[short + 1])
    of, hashes = np.append(words.text_of[at], short), np.append(hashes, whole)
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def registers(of: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A row of registers for each text; empty ones repeat the next that is not."""
    bits = REGISTERS.bit_length() - 1
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    least = np.flatnonzero(np.diff(of * REGISTERS + bucket, prepend=-1))
    as_float = (hashes[least] << np.uint64(bits)).astype(np.float64).view(np.uint64)
    zeros = np.clip(1023 + 64 - (as_float >> np.uint64(52)).astype(np.int64), 0, 63)
    kept = (as_float >> np.uint64(52 - MANTISSA)).astype(np.int64) & ((1 << MANTISSA) - 1)
    table = np.full((texts, 2 * REGISTERS), -1, np.int64)
    table[of[least], bucket[least]] = zeros << MANTISSA | kept
    table[:, REGISTERS:] = table[:, :REGISTERS]
    place = np.where(table >= 0, np.arange(2 * REGISTERS), 2 * REGISTERS - 1)
    place = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1]
    return np.take_along_axis(table, place, 1)[:, :REGISTERS].astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        of, hashes = shingles(part.column("text"))
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
        ends = np.searchsorted(of, np.arange(part.num_rows + 1))
        bands = registers(of, hashes, part.num_rows).view(np.int64)
        yield pa.record_batch({
            "doc_id": part.column("doc_id"),
            "n_shingles": np.diff(ends),
            "digest": (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64),
            "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel()),
        })


def _in_question(agreeing: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the similarity estimated from the share of agreeing registers is not more than five standard errors below the limit."""
    chance, limit = 2.0**-MANTISSA / 2, PERCENT / 100
    filled = REGISTERS * -np.expm1(-size / REGISTERS)
    return (agreeing - chance) / (1 - chance) > limit - 5 * np.sqrt(limit * (1 - limit) / filled)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar enough by their registers."""
    for batch in batches:
        a, b = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in ("a_bands", "b_bands"))
        keep = _in_question((a == b).mean(axis=1), batch.column("size").to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, "a_text")):
        sets = [shingles(part.column(c)) for c in ("a_text", "b_text")]
        total = sum(np.bincount(of, minlength=part.num_rows) for of, _ in sets)
        of, hashes = (np.concatenate(x) for x in zip(*sets))
        order = np.lexsort((hashes, of))
        of, hashes = of[order], hashes[order]
        both = np.bincount(of[1:][(of[1:] == of[:-1]) & (hashes[1:] == hashes[:-1])], minlength=part.num_rows)
        yield part.select(["a", "b"]).filter(pa.array(100 * both >= PERCENT * (total - both)))


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids and few others, so that hardly any other text is shuffled.

    Each id sets one of ``FILTER_BITS`` bits. The bits are the only rows that are sent to
    all executors, 8 MB at most; with more ids than bits the filter lets most texts pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = ids.toDF("doc_id").select(bit.alias("bit")).select(F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("at"))
    bits = bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits"))
    placed = docs.withColumn("bucket", F.bitmap_bucket_number(bit)).withColumn("at", F.bitmap_bit_position(bit))
    byte = F.conv(F.hex(F.substring("bits", F.expr("cast(at div 8 as int) + 1"), F.lit(1))), 16, 10).cast("int")
    isset = F.expr("cast(at % 8 as int)")
    return placed.join(F.broadcast(bits), "bucket").where(F.getbit(byte, isset) == 1).select(docs.columns)


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough."""
    side = lambda df, column, name: df.select(F.col("doc_id").alias(name), F.col(column).alias(f"{name}_{column}"))
    sizes = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size"))
    likely = pairs.join(side(sets, "bands", "a").join(sizes, "a"), "a").join(side(sets, "bands", "b"), "b").mapInArrow(_likely, "a long, b long")
    likely = stored(likely, "likely-pairs")
    docs = _texts(docs, likely.select("a").unionByName(likely.select(F.col("b").alias("a"))))
    return stored(likely.join(side(docs, "text", "a"), "a").join(side(docs, "text", "b"), "b").mapInArrow(_confirmed, "a long, b long"), "links")


def _candidates(left: pa.Table, right: pa.Table) -> pa.Table:
    """Documents of two blocks of bands that may be similar to one of another group; a pair counts in the first band it shares."""
    columns = ["part", "row", "col", "doc_id", "root"]
    if not left.num_rows or not right.num_rows:
        return left.select(columns).slice(0, 0)
    a, b = (side["bands"].combine_chunks().flatten().to_numpy().reshape(side.num_rows, -1) for side in (left, right))
    band, key, root = ([side[c].to_numpy() for side in (left, right)] for c in ("band", "key", "root"))
    i, j = np.nonzero((key[0][:, None] == key[1]) & (band[0][:, None] == band[1]) & (root[0][:, None] != root[1]))
    chosen = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(i), BLOCK * 64):
        x, y = i[at : at + BLOCK * 64], j[at : at + BLOCK * 64]
        first = (a[x] == b[y]).argmax(axis=1) == band[0][x]
        x, y = x[first], y[first]
        agreeing = (a[x].view(np.uint16) == b[y].view(np.uint16)).mean(axis=1)
        likely = _in_question(agreeing, left["n_shingles"].to_numpy()[x])
        for side, at_side, of_side in ((left, np.unique(x[likely]), root[0]), (right, np.unique(y[likely]), root[1])):
            chosen.append(np.stack([side["doc_id"].to_numpy()[at_side], of_side[at_side]]))
    ids, roots = np.unique(np.concatenate(chosen, axis=1), axis=1)
    return pa.table({c: pa.repeat(left[c][0], len(ids)) for c in columns[:3]} | {"doc_id": ids, "root": roots})


def _joined(block: pa.Table) -> pa.Table:
    """Links (a, b) between the roots that similar documents of a block connect, from the full sets of every pair."""
    sets, done = [], 0
    for part in slices(block):
        of, hashes = shingles(part.column("text"))
        sets.append((of + done, hashes))
        done += part.num_rows
    of, hashes = (np.concatenate(x) for x in zip(*sets))
    sizes = np.bincount(of, minlength=done)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    of, column = of[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column)
    of, column = of[order], column[order]
    both = np.zeros((done, done))
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((done, COLUMNS), np.float32)
        has[of[low:high], column[low:high] - start] = 1
        both += has @ has.T
    np.fill_diagonal(both, sizes)
    row, _ = reached(100 * both >= PERCENT * (sizes[:, None] + sizes - both))
    root = block["root"].to_numpy()
    new = root != root[row]
    return pa.table({"a": root[new], "b": root[row[new]]})


def _links_across(placed: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between documents (doc_id, n_shingles, bands, root) that share one of the bands of ``members`` but not yet a root, from a complete comparison."""
    members = members.select("doc_id", "band", "key").join(placed.select("doc_id", "root"), "doc_id")
    roots = members.groupBy("band", "key", "root").agg(F.count("*").alias("size"))
    bands = roots.groupBy("band", "key").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size")).where("size > main.size")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    bands = bands.select("band", "key", F.col("main.root").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("rows"), blocks(F.col("size")).alias("cols"))
    members = stored(members.join(bands, ["band", "key"]).join(placed.drop("root"), "doc_id"), "band-members")

    # Small bands share parts; a large one has a part of its own, in several blocks. Of two
    # documents with different roots, one at least is outside the band's largest group.
    parts = max(1, members.where("cols = 1").count() // BLOCK)
    band = F.xxhash64("band", "key")
    members = members.withColumn("part", F.when(F.col("cols") == 1, F.pmod(band, F.lit(parts))).otherwise(band))
    block = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    side = lambda rows, row, col: rows.select("part", "band", "key", row.alias("row"), col.alias("col"), "doc_id", "root", "n_shingles", "bands")
    cell = ["part", "row", "col"]
    left = side(members.where("root <> main"), block("rows"), every("cols"))
    right = side(members.select(*(F.col(c).alias(c) for c in members.columns)), every("rows"), block("cols"))
    likely = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_candidates, "part long, row int, col int, doc_id long, root long")
    likely = stored(likely, "likely-members")
    return stored(likely.join(_texts(docs, likely.select("doc_id")), "doc_id").groupBy(*cell).applyInArrow(_joined, "a long, b long"), "links-across")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's set size, component (least id that links reach), and whether it is the one to keep."""
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    sets = stored(sets, "sets")

    members = sets.select("doc_id", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, ["band", "key"]).select("band", "key", "first", "doc_id"), "shared-bands")
    stars = shared.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a < b").distinct()
    found = components(_links(stars, sets, docs))

    placed = sets.join(found.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    across = _links_across(placed.select("doc_id", "n_shingles", "bands", F.coalesce("component", "doc_id").alias("root")), shared, docs)
    if not across.isEmpty():
        found = components(found.toDF("a", "b").unionByName(across))

    copies = sets.select("digest", "n_shingles", F.col("doc_id").alias("id")).join(found, "id", "left")
    copies = copies.select("digest", "n_shingles", F.coalesce("component", "id").alias("component"))
    result = sketches.drop("bands").join(copies, ["digest", "n_shingles"], "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near duplicates, and whether it is the group's first."""
    return near_duplicates(documents(spark, folder))
