"""Near-equal embeddings of one label, from an exact search.

Equal vectors are one point from the start. Some points of each label are pivots, and
every point is at home in the cell of the pivot it is closest to. It is also a guest
in each cell whose border is near enough for a linked point to lie behind it, so all
links of a point are found where its neighbours are at home. Cells are compared in
blocks of bounded size: links are counted there, and a block yields a row for each
linked point, not one for each pair. Close clusters keep to few cells; vectors spread
evenly in many dimensions are guests almost everywhere, and the work then grows with
the square of the label's size.

Odd input: vectors that are null, zero, or hold null or non-finite components, and
those with a null label, link with nothing; vectors of different lengths are never linked. An empty table gives an empty result.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm.components import components, reached
from ratestream.llm.tables import stored
from ratestream.sources.tables import read_table

COSINE = 0.98
BLOCK = 4096  # points on each side of a comparison
MOST_PIVOTS = 20_000
SLICE = 512  # points that are compared with all pivots at a time

# No linked points are further apart than this; the last term covers rounding.
REACH = (2 - 2 * COSINE) ** 0.5 + 1e-9


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
    flat = flat / np.maximum(np.abs(flat).max(axis=1, keepdims=True), 1e-300)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def points(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable vectors, equal ones as one point (id, label, vector, copies), and the point of every vec_id."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Single-precision vectors travel as they are, in half the space; they are compared in double precision.
    kind = "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    rows = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(sound)
    rows = rows.withColumn("label", F.concat_ws(":", F.size("vector").cast("string"), F.col("label").cast("string")))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast(kind)))
    same = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    same = stored(same, "points")
    member = rows.join(same, ["label", "vector"]).select("vec_id", "id", "copies")
    return same, stored(member, "members")


def _in_cells(pts: DataFrame) -> DataFrame:
    """(label, cell, home, id, copies, vector): each point in its own cell and in those that may hold points linked to it."""
    chosen = pts.where(F.pmod(F.xxhash64("id"), F.lit(BLOCK)) == 0).orderBy(F.xxhash64("id")).limit(MOST_PIVOTS).select("label", "vector").toArrow().combine_chunks()
    labels = np.array(chosen["label"].to_pylist(), object)
    pivots = {label: _unit(chosen["vector"].combine_chunks().filter(pa.array(labels == label))) for label in set(labels)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array(batch.column("label").to_pylist(), object)
            same = [np.flatnonzero(label == name) for name in set(label)]
            for at in (rows[i : i + SLICE] for rows in same for i in range(0, len(rows), SLICE)):
                row, cell, home = np.arange(len(at)), np.zeros(len(at), int), np.ones(len(at), bool)
                if label[at[0]] in pivots:
                    centres = pivots[label[at[0]]]
                    near = _unit(batch.column("vector").take(pa.array(at))) @ centres.T
                    own = near.argmax(axis=1)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[own] @ centres.T)) + 1e-6
                    row, cell = np.nonzero(near[row, own][:, None] - near <= REACH * apart + 1e-9)
                    home = cell == own[row]
                part = batch.take(pa.array(at[row]))
                yield pa.record_batch({"label": part.column("label"), "cell": cell, "home": home, "id": part.column("id"), "copies": part.column("copies"), "vector": part.column("vector")})

    return pts.select("label", "id", "copies", "vector").mapInArrow(deal, f"label string, cell long, home boolean, id long, copies long, vector {dict(pts.dtypes)['vector']}")


def _compared(a: pa.Table, b: pa.Table) -> pa.Table:
    """(id, links, root) for two blocks: how many vectors of ``b`` each point of ``a`` is linked to, and a point that stands for all that links connect."""
    if not a.num_rows or not b.num_rows:
        return pa.table({c: np.zeros(0, np.int64) for c in ("id", "links", "root")})
    ids, others = a["id"].to_numpy(), b["id"].to_numpy()
    linked = _unit(a["vector"].combine_chunks()) @ _unit(b["vector"].combine_chunks()).T >= COSINE
    linked &= ids[:, None] != others
    i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(i, j)]
    row, column = reached(linked)
    return pa.table({"id": np.append(ids[i], others[j]), "links": np.append(linked @ b["copies"].to_numpy()[j], 0 * j), "root": others[j][np.append(row, column)]})


def _sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All points of each cell and those at home there, dealt out so that every two blocks of them meet once."""
    cell = ["label", "cell"]
    # Few points are at home in a cell, however many are guests, so guests need few copies.
    blocks = members.groupBy(*cell).agg(*(F.ceil(n / BLOCK).cast("int").alias(c) for c, n in (("rows", F.count("*")), ("cols", F.count_if("home")))))
    rows = members.join(blocks.where("cols > 0"), cell)

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = rows.select(*cell, block("rows").alias("row"), every("cols").alias("col"), "id", "vector")
    rows = rows.where("home").select(*(F.col(c).alias(c) for c in rows.columns))  # columns of their own for the other side
    right = rows.select(*cell, every("rows").alias("row"), block("cols").alias("col"), "id", "copies", "vector")
    return left, right


def _links(members: DataFrame) -> DataFrame:
    """(id, links, root) from the comparison of all points of each cell with those at home there, block by block."""
    keys = ["label", "cell", "row", "col"]
    left, right = _sides(members)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compared, "id long, links long, root long")


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """Each vector's number of links, its component (least id that links reach), and whether it is the one to keep."""
    pts, members = points(embeddings)
    links = stored(_links(stored(_in_cells(pts), "cells")), "links")
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "root")
    sizes = pts.select("id").join(found, "id", "left").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    sizes = sizes.select("id", F.coalesce("root", "id").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    result = embeddings.select("vec_id").join(members.join(sizes, "id").dropDuplicates(["vec_id"]), "vec_id", "left")
    return result.select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: linked vectors, component, and whether it is the component's first."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
