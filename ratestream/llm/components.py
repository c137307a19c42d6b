"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream.llm.tables import stored


def _stars(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least id among the node and its neighbours.

    ``edges`` are (a, b) with a > b. Either only larger neighbours move, or the
    smaller ones and the node itself.
    """
    if towards_larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = sides.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the pairs (a, b); the component is the least id that links reach.

    Each round makes two passes, which join every node to the least id nearby;
    a few rounds are enough even for long chains. A node with very many links
    is pre-aggregated for its least neighbour, and its join partition can be
    split. Every round is written to the shared folder. The least id of each
    component itself is in the result only as a component.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("id", "component")
        seen = state
        edges = stored(_stars(_stars(edges, True), False), "links")


def reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a matrix of links, the least column that links reach.

    For a row without links this is the number of columns, for a column without links the column itself.
    """
    none = linked.shape[1]
    column = np.arange(none)
    while True:
        row = np.where(linked, column, none).min(axis=1, initial=none)
        least = np.minimum(column, np.where(linked, row[:, None], none).min(axis=0, initial=none))
        if (least == column).all():
            return row, column
        column = least[least]
