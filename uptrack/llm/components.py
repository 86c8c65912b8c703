"""Connected components of a graph of any size, by alternating stars.

Every round joins each node's neighbours to the least node that it knows of: first the larger
neighbours (large star), then the smaller ones (small star). The edges end as one star for
each component, with the least node in the middle. Least neighbours are found by aggregation,
which combines a hub's edges before they are shuffled, and joins split a hub's partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.llm.stored import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node with an edge.

    ``edges`` has two columns of one ordered type. Loops, repeated edges and edges with a
    null end do no harm; the result has no row for a node that has no other edge.
    """
    first, second = (F.col(c) for c in edges.columns)
    state = stored(
        edges.where(first != second)
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return state.select("node", F.col("other").alias("component")).union(
                state.select("other", "other").distinct()
            )
        seen = mark
        state = stored(_small_star(_large_star(state)), "links")


def unite(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group`` (least member known for each vector) after linking ``i`` with ``j``."""
    while True:
        a, b = group[i], group[j]
        apart = a != b
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(group, further := group[group]):
            group = further
