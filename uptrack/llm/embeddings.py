"""Groups of near-equal embeddings: pairs with a cosine of 0.98 or more, within one label.

Equal vectors are first brought down to one, with its number of copies. The others are dealt
to blocks, and every two blocks of a label meet in a tile. There the vectors are compared as
8-bit integers. The error of this is bounded for each vector by the length of what rounding
took away, so only pairs whose cosine could reach the threshold are computed again in double
precision, and none is missed.

A tile returns one row for each linked vector, with its number of links and the least vector
of its group in the tile, so its output grows with its vectors, never with their pairs.

Defined results: vectors that are null, zero or empty, or hold a null or non-finite number,
and vectors without a label link with nothing and form groups of their own. Vectors of
different lengths are not compared. Repeated rows are copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.components import connected_components, unite
from uptrack.llm.stored import stored

THRESHOLD = 0.98
#: Vectors in a block, on average; a tile compares two blocks.
BLOCK_ROWS = 4096
#: Rows of a block that are multiplied at once, and pairs that are computed again at once.
STRIP_ROWS, PAIRS_AT_ONCE = 256, 1 << 16
#: Products of 8-bit numbers that single precision adds up without rounding.
EXACT_TERMS = 1024


class Quantised:
    """Unit vectors as 8-bit integers times a factor, with a bound of the error of each."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors / (top := np.abs(vectors).max(1, keepdims=True)), axis=1, keepdims=True) / top
        self.factor = np.abs(self.unit).max(axis=1) / 127
        self.levels = np.rint(self.unit / self.factor[:, None]).astype(np.int8)
        rounded = self.levels * self.factor[:, None]
        self.error = np.linalg.norm(self.unit - rounded, axis=1)
        self.length = np.linalg.norm(rounded, axis=1)


def possible_pairs(a: Quantised, b: Quantised, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``a[rows]`` and ``b`` whose cosine may reach ``threshold``.

    With x = x' + dx and y = y' + dy, x.y differs from x'.y' by x'.dy + y.dx, which is at most
    |x'||dy| + |dx|, as y has length 1.
    """
    left = a.levels[rows].astype(np.float32)
    product = np.zeros((len(left), len(b.levels)), np.float64)
    for k in range(0, left.shape[1], EXACT_TERMS):
        product += left[:, k : k + EXACT_TERMS] @ b.levels[:, k : k + EXACT_TERMS].astype(np.float32).T
    product *= a.factor[rows, None]
    product *= b.factor
    product += a.length[rows, None] * b.error
    product += a.error[rows, None]
    i, j = np.nonzero(product >= threshold - 1e-9)
    return i + rows.start, j


def links_in_tile(vectors: np.ndarray, copies: np.ndarray, first: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector, counting copies, and the least index of its group.

    The first ``first`` vectors are compared with the others, or among themselves if there
    are no others.
    """
    quantised = Quantised(vectors)
    links, group = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    other = first % len(vectors)
    rest = Quantised(vectors[other:]) if other else quantised
    for start in range(0, first, STRIP_ROWS):
        i, j = possible_pairs(quantised, rest, slice(start, min(start + STRIP_ROWS, first)), threshold)
        j = j + other
        if not other:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            linked = np.einsum("ij,ij->i", quantised.unit[a], quantised.unit[b]) >= threshold
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            group = unite(group, a, b)
    return links, group


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. One vector of each group is kept,
    the one with the least id.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & sound).select("vec_id", "label", "embedding")
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")

    sizes = distinct.groupBy("label", F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocked = (
        distinct.withColumn("length", F.size("embedding"))
        .join(sizes, ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tile = ["label", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("first_id", "ascending")])
        ids, blocks = rows.column("first_id").to_numpy(), rows.column("block").to_numpy()
        values = rows.column("embedding").combine_chunks().flatten().to_numpy()
        first = int(np.searchsorted(blocks, blocks[0], "right"))
        if first == len(ids) and rows.column("low")[0] != rows.column("high")[0]:
            first = 0  # the other block is empty
        links, group = links_in_tile(values.reshape(len(ids), -1).astype(np.float64), rows.column("copies").to_numpy(), first, threshold)
        found = np.flatnonzero(links)
        return pa.table({"first_id": ids[found], "links": links[found], "near_id": ids[group[found]]})

    found = stored(
        blocked.select("first_id", "copies", "embedding", "block", *tile)
        .groupBy("label", "length", "low", "high")
        .applyInArrow(compare, "first_id long, links long, near_id long"),
        "links",
    )
    groups = connected_components(found.select("first_id", "near_id"))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    members = (
        distinct.join(links, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "embedding", "copies", "links", F.coalesce("component", "first_id").alias("group_id"))
    )
    marked = usable.join(members, ["label", "embedding"]).select(
        F.col("vec_id").alias("member"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "group_id"
    )
    component = F.coalesce("group_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(marked.groupBy("member").agg(F.max("n_links").alias("n_links"), F.min("group_id").alias("group_id")), F.col("vec_id") == F.col("member"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )


def link_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings of the table."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
