"""Mixing sources to target weights: which documents to take, and how often.

Each source gets a share of the budget in proportion to its weight, but never more than
twice its own size; what a full source leaves over goes to the others. A target of more than
the source's size takes all its documents once and fills the rest of the budget with a
second copy of some.

Which documents fill a budget is a subset-sum problem on the number of documents of each
length, a table much smaller than the corpus. An even share of every length is taken first;
bounded-knapsack dynamic programming then finds lengths that add up to the small budget that
remains. Which documents of a length are taken follows from a seeded hash of their ids.

Defined results: null and empty texts have size 0 and nothing is taken of them; a null source
is a source of its own; reruns with one seed agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptrack.llm.stored import stored

#: What is mixed in all, in sizes of the corpus, and how often a document is taken at most.
BUDGET_SHARE, MOST_COPIES = 1.5, 2
#: Words of budget that dynamic programming fills.
EXACT_BUDGET = 1 << 16
#: Documents of one source and length are dealt to so many parts, so that none is ranked whole.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """``sources`` (source, weight, source_size) with ``target``, each one's share of the budget.

    All open sources get the same number of words per unit of weight. Sources fill up in order
    of size for weight, so running sums over that order give this level at once: one row per
    source is sorted, never the documents. A source without weight gets nothing.
    """
    cap = F.lit(float(MOST_COPIES)) * F.col("source_size")
    full_at = F.try_divide(cap, F.col("weight"))
    order = Window.orderBy(full_at.asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    filled, gone = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in (cap, F.col("weight")))
    level = F.try_divide(F.sum("source_size").over(everything) * budget_share - filled, F.sum("weight").over(everything) - gone)
    levels = sources.withColumns({"cap": cap, "level": level})
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(full_at, "level"))).over(everything)
    target = F.when(F.col("weight") > 0, F.least("cap", reached["level"] * F.col("weight"))).otherwise(0.0)  # full if all are
    return levels.withColumn("target", target).drop("cap", "level")


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take for a total as near ``budget`` as can be found."""
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    # An even share of each length, whatever its number of documents.
    taken = (counts.astype(object) * budget // total).astype(np.int64) if total else np.zeros_like(counts)
    left = budget - int(sizes @ taken)
    # The longest documents that fit, until dynamic programming can take over.
    for i in np.argsort(-sizes, kind="stable"):
        if left <= EXACT_BUDGET:
            break
        more = min(int(counts[i] - taken[i]), (left - EXACT_BUDGET // 2) // int(sizes[i]))
        taken[i] += max(more, 0)
        left -= max(more, 0) * int(sizes[i])
    return taken + _exact_fill(sizes, counts - taken, left)


def _exact_fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: bit s of ``reached`` says whether some documents add up to s.

    The copies of a length are taken in bundles of 1, 2, 4 and so on.
    """
    mask = (1 << (budget + 1)) - 1
    reached, steps = 1, []
    for i in np.argsort(-sizes, kind="stable"):
        left, bundle = min(int(counts[i]), budget // int(sizes[i])), 1
        while left > 0 and not reached >> budget & 1:
            n = min(bundle, left)
            steps.append((i, n, reached))
            reached |= reached << n * int(sizes[i]) & mask
            left, bundle = left - n, bundle * 2
    taken = np.zeros_like(counts)
    at = reached.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(sizes[i])
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """For one source: of each size, how many documents get a copy above the common number."""
    rows = rows.sort_values("size", ignore_index=True)
    size, target = int(rows["source_size"][0]), float(rows["target"][0])
    common = min(int(target // size), MOST_COPIES)
    extra = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - common * size))
    return pd.DataFrame({"source": rows["source"], "size": rows["size"], "common": common, "extra": extra})


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words) of every document.

    ``weights`` (source, weight) defaults to 5, 2, 1 in turn over the sources in order. Columns
    of ``docs`` named in ``carried`` follow.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), part.alias("part"), *carried), "sizes")
    by_part = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    by_size = stored(by_part.groupBy("source", "size").agg(F.sum("n").alias("n")), "lengths")
    sources = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
        sources = sources.withColumn("weight", F.when(place == 1, 5.0).when(place == 2, 2.0).otherwise(1.0))
    else:
        named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double"))
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = stored(source_targets(sources), "targets")
    plan = (
        by_size.where("size > 0")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(_plan_source, "source string, size long, common int, extra long")
    )
    # The parts of a length are taken in turn: whole ones first, then a ranked share of one.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        by_part.where("size > 0")
        .withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .alias("p")
        .join(plan.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.size") == F.col("q.size")))
        .select("p.source", "p.size", "part", "common", (F.col("extra") - F.col("earlier")).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", *carried))
    ranked = sized.withColumn("rank", rank).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.size") == F.col("q.size")) & (F.col("d.part") == F.col("q.part"))
    copies = F.coalesce(F.col("common") + (F.col("rank") <= F.col("quota")).cast("int"), F.lit(0))
    return (
        ranked.join(quota.alias("q"), same, "left")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "d.size", "source_size", "target", (copies * F.col("d.size")).alias("taken"), *carried)
    )


def take_mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    Rows are told apart by all their columns, so ids may be null or repeated. Rows that are the
    same throughout share their copies.
    """
    # Hashes skip nulls, so where they stand is hashed as well.
    named = docs.withColumn("_row", F.xxhash64(*docs.columns, *(F.isnull(c) for c in docs.columns)))
    mixed = mix_documents(named, weights, seed, ("_row",)).where("taken > 0")
    copies = mixed.groupBy("_row").agg(F.sum(F.expr("taken div size")).cast("int").alias("_copies"))
    # The join has dealt the rows by this hash already, so numbering the same ones moves no text.
    same = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (
        named.join(copies.hint("merge"), "_row")
        .withColumn("_same", same)
        .where("_same = 1")
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def mix_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the standing mix takes of every document."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
