"""Short codes for vectors: one byte-sized index for each of eight parts of a vector.

Vectors become whole numbers first, so codes and errors are exact and the same on every
machine. Each part position has a codebook that starts as the parts of the first vectors and
moves to the middle of what it stands for, round by round.

The nearest entry is found by an equal-average search. For a part x and an entry c of d numbers
each, the squared gap between their sums is at most d times their squared distance. Entries are
sorted by sum and tried outward from the part's own sum, until the gap alone rules out
all that are left. An entry at exactly the best distance is still tried, since it may come first.

Tasks return sums and counts of the entries, never vectors, so a round moves a few kilobytes
whatever the number of vectors, and the rounds read the vectors where they lie.

Defined results: vectors that are null or hold a null or non-finite number have no code and are
left out, as are those with a number beyond ``LARGEST``, whose squares would not fit. Vectors
are filled up with zeros to the longest one's length, and that to a multiple of the parts, which
changes no distance. Repeated rows each get their code; a repeated or null id gives at most one
starting entry. With fewer ids than entries, codebooks are smaller; without any id they start
with a single entry at zero. An empty table has no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps in a distance of one.
STEPS = 4096
LARGEST = 4096.0


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` holds numbers only."""
    return vectors.where(F.forall("embedding", lambda x: x.isNotNull() & F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))


def whole_numbers(embeddings: pa.Array, length: int) -> np.ndarray:
    """One row of ``length`` whole numbers for each vector, with zeros after its end."""
    sizes = embeddings.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * STEPS).astype(np.int64)
    rows = np.zeros((len(sizes), length), np.int64)
    rows[np.arange(length) < sizes[:, None]] = values
    return rows


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``parts``, the nearest of ``entries`` (of equal ones the first) and its squared distance."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    ends = np.concatenate(([-np.inf], sums[order], [np.inf]))  # nothing lies beyond the last entries
    own = parts.sum(axis=1)
    above = np.searchsorted(sums[order], own) + 1
    below = above - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), np.int64)
    open_ = np.arange(len(parts))
    while len(open_):
        down, up = own[open_] - ends[below[open_]], ends[above[open_]] - own[open_]
        gap = np.minimum(down, up)
        may_win = gap * gap / parts.shape[1] <= best[open_] * (1 + 1e-12)  # rounding never rules out an entry
        open_, go_down = open_[may_win & np.isfinite(gap)], (down < up)[may_win & np.isfinite(gap)]
        entry = order[np.where(go_down, below[open_], above[open_]) - 1]
        distance = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[better]], index[open_[better]] = distance[better], entry[better]
        below[open_[go_down]] -= 1
        above[open_[~go_down]] += 1
    return index, best


def _first_codebooks(vectors: DataFrame, length: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, number)."""
    ids = [r[0] for r in vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return np.zeros((PARTS, 1, length // PARTS), np.int64)
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id")
    rows = whole_numbers(pa.array([r.embedding for r in first.collect()], pa.list_(pa.float64())), length)
    return np.ascontiguousarray(rows.reshape(len(rows), PARTS, -1).transpose(1, 0, 2))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the floor of the mean of the parts nearest to it; entries without any stay."""
    parts, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column("embedding"), parts * size)
            for part in range(parts):
                own = rows[:, part * size : (part + 1) * size]
                index, _ = nearest_entries(own, codebooks[part])
                np.add.at(sums[part], index, own)
                counts[part] += np.bincount(index, minlength=entries)
        part, entry = np.nonzero(counts)
        numbers = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), numbers],
            names=["part", "entry", "rows", "sums"],
        )

    totals = (
        vectors.select("embedding")
        .mapInArrow(add_up, "part int, entry int, rows long, sums array<long>")
        .groupBy("part", "entry")
        .agg(F.sum("rows").alias("rows"), *(F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(size)))
    )
    moved = codebooks.copy()
    for part, entry, rows, *sums in totals.collect():  # one row an entry
        moved[part, entry] = [total // rows for total in sums]
    return moved


def learn_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (``vec_id``, ``embedding``), as (part, entry, number)."""
    vectors = usable_vectors(vectors)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(-(-longest // PARTS), 1) * PARTS
    codebooks = _first_codebooks(vectors, length, entries)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The usable rows of ``vectors`` with ``code`` (one byte a part) and ``error``, the squared distance in steps.

    Columns of these names are replaced; all others stay.
    """
    parts, _, size = codebooks.shape

    def encode(embeddings: pa.Array) -> pa.Array:
        rows = whole_numbers(embeddings, parts * size)
        found = [nearest_entries(rows[:, p * size : (p + 1) * size], codebooks[p]) for p in range(parts)]
        codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
        errors = np.sum([best for _, best in found], axis=0)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())], ["code", "error"])

    nearest = F.arrow_udf(encode, "struct<code binary, error long>")("embedding")
    usable = usable_vectors(vectors)
    return usable.withColumn("code", nearest).withColumns({"error": F.col("code.error"), "code": F.col("code.code")})


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in order, in decimal, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and the summed error of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks = learn_codebooks(vectors)
    coded = stored(encode_vectors(vectors, codebooks).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
