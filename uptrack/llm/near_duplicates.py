"""Near-duplicate documents: BagMinHash signatures, bands, and a check of the overlap.

A document is the bag of its runs of five words. Each run, up to each number of occurrences,
owns a random stream of points in time (a Poisson process), the same in every document. The
occurrences are grouped by powers of two, and a group's points are thinned to the number that
the document has, so a run that occurs a million times costs twenty streams, not a million.
Every point falls on one of the signature's registers, and each register keeps the first.
Two documents agree on a register with the probability of their weighted Jaccard likeness.

Documents with equal bands are candidates. Their bags are compared in full, so every link is a
real likeness of 0.8 or more. The documents of a band meet in one task, or in several if they
are many, which returns as many links as hold its groups together, never all pairs.

Defined results: a document of fewer than five words is one run; null texts and texts of white
space have no runs and are alike to nothing; equal texts with words are always in one group,
repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptrack.llm.components import connected_components, unite
from uptrack.llm.stored import small_batches, stored
from uptrack.llm.words import Words, chunks_of_words, mixed, run_hashes

RUN_WORDS, THRESHOLD = 5, 0.8
#: Likeness 0.8 shares one of the bands with probability 0.997; likeness 0.5 with 0.17.
BANDS, BAND_ROWS = 24, 7
REGISTERS = BANDS * BAND_ROWS
#: Documents of a band in one block; two blocks are compared at once.
BLOCK_ROWS = 512
#: Runs that are looked at together when documents are compared.
RUNS_AT_ONCE = 4096


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of some texts: text, hash, and occurrences."""
    bounds, lengths = words.bounds, np.diff(words.bounds)
    runs = run_hashes(words.hashes, RUN_WORDS)
    text = words.text_of_word()
    place = np.arange(len(runs)) - bounds[text]
    whole = place + RUN_WORDS <= lengths[text]
    short = np.flatnonzero((lengths > 0) & (lengths < RUN_WORDS))
    brief = [run_hashes(words.hashes[bounds[t] : bounds[t + 1]], RUN_WORDS)[0] for t in short]
    text = np.concatenate([text[whole], short])
    runs = np.concatenate([runs[whole], np.array(brief, np.uint64)])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])))) if len(text) else order
    return text[new], runs[new], np.diff(np.append(new, len(text)))


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((seeds >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(text: np.ndarray, runs: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """One row of registers for each of ``texts`` texts; 0 in all of them for an empty bag."""
    # Occurrence 1 is group 0, 2 is group 1, 3 and 4 are group 2, 5 to 8 are group 3 and so on.
    groups = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(runs)), groups)
    group = np.arange(len(item)) - np.repeat(np.cumsum(groups) - groups, groups)
    width = np.where(group == 0, 1, 1 << np.maximum(group - 1, 0))
    below = np.where(group == 0, 0, width)
    seeds = mixed(runs[item] + mixed(group.astype(np.uint64) + np.uint64(1)))
    inside = counts[item] - below
    owner = text[item]
    weight = np.bincount(text, counts, texts)
    until = REGISTERS * (np.log(REGISTERS) + 3) / np.maximum(weight, 1)
    result = np.zeros(texts * REGISTERS, np.uint64)
    open_texts = weight > 0
    while open_texts.any():
        first = np.full(texts * REGISTERS, np.inf)
        names = np.zeros(texts * REGISTERS, np.uint64)
        now = np.flatnonzero(open_texts[owner])
        state, time = seeds[now], np.zeros(len(now))
        while len(now):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(state)) / width[now]
            early = time <= until[owner[now]]
            now, state, time = now[early], state[early], time[early]
            drawn = mixed(state ^ np.uint64(0x5851F42D4C957F2D))
            occurs = _uniform(mixed(drawn)) * width[now] <= inside[now]
            slot = (owner[now] * REGISTERS + (drawn % np.uint64(REGISTERS)).astype(np.int64))[occurs]
            np.minimum.at(first, slot, time[occurs])
            least = time[occurs] == first[slot]
            names[slot[least]] = drawn[occurs][least]
        full = np.isfinite(first).reshape(texts, -1).all(axis=1) & open_texts
        result.reshape(texts, -1)[full] = names.reshape(texts, -1)[full]
        open_texts &= ~full
        until *= 2
    return result.reshape(texts, -1)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), BANDS)).copy()
    for row in range(BAND_ROWS):
        keys = mixed(keys + registers[:, row::BAND_ROWS])
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in chunks_of_words(batch.column("text")):
            texts = len(words.bounds) - 1
            some = np.flatnonzero(np.diff(words.bounds))
            keys = _band_keys(signatures(*bags(words), texts))[some]
            ids = batch.column("doc_id").slice(words.rows.start, texts).take(pa.array(some))
            digests = batch.column("digest").slice(words.rows.start, texts).take(pa.array(some))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([ids, digests, lists], names=["doc_id", "digest", "bands"])


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each packed text's bag as sorted 32-bit names, one for each occurrence of a run."""
    for batch in batches:
        texts = pa.array([zstandard.decompress(t.as_py()) for t in batch.column("packed")], pa.binary())
        for words in chunks_of_words(texts):
            text, runs, counts = bags(words)
            occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            names = mixed(np.repeat(runs, counts) + mixed(occurrence.astype(np.uint64)))
            sizes = np.bincount(text, counts, len(words.bounds) - 1).astype(int)
            names = names.astype(np.uint32)
            packed = [np.unique(part).tobytes() for part in np.split(names, np.cumsum(sizes)[:-1])]
            ids = batch.column("doc_id").slice(words.rows.start, len(sizes))
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], names=["doc_id", "bag"])


def likenesses(packed: list[bytes]) -> np.ndarray:
    """Weighted Jaccard likeness of every two packed bags."""
    names = [np.frombuffer(bag, "u4") for bag in packed]
    sizes = np.array([len(n) for n in names], np.float64)
    owner = np.repeat(np.arange(len(names)), sizes.astype(int))
    _, column, found = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    shared = found > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(names), len(names)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(shared.sum()), RUNS_AT_ONCE):
        low, high = np.searchsorted(column, (start, start + RUNS_AT_ONCE))
        holds = np.zeros((len(names), min(RUNS_AT_ONCE, int(shared.sum()) - start)), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    return common / np.maximum(sizes[:, None] + sizes - common, 1)


def _pack(texts: pa.Array) -> pa.Array:
    return pa.array([zstandard.compress(t.as_py().encode("utf-8", "surrogatepass"), 1) for t in texts], pa.binary())


def _links(rows: pa.Table, threshold: float) -> pa.Table:
    """Pairs (a, b) that hold together the groups among some documents."""
    ids = rows.column("doc_id").to_numpy()
    alike = np.triu(likenesses(rows.column("bag").to_pylist()) >= threshold - 1e-6, 1)
    group = unite(np.arange(len(ids)), *np.nonzero(alike))
    linked = np.flatnonzero(group != np.arange(len(ids)))
    return pa.table({"a": ids[group[linked]], "b": ids[linked]})


def group_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``component_id`` (least id of its group) and ``kept`` for every row of ``docs``.

    Groups are joined by likenesses of ``threshold`` or more, directly or through others. One
    document of each group is kept, the one with the least id.
    """
    small_batches(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    signed = stored(
        texts.withColumn("digest", F.md5(F.col("text").cast("binary"))).mapInArrow(_signed, "doc_id long, digest string, bands array<long>"), "signatures"
    )
    # Equal texts go on as one.
    firsts = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = signed.join(firsts.select("digest", F.col("first.doc_id").alias("first_id")), "digest").select("doc_id", "first_id")
    banded = firsts.select(F.explode("first.bands").alias("band"), F.col("first.doc_id").alias("first_id"))
    # Of bands with the same documents, one is enough.
    members_of = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("first_id")).alias("set"))
    chosen = members_of.where("n > 1").groupBy("n", "set").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")
    banded = stored(banded.join(chosen.select("band", blocks), "band").withColumnRenamed("first_id", "doc_id"), "bands")
    candidates = banded.select("doc_id").distinct()
    # Texts are packed before they are shuffled, and only those of candidates are opened again.
    # The candidates grow with the documents, so they are not broadcast at any size.
    packed = texts.select("doc_id", F.arrow_udf(_pack, "binary")("text").alias("packed"))
    bag = stored(packed.join(candidates.hint("merge"), "doc_id").mapInArrow(_bag_rows, "doc_id long, bag binary"), "bags")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = banded.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("doc_id", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = (
        tiles.join(bag, "doc_id")
        .groupBy("band", "low", "high")
        .applyInArrow(lambda rows: _links(rows, threshold), "a long, b long")
    )
    joined = connected_components(links)

    found = members.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("group_id"))
    found = found.groupBy(F.col("doc_id").alias("member")).agg(F.min("group_id").alias("group_id"))
    component = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("member"), "left").select("doc_id", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with their columns.

    Of rows that repeat an id and its text, one is kept. Rows without an id or a text all stay.
    """
    dropped = group_documents(docs).where("not kept").select("doc_id")
    firsts = docs.join(dropped.hint("merge"), "doc_id", "left_anti")
    # The join has dealt the rows by id already, so counting the repeated ones moves no text.
    same = Window.partitionBy("doc_id", F.md5(F.col("text").cast("binary"))).orderBy(F.xxhash64(*docs.columns))
    numbered = firsts.select(*docs.columns, F.row_number().over(same).alias("_copy"))
    return numbered.where("_copy = 1 or doc_id is null or text is null").select(*docs.columns)


def group_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return group_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
