"""How much a text reads like a target corpus: difference of two cross-entropies.

Two n-gram models, one of the target texts and one of the background, share one vocabulary
and one form of smoothing. Each word of a text, and each pair of neighbouring words, costs
either model some bits; the mean difference is the text's score. Below zero, the text is
closer to the target than to the background.

The vocabulary is every word and pair of the whole corpus, in any script, and grows with it.
Characters of scripts that put no spaces between words count as words. Nothing is looked up
in a table that a task has to hold whole: tasks count the n-grams of some texts at a time and
send each once, by its hash, to where the corpus counts are added up. The sums come back in the
same order, so they need no names, and meet the list of texts that each n-gram stands in. There a
text's own n-grams are taken out of the counts, so that no text scores better for being in a corpus.

Defined results: null and empty texts score 0 over 0 n-grams; equal texts have equal scores (of
several, one in the target counts as own);
an n-gram that the corpus lacks costs both models the same; with an empty corpus or target
both models are the same and every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import small_batches
from uptrack.llm.toxicity import held_out
from uptrack.llm.words import Words, chunks_of_words, mixed

#: Occurrences in the corpus that the prior of an n-gram counts for.
PRIOR = 5.0
#: N-grams that a task gathers before it sends them off, and texts at most.
HELD, HELD_TEXTS = 4_000_000, 1 << 16
#: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese: written without spaces between words.
UNSPACED = re.compile(r"([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u3190-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")

COUNTS = "part int, chunk long, size long, good long, names binary, totals binary, hits binary, runs binary, texts binary, digests binary, corpora binary"
SUMS = "part int, chunk long, share double, totals binary, hits binary, runs binary, texts binary, digests binary, corpora binary"


def _packed(values: np.ndarray) -> bytes:
    """Compressed, all first bytes before all second ones and so on."""
    return zstandard.compress(values.view("u1").reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each word and of each pair of neighbouring words."""
    text = words.text_of_word()
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs = mixed(mixed(words.hashes[inside]) * np.uint64(3) + words.hashes[inside + 1])
    return np.concatenate([words.hashes, pairs]), np.concatenate([text, text[inside]])


def _rows(chunk: int, parts: int, grams: np.ndarray, digests: np.ndarray, counted: np.ndarray, target: np.ndarray) -> Iterator[dict]:
    """Rows of ``COUNTS`` for some texts: one for each part, and one of where each n-gram stands.

    ``grams`` holds 48 bits of an n-gram's hash and 16 of its text's number. Every part gets the
    sizes of the chunk, so it knows those of the whole corpus.
    """
    grams.sort()
    names, texts = grams >> np.uint64(16), grams.astype(np.uint16)
    new = np.concatenate((np.ones(min(len(names), 1), bool), names[1:] != names[:-1]))
    firsts = np.flatnonzero(new)
    bounds = np.append(firsts, len(names))
    totals, hits = (np.diff(np.concatenate(([0], np.cumsum(which[texts], dtype=np.int64)))[bounds]).astype(np.uint32) for which in (counted, target))
    names = names[firsts]
    sizes = {"chunk": chunk, "size": int(totals.sum()), "good": int(hits.sum())}
    # Parts are ranges of names, so the parts' losses in turn are in the order of the names.
    cuts = np.searchsorted(((names >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1))
    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        steps = np.diff(names[low:high], prepend=np.uint64(0))
        yield sizes | {"part": part, "names": _packed(steps), "totals": _packed(totals[low:high]), "hits": _packed(hits[low:high])}
    steps = np.where(new, texts, texts - np.roll(texts, 1))
    runs = np.diff(bounds).astype(np.uint32)
    yield {"part": chunk % parts, "chunk": chunk, "runs": _packed(runs), "texts": _packed(steps), "digests": _packed(digests), "corpora": _packed(counted.astype("u1") + target)}


def _count(batches: Iterator[pa.RecordBatch], parts: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    task, chunks, held, grams, texts = TaskContext.get().partitionId() << 32, 0, [], 0, 0

    def send() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(list(_rows(task + chunks, parts, *map(np.concatenate, zip(*held, strict=True)))), schema)

    for whole in batches:
        for start in range(0, len(whole), HELD_TEXTS // 2):
            batch = whole.slice(start, HELD_TEXTS // 2)
            plain = pa.array([zstandard.decompress(t.as_py()) for t in batch.column("packed")], pa.binary())
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("digest", "counted", "target")]
            for words in chunks_of_words(plain):
                more = len(words.bounds) - 1
                if held and (grams >= HELD or texts + more > HELD_TEXTS):
                    yield send()
                    chunks, held, grams, texts = chunks + 1, [], 0, 0
                names, text = _grams(words)
                held.append(((names & ~np.uint64(0xFFFF)) | (text + texts).astype(np.uint64), *(c[words.rows] for c in columns)))
                grams, texts = grams + len(names), texts + more
    if held:
        yield send()


def loss_differences(totals: np.ndarray, hits: np.ndarray, share: float) -> np.ndarray:
    """Bits that n-grams cost the target's model above what they cost the background's.

    The target has ``share`` of the corpus. Its counts are brought to the background's size, so
    that the prior weighs as much in either model.
    """
    return np.log2((totals + PRIOR) / (hits / share + PRIOR)) if share else np.zeros(len(totals))


def _add_up(group: pa.Table, schema: pa.Schema) -> pa.Table:
    """Counts of one part's n-grams in the whole corpus, for each chunk of texts."""
    counts = group.filter(group.column("names").is_valid())
    names = [np.cumsum(_unpacked(v.as_py(), "u8"), dtype=np.uint64) for v in counts.column("names")]
    _, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *names]), return_inverse=True)
    cuts = np.cumsum([len(n) for n in names])[:-1]
    size, good = (sum(counts.column(c).to_pylist()) for c in ("size", "good"))
    found = {"part": counts.column("part"), "chunk": counts.column("chunk"), "share": pa.array([good / max(size, 1)] * len(counts), pa.float64())}
    for c in ("totals", "hits"):
        sums = np.bincount(place, np.concatenate([np.zeros(0), *(_unpacked(v.as_py(), "u4") for v in counts.column(c))])).astype("u8")[place]
        found[c] = pa.array([_packed(part) for part in np.split(sums, cuts)] if names else [], pa.binary())
    places = group.filter(group.column("names").is_null()).select(["part", "chunk", "runs", "texts", "digests", "corpora"])
    return pa.concat_tables([pa.table(found), places], promote_options="default").select(schema.names).cast(schema)


def _mean_losses(chunk: pa.Table) -> pa.Table:
    """``digest``, ``corpus`` (2: target, 1: background only, 0: none), ``loss`` and ``n`` of each text of a chunk."""
    chunk = chunk.sort_by("part")
    places = chunk.filter(chunk.column("totals").is_null()).to_pylist()[0]
    sums = chunk.filter(chunk.column("totals").is_valid())
    totals, hits = (np.concatenate([_unpacked(v.as_py(), "u8") for v in sums.column(c)]).astype(np.float64) for c in ("totals", "hits"))
    kinds = {"runs": "u4", "texts": "u2", "digests": "i8", "corpora": "u1"}
    runs, steps, digests, corpora = (_unpacked(places[c], kind) for c, kind in kinds.items())
    ends = np.cumsum(steps, dtype=np.int64)
    firsts = np.cumsum(runs, dtype=np.int64) - runs
    texts = (ends - np.repeat(ends[firsts] - steps[firsts], runs)).astype(np.int64)
    # An n-gram's places in one text are neighbours.
    new = np.zeros(len(texts), bool)
    new[firsts] = True
    new[1:] |= texts[1:] != texts[:-1]
    at = np.flatnonzero(new)
    own, text = np.diff(np.append(at, len(texts))), texts[at]
    gram = np.searchsorted(firsts, at, "right") - 1
    others = totals[gram] - own * (corpora[text] > 0), hits[gram] - own * (corpora[text] > 1)
    losses = own * loss_differences(*others, sums.column("share")[0].as_py() if len(sums) else 0)
    n = np.bincount(texts, minlength=len(digests))
    return pa.table({"digest": digests, "corpus": corpora.astype(np.int32), "loss": np.bincount(text, losses, len(digests)) / np.maximum(n, 1), "n": n})


def text_scores(texts: DataFrame) -> DataFrame:
    """``digest``, ``loss_difference`` and ``n_scored`` of each distinct text.

    ``texts`` has ``digest`` and ``packed`` text, whether it is ``counted`` in the corpus, and
    whether in the ``target`` too.
    """
    small_batches(texts.sparkSession)
    parts = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    counts, sums = (pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")]) for columns in (COUNTS, SUMS))
    return (
        texts.select("digest", "packed", "counted", "target")
        .mapInArrow(lambda batches: _count(batches, parts, counts), COUNTS)
        .groupBy("part")
        .applyInArrow(lambda group: _add_up(group, sums), SUMS)
        .groupBy("chunk")
        .applyInArrow(_mean_losses, "digest long, corpus int, loss double, n long")
        # Equal texts may be in different corpora, and those of several chunks may differ in the last digit.
        .groupBy("digest")
        .agg(F.max(F.struct("corpus", "loss", "n")).alias("found"))
        .select("digest", F.col("found.loss").alias("loss_difference"), F.col("found.n").alias("n_scored"))
    )


def _pack(texts: pa.Array) -> pa.Array:
    spaced = (t if t.isascii() else UNSPACED.sub(r" \1 ", t) for t in (t.as_py() or "" for t in texts))
    return pa.array([zstandard.compress(t.encode("utf-8", "surrogatepass"), 1) for t in spaced], pa.binary())


def _digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _with_scores(docs: DataFrame, scores: DataFrame) -> DataFrame:
    kept = docs.drop("loss_difference", "n_scored").withColumn("_digest", _digest())
    return kept.join(scores, F.col("_digest") == F.col("digest")).drop("_digest", "digest")


def score_documents(docs: DataFrame, corpus: DataFrame, target: Column) -> DataFrame:
    """``docs`` with ``loss_difference`` (bits an n-gram) and ``n_scored`` (n-grams).

    ``corpus`` is the background; its rows for which ``target`` holds are the target corpus.
    Columns of these names are replaced; all others stay.
    """
    pack = F.arrow_udf(_pack, "binary")("text").alias("packed")
    counted = corpus.select(_digest().alias("digest"), pack, F.lit(True).alias("counted"), F.coalesce(target, F.lit(False)).alias("target"))
    asked = docs.select(_digest().alias("digest"), pack, F.lit(False).alias("counted"), F.lit(False).alias("target"))
    return _with_scores(docs, text_scores(counted.union(asked)))


def labelled_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``digest`` and ``packed`` text of every document, and whether it is ``good``: labelled so and not held out.

    Labels grow with the documents, so they are joined, not broadcast; texts are packed before.
    """
    good = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
    packed = docs.select("doc_id", _digest().alias("digest"), F.arrow_udf(_pack, "binary")("text").alias("packed"))
    joined = packed.join(good.withColumn("good", F.lit(True)).hint("merge"), "doc_id", "left")
    return joined.select("digest", "packed", F.coalesce("good", F.lit(False)).alias("good"))


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document against the ones labelled as of good quality.

    A third of the labelled documents (``held_out``) is in no target corpus, so that the
    scores can be tested on them. All others labelled good are; the background is all documents.
    Returns doc_id, held_out, n_scored and loss_difference.
    """
    small_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    corpus = labelled_corpus(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scores = text_scores(corpus.withColumns({"counted": F.lit(True), "target": F.col("good")}))
    scored = _with_scores(docs, scores)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_scored", "loss_difference")
