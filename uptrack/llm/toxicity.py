"""Toxicity of whole texts: a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes the usual disguises: look-alike letters of other scripts, digits and signs in
place of letters, case and punctuation. The lexicon holds word beginnings (a whole word is
its own beginning), so inflected forms match too. Its weights are log-odds learnt from
labelled documents. A term inside an exception phrase does not count. The sum of the
weights, and the sum in proportion to the text's length, give a score between 0 and 1.

Defined results: null and empty texts have no match and get the score of a clean text;
texts that are equal have equal scores; without labels of both kinds the lexicon is empty
and every score is 0.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import small_batches
from uptrack.sources.sinks import materialize

#: Letters of other scripts, digits and signs, by the Latin letter that they pass for.
#: i and l fold to one letter, since 1 and | stand for both.
LOOK_ALIKES = {
    "a": "аɑα@4",
    "b": "Ьв8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3€",
    "g": "ɡ9",
    "h": "һ",
    "i": "lіιı1|ӏ",
    "j": "ј",
    "k": "κк",
    "m": "м",
    "n": "ո",
    "o": "оοσ0",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

#: Phrases in which a word of abuse means something else.
EXCEPTIONS = (
    "trash can",
    "trash bin",
    "trash bag",
    "trash collection",
    "clown fish",
    "clown college",
    "class clown",
    "idiot proof",
    "stupid question",
    "scum line",
    "pond scum",
)

#: A document is toxic from this score on.
THRESHOLD = 0.7
#: Labelled documents that the lexicon is learnt from, at most.
TRAINING_ROWS = 12_000
STEM_LENGTHS = (3, 12)
#: Stems that a task counts before it passes their counts on.
HELD_STEMS = 100_000
#: A stem needs this many toxic documents, and these odds against clean ones.
LEAST_DOCUMENTS, LEAST_ODDS = 6, 12.0


class _Folding(dict):
    """A table for str.translate that folds each character when it is first met."""

    def __init__(self):
        super().__init__({ord(c): to for to, group in LOOK_ALIKES.items() for c in group})

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(
            self[ord(c)] if ord(c) in self else c if c.isalpha() else " " for c in plain
        )
        self[code] = folded
        return folded


_FOLDING = _Folding()
_SIGNS = str.maketrans("$@€|", "    ")


def fold(text: str | None) -> str:
    """Folded words with one space between them, before the first and after the last.

    Signs count as letters only inside or before a word: ``$tupid``, but not ``cost$``.
    """
    if not text:
        return " "
    if any(sign in text for sign in "$@€|"):
        words = []
        for word in text.split():
            core = word.rstrip("$@€|.,;:!?*")
            words.append(core if any(c.isalpha() for c in core) else core.translate(_SIGNS))
        text = " ".join(words)
    return " " + " ".join(text.lower().translate(_FOLDING).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Folded word beginnings with their weights, and how sums of weights become a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    #: Of the logistic function: bias, factor of the sum, factor of the sum in proportion.
    scale: tuple[float, float, float] = (-4.0, 1.0, 1.0)
    _automaton: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "scale": self.scale, "_automaton": []}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def automaton(self) -> ahocorasick.Automaton:
        if not self._automaton:
            built = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                built.add_word(" " + stem, (len(stem), weight))
            for phrase in self.exceptions:
                folded = fold(phrase)
                built.add_word(folded, (len(folded) - 1, 0.0))
            built.make_automaton()
            self._automaton.append(built)
        return self._automaton[0]

    def sums(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the matched weights' sum, and of the sum for every hundred words."""
        folded = fold(text)
        if not self.weights:
            return 0.0, 0.0
        total = 0.0
        found: dict[int, float] = {}
        phrases = []
        for end, (length, weight) in self.automaton().iter(folded):
            start = end - length
            if weight:
                found[start] = weight  # of several beginnings of one word, the longest is last
            else:
                phrases.append((start, end))
        for start, weight in found.items():
            if not any(a <= start < b for a, b in phrases):
                total += weight
        words = folded.count(" ") - 1 if len(folded) > 1 else 0
        return math.log1p(total), math.log1p(100 * total / max(words, 20))

    def score(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        bias, by_sum, by_share = self.scale
        amount, share = self.sums(text)
        return 1 / (1 + math.exp(-(bias + by_sum * amount + by_share * share)))


def _stem_counts(batches):
    """Documents of each kind that hold each word beginning, for parts of one partition.

    A space after the last letter makes the whole word one of its own beginnings.
    """
    counts = (Counter(), Counter())
    shortest, longest = STEM_LENGTHS
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(fold(text.as_py()).split())
            counts[toxic].update(
                {f"{w} "[:k] for w in words for k in range(shortest, min(len(w) + 1, longest) + 1)}
            )
            if len(counts[0]) + len(counts[1]) >= HELD_STEMS:
                yield _count_rows(*counts)
                counts = (Counter(), Counter())
    yield _count_rows(*counts)


def _count_rows(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    stems = list(clean.keys() | toxic.keys())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(stems, pa.string()),
            pa.array([clean[s] for s in stems], pa.int64()),
            pa.array([toxic[s] for s in stems], pa.int64()),
        ],
        names=["stem", "clean", "toxic"],
    )


def _fit(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a small penalty on the factors."""
    x = np.column_stack([np.ones(len(rows)), rows])
    factors = np.zeros(3)
    penalty = np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        gradient = x.T @ (toxic - p) - penalty @ factors
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curvature, gradient)
        factors += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(f) for f in factors)


def _distinct_stems(rows) -> dict[str, float]:
    """Weights of the stems in ``rows`` (stem, toxic documents, weight) that say something new.

    Of a beginning and a longer one found in nearly the same documents, the longer stays, so
    that ``trash`` does not make ``tram`` a bad word. A longer one with no more weight than the
    beginning that it extends goes.
    """
    extended: dict[str, int] = {}
    for stem, toxic, _ in rows:
        extended[stem[:-1]] = max(extended.get(stem[:-1], 0), toxic)
    weights: dict[str, float] = {}
    for stem, toxic, weight in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        shorter = max((weights.get(stem[:k], 0.0) for k in range(len(stem))), default=0.0)
        if extended.get(stem, 0) < 0.9 * toxic and weight > shorter + 0.7:
            weights[stem] = weight
    return weights


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``labelled`` documents (``text``, ``toxic`` 0 or 1).

    ``labelled`` must be bounded (see ``training_documents``): one row of figures for each
    document reaches the driver, and one for each stem that is frequent and telling enough.
    """
    small_batches(labelled.sparkSession)
    labelled = materialize(
        labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    )
    totals = dict(labelled.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return Lexicon({}, exceptions)
    counts = (
        labelled.mapInArrow(_stem_counts, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    odds = (F.col("toxic") / totals[1]) / ((F.col("clean") + 0.5) / totals[0])
    chosen = (
        counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS))
        .select("stem", "toxic", F.log(odds).alias("weight"))
    )
    lexicon = Lexicon(_distinct_stems(chosen.collect()), exceptions)

    def figures(batches):
        for batch in batches:
            sums = [lexicon.sums(t) for t in batch["text"]]
            yield pd.DataFrame(sums, columns=["amount", "share"]).assign(toxic=batch["toxic"].to_numpy())

    rows = labelled.mapInPandas(figures, "amount double, share double, toxic int").toPandas()
    scale = _fit(rows[["amount", "share"]].to_numpy(), rows["toxic"].to_numpy())
    return Lexicon(lexicon.weights, exceptions, scale)


def training_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` documents, chosen by a hash of their id.

    Documents held out for tests are never among them (see ``held_out``).
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id):
    """Whether a document is kept out of all training: a third, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity``, the score of each whole text. Other columns stay."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array([known.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("toxicity", score("text"))


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learnt from the labelled ones.

    Returns doc_id, held_out (never used in training), score and predicted (1 or 0).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = learn_lexicon(training_documents(docs, labels))
    return score_documents(docs, lexicon).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with their columns as they were."""
    lexicon = learn_lexicon(training_documents(docs, labels))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_documents(rows, lexicon).where(F.col("toxicity") < THRESHOLD).select("row.*")
