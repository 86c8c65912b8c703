"""Quality of whole texts: a small convolutional network over bytes, in numpy.

A text's bytes are cut into chunks that overlap by the width of a filter, so every place of the
whole text is seen once. Learnt filters slide over a chunk, and of each filter the strongest
answer stays. A chunk with little variety, such as one word over and over, answers
weakly to most filters, which tells as much as a strong answer to noise. A small layer turns the
answers of each chunk into features. Their mean over all chunks gives one probability, so a
text's length alone changes nothing.

The network is trained here, on at most ``TRAINING_ROWS`` labelled texts of at most
``TRAINING_LENGTH`` characters. All texts are scored in full, in blocks of bounded size.

Defined results: null and empty texts count as one chunk without bytes; equal texts have equal
scores; without labels of both kinds every score is the share of good labels, 0.5 without labels.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import small_batches
from uptrack.llm.toxicity import held_out

#: Labelled documents that the network is trained on, at most, and their length.
TRAINING_ROWS, TRAINING_LENGTH = 4_000, 50_000
#: A document is good from this score on.
THRESHOLD = 0.5
#: Bytes that a filter sees at once, places in a chunk, filters, and features of a chunk.
WIDTH, CHUNK, FILTERS, FEATURES = 6, 256, 16, 12
#: Chunks that are computed at once.
BLOCK = 256
EPOCHS, TEXTS_AT_ONCE, STEP = 8, 32, 0.01


def chunks_of(text: str | None) -> np.ndarray:
    """The text's bytes, one chunk a row, each with the first bytes of the next; zeros after the end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    count = max(-(-len(data) // CHUNK), 1)
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


@dataclass
class ByteNetwork:
    """Weights of the network. A filter is a table with a weight for each place and byte."""

    filters: np.ndarray
    filter_bias: np.ndarray
    features: np.ndarray
    feature_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def at_random(cls, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS))
        filters[:, 0] = 0  # of the zeros after a text's end
        features = rng.normal(0, FILTERS**-0.5, (FILTERS + 1, FEATURES))
        output = rng.normal(0, FEATURES**-0.5, FEATURES)
        return cls(*(w.astype(np.float32) for w in (filters, np.zeros(FILTERS), features, np.zeros(FEATURES), output, np.zeros(1))))

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and the place where it is."""
        answers = np.take(self.filters[0], chunks[:, :CHUNK], axis=0)
        for k in range(1, WIDTH):
            answers += np.take(self.filters[k], chunks[:, k : k + CHUNK], axis=0)
        places = answers.argmax(axis=1)
        return np.take_along_axis(answers, places[:, None], axis=1)[:, 0] + self.filter_bias, places

    def features_of(self, strongest: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of each chunk, and what they are computed from: its answers and how full it is."""
        full = (chunks[:, :CHUNK] != 0).mean(axis=1, dtype=np.float32)
        inputs = np.column_stack([np.maximum(strongest, 0), full])
        return np.tanh(inputs @ self.features + self.feature_bias), inputs

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good."""
        chunks, total = chunks_of(text), np.zeros(FEATURES)
        for first in range(0, len(chunks), BLOCK):
            block = chunks[first : first + BLOCK]
            total += self.features_of(self.strongest(block)[0], block)[0].sum(axis=0)
        return float(1 / (1 + np.exp(-(total / len(chunks) @ self.output + self.output_bias[0]))))

    def gradients(self, texts: list[np.ndarray], good: np.ndarray) -> ByteNetwork:
        """Derivatives of the mean loss over ``texts`` (chunks of each) by every weight."""
        sizes = np.array([len(t) for t in texts])
        chunks, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
        parts = [self.strongest(chunks[i : i + BLOCK]) for i in range(0, len(chunks), BLOCK)]
        strongest, places = (np.concatenate(p) for p in zip(*parts))
        features, inputs = self.features_of(strongest, chunks)
        means = np.zeros((len(texts), FEATURES), np.float32)
        np.add.at(means, text, features / sizes[text, None])
        missed = (1 / (1 + np.exp(-(means @ self.output + self.output_bias))) - good) / len(texts)

        by_feature = (missed / sizes)[text, None] * self.output * (1 - features**2)
        by_answer = (by_feature @ self.features[:-1].T) * (strongest > 0)
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            seen = np.take_along_axis(chunks, places + k, axis=1)
            np.add.at(filters[k], (seen, np.arange(FILTERS)), by_answer)
        filters[:, 0] = 0
        return ByteNetwork(filters, by_answer.sum(0), inputs.T @ by_feature, by_feature.sum(0), means.T @ missed, missed.sum(keepdims=True))


def train(texts: list[str | None], good: list[int], seed: int = 0) -> ByteNetwork:
    """A network that tells ``good`` texts (1) from others (0), by Adam's gradient descent."""
    network, rng = ByteNetwork.at_random(seed), np.random.default_rng(seed)
    share = np.mean(good) if len(good) else 0.5
    if len(set(good)) < 2:
        network.output[:] = 0
        network.output_bias[:] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return network
    chunks, labels = [chunks_of(t) for t in texts], np.array(good, np.float32)
    weights = [getattr(network, f.name) for f in fields(network)]
    slopes, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    steps = EPOCHS * -(-len(texts) // TEXTS_AT_ONCE)
    done = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            chosen = order[first : first + TEXTS_AT_ONCE]
            gradients = network.gradients([chunks[i] for i in chosen], labels[chosen])
            done += 1
            rate = STEP * (1 - (done - 1) / steps)
            for weight, slope, square, f in zip(weights, slopes, squares, fields(network)):
                gradient = getattr(gradients, f.name)
                slope += 0.1 * (gradient - slope)
                square += 0.01 * (gradient**2 - square)
                weight -= rate * (slope / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-8)
    return network


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``quality`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    Documents held out for tests are never among them.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    short = docs.where(F.char_length("text") <= TRAINING_LENGTH).select("doc_id", "text")
    return short.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", "quality")


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that each whole text is good.

    A column of this name is replaced; all others stay.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("quality_score", score("text"))


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a network trained on the labelled ones.

    Returns doc_id, held_out (never used in training), score and predicted (1 or 0).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    known = training_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).toArrow()
    network = train(known["text"].to_pylist(), known["quality"].to_pylist())
    return score_quality(docs, network).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
