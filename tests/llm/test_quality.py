"""The byte network: held-out accuracy, exact derivatives, and texts of any length."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from uptrack.llm import quality


def _text(rng, good):
    """Made-up words; bad texts have signs between them or one word over and over."""
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(20, 150))]
    return " ".join(words) if good else rng.choice([" | ".join(words), "&&& ".join(words), f"{words[0]} " * 90])


def test_unseen_texts_are_told_apart():
    rng = random.Random(1)
    labels = [int(rng.random() < 0.7) for _ in range(700)]
    texts = [_text(rng, good) for good in labels]
    network = quality.train(texts[:500], labels[:500])
    right = [(network.score(t) >= quality.THRESHOLD) == good for t, good in zip(texts[500:], labels[500:])]
    assert np.mean(right) >= 0.97


def test_gradients():
    network = quality.ByteNetwork.at_random(4)
    for name in ("filters", "filter_bias", "features", "feature_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    texts, good = ["abcde " * 70, "xyz", ""], np.array([1.0, 0.0, 1.0])
    slopes = network.gradients([quality.chunks_of(t) for t in texts], good)

    def loss():
        p = np.array([network.score(t) for t in texts])
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, place in (("filters", (1, ord("c"), 2)), ("features", (3, 1)), ("feature_bias", (2,)), ("output", (5,)), ("output_bias", (0,))):
        weight = getattr(network, name)
        before, weight[place] = weight[place], weight[place] + 1e-4
        higher = loss()
        weight[place] = before - 1e-4
        lower = loss()
        weight[place] = before
        assert abs((higher - lower) / 2e-4 - getattr(slopes, name)[place]) < 1e-4


def test_odd_rows(spark):
    # Made-up texts: none, empty, longer than a block of chunks, repeated; an extra column that clashes.
    texts = [None, "", "word " * 300_000, "plain text", "plain text", "퟿ 🎉"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    network = quality.ByteNetwork.at_random()
    rows = {r.doc_id: r for r in quality.score_quality(docs, network).collect()}
    assert len(rows) == len(texts) and all(0 <= r.quality_score <= 1 and r.quality == "mine" for r in rows.values())
    assert rows[0].quality_score == rows[1].quality_score and rows[3].quality_score == rows[4].quality_score
    chunks = quality.chunks_of(texts[2])
    assert bytes(chunks[:, : quality.CHUNK].ravel()).rstrip(b"\0").decode() == texts[2]
    assert quality.score_quality(docs.where(F.lit(False)), network).count() == 0


def test_labels_of_one_kind_or_none(spark):
    assert quality.train(["a", "b"], [1, 1]).score("c") > 0.99
    assert quality.train([], []).score("c") == 0.5
    docs = spark.createDataFrame([(i, str(i)) for i in range(30)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3).cast("int").alias("quality"))
    found = quality.training_texts(docs, labels).collect()
    assert found and {r.quality for r in found} == {0, 1}
    assert len(quality.training_texts(docs, labels, rows=2).collect()) <= 2
