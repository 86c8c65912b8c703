"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from uptrack.llm import vector_codes
from uptrack.llm.vector_codes import ENTRIES, PARTS, ROUNDS

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _nearest(part, entries):
    distances = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in entries]
    return distances.index(min(distances)), min(distances)


def _plain(rows, length):
    """Codes and errors by vec_id, and the codebooks' numbers in order."""
    size = length // PARTS
    usable = {i: [math.floor(4096 * x) for x in v] + [0] * (length - len(v)) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    cut = {i: [v[p * size : (p + 1) * size] for p in range(PARTS)] for i, v in usable.items()}
    books = [[cut[i][p] for i in sorted(cut)[:ENTRIES]] for p in range(PARTS)]
    for _ in range(ROUNDS):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[_nearest(v[p], book)[0]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    found = {i: [_nearest(v[p], books[p]) for p in range(PARTS)] for i, v in cut.items()}
    codes = {i: (bytes(k for k, _ in f), sum(d for _, d in f)) for i, f in found.items()}
    return codes, [n for book in books for entry in book for n in entry]


def test_codes_equal_brute_force(spark):
    # Made-up vectors: many ties on a coarse grid, odd numbers, equal vectors, one shorter than the others.
    rng = random.Random(3)
    rows = [(3 * i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(22)], i % 3 or None, "clash") for i in range(150)]
    rows += [(1000 + i, rows[i][1], 1, None) for i in range(9)]
    rows += [(1, None, 1, ""), (2, [None] * 22, 1, ""), (4, [math.nan] * 22, 1, ""), (5, [math.inf] + [0.0] * 21, None, ""), (7, [0.5] * 9, 2, "")]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v, *_ in rows]
    expected, numbers = _plain(single, 24)
    codebooks = vector_codes.learn_codebooks(vectors)
    found = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode_vectors(vectors, codebooks).collect()}
    assert found == expected
    assert vector_codes.codebook_digest(codebooks) == hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_nearest_entry_with_ties():
    rng = np.random.default_rng(5)
    for _ in range(50):
        entries, parts = rng.integers(-3, 4, (16, 3)), rng.integers(-4, 5, (200, 3))
        index, best = vector_codes.nearest_entries(parts, entries)
        assert list(zip(index.tolist(), best.tolist())) == [_nearest(p, entries.tolist()) for p in parts.tolist()]


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0] * 8, 1, ""), (1, [1.0] * 8, 1, ""), (None, [2.0] * 8, 1, "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    codebooks = vector_codes.learn_codebooks(vectors)
    assert codebooks.shape == (PARTS, 1, 1)
    assert vector_codes.encode_vectors(vectors, codebooks).count() == 3
    none = vectors.where("false")
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).count() == 0
