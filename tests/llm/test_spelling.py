"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

from uptrack.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _plain(counts):
    form, near = {}, {w: [v for v in counts if _near(w, v)] for w in counts}
    for word, others in near.items():
        best = min(((-counts[v], v) for v in others), default=(0, None))
        form[word] = best[1] if -best[0] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    # Made-up words over few letters, so that many are near, with repeated letters and accents.
    rng = random.Random(2)
    words = {"".join(rng.choice("abé" if rng.random() < 0.8 else "abcdeéÿ") for _ in range(rng.randrange(5, 9))) for _ in range(1500)}
    words |= {"a" * n for n in (5, 6, 7, 40, 41, 3000, 3001)} | {"ab" * n for n in (3, 4, 20)} | {"ab" * 20 + "b", "b" + "ab" * 20}
    counts = {w: 2 ** rng.randrange(2, 12) for w in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _plain(counts)


def test_words_of_texts(spark):
    texts = ["Straße straße STRAßE Ärger", "ärger, Ärger; Ärger", "four FOUR four", "hello-Hello_HELLO1", None, "", "日本語 ×÷×÷× ×÷×÷×\n×÷×÷×"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.count_words(spelling.words_in(docs))
    assert dict(found.collect()) == {"straße": 3, "Ärger": 3, "hello": 3, "×÷×÷×": 3}


def test_driver_holds_no_words(spark, capsys):
    words = spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long")
    for found in (spelling.near_words(words), spelling.group_variants(words)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
