"""Corpus operators against plain versions, on small tables that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from uptrack.llm import (
    bpe,
    embeddings,
    fingerprints,
    licenses,
    lm_scoring,
    mixing,
    near_duplicates,
    repeats,
    toxicity,
    url_filter,
)
from uptrack.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, a long run, odd and empty texts."""
    rng = random.Random(7)
    texts = [_text(rng, rng.randrange(40, 200)) for _ in range(30)]
    passage = _text(rng, 50)
    texts += [texts[0], texts[0], texts[1] + " end", f"{_text(rng, 20)} {passage} {_text(rng, 9)}"]
    texts += [f"{passage}\t{_text(rng, 60)}", "x " * 90, "y\n" * 36 + _text(rng, 30)]
    texts += [None, "", "  \n", "one two", "one two", "é́ 日本語 <|endoftext|> \x00 🎉"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _groups(ids, pairs):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components(spark):
    edges = [(5, 4), (4, 3), (9, 8), (7, 7), (3, 5), (None, 2), (8, 10), (1, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {1: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8, 10: 8}


def test_repeats_equal_brute_force(docs, rows):
    windows = Counter(
        tuple(w[i : i + 35]) for _, t, *_ in rows for w in [_words(t)] for i in range(len(w) - 34)
    )
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = _words(text)
        gone = {k + j for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].size) == (len(words), len(gone), "clash")


def test_parts_of_repeats_grow_in_number_not_in_size(spark, docs, monkeypatch):
    columns = ["doc_id", "kept", "n_words", "n_removed"]
    expected = sorted(repeats.remove_repeats(docs).select(columns).collect())
    few = repeats.part_count(docs)
    monkeypatch.setattr(repeats, "PART_BYTES", 50)
    many, more = repeats.part_count(docs), repeats.part_count(docs.crossJoin(spark.range(10)))
    assert few < many and more == pytest.approx(10 * many, rel=0.01)
    assert sorted(repeats.remove_repeats(docs).select(columns).collect()) == expected


def test_repeats_in_texts_that_share_an_id(spark):
    # Made-up documents: a short and a long text share an id, and columns are named as the search might name its own.
    rng = random.Random(5)
    passage, other = _text(rng, 40), _text(rng, 300)
    rows = [(1, "short one", 1, 2), (1, f"{other} {passage}", 3, 4), (2, f"start {passage} end", 5, 6), (2, None, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, is_copied int")
    found = repeats.remove_repeats(docs).collect()
    assert {(r.doc_id, r.kept, r.n_removed, r.key, r.is_copied) for r in found} == {
        (1, "short one", 0, 1, 2), (1, other, 40, 3, 4), (2, "start end", 40, 5, 6), (2, "", 0, 7, 8)
    }
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows):
    bags = {}
    for i, text, *_ in rows:
        if words := _words(text):
            bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1)))
    pairs = [(a, b) for a in bags for b in bags if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    found = {r.doc_id: r.component_id for r in near_duplicates.group_documents(docs).collect()}
    assert found == _groups([r[0] for r in rows], pairs)


def test_one_of_repeated_rows_passes_all_stages(spark):
    # Made-up documents: the first row stands twice, the second has a near copy, two have no id.
    rng = random.Random(11)
    a, b, c = (_text(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (3, b + " end"), (None, c), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([(1, a), (2, b), (None, c), (None, None)])


def test_signatures_estimate_weighted_likeness():
    a, b = np.array([40, 1, 5, 0, 7]), np.array([10, 1, 9, 3, 7])
    agreed = []
    for seed in range(40):
        runs = np.arange(5, dtype=np.uint64) + np.uint64(100 * seed)
        one, other = (near_duplicates.signatures(np.zeros((c > 0).sum(), int), runs[c > 0], c[c > 0], 1) for c in (a, b))
        agreed.append((one == other).mean())
    assert abs(np.mean(agreed) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.04, base[:9] * 3, base[:9]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 20 % 3) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1), (205, rows[0][1], None), (206, rows[0][1], rows[0][2])]
    usable = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and i not in range(200, 205)]
    pairs = [
        (i, j)
        for i, v, a in usable
        for j, w, b in usable
        if i < j and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    ]
    links, groups = Counter(i for p in pairs for i in p), _groups([r[0] for r in rows], pairs)
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    expected = {(i, links[i], groups[i], groups[i] == i) for i, *_ in rows}
    assert pairs and {tuple(r) for r in found.collect()} == expected


def test_two_blocks_in_a_tile():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 8))
    both = np.concatenate([base, base[::-1] * 2])
    links, group = embeddings.links_in_tile(both, np.ones(60, int), 30, 0.98)
    assert (links >= 1).all() and (group[30:] <= np.arange(30)[::-1]).all()


def test_tokens_equal_the_tokenizer(docs, rows):
    path = bpe.tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    known = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        text = rows[r.doc_id][1] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert (r.decoded, r.n_tokens) == (text, len(r.token_ids) // 4)


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix_documents(docs).collect()
    assert sorted(found) == sorted(mixing.mix_documents(docs).collect())
    taken, targets = Counter(), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == len(_words(rows[r.doc_id][1]))
        taken[rows[r.doc_id][2]] += r.taken
        targets[rows[r.doc_id][2]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in found))


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    # Made-up documents: ten without an id, ten that share one, and one row that stands five times.
    rng = random.Random(13)
    rows = [(None if i < 10 else 7 if i < 20 else i, _text(rng, 20 + i), f"s{i % 2}") for i in range(40)]
    rows += [rows[-1]] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(tuple(r) for r in mixing.take_mixed(docs).collect())
    assert all(n <= 2 * rows.count(row) for row, n in taken.items())
    words = Counter()
    for (_, text, source), n in taken.items():
        words[source] += n * len(_words(text))
    wanted = mixing.mix_documents(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sorted(words.values()) == sorted(r.taken for r in wanted)


def test_fill_budget_finds_exact_sums():
    taken = mixing.fill_budget(np.array([3, 7, 50]), np.array([90, 90, 1000]), 50 * 600 + 13)
    assert (taken * [3, 7, 50]).sum() == 50 * 600 + 13 and (taken <= [90, 90, 1000]).all()


def test_verdicts(spark):
    # Made-up pages: canonical links join the second to a blocked page, the third also to an allowed one.
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "https://Shop.com/de/1?x", ""), (2, "http://copy.net/1", link("https://shop.com/de/1")), (3, "http://both.net/", link("https://a.org/")),
        (4, "http://alias.net/", link("http://www.both.net")), (5, "ftp://www.example.org/en/17", None), (6, "nothing", ""), (7, None, None), (8, "https://notorg/x", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(frame, url_filter.rule_table(spark, url_filter.RULES)).collect()}
    assert found[1] == ("shop.com", "/de/1", "com/de/", "block")
    assert found[2] == ("copy.net", "/1", None, "block")
    assert [found[i][3] for i in (3, 4, 6, 7, 8)] == ["allow"] * 5
    assert found[5] == ("www.example.org", "/en/17", "example.org/en/1", "block")
    assert found[7] == ("", "", None, "allow")


def test_links_that_were_not_crawled_or_are_relative(spark):
    # Made-up pages whose tags lead to addresses that are no pages themselves.
    canonical, refresh = '<link rel="canonical" href="{}">'.format, '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [(1, "http://a.net/1", canonical("https://shop.com/de/9")), (2, "http://a.net/x/2", refresh("../1")), (3, "http://b.net/", canonical("//example.org/es/"))]
    pages += [(4, "http://c.net/", canonical("mailto:de@shop.com")), (5, "http://d.net", refresh("/1"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(frame, url_filter.rule_table(spark, url_filter.RULES)).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    links = ["//h/x", "/x", "x", "?q", "#f", "../../../x/.", "./y?a=/../b", "http://h", "tel:1"]
    frame = spark.createDataFrame([(k, "http://a.net/b/c?d#e") for k in links], "link string, url string")
    expected = [urljoin("http://a.net/b/c?d#e", k) for k in links[:-1]] + [None]
    assert [r[0] for r in frame.select(url_filter.resolved(F.col("link"), F.col("url"))).collect()] == expected


def test_winnowing(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs.select("doc_id", "text")).collect()}
    assert len(found) == len(rows)
    assert found[0].fingerprint == found[30].fingerprint and found[30].near_next == 1.0
    shared = [{e.split(":")[0] for e in found[i].fingerprint.split()} for i in (33, 34)]
    assert shared[0] & shared[1]
    assert found[37].fingerprint == "" and found[38].near_next == 1.0


def test_known_licenses(spark):
    from uptrack.llm.license_texts import LICENSE_TEXTS

    mit = "Copyright (c) 2020 A. Nobody\n\n" + LICENSE_TEXTS["MIT"].upper().replace(" ", "\n")
    texts = [(1, mit), (2, "prose\nReleased under the MIT Licence!\nprose"), (3, None), (4, ""), (5, "MIT")]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), licenses.known_licenses(spark))
    assert sorted(map(tuple, found.collect())) == [(1, "MIT", []), (2, None, ["MIT"]), (3, None, []), (4, None, []), (5, None, [])]


def test_long_licenses_are_known_as_a_whole(spark):
    folder = Path(licenses.__file__).parent / "license_files"
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    texts = [(i, (folder / f"{name}.txt").read_text().upper()) for i, name in enumerate(names)]
    texts += [(6, texts[0][1].split("APPENDIX: HOW")[0]), (7, texts[0][1][:5000])]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), licenses.known_licenses(spark))
    assert {r.doc_id: r.license for r in found.collect()} == dict(enumerate([*names, "Apache-2.0", None]))


def test_held_out_documents_are_told_apart(spark, data_dir):
    location = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    toxic = toxicity.score_table(spark, location).where("held_out").join(labels, "doc_id").toPandas()
    assert (toxic.predicted == toxic.toxic).mean() > 0.93
    scored = lm_scoring.score_table(spark, location).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (scored[scored.quality == q].loss_difference.to_numpy() for q in (1, 0))
    assert (good[:, None] < bad).mean() > 0.9


def test_all_good_documents_are_in_the_target_corpus(spark):
    docs = spark.range(36_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    usable = labels.where((F.col("quality") == 1) & ~toxicity.held_out(F.col("doc_id"))).count()
    corpus = lm_scoring.labelled_corpus(docs, labels)
    assert usable > 20_000 and corpus.where("good").count() == usable and corpus.count() == 36_000


def test_scores_equal_plain_counts_in_any_script(spark):
    # Made-up texts: Latin ones with 300 different letters, and Chinese ones from two sets of characters.
    rng = random.Random(5)
    latin = ["".join(chr(0xC0 + rng.randrange(300)) + " " * (k % 4 == 3) for k in range(900)) for _ in range(20)]
    chinese = ["".join(chr(0x4E00 + 40 * (i % 2) + rng.randrange(40)) for _ in range(60)) for i in range(20)]
    rows = [(i, t, i % 2 == 0 and i < 36) for i, t in enumerate([*latin, *chinese, None, "", latin[0]])]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)

    def grams(text):
        words = re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", text or "")
        return [*words, *zip(words, words[1:])]

    total, good = (Counter(g for _, t, hit in rows if hit or every for g in grams(t)) for every in (True, False))
    share = good.total() / total.total()
    found = {r.doc_id: r for r in lm_scoring.score_documents(corpus, corpus, F.col("good")).collect()}
    assert len(found) == len(rows) and found[0].loss_difference == found[42].loss_difference
    for i, text, hit in rows:
        own, hit = Counter(grams(text)), hit or i == 42  # an equal text is in the target
        bits = [
            np.log2((total[g] - own[g] + lm_scoring.PRIOR) / ((good[g] - own[g] * hit) / share + lm_scoring.PRIOR)) for g in grams(text)
        ]
        assert (found[i].n_scored, found[i].loss_difference) == (len(bits), pytest.approx(np.mean(bits or [0]), abs=1e-5))
    assert found[38].loss_difference < 0 < found[39].loss_difference


def test_scores_do_not_show_what_is_in_the_target(spark):
    # Made-up texts of one kind, half of them in the target: their scores must not differ by that.
    rng = random.Random(9)
    corpus = spark.createDataFrame([(i, _text(rng, 100), i % 2 == 0) for i in range(200)], "doc_id long, text string, good boolean")
    scored = lm_scoring.score_documents(corpus, corpus, F.col("good")).toPandas()
    inside, outside = (scored[scored.good == hit].loss_difference for hit in (True, False))
    assert abs(inside.mean() - outside.mean()) < 0.2 * scored.loss_difference.std() + 0.03


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({"stupid ": 5.0, "trash ": 5.0})
    assert lexicon.sums("$tup1d")[0] == lexicon.sums("ѕtupіd!")[0] > 0
    assert lexicon.sums("the trash can") == lexicon.sums(None) == (0.0, 0.0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.group_documents(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert mixing.mix_documents(none).isEmpty()
    assert fingerprints.compare_edited(none).isEmpty()
    assert lm_scoring.score_documents(none, none, F.lit(True)).isEmpty()
    assert toxicity.keep_clean(none, spark.createDataFrame([], "doc_id long, toxic int")).isEmpty()


def test_clean_documents_keep_a_column_named_like_the_score(spark):
    docs = spark.createDataFrame([(1, "plain", "mine"), (2, None, None)], "doc_id long, text string, toxicity string")
    kept = toxicity.keep_clean(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_targets_equal_step_by_step_sharing(spark):
    # Made-up sources. Plainly: share by weight, stop those that are full, and share out their excess again.
    rng = random.Random(4)
    for n in (1, 2, 5, 9):
        sources = {f"s{i}": (rng.choice([0, 1, 2, 5]), rng.randrange(1, 1000)) for i in range(n)}
        expected, budget = dict.fromkeys(sources, 0.0), 1.5 * sum(size for _, size in sources.values())
        while budget > 1e-6 and (open_ := [s for s, (w, size) in sources.items() if w and expected[s] < 2 * size - 1e-9]):
            share = budget / sum(sources[s][0] for s in open_)
            budget = 0
            for s in open_:
                wanted = expected[s] + share * sources[s][0]
                expected[s] = min(wanted, 2.0 * sources[s][1])
                budget += wanted - expected[s]
        table = spark.createDataFrame([(s, float(w), size) for s, (w, size) in sources.items()], "source string, weight double, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(expected, abs=1e-3)
