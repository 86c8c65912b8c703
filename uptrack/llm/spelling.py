"""Group spelling variants: words that are one letter apart, by pivotal grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To find
them without comparing all words, every word is known by its rarest pairs of letters. Two of
them that share no letter are its pivots, chosen by dynamic programming to be as rare as possible
together. One changed letter can spoil only one of the two. If the change is left of the second
pivot, everything from that pivot on is as it was; if not, everything up to the first pivot is.
The pivot that is left stands among the rarest pairs of the near word as well, or, if the near
word's are rarer, the same holds the other way round. So the pivots of all words are looked up
among the rare pairs of all others.

A lookup compares more than the pair. Its place and the length of the word limit where the change
can be: in the first half of what is left of the word, or in the second. The other half is part
of the key. Every match is verified by edit distance.

Words and keys are compressed well when stored, so their joins are told to merge: the driver
never holds them.

Each word points to its form, the near word that is by far more frequent, if there is one.
Following the forms leads to the root. Counts at least double at each step, so paths are short.

Defined results: null and empty texts hold no words. Ids play no part. Repeated rows count as
often as they occur. An empty table has no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptrack.llm.stored import stored

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
#: A form is at least so many times as frequent as the word.
FORM_FACTOR = 2
#: One changed letter spoils at most two neighbouring pairs, so one of three stays.
RARE_PAIRS = 3
#: It also adds at most two pairs, which may be rarer than those that stayed.
ADDED_PAIRS = 2


def _lower_ascii(run: Column) -> Column:
    """``run`` with A to Z in lower case; accented letters stay as they are."""
    plain = F.octet_length(run) == F.char_length(run)
    return F.when(plain, F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, repeats included."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", _lower_ascii(F.col("run")).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of rows in ``words``, for words long and frequent enough."""
    long_enough = words.where(F.char_length("word") >= LEAST_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def rare_pairs(word: str, words_with: dict[str, int]) -> list[tuple[int, str, int]]:
    """The word's rarest pairs of letters, as (words that hold it, pair, place), rarest first.

    Further places of the last pair count too, as far as a change can have moved them.
    """
    pairs = sorted((words_with.get(word[i : i + 2], 0), word[i : i + 2], i) for i in range(len(word) - 1))
    last = pairs[:RARE_PAIRS][-1][:2]
    return [pair for pair in pairs[: RARE_PAIRS + ADDED_PAIRS] if pair[:2] <= last]


def pivots(pairs: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Places of two of ``pairs`` that share no letter and are rarest together."""
    by_place = sorted((place, weight) for weight, _, place in pairs)
    best = None
    rarest: list[tuple[int, int]] = []  # of the pairs up to each place, the rarest
    for place, weight in by_place:
        before = [single for single, (other, _) in zip(rarest, by_place) if other + 2 <= place]
        if before:
            choice = (before[-1][0] + weight, before[-1][1], place)
            best = min(best or choice, choice)
        rarest.append(min(rarest[-1:] + [(weight, place)]))
    return best[1], best[2]


def _halves(word: str, place: int, length: int) -> Iterator[str]:
    """Keys that ``word`` shares with a near word of ``length`` letters that is the same up to
    the pair at ``place``, and after it in the first or the second half of the rest."""
    rest = length - place - 2
    if rest >= 0:
        start, half = word[: place + 2], rest // 2
        yield f"{length}{start}{word[place + 2 : place + 2 + half]}"
        yield f"{length}{start} {word[len(word) - (rest - half) :]}"


def index_keys(word: str, words_with: dict[str, int]) -> set[str]:
    """Keys under which others find ``word``: from each rare pair to the left and to the right."""
    back, n = word[::-1], len(word)
    places = [place for _, _, place in rare_pairs(word, words_with)]
    return {k for p in places for k in _halves(word, p, n)} | {f"<{k}" for p in places for k in _halves(back, n - p - 2, n)}


def lookup_keys(word: str, words_with: dict[str, int]) -> set[str]:
    """Keys to look up for ``word``: the same up to its first pivot, or from its second one on."""
    back, n = word[::-1], len(word)
    first, second = pivots(rare_pairs(word, words_with)[:RARE_PAIRS])
    lengths = (n - 1, n, n + 1)
    return {k for m in lengths for k in _halves(word, first, m)} | {f"<{k}" for m in lengths for k in _halves(back, n - second - 2, m)}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for every two of ``words`` (``word``, ``n``) that are near, both ways."""
    letters = F.sequence(F.lit(1), F.char_length("word") - 1)
    pairs = words.select(F.explode(F.array_distinct(F.transform(letters, lambda i: F.substring("word", i, F.lit(2))))).alias("pair"))
    # One entry for each pair of letters, of which there are 90.
    words_with = words.sparkSession.sparkContext.broadcast(dict(pairs.groupBy("pair").count().collect()))

    def keyed(keys, names: list[str]):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(key, i) for i, word in enumerate(batch.column("word").to_pylist()) for key in keys(word, words_with.value)]
                rows = pa.array([i for _, i in found], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), *(c.take(rows) for c in batch.columns)], names=names)

        return words.select("word", "n").mapInArrow(look, f"{names[0]} string, {names[1]} string, {names[2]} long")

    looked_up = keyed(lookup_keys, ["key", "word", "n"])
    indexed = keyed(index_keys, ["key", "near", "near_n"])
    # Spark takes the keys to be as small as the words, a twentieth, and would gather them in the driver.
    found = looked_up.join(indexed.hint("merge"), "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = found.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), other_way)))
    return both.repartition("word").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``), each round twice as far."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of ``words`` (``word``, ``n``)."""
    words = stored(words, "words")
    is_form = F.col("near_n") >= FORM_FACTOR * F.col("n")
    chosen = F.min(F.when(is_form, F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), chosen.alias("chosen"))
    found = stored(found.select("word", "n_near", "chosen.form", (-F.col("chosen.rank")).alias("form_n")), "variants")
    roots = _follow(found.where("form is not null"))
    return (
        words.join(found.hint("merge"), "word", "left")
        .join(roots.hint("merge"), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
