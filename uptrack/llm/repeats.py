"""Remove long passages that occur more than once, word for word.

A passage is a window of 35 words. If its words in order also start anywhere else, in the
same document or another, all of them are repeated, and they are removed wherever they
stand. Windows are judged on the texts as they came, not on what is left of them.

The search names symbols as recompression does. A long run of one word is cut to a bare
window, which changes no window. Then, in each round, every pair of neighbouring symbols
of which the first belongs to one half of all names and the second to the other becomes a
new symbol. Names are hashes of what they stand for, so they are the same all over the
corpus without a dictionary. What a symbol covers depends on its surroundings only near its
ends: after four rounds, two equal windows are bound to agree on a symbol that starts in
their first half. The words from there on are looked up over the whole corpus. Around those
found twice, each window is looked up in turn, which leaves the real repeats.

Lookups are shuffled by hash. Of what occurs more than once within a task, one copy is
sent, so that a passage found in every document costs one entry a task. The largest symbol is
the whole text: equal texts repeat each other throughout, so the second search takes one of them.

Defined results: null and empty texts, and texts shorter than a window, lose nothing unless
a longer text's rule applies; rows with a null id lose nothing; repeated rows count as
occurrences of their own, and so do different texts that share an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import small_batches, stored
from uptrack.llm.words import Words, chunks_of_words, mixed, run_hashes

WINDOW = 35
#: After so many rounds, a symbol covers at most 16 words, and 15 words at each end of a
#: window may be in symbols that depend on what stands outside it.
ROUNDS = 4
#: Words from the start of a shared symbol that lie in the window for certain.
ANCHOR = WINDOW // 2 + 1
#: Entries that a task gathers before it sends them off.
HELD = 2_000_000
#: Bytes of text for each part that lookups are dealt into.
PART_BYTES = 32 << 20

ENTRIES = "part int, names binary, docs binary, places binary"


def symbol_starts(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Indices of the words at which a symbol starts after the last round."""
    names, starts = words, np.arange(len(words))
    for level in range(ROUNDS):
        left = mixed(names + np.uint64(level)) >> np.uint64(63) == 0
        joined = np.zeros(len(names), bool)  # with the symbol after it
        joined[:-1] = left[:-1] & ~left[1:] & (text[starts[:-1]] == text[starts[1:]])
        second = np.concatenate(([False], joined[:-1]))
        pairs = np.flatnonzero(joined)
        names = names.copy()
        names[pairs] = mixed(names[pairs] * np.uint64(3) + mixed(names[pairs + 1]))
        names, starts = names[~second], starts[~second]
    return starts


def _place_in_run(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many equal words stand right before each word."""
    same = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])))
    begins = np.flatnonzero(~same)
    return np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))


def _anchors(words: Words, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words that follow each symbol's start, and the index of the first of them."""
    text = words.text_of_word()
    stay = np.flatnonzero(_place_in_run(words.hashes, text) <= WINDOW)
    hashes, text = words.hashes[stay], text[stay]
    starts = symbol_starts(hashes, text)
    inside = starts + ANCHOR <= len(hashes)
    starts = starts[inside]
    starts = starts[text[starts] == text[starts + ANCHOR - 1]]
    return run_hashes(hashes, ANCHOR)[starts], stay[starts]


def _windows(words: Words, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the windows that hold one of the ``places`` in their first half.

    Windows that start in a run too long for the search for places are looked up as well.
    """
    near = np.zeros(len(words.hashes) + 1, np.int32)
    places = batch.column("places").slice(words.rows.start, words.rows.stop - words.rows.start)
    for first, last, found in zip(words.bounds[:-1], words.bounds[1:], places, strict=True):
        at = first + found.values.to_numpy()
        np.add.at(near, np.maximum(at - ANCHOR, first), 1)
        np.add.at(near, np.minimum(at + 1, last), -1)
    place = _place_in_run(words.hashes, words.text_of_word())
    for last in np.flatnonzero((place > WINDOW) & (np.append(place[1:], 0) == 0)):
        near[last - place[last]] += 1
        near[last + 1] -= 1
    firsts = np.flatnonzero(np.cumsum(near[:-1]))
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    firsts = firsts[firsts + WINDOW <= ends[firsts]]
    return run_hashes(words.hashes, WINDOW)[firsts], firsts


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _entries(names: np.ndarray, docs: np.ndarray, places: np.ndarray, parts: int, kind: str) -> Iterator[tuple]:
    """Rows of ``ENTRIES``: what a part has to look up, and what is known to be repeated.

    Ids are stored as steps from one to the next, which are small where a table is in order.
    """
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    again = ~new | ~np.append(new[1:], True)
    known, once = np.sort(order[again]), np.sort(order[new])
    for chosen, keys, named in ((known, docs[known].view(np.uint64), False), (once, names[once], True)):
        part = (mixed(keys) % np.uint64(parts)).astype(np.int32)
        by_part = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[by_part])) + 1
        for piece in np.split(by_part, cuts):
            if len(piece):
                own = chosen[piece]
                steps = np.diff(docs[own], prepend=0)
                yield int(part[piece[0]]), names[own].astype(kind).tobytes() if named else None, _packed(steps), _packed(places[own])


def _shared(group: pa.Table, kind: str) -> pa.Table:
    """Of one part's entries, the places of those that several tasks sent, and all known ones."""

    def ids(rows: pa.Table) -> np.ndarray:
        steps = [np.frombuffer(zstandard.decompress(v.as_py()), "i8") for v in rows.column("docs")]
        return np.concatenate([np.zeros(0, "i8"), *map(np.cumsum, steps)])

    def places_of(rows: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(zstandard.decompress(v.as_py()) for v in rows.column("places")), "i4")

    is_known = group.column("names").is_null()
    known, sent = group.filter(is_known), group.filter(pa.compute.invert(is_known))
    names = np.frombuffer(b"".join(sent.column("names").to_pylist()), kind)
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice = order[np.concatenate(([False], same)) | np.append(same, False)] if len(order) else order
    docs = np.concatenate([ids(known), ids(sent)[twice]])
    places = np.concatenate([places_of(known), places_of(sent)[twice]])
    by_doc = np.lexsort((places, docs))
    docs, places = docs[by_doc], places[by_doc]
    first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(docs)), pa.int32()), pa.array(places, pa.int32()))
    return pa.table({"doc_id": pa.array(docs[first], pa.int64()), "places": lists})


def part_count(docs: DataFrame) -> int:
    """Parts to deal the lookups of ``docs`` into. They grow in number with the texts, not in size, so
    a part fits into a task however large the corpus is."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def repeated_places(rows: DataFrame, name: Callable[[Words, pa.RecordBatch], tuple], kind: str, parts: int) -> DataFrame:
    """``doc_id`` and ``places`` (indices of words) at which a name stands that occurs elsewhere too.

    ``name`` gives the names and places to look up in some texts. ``kind`` says how much of a
    name is compared, besides the part that it was sent to: ``u4`` for a first search, whose
    finds are looked into further, ``u8`` for a final one.
    """
    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*_entries(*map(np.concatenate, zip(*held, strict=True)), parts, kind), strict=True))
        if columns:
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "names", "docs", "places"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in chunks_of_words(batch.column("text")):
                names, at = name(words, batch)
                text = np.searchsorted(words.bounds, at, "right") - 1
                held.append((names, ids[words.rows][text], (at - words.bounds[text]).astype(np.int32)))
                count += len(names)
                if count >= HELD:
                    yield from send(held)
                    held, count = [], 0
        if count:
            yield from send(held)

    found = rows.mapInArrow(look, ENTRIES).groupBy("part").applyInArrow(lambda part: _shared(part, kind), "doc_id long, places array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))


def _remove(texts: pa.Array, places: pa.Array, copied: pa.Array) -> pa.Array:
    """Words that no repeated window covers, joined by a space. Of a ``copied`` text, all are."""
    kept, counts, removed = [], [], []
    for text, starts, whole in zip(texts, places, copied, strict=True):
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
        counts.append(len(words))
        if whole.as_py() and len(words) >= WINDOW:
            words = []
        elif starts.is_valid:
            covered = np.zeros(len(words) + 1, np.int32)
            at = np.unique(starts.values.to_numpy())
            covered[at] += 1
            np.subtract.at(covered, at + WINDOW, 1)
            stay = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
            words = [words[i] for i in stay]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
        ["kept", "n_words", "n_removed"],
    )


def _with_key(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``key``: its id, or a hash of id and text if others share the id.

    Ids as they are take little room in lookups, since neighbours differ by small steps. The
    shared ids are written first: Spark then knows how few they are, and no text is shuffled.
    """
    shared = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared_id")), "shared-ids")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    own = F.when(F.col("shared_id").isNull(), F.col("row.doc_id")).otherwise(F.xxhash64("row.doc_id", "row.text"))
    return rows.join(shared, F.col("row.doc_id") == F.col("shared_id"), "left").select("row", own.cast("long").alias("key"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (words that stay, joined by a space), ``n_words`` and ``n_removed``.

    Columns of these names are replaced; all others stay, ``text`` too.
    """
    small_batches(docs.sparkSession)
    parts = part_count(docs)
    rows = _with_key(docs)
    texts = rows.where("key is not null and row.text is not null").select(F.col("key").alias("doc_id"), "row.text")
    digests = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    copied = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(copied, "digest").select("doc_id", (F.col("doc_id") == F.col("first")).alias("is_first")).distinct()

    near = repeated_places(texts, _anchors, "u4", parts).join(copies.where("not is_first"), "doc_id", "left_anti")
    repeats = repeated_places(texts.join(near, "doc_id"), _windows, "u8", parts)
    found = repeats.join(copies, "doc_id", "full").select(F.col("doc_id").alias("key"), "places", F.col("is_first").isNotNull().alias("is_copied"))
    remove = F.arrow_udf(_remove, "struct<kept string, n_words long, n_removed long>")
    done = rows.join(found, "key", "left").select("row", remove("row.text", "places", "is_copied").alias("done"))
    return done.select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("kept", "n_words", "n_removed")), "done.*")


def repeats_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
