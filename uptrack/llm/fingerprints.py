"""Document fingerprints by winnowing.

Every run of five words gets a hash, rolled up from the hashes of its words. Of each window
of sixteen neighbouring runs the least hash is kept, the rightmost among equals, with its
position. So two texts that share any twenty words in a row share at least one entry, and no
entry depends on what stands further away.

Defined results: a null or empty text, or one of white space, has an empty fingerprint; a
text of fewer words than a run, or fewer runs than a window, has one entry at least. Two
empty fingerprints are alike (1.0), an empty one and another are not (0.0). Equal texts have
equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_WORDS = 5
WINDOW_RUNS = 16
#: Documents whose ids fall into one block of this width are put in order together.
BLOCK = 128
#: Positions are stored from the right end of this range, so that less means further right.
LAST_POSITION = (1 << 32) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _rolled(hashes: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words; near the end, runs are cut short."""

    def longer(runs: Column, length: int) -> Column:
        step = min(length, words - length)
        if step == 0:
            return runs
        later = F.slice(runs, step + 1, F.greatest(F.size(runs), F.lit(0)))
        return _let(F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b)), lambda r: longer(r, length + step))

    return longer(hashes, 1)


def _least(runs: Column, window: int) -> Column:
    """The least entry of each window that starts at a run; near the end, windows are cut short."""

    def wider(least: Column, width: int) -> Column:
        step = min(width, window - width)
        if step == 0:
            return least
        later = F.slice(least, step + 1, F.greatest(F.size(least), F.lit(0)))
        return _let(F.zip_with(least, later, lambda a, b: F.least(a, b)), lambda r: wider(r, width + step))

    return wider(runs, 1)


def _full(runs: Column, length: int) -> Column:
    """Without those cut short by the end, but at least one if there are any."""
    return F.slice(runs, 1, F.greatest(F.size(runs) - (length - 1), F.lit(1)))


def fingerprint(text: Column) -> Column:
    """Entries of the text's fingerprint in order: hash in the high bits, position in the low 32."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    placed = _let(
        hashes,
        lambda h: F.transform(
            _full(_rolled(h, RUN_WORDS), RUN_WORDS),
            lambda run, i: F.shiftleft(F.shiftrightunsigned(run, 33), 32) + (F.lit(LAST_POSITION) - i),
        ),
    )
    return F.array_distinct(_let(placed, lambda p: _full(_least(p, WINDOW_RUNS), WINDOW_RUNS)))


def as_text(entries: Column) -> Column:
    """``hash:position`` of each entry, both in hexadecimal, with spaces between."""

    def one(entry: Column) -> Column:
        position = F.lit(LAST_POSITION) - entry.bitwiseAND(F.lit(LAST_POSITION))
        return F.concat_ws(":", F.hex(F.shiftright(entry, 32)), F.hex(position))

    return F.array_join(F.transform(entries, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that they have in common, wherever they stand."""

    def hashes(entries: Column) -> Column:
        return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 32)))

    pair = F.struct(hashes(a).alias("a"), hashes(b).alias("b"))

    def jaccard(p: Column) -> Column:
        common = F.size(F.array_intersect(p["a"], p["b"]))
        union = F.size(p["a"]) + F.size(p["b"]) - common
        return F.when(union == 0, 1.0).otherwise(common / union)

    return _let(pair, jaccard)


def _next_blocks(blocks: DataFrame) -> DataFrame:
    """Each ``block`` with the one after it, and after the last one the first.

    Blocks are put in order in groups; only each group's least block is sorted as a whole.
    """
    grouped = blocks.withColumn("group", F.expr("block div 4096"))
    heads = grouped.groupBy("group").agg(F.min("block").alias("head"))
    order = Window.orderBy("group")
    first = F.min("head").over(Window.partitionBy())
    heads = heads.withColumn("after", F.coalesce(F.lead("head").over(order), first)).drop("head")
    within = F.lead("block").over(Window.partitionBy("group").orderBy("block"))
    return grouped.withColumn("following", within).join(heads, "group").select("block", F.coalesce("following", "after").alias("following"))


def with_next(docs: DataFrame, *columns: str) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) in blocks, each closed by a copy of the next block's first row.

    In the window that is returned too, the row after a document is the next document. The
    copies have ``closing`` set.
    """
    blocked = docs.select(F.expr(f"doc_id div {BLOCK}").alias("block"), "doc_id", "text")
    firsts = blocked.groupBy("block").agg(F.min_by("text", "doc_id").alias("text"))
    before = _next_blocks(blocked.select("block").distinct()).withColumnRenamed("block", "closed")
    closing = firsts.join(before, F.col("block") == F.col("following")).select(F.col("closed").alias("block"), F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("closing"))
    rows = blocked.withColumn("closing", F.lit(False)).unionByName(closing)
    return rows, Window.partitionBy("block").orderBy("closing", "doc_id")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    The edited text has the last half of its characters replaced by as many from the start of
    the next document (by ``doc_id``; the first follows the last). ``near_edited`` and
    ``near_next`` say how alike the document's fingerprint is to that of the edited text and
    to the next document's.
    """
    rows, order = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    length = F.char_length("text")
    half = F.expr("int(char_length(text) div 2)")
    return (
        rows.withColumn("entries", fingerprint(F.col("text")))
        .withColumns({"next_text": F.lead("text").over(order), "next_entries": F.lead("entries").over(order)})
        .where("not closing")
        .select("doc_id", length.cast("long").alias("n_chars"), "entries", "next_entries", F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
        .withColumn("edited_entries", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("entries")).alias("fingerprint"),
            as_text(F.col("edited_entries")).alias("edited_fingerprint"),
            likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
            likeness(F.col("entries"), F.col("next_entries")).alias("near_next"),
        )
    )


def fingerprint_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, with how well they tell a half-edited copy."""
    return compare_edited(spark.read.parquet(f"{sf_dir}/documents.parquet"))
