"""Find known licences by the digest of their canonical text.

The canonical form drops copyright lines, case, punctuation and line breaks, and settles on
one of each pair of equivalent spellings. A text whose digest equals a known licence's is
that licence. Besides the entire text, each of its lines is looked up in the same way, since
a document may quote a licence statement such as "Released under the MIT License."

Digests are joined by hash. The known ones are a table of their own, given by the caller.

Defined results: null and empty texts, and texts of copyright lines only, hold no licence;
repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS, STATEMENTS, long_licenses

#: Lines that only say who holds the rights.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n©]*(copyright[^\p{L}\n]*(\(c\)|©|[0-9]{4})|\(c\) *[0-9]|©|all rights reserved)[^\n]*$"
)

#: Spellings that mean the same in a licence, and the one that is kept.
EQUIVALENT = [
    (r"\blicence", "license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bper cent\b", "percent"),
]


def canonical(text: Column) -> Column:
    """Words of the text in canonical form, with one space between them; lines stay apart."""
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, kept in EQUIVALENT:
        text = F.regexp_replace(text, spelling, kept)
    return text


def _digest(words: Column) -> Column:
    return F.sha2(F.trim(words), 256)


def license_digests(licenses: DataFrame) -> DataFrame:
    """``digest`` and ``license`` of each known text (``license``, ``text``), each digest once."""
    whole = F.regexp_replace(canonical(F.col("text")), r"\s+", " ")
    return licenses.groupBy(_digest(whole).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` (of the entire text, else null) and ``statements`` of each document.

    ``statements`` lists the licences that single lines name or hold, in order, each once.
    """
    lines = F.split(F.col("canonical"), "\n")
    whole = F.regexp_replace("canonical", r"\s+", " ")
    pieces = (
        docs.where("text is not null")
        .select("doc_id", canonical(F.col("text")).alias("canonical"))
        .select("doc_id", F.posexplode(F.concat(F.array(whole), F.array_distinct(lines))).alias("place", "piece"))
        .where(F.trim("piece") != "")
        .select("doc_id", "place", _digest(F.col("piece")).alias("digest"))
    )
    found = (
        pieces.join(license_digests(licenses), "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("statements"),
        )
    )
    statements = F.coalesce("statements", F.array().cast("array<string>"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", "license", statements.alias("statements"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Common licences and the usual statements that name them (``license``, ``text``)."""
    texts = [F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, v in [*LICENSE_TEXTS.items(), *long_licenses()]]
    names = [F.struct(F.lit(k).alias("license"), F.lit(v).alias("name")) for k, names in LICENSE_NAMES.items() for v in names]
    one = spark.range(1)
    statements = (
        one.select(F.inline(F.array(*names)))
        .withColumn("before", F.explode(F.array(*map(F.lit, STATEMENTS))))
        .select("license", F.concat("before", "name").alias("text"))
    )
    return one.select(F.inline(F.array(*texts))).union(statements)


def license_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that the documents are, or name in a line of their own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs, known_licenses(spark))
