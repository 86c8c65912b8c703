"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept and
``sf_dir`` the folder with the other source tables. All but the last return the columns of
``documents``. Between stages, the documents are written to the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm import bpe, mixing, near_duplicates, repeats, toxicity
from uptrack.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a lexicon learnt from the labelled ones finds toxic."""
    return toxicity.keep_clean(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without long passages that several places share; documents with nothing else go.

    Documents without such passages stay as they are, line breaks included.
    """
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("text"))
    length = F.when(changed, F.char_length("kept")).otherwise(F.col("n_chars"))
    return cut.withColumns({"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by their source's share of the mix, some of them twice."""
    return mixing.take_mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), path).drop("text")
    return bpe.decode_documents(encoded, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
