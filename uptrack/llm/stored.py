"""Intermediate tables in the shared folder, and the size of what Python tasks are handed at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptrack.session import fresh_location

#: Bytes of rows that a Python task gets at once. A row is never split.
BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, however long they are.

    The usual limit counts rows, and ten thousand long texts fill an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet under ``spark.checkpoint.dir`` and read back.

    A lost executor then costs no long recomputation.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
