"""Writing the warehouse tables: appends, day overwrites, incremental loads and refreshes.

Stored fact tables are Parquet folders partitioned by one extra date column,
``partition_date``, so that a day can be replaced on its own and readers prune by day.
Readers select the declared columns, so the partition column never leaks into results.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from uptrack.schemas import columns, struct

LOGGER = logging.getLogger(__name__)

PARTITION_COLUMN = "partition_date"


def read_stored(
    spark: SparkSession, path: str | None, ddl: str, since=None, until=None, days: Iterable[date] | None = None
) -> DataFrame:
    """A stored table with its declared columns; empty when ``path`` is None or absent.

    ``since`` and ``until`` keep only the days between them (inclusive), and ``days`` only those
    listed, as filters on the partition column, so the other days are pruned before any file
    is read.
    """
    if path is not None:
        try:
            df = spark.read.schema(f"{ddl}, {PARTITION_COLUMN} DATE").parquet(path)
            if since is not None:
                df = df.where(F.col(PARTITION_COLUMN) >= F.lit(since))
            if until is not None:
                df = df.where(F.col(PARTITION_COLUMN) <= F.lit(until))
            if days is not None:
                df = df.where(F.col(PARTITION_COLUMN).isin(list(days)))
            return df.select(*columns(ddl))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    return spark.createDataFrame([], struct(ddl))


def ensure_table(spark: SparkSession, path: str, ddl: str) -> None:
    """Create ``path`` as an empty day-partitioned table if it does not exist yet.

    Appending zero rows adds no data files, so this is safe on an existing table; it lets
    readers always find the table instead of failing on a missing path.
    """
    empty = spark.createDataFrame([], struct(f"{ddl}, {PARTITION_COLUMN} DATE"))
    empty.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def _with_partition(df: DataFrame, day_column: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(day_column)))


def append_rows(df: DataFrame, path: str, day_column: str) -> int:
    """Append ``df`` partitioned by the date of ``day_column``; returns the rows written.

    The count is taken by an ``Observation`` during the write itself, so the data is read
    once. An empty batch adds no data files.
    """
    observed = Observation("appended")
    (
        _with_partition(df, day_column)
        .hint("rebalance", PARTITION_COLUMN)
        .observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return int(observed.get["rows"])


def overwrite_days(df: DataFrame, path: str, day_column: str, days: Iterable[date] = ()) -> int:
    """Replace the days present in ``df``, and empty those of ``days`` that it has no row for.

    Uses dynamic partition overwrite. ``df`` must not read ``path`` itself: callers cut
    the lineage first (see ``materialize``). All other days stay as they are.
    """
    observed = Observation("overwritten")
    (
        _with_partition(df, day_column)
        .hint("rebalance", PARTITION_COLUMN)
        .observe(observed, F.count(F.lit(1)).alias("rows"), F.collect_set(PARTITION_COLUMN).alias("days"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    spark = df.sparkSession
    without_rows = list(set(days) - set(observed.get["days"]))
    if without_rows:
        outdated = stored_days(spark, path).where(F.col(PARTITION_COLUMN).isin(without_rows)).distinct()
        for (day,) in outdated.collect():
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={day}")
    return int(observed.get["rows"])


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The partition column of a stored table, one value a row; no other column is read."""
    return spark.read.schema(f"{PARTITION_COLUMN} DATE").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the session's shared checkpoint folder.

    Used before a plan overwrites a table it also reads, and to survive executor loss in
    long chains: the checkpoint lives in shared storage, not on executors.
    """
    from uptrack.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_date(target: DataFrame, date_column: str):
    """The target's greatest ``date_column`` as a date, None when empty or all NULL.

    A single scalar aggregate; used as a literal so the batch filter can prune partitions.
    """
    return target.agg(F.max(F.to_date(F.col(date_column)))).first()[0]


def incremental_rows(batch: DataFrame, target: DataFrame, date_column: str) -> DataFrame:
    """Rows of ``batch`` dated strictly after the target's latest date.

    Every row passes when the target is empty, missing or has only NULL dates. Rows dated
    on or before that date are skipped even when the target lacks them; see
    ``missed_late_alarms`` in the reports for those.
    """
    hwm = latest_date(target, date_column)
    if hwm is None:
        return batch
    return batch.where(F.to_date(F.col(date_column)) > F.lit(hwm))


def incremental_append(batch: DataFrame, path: str, ddl: str, date_column: str, since=None) -> int:
    """Append the rows of ``batch`` newer than the stored table's latest date.

    ``since``, when given, must be a lower bound of the batch's dates (a run passes its
    first day). Only stored days from ``since`` on can then decide which rows are new:
    if none exists, every batch row is newer than the whole table. So the latest-date
    lookup reads those partitions only, however long the table's history.
    """
    ensure_table(batch.sparkSession, path, ddl)
    target = read_stored(batch.sparkSession, path, ddl, since=since)
    return append_rows(incremental_rows(batch, target, date_column), path, date_column)


def append_newer_rows(batch: DataFrame, path: str, ddl: str, date_column: str, since: date) -> DataFrame:
    """As ``incremental_append``, but returns the appended rows, read back from the table."""
    ensure_table(batch.sparkSession, path, ddl)
    latest = latest_date(read_stored(batch.sparkSession, path, ddl, since=since), date_column)
    first = since if latest is None else latest + timedelta(days=1)
    rows = append_rows(batch.where(F.to_date(F.col(date_column)) >= F.lit(first)), path, date_column)
    LOGGER.info("%s: %d rows appended", path, rows)
    return read_stored(batch.sparkSession, path, ddl, since=first)


def refresh_snapshot(df: DataFrame, path: str) -> int:
    """Replace a reference table as a whole; readers see the old or the new copy, never a mix.

    Each refresh writes a complete new version folder and only then records the version in
    a small commit log. Readers (``read_snapshot``) take the latest recorded version, so a
    refresh that fails part-way is never seen. Returns the new version number.
    """
    spark = df.sparkSession
    commits = spark.createDataFrame([], "version BIGINT")
    commits.write.mode("append").parquet(f"{path}/commits")
    version = int(time.time() * 1000)
    previous = _latest_version(spark, path)
    if previous is not None and previous >= version:
        version = previous + 1
    df.write.mode("errorifexists").parquet(f"{path}/data/version={version}")
    spark.createDataFrame([(version,)], "version BIGINT").write.mode("append").parquet(
        f"{path}/commits"
    )
    return version


def _latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        row = spark.read.parquet(f"{path}/commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest committed version of a refreshed reference table (DDL or StructType)."""
    schema = struct(schema) if isinstance(schema, str) else schema
    version = _latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data/version={version}")
