"""Before new jobs take over: compare the tables that they stored with those of the old jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.operators.periods import as_date
from uptrack.plans.runs import TABLES
from uptrack.sources.sinks import overwrite_days, read_stored

#: The compared tables, with the column that dates their rows.
DAY_COLUMNS = {
    "lost_visibility_log": "log_date",
    "visibility_loss_analysis": "report_date",
    "tbl_visibility": "report_date",
    "eco_driving": "report_date",
}


def unmatched_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows without an equal partner in the other table, with the ``side`` that has them and how many
    ``copies`` are left over. Nulls are equal, and each row has one partner at most.

    Copies are counted before the shuffle, so a row that repeats endlessly is one row in it.
    """
    both = old.withColumn("_balance", F.lit(1)).unionByName(new.withColumn("_balance", F.lit(-1)))
    balance = both.groupBy(*old.columns).agg(F.sum("_balance").alias("_balance")).where("_balance != 0")
    side = F.when(F.col("_balance") > 0, "old").otherwise("new")
    return balance.select(*old.columns, side.alias("side"), F.abs("_balance").alias("copies"))


def differences(spark: SparkSession, warehouse: str, table: str, first_day, last_day) -> DataFrame:
    """The rows of ``table`` that ``cutover_check`` found on one side only and stored in ``warehouse``."""
    ddl = f"{TABLES[table]}, side STRING, copies BIGINT"
    return read_stored(spark, f"{warehouse.rstrip('/')}/cutover_differences/{table}", ddl, as_date(first_day), as_date(last_day))


def cutover_check(spark: SparkSession, old: str, new: str, warehouse: str, days: list) -> DataFrame:
    """Compare the tables in the folders ``old`` and ``new`` on ``days``, which follow each other.

    Returns for each table and day how many rows both sides have and how many have no equal partner.
    Those rows are stored in ``warehouse``, in place of what an earlier check found on these days;
    see ``differences``. Both sides are only read. A table that one side lacks counts as empty.
    """

    def compare(table: str) -> list[DataFrame]:
        day_column, counts = DAY_COLUMNS[table], []
        sides = [read_stored(spark, f"{root.rstrip('/')}/{table}", TABLES[table], days[0], days[-1]) for root in (old, new)]
        overwrite_days(unmatched_rows(*sides), f"{warehouse.rstrip('/')}/cutover_differences/{table}", day_column, days)
        found = differences(spark, warehouse, table, days[0], days[-1])
        one = F.lit(1)
        for name, rows, copies in (
            ("old_rows", sides[0], one),
            ("new_rows", sides[1], one),
            ("only_old", found.where("side = 'old'"), F.col("copies")),
            ("only_new", found.where("side = 'new'"), F.col("copies")),
        ):
            by_day = rows.groupBy(F.to_date(day_column).alias("day")).agg(F.sum(copies).alias("n"))
            counts.append(by_day.select(F.lit(table).alias("table_name"), "day", F.lit(name).alias("what"), "n"))
        return counts

    # The tables are compared side by side, so that small ones don't leave the cluster idle.
    with ThreadPoolExecutor(len(DAY_COLUMNS)) as pool:
        counts = [*chain.from_iterable(pool.map(inheritable_thread_target(spark)(compare), DAY_COLUMNS))]
    totals = [F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in ("old_rows", "new_rows", "only_old", "only_new")]
    return reduce(DataFrame.union, counts).groupBy("table_name", "day").agg(*totals)
