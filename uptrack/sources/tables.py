"""Reading the source tables with their declared schemas.

Each table is read from ``{location}/{name}.parquet`` (a file or a folder of files). The
stored schema is checked against the declared one before any row is read, and only the
declared columns are selected, so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.schemas import SOURCE_SCHEMAS, struct
from uptrack.session import configure


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def validate_schema(df: DataFrame, ddl: str, name: str) -> DataFrame:
    """Fail unless ``df`` holds every declared column with its declared type."""
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for declared in struct(ddl).fields:
        found = stored.get(declared.name.lower())
        if found is None:
            problems.append(f"missing column {declared.name}")
        elif found != declared.dataType:
            problems.append(
                f"{declared.name} is {found.simpleString()}, expected {declared.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in struct(ddl).fields])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table and check it against its declared schema."""
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    return validate_schema(df, SOURCE_SCHEMAS[name], name)


@dataclass
class Sources:
    """The source tables of one location, read lazily and at most once per object."""

    spark: SparkSession
    location: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        configure(self.spark)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of these sources that reads ``df`` in place of the stored ``name`` table."""
        other = Sources(self.spark, self.location)
        other._cache.update(self._cache)
        other._cache[name] = validate_schema(df, SOURCE_SCHEMAS[name], name)
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    @property
    def events(self) -> DataFrame:
        return self.table("tc_events")

    @property
    def positions(self) -> DataFrame:
        return self.table("tc_positions")

    @property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @property
    def device_map(self) -> DataFrame:
        return self.table("device_vehicle_map")

    @property
    def vehicles(self) -> DataFrame:
        return self.table("company_vehicles_new")

    @property
    def vehicle_zones(self) -> DataFrame:
        return self.table("vehicle_zones")

    @property
    def companies(self) -> DataFrame:
        return self.table("active_companies")

    @property
    def settings(self) -> DataFrame:
        return self.table("report_settings")


def as_sources(spark: SparkSession, sources) -> Sources:
    """``sources`` given as a location string or as a ``Sources`` object."""
    return sources if isinstance(sources, Sources) else Sources(spark, sources)


def source_scan(spark: SparkSession, location: str, start, end) -> DataFrame:
    """Stored tracker events with ``start <= eventtime <= end``, rows exactly as stored.

    Re-delivered copies stay. The bounds are literals on the raw column, so the filter is
    pushed into the Parquet scan (row-group statistics) or, for JDBC, into the source query.
    """
    events = read_table(spark, location, "tc_events")
    return events.where(
        (F.col("eventtime") >= _ntz(start)) & (F.col("eventtime") <= _ntz(end))
    )


def _ntz(value) -> F.Column:
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def jdbc_events(
    spark: SparkSession,
    url: str,
    start,
    end,
    *,
    table: str = "tc_events",
    num_partitions: int = 64,
    column_sql: str = "eventtime",
    properties: dict | None = None,
) -> DataFrame:
    """The same window scan against the operational database over JDBC.

    The window is cut into ``num_partitions`` equal time slices, each read by its own task
    with its own WHERE clause on ``column_sql`` (the event-time column as the database
    spells it), so the filter runs in the database and the read is parallel. Timestamps
    are read as zoneless values and the declared schema is checked on the result.
    """
    lo, hi = _as_datetime(start), _as_datetime(end)
    step = (hi - lo) / max(num_partitions, 1)
    bounds = [lo + step * i for i in range(num_partitions)] + [hi]
    predicates = [
        f"{column_sql} >= '{a.isoformat(sep=' ')}' AND {column_sql} "
        + ("<=" if i == num_partitions - 1 else "<")
        + f" '{b.isoformat(sep=' ')}'"
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, predicates=predicates, properties=options)
    df = df.toDF(*[c.lower() for c in df.columns])
    df = validate_schema(df, SOURCE_SCHEMAS["tc_events"], table)
    return df.where((F.col("eventtime") >= _ntz(start)) & (F.col("eventtime") <= _ntz(end)))


def _as_datetime(value) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))
