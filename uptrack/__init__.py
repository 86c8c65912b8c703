"""Vehicle-tracker uptime analytics on Spark.

Builds the daily event log of tracker events with their GPS position, measures how long
each device was offline each day and whether its power was cut, and derives the uptime
and harsh-driving reports, with idempotent incremental loads, backfills and repairs.
"""

__version__ = "0.1.0"
