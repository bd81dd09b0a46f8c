"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, unix_micros

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to the UTC ``timestamp_ntz`` representation used by all tables."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr(_EPOCH) + since_epoch


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_minutes(timestamp: Column) -> Column:
    """Return Unix epoch minutes, which unlike ``timestamp_ntz`` allow Parquet row group pruning."""
    return floor(seconds_between(expr(_EPOCH), timestamp) / 60)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its interval, with intervals aligned to midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    num_intervals = floor(seconds_between(midnight, timestamp) / seconds)
    return midnight + num_intervals * expr(f"INTERVAL {seconds} SECONDS")
