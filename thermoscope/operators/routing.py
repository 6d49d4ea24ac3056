"""Projections, filters and side outputs of reading streams and tables.

Side outputs: routing rows to named outputs with a tag column.

A process function that sends some records to a side output and nothing to
its main output becomes a tag column; each named output is one filter over
it, and a sink writes one folder per tag.  It is a projection and a filter,
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN = "MAIN"


def route(df: DataFrame, routes: list[tuple[Column, str]], default: str | None = None) -> DataFrame:
    """Adds ``output``: the tag of the first matching route, else ``default`` (null drops the row)."""
    tag = F.lit(default)
    for predicate, name in reversed(routes):
        tag = F.when(predicate, F.lit(name)).otherwise(tag)
    return df.withColumn("output", tag).where(F.col("output").isNotNull())


def side_output(routed: DataFrame, name: str) -> DataFrame:
    """The rows routed to output ``name``."""
    return routed.where(F.col("output") == F.lit(name))


def project_readings(readings: DataFrame, keep: tuple[str, ...] = ("seq", "ts_ms")) -> DataFrame:
    """Projects readings to ``(sensor_id, temperature)``, keeping arrival order and event time.

    Keeping ``seq`` and ``ts_ms`` lets later keyed and windowed steps still
    order and window the projected rows.
    """
    return readings.select("sensor_id", "temperature", *[c for c in keep if c in readings.columns])


def filter_readings(readings: DataFrame, predicate: Column) -> DataFrame:
    """Keeps the readings matching ``predicate``, a key equality or a comparison of two columns.

    A predicate on stored columns reaches the Parquet scan.
    """
    return readings.where(predicate)


def of_sensor(sensor: str) -> Column:
    """The predicate of one sensor's readings, compared exactly as stored."""
    return F.col("sensor_id") == F.lit(sensor)
