"""One id for a sensor whose id is spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def same_sensor(sensor_id: Column) -> Column:
    """What spellings of one sensor have in common: the id without outer spaces, with A-Z in lower case."""
    return F.translate(F.trim(sensor_id), _UPPER, _UPPER.lower())


def repair_ids(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """``sensor_id, repaired_id, readings`` for every spelling that occurs in readings (one row per ``seq``) or updates.

    The repaired id is the spelling with the most readings, of equal ones the
    first by code point.  Readings are counted per spelling before spellings are
    brought together, so a sensor with many readings needs no task of its own.
    """
    counted = readings.groupBy("sensor_id").count()
    named = counted.union(updates.select("sensor_id", F.lit(0))).groupBy("sensor_id").agg(F.sum("count").alias("readings"))
    named = named.withColumn("_same", same_sensor(F.col("sensor_id")))
    chosen = named.groupBy("_same").agg(F.min(F.struct((-F.col("readings")).alias("n"), "sensor_id")).alias("first"))
    return named.join(chosen, "_same").select("sensor_id", F.col("first.sensor_id").alias("repaired_id"), "readings")


def with_repaired_ids(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` with each ``sensor_id`` replaced by its repaired one."""
    changed = repairs.where("sensor_id <> repaired_id").select("sensor_id", "repaired_id")
    joined = rows.join(changed, "sensor_id", "left").withColumn("sensor_id", F.coalesce("repaired_id", "sensor_id"))
    return joined.select(*rows.columns)
