"""Watermark and late-data queries: tagging, per-window and per-sensor lateness, restated averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.plans.common import TAGGED_READINGS_SQL, tagged_readings


def assign_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the watermark in force at arrival, its 10 s window and its lateness."""
    return tagged_readings(spark, root).select("seq", "sensor_id", "ts_ms", "wm_before_ms", "window_start_ms", "late")


def late_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per 10 s window: readings that arrived, and how many after the window had closed."""
    return (
        tagged_readings(spark, root)
        .groupBy("window_start_ms")
        .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("late"), 1)).alias("late"))
    )


def late_share_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, late readings and the late share."""
    agg = (
        tagged_readings(spark, root)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("late"), 1)).alias("late"))
    )
    return agg.withColumn("late_share", F.col("late") / F.col("readings"))


def window_avg_restated(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s window: the on-time average a stream emits beside the average restated with late rows."""
    return (
        tagged_readings(spark, root)
        .groupBy("sensor_id", "window_start_ms")
        .agg(
            F.avg(F.when(~F.col("late"), F.col("temperature"))).alias("avg_on_time"),
            F.avg("temperature").alias("avg_all"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
        )
    )


ASSIGN_WATERMARK_SQL = f"""
SELECT seq, sensor_id, ts_ms, wm_before_ms, window_start_ms, late FROM ({TAGGED_READINGS_SQL})
"""

LATE_PER_WINDOW_SQL = f"""
SELECT window_start_ms, count(*) AS readings, count(*) FILTER (WHERE late) AS late
FROM ({TAGGED_READINGS_SQL}) GROUP BY window_start_ms
"""

LATE_SHARE_PER_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM ({TAGGED_READINGS_SQL}) GROUP BY sensor_id
"""

WINDOW_AVG_RESTATED_SQL = f"""
SELECT sensor_id, window_start_ms, avg(temperature) FILTER (WHERE NOT late) AS avg_on_time,
       avg(temperature) AS avg_all, count(*) FILTER (WHERE late) AS late
FROM ({TAGGED_READINGS_SQL}) GROUP BY sensor_id, window_start_ms
"""
