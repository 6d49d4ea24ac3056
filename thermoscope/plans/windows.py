"""Batch window queries over all readings, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT
from thermoscope.operators import windows
from thermoscope.plans.common import CLEAN_READINGS_SQL
from thermoscope.sources import clean_readings, read_readings, valid_readings


def window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and count per sensor and 10 s window over every reading."""
    return windows.window_avg(clean_readings(read_readings(spark, root)))


def window_min_reading(spark: SparkSession, root: str) -> DataFrame:
    """The coldest reading per sensor and 10 s window (earlier arrival wins ties)."""
    return windows.window_min_reading(clean_readings(read_readings(spark, root)))


def window_pairwise_mean(spark: SparkSession, root: str) -> DataFrame:
    """The arrival-order halving average per sensor and 10 s window."""
    return windows.window_pairwise_mean(valid_readings(read_readings(spark, root)))


def window_count_offset(spark: SparkSession, root: str) -> DataFrame:
    """Reading count per sensor in 10 s windows shifted by 5 s."""
    readings = clean_readings(read_readings(spark, root), ["sensor_id", "ts_ms"])
    return windows.window_count(readings, offset_ms=DEFAULT.offset_ms)


def window_count_all(spark: SparkSession, root: str) -> DataFrame:
    """Reading count of all sensors together per 10 s window."""
    return windows.window_count(clean_readings(read_readings(spark, root), ["ts_ms"]), per_sensor=False)


def window_join(spark: SparkSession, root: str, sensor: str = DEFAULT.join_sensor) -> DataFrame:
    """Pairs of ``sensor``'s readings in one 10 s window where the left is warmer.

    The sensor filter is applied to the raw scan, where Parquet can use it.
    """
    raw = read_readings(spark, root).where(F.col("sensor_id") == F.lit(sensor))
    return windows.window_join(clean_readings(raw), sensor)


_WS = "ts_ms - (((ts_ms % 10000) + 10000) % 10000)"
_WS_OFFSET = "ts_ms - ((((ts_ms - 5000) % 10000) + 10000) % 10000)"

WINDOW_AVG_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       avg(temperature) AS avg_temperature, count(*) AS readings
FROM (SELECT *, {_WS} AS window_start_ms FROM ({CLEAN_READINGS_SQL}))
GROUP BY sensor_id, window_start_ms
"""

WINDOW_MIN_READING_SQL = f"""
SELECT window_start_ms, sensor_id, seq, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start_ms ORDER BY temperature, seq) AS rn
  FROM (SELECT *, {_WS} AS window_start_ms FROM ({CLEAN_READINGS_SQL})))
WHERE rn = 1
"""

WINDOW_PAIRWISE_MEAN_SQL = f"""
SELECT sensor_id, window_start_ms, arg_min(ts_ms, seq) AS ts_ms,
       list_reduce(list(temperature ORDER BY seq), lambda acc, x: (acc + x) / 2) AS pairwise_mean
FROM (SELECT *, {_WS} AS window_start_ms FROM ({CLEAN_READINGS_SQL}))
GROUP BY sensor_id, window_start_ms
"""

WINDOW_COUNT_OFFSET_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count
FROM (SELECT *, {_WS_OFFSET} AS window_start_ms FROM ({CLEAN_READINGS_SQL}))
GROUP BY sensor_id, window_start_ms
"""

WINDOW_COUNT_ALL_SQL = f"""
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count
FROM (SELECT *, {_WS} AS window_start_ms FROM ({CLEAN_READINGS_SQL}))
GROUP BY window_start_ms
"""

WINDOW_JOIN_SQL = f"""
WITH s AS (SELECT *, {_WS} AS window_start_ms FROM ({CLEAN_READINGS_SQL})
           WHERE sensor_id = 'sensor_4' AND NOT isnan(temperature))
SELECT l.window_start_ms, l.sensor_id, l.seq AS left_seq, r.seq AS right_seq,
       l.temperature AS left_temperature, r.temperature AS right_temperature
FROM s AS l JOIN s AS r ON l.window_start_ms = r.window_start_ms AND l.temperature > r.temperature
  AND NOT isnan(l.temperature) AND NOT isnan(r.temperature)
"""
