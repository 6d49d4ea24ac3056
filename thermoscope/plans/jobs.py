"""The sensor job's dormant branches as batch jobs over a stored table.

Each job computes its final result (input ended, every window closed),
writes it as a table under a new run folder in the shared checkpoint folder,
writes its report lines next to it, and returns the table.  Readings are
tagged with the watermark in force at their arrival; late readings are left
out of window results, as a streaming window operator leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params, run_dir
from thermoscope.functions.formats import late_line, tuple_line, window_report_line
from thermoscope.operators import counts, windows
from thermoscope.operators.event_time import late_only, on_time
from thermoscope.plans.common import CLEAN_READINGS_SQL, TAGGED_READINGS_SQL, key_splits, seq_ranges, tagged_readings
from thermoscope.sinks.buffered import chunk_records, write_flushed
from thermoscope.sinks.text import write_lines
from thermoscope.sources import read_keyed_values, read_readings, read_sink_records


def _publish(spark: SparkSession, result: DataFrame, name: str, line, out: str | None) -> DataFrame:
    """Writes ``result`` as a table and its lines as text under ``out``; returns the table."""
    target = out or run_dir(spark, name)
    result.write.mode("overwrite").parquet(f"{target}/table")
    table = spark.read.parquet(f"{target}/table")
    write_lines(table, line, f"{target}/lines")
    return table


def late_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report lines for readings that arrived after their 10 s window had closed."""
    late = late_only(tagged_readings(spark, root)).select("seq", "sensor_id", "ts_ms", late_line().alias("line"))
    return _publish(spark, late, "late_report", "line", out)


def timeout_count_job(spark: SparkSession, root: str, out: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Per sensor, the running reading count each time the sensor has gone quiet for 600 ms of event time."""
    raw = read_readings(spark, root)
    tagged = tagged_readings(spark, root, params)
    result = counts.timeout_counts(tagged, key_splits(raw, "sensor_id"), params)
    return _publish(spark, result, "timeout_counts", tuple_line("sensor_id", "count"), out)


def sensor_window_join_job(spark: SparkSession, root: str, out: str | None = None, sensor: str = DEFAULT.join_sensor) -> DataFrame:
    """Pairs of one sensor's on-time readings in the same 10 s window where the left is warmer."""
    pairs = windows.window_join(on_time(tagged_readings(spark, root)), sensor)
    line = tuple_line("sensor_id", "left_temperature", "right_temperature")
    return _publish(spark, pairs, "window_join", line, out)


def offset_window_count_job(spark: SparkSession, root: str, out: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Per sensor, on-time readings per 10 s window shifted by 5 s, with a report line."""
    tagged = tagged_readings(spark, root, params, offset_ms=params.offset_ms)
    counted = windows.window_count(on_time(tagged), params, offset_ms=params.offset_ms)
    result = counted.withColumn("line", window_report_line())
    return _publish(spark, result, "offset_window_counts", "line", out)


def all_window_count_job(spark: SparkSession, root: str, out: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """On-time readings of all sensors per 10 s window, with a report line."""
    counted = windows.window_count(on_time(tagged_readings(spark, root, params)), params, per_sensor=False)
    result = counted.withColumn("line", window_report_line())
    return _publish(spark, result, "all_window_counts", "line", out)


def window_min_reading_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The coldest on-time reading per sensor and 10 s window, with the window start."""
    coldest = windows.window_min_reading(on_time(tagged_readings(spark, root)))
    line = F.concat(
        F.lit("("),
        F.col("window_start_ms").cast("string"),
        F.lit(",SensorReading("),
        F.col("sensor_id"),
        F.lit(","),
        F.col("ts_ms").cast("string"),
        F.lit(","),
        F.col("temperature").cast("string"),
        F.lit("))"),
    )
    return _publish(spark, coldest, "window_min_readings", line, out)


def count_window_average_job(spark: SparkSession, root: str, out: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Integer mean of each two successive values of a key; a waiting value expires after one second."""
    raw = read_keyed_values(spark, root)
    result = counts.count_window_avg_expiring(raw.where(F.col("value").isNotNull()), key_splits(raw, "key"), params)
    return _publish(spark, result, "count_window_averages", tuple_line("key", "avg"), out)


def buffered_sink_job(spark: SparkSession, root: str, out: str | None = None, threshold: int = 0) -> DataFrame:
    """Chunks each shard's records; flushed chunks are written, the unfinished one stays pending."""
    target = out or run_dir(spark, "buffered_sink")
    raw = read_sink_records(spark, root)
    chunks = chunk_records(raw, seq_ranges(raw), threshold)
    chunks.write.mode("overwrite").parquet(f"{target}/table")
    table = spark.read.parquet(f"{target}/table")
    write_flushed(table, f"{target}/flushed", mode="overwrite")
    return table


_ON_TIME = f"(SELECT * FROM ({TAGGED_READINGS_SQL}) WHERE NOT late)"

LATE_REPORT_JOB_SQL = f"""
SELECT seq, sensor_id, ts_ms, 'Detected late element: ' || sensor_id || ' at ' || ts_ms::VARCHAR AS line
FROM ({TAGGED_READINGS_SQL}) WHERE late
"""

TIMEOUT_COUNT_JOB_SQL = f"""
SELECT sensor_id, n AS count, ts_ms + 600 AS fire_ms FROM (
  SELECT *, row_number() OVER w AS n, lead(wm_before_ms) OVER w AS next_wm, lead(seq) OVER w AS next_seq
  FROM ({TAGGED_READINGS_SQL}) WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE next_seq IS NULL OR (next_wm >= ts_ms + 600 AND (wm_before_ms IS NULL OR next_wm > wm_before_ms))
"""

SENSOR_WINDOW_JOIN_JOB_SQL = f"""
WITH s AS (SELECT t.* FROM {_ON_TIME} AS t JOIN ({CLEAN_READINGS_SQL}) AS c USING (seq)
           WHERE t.sensor_id = 'sensor_4' AND NOT isnan(c.temperature))
SELECT l.window_start_ms, l.sensor_id, l.seq AS left_seq, r.seq AS right_seq,
       l.temperature AS left_temperature, r.temperature AS right_temperature
FROM s AS l JOIN s AS r ON l.window_start_ms = r.window_start_ms AND l.temperature > r.temperature
  AND NOT isnan(l.temperature) AND NOT isnan(r.temperature)
"""

OFFSET_WINDOW_COUNT_JOB_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count,
       'Window TimeWindow{{start=' || window_start_ms::VARCHAR || ', end=' || (window_start_ms + 10000)::VARCHAR
         || '}} count: ' || count(*)::VARCHAR AS line
FROM (SELECT *, ts_ms - ((((ts_ms - 5000) % 10000) + 10000) % 10000) AS window_start_ms FROM (
        SELECT * EXCLUDE (window_start_ms, late) FROM ({TAGGED_READINGS_SQL})))
WHERE NOT coalesce(window_start_ms + 9999 <= wm_before_ms, false)
GROUP BY sensor_id, window_start_ms
"""

ALL_WINDOW_COUNT_JOB_SQL = f"""
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count,
       'Window TimeWindow{{start=' || window_start_ms::VARCHAR || ', end=' || (window_start_ms + 10000)::VARCHAR
         || '}} count: ' || count(*)::VARCHAR AS line
FROM {_ON_TIME} GROUP BY window_start_ms
"""

WINDOW_MIN_READING_JOB_SQL = f"""
SELECT window_start_ms, sensor_id, seq, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start_ms ORDER BY temperature, seq) AS rn FROM {_ON_TIME})
WHERE rn = 1
"""

BUFFERED_SINK_JOB_SQL = """
SELECT shard, seq, key, value, n - 1 AS chunk, true AS flushed FROM (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY seq) AS n FROM (SELECT DISTINCT ON (seq) * FROM sink_records))
"""
