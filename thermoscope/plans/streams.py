"""The live streaming branches, run over stored tables as a replayed stream.

Each query runs the streaming job (``availableNow``) over the table files,
with its checkpoint and outputs in a new run folder inside the shared
checkpoint folder, lets the input end so every window closes, and returns
the branch's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import run_dir, table_path
from thermoscope.plans.common import CLEAN_READINGS_SQL, CLEAN_UPDATES_SQL, TAGGED_READINGS_SQL
from thermoscope.plans.alerts import DYNAMIC_ALERTS_SQL
from thermoscope.sources import read_readings, read_threshold_updates, valid_readings, valid_updates
from thermoscope.streaming.history import AlertHistory, write_alert_history
from thermoscope.streaming.keyed_jobs import run_buffered_sink_job, run_count_window_job, run_timeout_count_job
from thermoscope.streaming.sensor_job import run_sensor_stream_job


def _run(spark: SparkSession, root: str, name: str, branches, out: str | None):
    return run_sensor_stream_job(
        spark,
        table_path(root, "readings"),
        table_path(root, "threshold_updates"),
        out or run_dir(spark, name),
        branches=branches,
    )


def temperature_alert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alerts on temperature jumps against the rule changelog, with each alert's text line."""
    return _run(spark, root, "temperature_alerts", ("alerts",), out).alerts()


def alert_state_bootstrap_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each sensor's last reading and rule in force after all stored history, written for the alert job to go on from."""
    target = out or run_dir(spark, "alert_history")
    write_alert_history(valid_readings(read_readings(spark, root)), valid_updates(read_threshold_updates(spark, root)), target)
    return AlertHistory(spark, target).table


def window_average_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean temperature per sensor and 10 s window over on-time readings; late readings go to LATE."""
    return _run(spark, root, "window_averages", ("windows",), out).windows()


def machine_side_output_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reading of sensor_13 routed to the MACHINE side output."""
    return _run(spark, root, "machine_output", ("machine",), out).machine()


def sensor_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All three branches over one shared stream; returns every record emitted, by output.

    Columns: ``output`` (``alerts``, ``windows``, ``LATE`` or ``MACHINE``),
    ``sensor_id``, ``seq`` (null for windows), ``window_start_ms`` (windows
    only) and ``value`` (alert difference, window average or temperature).
    """
    job = _run(spark, root, "sensor_job", ("alerts", "windows", "machine"), out)
    alerts = job.alerts().select(
        F.lit("alerts").alias("output"), "sensor_id", "seq", F.lit(None).cast("long").alias("window_start_ms"), F.col("diff").alias("value")
    )
    windows = job.windows().select(
        F.lit("windows").alias("output"), "sensor_id", F.lit(None).cast("long").alias("seq"), "window_start_ms", F.col("avg_temperature").alias("value")
    )
    late = job.late().select(
        F.lit("LATE").alias("output"), "sensor_id", "seq", F.lit(None).cast("long").alias("window_start_ms"), F.col("temperature").alias("value")
    )
    machine = job.machine().select(
        F.col("output"), "sensor_id", "seq", F.lit(None).cast("long").alias("window_start_ms"), F.col("temperature").alias("value")
    )
    return alerts.unionByName(windows).unionByName(late).unionByName(machine)


WINDOW_AVERAGE_JOB_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, avg(temperature) AS avg_temperature
FROM ({TAGGED_READINGS_SQL}) WHERE NOT late GROUP BY sensor_id, window_start_ms
"""

MACHINE_SIDE_OUTPUT_JOB_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature, 'MACHINE' AS output
FROM readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL AND sensor_id = 'sensor_13'
"""

ALERT_STATE_BOOTSTRAP_JOB_SQL = f"""
SELECT * FROM (
  SELECT sensor_id, last_seq, last_ts_ms, last_temperature, CASE WHEN threshold <> 0.0 THEN threshold END AS threshold
  FROM (SELECT sensor_id, max(seq) AS last_seq, max_by(ts_ms, seq) AS last_ts_ms, max_by(temperature, seq) AS last_temperature
        FROM ({CLEAN_READINGS_SQL}) GROUP BY sensor_id)
  FULL JOIN (SELECT sensor_id, max_by(threshold, seq) AS threshold FROM ({CLEAN_UPDATES_SQL}) GROUP BY sensor_id) USING (sensor_id))
WHERE last_seq IS NOT NULL OR threshold IS NOT NULL
"""

# The alert rows without their text line (the line repeats the numbers in the JVM's printed form).
TEMPERATURE_ALERT_ROWS_SQL = f"""
SELECT seq, sensor_id, temperature, diff FROM ({DYNAMIC_ALERTS_SQL})
"""


def count_window_average_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The expiring count-window average as a stream; the waiting value per key is saved state."""
    target = out or run_dir(spark, "count_window_stream")
    return run_count_window_job(spark, table_path(root, "keyed_values"), target).averages()


def timeout_count_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Inactivity counts as a stream; per-sensor counts and timers are saved state."""
    target = out or run_dir(spark, "timeout_stream")
    return run_timeout_count_job(spark, table_path(root, "readings"), target).timeouts()


def buffered_sink_stream_job(spark: SparkSession, root: str, out: str | None = None, threshold: int = 0) -> DataFrame:
    """The buffered sink as a stream; the unfinished chunk per shard is saved state."""
    target = out or run_dir(spark, "buffered_sink_stream")
    return run_buffered_sink_job(spark, table_path(root, "sink_records"), target, threshold).records()
