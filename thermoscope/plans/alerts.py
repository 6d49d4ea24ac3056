"""Rule and alert queries: deltas, current rules, rule versions, fixed and changing-rule alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT
from thermoscope.functions.formats import alert_line
from thermoscope.functions.time import window_start
from thermoscope.operators import alerts
from thermoscope.plans.common import CLEAN_READINGS_SQL, CLEAN_UPDATES_SQL, key_splits, seq_ranges
from thermoscope.sources import read_readings, read_threshold_updates, rule_table, valid_readings, valid_updates

# The job's literal rule table: one rule, sensor_1 alerts on jumps above 1.5 degrees.
DEFAULT_RULES = [("sensor_1", 1.5)]


def temperature_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's absolute change from the same sensor's previous reading (0.0 before the first)."""
    raw = read_readings(spark, root)
    return alerts.temperature_delta(valid_readings(raw), key_splits(raw, "sensor_id")).select("seq", "sensor_id", "temperature", "delta")


def current_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The rules in force after the whole changelog: last write per sensor, deletes removed."""
    updates = valid_updates(read_threshold_updates(spark, root))
    return alerts.current_thresholds(updates).select("sensor_id", "threshold")


def rule_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rule version with the arrival span ``[from_seq, to_seq)`` in which it was in force."""
    raw = read_threshold_updates(spark, root)
    return alerts.rule_versions(valid_updates(raw), seq_ranges(raw)).select("sensor_id", "threshold", "from_seq", "to_seq")


def threshold_alerts(spark: SparkSession, root: str, rules: list[tuple[str, float]] | None = None) -> DataFrame:
    """Alerts against the fixed literal rule table (by default: sensor_1 above 1.5)."""
    raw = read_readings(spark, root)
    table = rule_table(spark, rules or DEFAULT_RULES)
    return alerts.static_threshold_alerts(valid_readings(raw), table, seq_ranges(raw))


def _dynamic_alerts(spark: SparkSession, root: str) -> DataFrame:
    readings = read_readings(spark, root)
    updates = read_threshold_updates(spark, root)
    ranges = seq_ranges(readings.select("seq").unionByName(updates.select("seq")))
    return alerts.dynamic_threshold_alerts(valid_readings(readings), valid_updates(updates), ranges)


def dynamic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts with the rule in force at each reading's arrival, with the printed alert line."""
    a = _dynamic_alerts(spark, root)
    return a.select("seq", "sensor_id", "temperature", "diff", alert_line().alias("line"))


def alerts_per_rule_version(spark: SparkSession, root: str) -> DataFrame:
    """How many alerts each rule version produced while in force (0 when none)."""
    updates = read_threshold_updates(spark, root)
    versions = alerts.rule_versions(valid_updates(updates), seq_ranges(updates))
    counts = _dynamic_alerts(spark, root).groupBy("sensor_id", "rule_seq").agg(F.count(F.lit(1)).alias("alerts"))
    joined = versions.join(
        counts, (versions.sensor_id == counts.sensor_id) & (versions.from_seq == counts.rule_seq), "left"
    )
    return joined.select(
        versions.sensor_id, versions.from_seq, versions.threshold, F.coalesce(counts.alerts, F.lit(0)).alias("alerts")
    )


def alerts_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Number of changing-rule alerts per sensor and 10 s event-time window of the alerting reading."""
    a = _dynamic_alerts(spark, root).withColumn("window_start_ms", window_start("ts_ms", DEFAULT.window_ms))
    return a.groupBy("sensor_id", "window_start_ms").agg(F.count(F.lit(1)).alias("alerts"))


TEMPERATURE_DELTA_SQL = f"""
SELECT seq, sensor_id, temperature,
       abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0)) AS delta
FROM ({CLEAN_READINGS_SQL})
"""

CURRENT_THRESHOLDS_SQL = f"""
SELECT sensor_id, threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) AS rn FROM ({CLEAN_UPDATES_SQL}))
WHERE rn = 1 AND threshold <> 0.0
"""

RULE_HISTORY_SQL = f"""
SELECT sensor_id, threshold, from_seq, to_seq FROM (
  SELECT sensor_id, threshold, seq AS from_seq,
         lead(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS to_seq FROM ({CLEAN_UPDATES_SQL}))
WHERE threshold <> 0.0
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT seq, sensor_id, temperature, diff FROM (
  SELECT *, abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0)) AS diff
  FROM ({CLEAN_READINGS_SQL}))
WHERE sensor_id = 'sensor_1' AND NOT isnan(diff) AND diff > 1.5
"""

# Readings and updates in one arrival order per sensor; the last temperature
# and the rule in force are running "last non-null" values.
_ALERT_STATE_SQL = f"""
SELECT * FROM (
  SELECT *,
    coalesce(last_value(CASE WHEN is_reading THEN temperature END IGNORE NULLS) OVER w, 0.0) AS last_t,
    last_value(CASE WHEN NOT is_reading THEN threshold END IGNORE NULLS) OVER w AS rule,
    last_value(CASE WHEN NOT is_reading THEN seq END IGNORE NULLS) OVER w AS rule_seq
  FROM (SELECT seq, sensor_id, ts_ms, temperature, NULL::DOUBLE AS threshold, true AS is_reading FROM ({CLEAN_READINGS_SQL})
        UNION ALL
        SELECT seq, sensor_id, NULL, NULL, threshold, false FROM ({CLEAN_UPDATES_SQL}))
  WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE is_reading
"""

DYNAMIC_ALERTS_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, abs(temperature - last_t) AS diff, rule_seq FROM ({_ALERT_STATE_SQL})
WHERE rule IS NOT NULL AND rule <> 0.0 AND NOT isnan(abs(temperature - last_t)) AND abs(temperature - last_t) > rule
"""

ALERTS_PER_RULE_VERSION_SQL = f"""
SELECT v.sensor_id, v.from_seq, v.threshold, coalesce(a.alerts, 0) AS alerts
FROM ({RULE_HISTORY_SQL}) AS v
LEFT JOIN (SELECT sensor_id, rule_seq, count(*) AS alerts FROM ({DYNAMIC_ALERTS_SQL}) GROUP BY ALL) AS a
  ON v.sensor_id = a.sensor_id AND v.from_seq = a.rule_seq
"""

ALERTS_PER_WINDOW_SQL = f"""
SELECT sensor_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms, count(*) AS alerts
FROM ({DYNAMIC_ALERTS_SQL}) GROUP BY ALL
"""
