"""Queries for choosing and checking alert rules and the watermark delay, from stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import rule_review
from thermoscope.operators.distribution import cumulative_counts, least_reaching
from thermoscope.operators.event_time import delay_profile
from thermoscope.operators.scan import LAST, Scan, SeqRanges, prefix_scan
from thermoscope.plans.common import CLEAN_READINGS_SQL, CLEAN_UPDATES_SQL, key_splits, seq_ranges
from thermoscope.sources import read_clock_marks, read_readings, read_threshold_updates, valid_readings, valid_updates


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return valid_readings(read_readings(spark, root)), valid_updates(read_threshold_updates(spark, root))


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many of a sensor's readings would have alerted under each threshold that it ever had."""
    readings, updates = _inputs(spark, root)
    return rule_review.backtest_thresholds(readings, updates, key_splits(readings, "sensor_id"))


def alert_disorder_audit(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that only the order of arrival caused, and jumps in event time that it hid."""
    readings, updates = _inputs(spark, root)
    by_time, by_arrival = key_splits(readings, "sensor_id", "ts_ms", "seq"), key_splits(readings, "sensor_id")
    return rule_review.disorder_audit(readings, updates, by_time, by_arrival)


def watermark_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many readings would still be late under each watermark delay."""
    raw = read_readings(spark, root)
    return delay_profile(valid_readings(raw), seq_ranges(raw))


def alert_rule_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per rule version, the first reading it judged and how long after the update that one arrived."""
    readings, updates = _inputs(spark, root)
    marks = read_clock_marks(spark, root)
    ranges = SeqRanges.of(marks.select("seq").union(updates.select("seq")))
    return rule_review.rule_lag(readings, updates, marks, key_splits(readings, "sensor_id"), ranges)


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, how many readings came while no rule watched it, and whether one does now."""
    readings, updates = _inputs(spark, root)
    return rule_review.rule_coverage(readings, updates, key_splits(readings, "sensor_id"))


def delivery_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, least, median, 99th-percentile and greatest time from the device to the receiver's next clock mark."""
    readings, _ = _inputs(spark, root)
    marks = read_clock_marks(spark, root).where("clock_ms is not null")
    rows = readings.select("seq", "sensor_id", "ts_ms").unionByName(marks, allowMissingColumns=True)
    # From the last arrival to the first, the next mark is the latest one seen.
    backwards = rows.withColumn("place", -F.col("seq"))
    arrived = prefix_scan(backwards, [], "place", SeqRanges.of(backwards, "place"), [Scan("at_ms", LAST, F.col("clock_ms"))], dedup=True)
    delays = arrived.where("ts_ms is not null and at_ms is not null").select("sensor_id", (F.col("at_ms") - F.col("ts_ms")).alias("delay_ms"))
    found = least_reaching(cumulative_counts(delays), min_ms=0, median_ms=50, p99_ms=99, max_ms=100)
    return found.select("sensor_id", F.col("total").alias("readings"), "min_ms", "median_ms", "p99_ms", "max_ms")


# A reading's change from the sensor's previous one, by arrival and by event time.
_JUMPS_SQL = f"""
SELECT *, abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0)) AS diff_arrival,
       abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq), 0.0)) AS diff_event
FROM (SELECT *, isnan(temperature) AS nan FROM ({CLEAN_READINGS_SQL}))
"""

RULE_BACKTEST_SQL = f"""
SELECT t.sensor_id, t.threshold, count(j.seq) AS readings,
       count(*) FILTER (WHERE NOT isnan(j.diff_arrival) AND NOT isnan(t.threshold) AND j.diff_arrival > t.threshold) AS alerts
FROM (SELECT DISTINCT sensor_id, threshold FROM ({CLEAN_UPDATES_SQL}) WHERE threshold <> 0.0) AS t
LEFT JOIN ({_JUMPS_SQL}) AS j ON j.sensor_id = t.sensor_id GROUP BY ALL
"""

_RULED_SQL = f"""
SELECT j.*, u.threshold FROM ({_JUMPS_SQL}) AS j
ASOF JOIN ({CLEAN_UPDATES_SQL}) AS u ON j.sensor_id = u.sensor_id AND j.seq > u.seq
"""

ALERT_DISORDER_AUDIT_SQL = f"""
SELECT seq, sensor_id, ts_ms, threshold, diff_arrival, diff_event, CASE WHEN spurious THEN 'spurious' ELSE 'hidden' END AS kind
FROM (SELECT *, NOT isnan(diff_arrival) AND diff_arrival > threshold AS spurious, NOT isnan(diff_event) AND diff_event > threshold AS hidden
      FROM ({_RULED_SQL}) WHERE threshold <> 0.0 AND NOT isnan(threshold))
WHERE spurious <> hidden
"""

WATERMARK_DELAY_PROFILE_SQL = f"""
SELECT delay_s, count(*) AS readings, (sum(count(*)) OVER () - sum(count(*)) OVER (ORDER BY delay_s))::BIGINT AS late FROM (
  SELECT CASE WHEN behind >= 0 THEN behind // 1000 + 1 ELSE 0 END AS delay_s FROM (
    SELECT max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - (ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000) AS behind
    FROM ({CLEAN_READINGS_SQL})))
GROUP BY delay_s
"""

# The clock of the latest mark before a moment.
_CLOCK_SQL = "SELECT max_by(clock_ms, m.seq) FROM clock_marks AS m WHERE m.clock_ms IS NOT NULL AND m.seq < "

ALERT_RULE_LAG_SQL = f"""
SELECT sensor_id, from_seq, threshold, first_seq, ({_CLOCK_SQL} first_seq) - ({_CLOCK_SQL} from_seq) AS lag_ms FROM (
  SELECT sensor_id, seq AS from_seq, threshold,
         (SELECT min(r.seq) FROM ({CLEAN_READINGS_SQL}) AS r
          WHERE r.sensor_id = u.sensor_id AND r.seq > u.seq AND r.seq < coalesce(u.next_seq, 9223372036854775807)) AS first_seq
  FROM (SELECT *, lead(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS next_seq FROM ({CLEAN_UPDATES_SQL})) AS u
  WHERE threshold <> 0.0)
"""

RULE_COVERAGE_SQL = f"""
SELECT sensor_id, count(r.seq) AS readings, count(r.seq) FILTER (WHERE r.threshold IS NULL OR r.threshold = 0.0) AS unwatched,
       coalesce(any_value(c.threshold) <> 0.0, false) AS has_rule
FROM (SELECT j.seq, j.sensor_id, u.threshold FROM ({CLEAN_READINGS_SQL}) AS j
      ASOF LEFT JOIN ({CLEAN_UPDATES_SQL}) AS u ON j.sensor_id = u.sensor_id AND j.seq > u.seq) AS r
FULL JOIN (SELECT sensor_id, max_by(threshold, seq) AS threshold FROM ({CLEAN_UPDATES_SQL}) GROUP BY sensor_id) AS c USING (sensor_id)
GROUP BY sensor_id
"""

DELIVERY_DELAY_REPORT_SQL = f"""
SELECT sensor_id, count(*) AS readings, min(delay) AS min_ms, quantile_disc(delay, 0.5) AS median_ms,
       quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (SELECT r.sensor_id, m.clock_ms - r.ts_ms AS delay FROM ({CLEAN_READINGS_SQL}) AS r
      ASOF JOIN (SELECT DISTINCT seq, clock_ms FROM clock_marks WHERE clock_ms IS NOT NULL) AS m ON r.seq < m.seq)
GROUP BY sensor_id
"""
