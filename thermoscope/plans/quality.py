"""Data-quality report of the raw readings, per sensor.

The alert and window jobs silently drop or divert dirty input: replayed
copies, readings missing a field, NaN or device error temperatures, late and
out-of-order readings.  This report counts each kind per sensor so a team can
see which devices produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.event_time import assign_watermark, tag_late
from thermoscope.operators.scan import LAG, LEAD, Scan, SeqRanges, prefix_scan
from thermoscope.plans.common import CLEAN_READINGS_SQL, TAGGED_READINGS_SQL, seq_ranges
from thermoscope.sources import clean_readings, drop_copies, read_readings, valid_readings

# Temperatures that the sensors report when a read fails: -127.0 (no device
# answered) and 85.0 (the power-on value, read before a conversion finished).
DEVICE_ERROR_VALUES = [-127.0, 85.0]


def sensor_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: delivered rows, distinct readings, replays, missing fields, NaN, error values, late and out-of-order readings.

    ``out_of_order`` counts valid readings whose event time is below that of
    the sensor's previous valid reading in arrival order; ``late`` counts
    readings whose window had closed under the 20 s watermark.
    """
    raw = read_readings(spark, root)
    ranges = seq_ranges(raw)
    delivered = raw.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("delivered"),
    )
    distinct = drop_copies(raw).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("ts_ms").isNull(), 1)).alias("missing_ts"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("missing_temperature"),
        F.count(F.when(F.isnan("temperature"), 1)).alias("nan_temperature"),
        F.count(F.when(F.col("temperature").isin(*DEVICE_ERROR_VALUES), 1)).alias("error_values"),
    )
    valid = valid_readings(raw)
    tagged = tag_late(assign_watermark(valid, ranges))
    ordered = prefix_scan(tagged, ["sensor_id"], "seq", ranges, [Scan("_prev_ts", LAG, F.col("ts_ms"))])
    timing = ordered.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(F.col("ts_ms") < F.col("_prev_ts"), 1)).alias("out_of_order"),
    )
    report = delivered.join(distinct, "sensor_id").join(timing, "sensor_id", "left")
    return report.select(
        "sensor_id",
        "delivered",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        (F.col("delivered") - F.col("distinct_rows")).alias("replayed"),
        "missing_ts",
        "missing_temperature",
        "nan_temperature",
        "error_values",
        F.coalesce("late", F.lit(0)).alias("late"),
        F.coalesce("out_of_order", F.lit(0)).alias("out_of_order"),
    )


SENSOR_DATA_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM readings),
t AS (SELECT *, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_ts FROM ({TAGGED_READINGS_SQL}))
SELECT r.sensor_id, r.delivered, coalesce(tm.readings, 0) AS readings, r.delivered - q.distinct_rows AS replayed,
       q.missing_ts, q.missing_temperature, q.nan_temperature, q.error_values,
       coalesce(tm.late, 0) AS late, coalesce(tm.out_of_order, 0) AS out_of_order
FROM (SELECT sensor_id, count(*) AS delivered FROM readings GROUP BY sensor_id) AS r
JOIN (SELECT sensor_id, count(*) AS distinct_rows,
             count(*) FILTER (WHERE ts_ms IS NULL) AS missing_ts,
             count(*) FILTER (WHERE temperature IS NULL) AS missing_temperature,
             count(*) FILTER (WHERE isnan(temperature)) AS nan_temperature,
             count(*) FILTER (WHERE temperature IN (-127.0, 85.0)) AS error_values
      FROM d GROUP BY sensor_id) AS q ON r.sensor_id = q.sensor_id
LEFT JOIN (SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
                  count(*) FILTER (WHERE ts_ms < prev_ts) AS out_of_order
           FROM t GROUP BY sensor_id) AS tm ON r.sensor_id = tm.sensor_id
"""


def sensor_silences(spark: SparkSession, root: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Per sensor, every event-time span of at least ``min_gap_ms`` with no reading.

    Readings are ordered by event time (not arrival); each span runs from a
    reading to the sensor's next reading in event time.  The "next reading"
    is a running scan split into event-time ranges, so a sensor with most
    of the data is still scanned in parallel.  Equal event times give a gap
    of 0, so their order does not matter.
    """
    readings = clean_readings(read_readings(spark, root), ["sensor_id", "ts_ms"])
    ranges = SeqRanges.of(readings, order="ts_ms")
    nxt = prefix_scan(readings, ["sensor_id"], "ts_ms", ranges, [Scan("_next_ts", LEAD, F.col("ts_ms"))])
    gaps = nxt.where(F.col("_next_ts") - F.col("ts_ms") >= F.lit(min_gap_ms))
    return gaps.select(
        "sensor_id",
        F.col("ts_ms").alias("silent_from_ms"),
        F.col("_next_ts").alias("silent_to_ms"),
        (F.col("_next_ts") - F.col("ts_ms")).alias("gap_ms"),
    )


SENSOR_SILENCES_SQL = f"""
SELECT sensor_id, ts_ms AS silent_from_ms, next_ts AS silent_to_ms, next_ts - ts_ms AS gap_ms FROM (
  SELECT sensor_id, ts_ms, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS next_ts
  FROM ({CLEAN_READINGS_SQL}))
WHERE next_ts - ts_ms >= 60000
"""
