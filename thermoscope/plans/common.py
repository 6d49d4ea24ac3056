"""Shared steps of the batch queries, and the SQL fragments their reference SQL shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.config import DEFAULT, Params
from thermoscope.operators.event_time import assign_watermark, tag_late
from thermoscope.operators.scan import KeySplits, SeqRanges
from thermoscope.sources import read_readings, valid_readings


def seq_ranges(raw: DataFrame) -> SeqRanges:
    """Arrival-order ranges measured on the raw ``seq`` column (no shuffle)."""
    return SeqRanges.of(raw.select("seq"))


def key_splits(raw: DataFrame, key: str, *order: str) -> KeySplits:
    """Split points of keys with many rows, sampled from the raw table; the order is arrival by default."""
    return KeySplits.of(raw, [key], list(order) or ["seq"])


def tagged_readings(spark: SparkSession, root: str, params: Params = DEFAULT, offset_ms: int = 0) -> DataFrame:
    """Clean readings with their watermark, window start and late flag.

    Copies are dropped inside the watermark scan, so the whole step costs one
    shuffle of the readings.
    """
    raw = read_readings(spark, root)
    with_wm = assign_watermark(valid_readings(raw), seq_ranges(raw), params)
    return tag_late(with_wm, params, offset_ms)


# Reference SQL fragments (DuckDB).  Valid readings, one row per seq:
CLEAN_READINGS_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature
FROM readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL
"""

# Valid readings with the watermark in force at arrival, the 10 s window and lateness:
TAGGED_READINGS_SQL = f"""
SELECT *, coalesce(window_start_ms + 9999 <= wm_before_ms, false) AS late FROM (
  SELECT *,
    max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001 AS wm_before_ms,
    ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms
  FROM ({CLEAN_READINGS_SQL}))
"""

# Rule updates with a threshold, one row per seq:
CLEAN_UPDATES_SQL = """
SELECT DISTINCT ON (seq) seq, sensor_id, threshold FROM threshold_updates WHERE threshold IS NOT NULL
"""
