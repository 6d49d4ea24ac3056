"""Watermarks and late data, replayed over a table in arrival order.

A bounded-disorder watermark trails the greatest event time seen so far by
the delay plus one millisecond.  Replayed over a table, the watermark in
force when a reading arrives is computed from the readings with a smaller
``seq``: ``wm_before = max(ts_ms over earlier readings) - delay - 1``, none
for the first reading.  The watermark is global, not per sensor.

A reading is *late* when its window has already closed, i.e. when the
window's last millisecond is at or below the watermark; being behind the
watermark alone does not make a reading late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.time import window_start
from thermoscope.operators.scan import MAX, SUM, TOTAL, Scan, SeqRanges, prefix_scan


def assign_watermark(
    readings: DataFrame,
    ranges: SeqRanges,
    params: Params = DEFAULT,
    dedup: bool = True,
    prior_max_ts: int | None = None,
) -> DataFrame:
    """Adds ``wm_before_ms``, the watermark in force when each reading arrived.

    ``readings`` are valid readings; with ``dedup`` the replayed copies are
    dropped in the same pass.  The running maximum is a global prefix scan
    split into ``seq`` ranges, so no single task sees every row.
    ``prior_max_ts`` is the greatest event time of earlier input (a stream's
    previous micro-batches).
    """
    scanned = prefix_scan(readings, [], "seq", ranges, [Scan("_max_ts_before", MAX, F.col("ts_ms"))], dedup=dedup)
    seen = F.col("_max_ts_before")
    if prior_max_ts is not None:
        seen = F.greatest(seen, F.lit(prior_max_ts))
    return scanned.withColumn("wm_before_ms", seen - F.lit(params.watermark_lag_ms)).drop("_max_ts_before")


def tag_late(df: DataFrame, params: Params = DEFAULT, offset_ms: int = 0, start: str = "window_start_ms") -> DataFrame:
    """Adds the reading's window start and ``late``: its window closed before it arrived.

    ``late`` is false when there is no watermark yet.
    """
    tagged = df.withColumn(start, window_start("ts_ms", params.window_ms, offset_ms))
    closed = F.col(start) + F.lit(params.window_ms - 1) <= F.col("wm_before_ms")
    return tagged.withColumn("late", F.coalesce(closed, F.lit(False)))


def on_time(df: DataFrame) -> DataFrame:
    """Readings whose window was still open when they arrived."""
    return df.where(~F.col("late"))


def late_only(df: DataFrame) -> DataFrame:
    """Readings diverted to the late output."""
    return df.where(F.col("late"))


# Whole-second delays are summed in ranges of a day; the number of days is unknown, so no broadcast is asked for.
_DELAY_DAYS = SeqRanges(0, 0, 86_400, 1 << 40)


def delay_profile(readings: DataFrame, ranges: SeqRanges, params: Params = DEFAULT) -> DataFrame:
    """``delay_s, readings, late``: how many readings need exactly a watermark delay, and how many need more.

    A reading needs the smallest whole number of seconds under which its window
    is still open when it arrives.  One pass over the readings serves all
    delays: each reading's own need is counted, and the counts are summed.
    """
    seen = Scan("_seen", MAX, F.col("ts_ms"))
    arrived = prefix_scan(readings.select("seq", "ts_ms"), [], "seq", ranges, [seen], dedup=True)
    behind = F.col("_seen") - window_start("ts_ms", params.window_ms) - F.lit(params.window_ms)
    needed = F.when(behind >= 0, F.call_function("div", behind, F.lit(1000)) + 1).otherwise(F.lit(0).cast("bigint"))
    counts = arrived.groupBy(needed.alias("delay_s")).agg(F.count("*").alias("readings"))
    sums = [Scan("_upto", SUM, F.col("readings"), inclusive=True), Scan("_total", TOTAL, F.col("readings"))]
    summed = prefix_scan(counts, [], "delay_s", _DELAY_DAYS, sums)
    return summed.select("delay_s", "readings", (F.col("_total") - F.col("_upto")).alias("late"))
