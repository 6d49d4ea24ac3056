"""Count windows and inactivity counts over keyed streams in arrival order.

* Count window average: per key, values form non-overlapping pairs in
  ``seq`` order; each completed pair emits the integer mean of its two
  values (the sum wraps around in 64 bits, the division truncates toward
  zero).  An unfinished pair emits nothing.
* With expiry: a waiting value is forgotten when the next value of its key
  arrives ``ttl`` or more later on the processing clock; that value starts a
  new pair.  So pairs restart at every gap ``>= ttl``.
* Inactivity count: per sensor, each reading sets the count to its number
  and a timer ``timeout`` after its event time.  The timer fires when the
  watermark passes it before the sensor's next reading moves it, or at the
  end of input.  Counts never reset.

All three use the skew-safe running scans of :mod:`thermoscope.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.arithmetic import truncating_div, wrapping_add
from thermoscope.operators.scan import LAG, LAST, LEAD, SUM, KeySplits, Scan, SeqRanges, prefix_scan


def _pairs(values: DataFrame, ranges: SeqRanges | KeySplits, ttl_ms: int | None, dedup: bool) -> DataFrame:
    """Every row with ``_pos`` (its position in the key's current run) and ``_prev_value``."""
    rows = values.select("seq", "key", "value", "clock_ms")
    first = [
        Scan("_n", SUM, F.lit(1), inclusive=True),
        Scan("_prev_value", LAG, F.col("value")),
        Scan("_prev_clock", LAG, F.col("clock_ms")),
    ]
    numbered = prefix_scan(rows, ["key"], "seq", ranges, first, dedup=dedup, keep_range=ttl_ms is not None)
    if ttl_ms is None:
        return numbered.withColumn("_pos", F.col("_n"))
    starts = numbered.withColumn(
        "_run_start",
        F.col("_prev_clock").isNull() | (F.col("clock_ms") - F.col("_prev_clock") >= F.lit(ttl_ms)),
    )
    runs = prefix_scan(
        starts, ["key"], "seq", ranges, [Scan("_start_n", LAST, F.when(F.col("_run_start"), F.col("_n")), inclusive=True)]
    )
    return runs.withColumn("_pos", F.col("_n") - F.col("_start_n") + 1)


def _averages(rows: DataFrame) -> DataFrame:
    done = rows.where(F.col("_pos") % 2 == 0)
    avg = truncating_div(wrapping_add(F.col("_prev_value"), F.col("value")), 2)
    return done.select("key", "seq", avg.alias("avg"))


def count_window_avg(values: DataFrame, ranges: SeqRanges | KeySplits, size: int = 2, dedup: bool = True) -> DataFrame:
    """Integer mean of each two successive values of a key: ``key, seq, avg``.

    ``seq`` is that of the pair's second row.  Only pairs (``size`` 2) are
    supported, as in the job.
    """
    if size != 2:
        raise ValueError("count windows are pairs")
    return _averages(_pairs(values, ranges, None, dedup))


def count_window_avg_expiring(values: DataFrame, ranges: SeqRanges | KeySplits, params: Params = DEFAULT, dedup: bool = True) -> DataFrame:
    """As :func:`count_window_avg`, but a waiting value expires ``ttl_ms`` of processing time after it was written.

    Rows are numbered per key; a row starts a new run when the gap to the
    key's previous row on ``clock_ms`` is ``>= ttl``; within a run, rows at
    even positions complete a pair.
    """
    return _averages(_pairs(values, ranges, params.ttl_ms, dedup))


TIMEOUT_PENDING_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, wm_before_ms bigint, count bigint, fired boolean"


def _timeout_rows(readings_with_wm: DataFrame, ranges: SeqRanges | KeySplits, pending: DataFrame | None) -> DataFrame:
    rows = readings_with_wm.select(
        "seq", "sensor_id", "ts_ms", "wm_before_ms", F.lit(1).cast("long").alias("_inc"),
        F.lit(False).alias("_seed"), F.lit(False).alias("fired"),
    )
    if pending is not None:
        rows = rows.unionByName(
            pending.select("seq", "sensor_id", "ts_ms", "wm_before_ms", F.col("count").alias("_inc"), F.lit(True).alias("_seed"), "fired")
        )
    scans = [
        Scan("count", SUM, F.col("_inc"), inclusive=True),
        Scan("_next_wm", LEAD, F.col("wm_before_ms")),
        Scan("_has_next", LEAD, F.lit(True), default=False),
    ]
    return prefix_scan(rows, ["sensor_id"], "seq", ranges, scans)


def _timer_moved(wm: Column, params: Params) -> Column:
    return (wm >= F.col("ts_ms") + F.lit(params.timeout_ms)) & (
        F.col("wm_before_ms").isNull() | (wm > F.col("wm_before_ms"))
    )


def timeout_counts(readings_with_wm: DataFrame, ranges: SeqRanges | KeySplits, params: Params = DEFAULT) -> DataFrame:
    """Inactivity counts ``sensor_id, count, fire_ms`` from readings carrying ``wm_before_ms``.

    A reading numbered ``c`` with time ``t`` emits ``(c, t + timeout)`` when it
    is the sensor's last reading (end of input fires every timer), or when
    the watermark in force at the sensor's next reading has reached
    ``t + timeout`` and moved since this reading.
    """
    rows = _timeout_rows(readings_with_wm, ranges, None)
    fires = ~F.col("_has_next") | _timer_moved(F.col("_next_wm"), params)
    return rows.where(F.coalesce(fires, F.lit(False))).select(
        "sensor_id", F.col("count").cast("long").alias("count"), (F.col("ts_ms") + F.lit(params.timeout_ms)).alias("fire_ms")
    )


def timeout_step(
    readings_with_wm: DataFrame,
    ranges: SeqRanges | KeySplits,
    pending: DataFrame | None,
    watermark_now: int | None,
    params: Params = DEFAULT,
) -> DataFrame:
    """One increment of the inactivity counts: the readings whose timer fires now, and each sensor's last reading.

    ``fires`` and ``last`` tell them apart, and a reading can be both; the other
    columns are those of ``TIMEOUT_PENDING_SCHEMA``.  :func:`timeout_fired` and
    :func:`timeout_pending` give the two parts.  ``pending`` holds each sensor's
    last reading with its count, watermark and whether its timer already fired.
    A timer fires when the sensor's next reading sees the watermark past it,
    or as soon as the watermark after this increment, ``watermark_now``,
    has passed it.  End of input fires the rest (:func:`timeout_flush`).
    """
    rows = _timeout_rows(readings_with_wm, ranges, pending)
    wm_now = F.lit(watermark_now).cast("long")
    by_next = F.col("_has_next") & _timer_moved(F.col("_next_wm"), params)
    by_now = ~F.col("_has_next") & _timer_moved(wm_now, params)
    fire_now = ~F.col("fired") & F.coalesce(by_next | by_now, F.lit(False))
    step = rows.select(
        "seq", "sensor_id", "ts_ms", "wm_before_ms", F.col("count").cast("long").alias("count"), "fired",
        fire_now.alias("fires"), (~F.col("_has_next")).alias("last"),
    )
    return step.where(F.col("fires") | F.col("last"))


def timeout_fired(step: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The inactivity counts that an increment emits."""
    return _timeouts(step.where("fires"), params)


def timeout_pending(step: DataFrame) -> DataFrame:
    """What an increment leaves for the next one."""
    fired = (F.col("fired") | F.col("fires")).alias("fired")
    return step.where("last").select("seq", "sensor_id", "ts_ms", "wm_before_ms", "count", fired)


def _timeouts(readings: DataFrame, params: Params) -> DataFrame:
    return readings.select("sensor_id", "count", (F.col("ts_ms") + F.lit(params.timeout_ms)).alias("fire_ms"))


def timeout_flush(pending: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """End of input: every timer not fired yet fires."""
    return _timeouts(pending.where(~F.col("fired")), params)
