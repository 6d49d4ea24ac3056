"""Reviews of the alert rules against stored readings.

* what each threshold would have done, had it always been in force;
* which alerts came from readings out of order, and which jumps that hid;
* when a new rule judged its first reading;
* how long each sensor had no rule.

All of them follow the alert job's semantics (:mod:`thermoscope.operators.alerts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.alerts import exceeds, is_delete, temperature_delta
from thermoscope.operators.distribution import cumulative_counts
from thermoscope.operators.scan import LAG, LAST, LEAD, KeySplits, Scan, SeqRanges, prefix_scan

SENSOR = ["sensor_id"]


def _of_sensors_in(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Readings of sensors that have an update; no other sensor can have a rule."""
    return readings.join(updates.select("sensor_id").distinct(), "sensor_id", "left_semi")


def backtest_thresholds(readings: DataFrame, updates: DataFrame, splits: KeySplits) -> DataFrame:
    """``sensor_id, threshold, readings, alerts``: for each threshold that a sensor ever had, how many readings exceed it.

    A NaN difference never alerts, so it counts as lower than any threshold; a
    NaN threshold is higher than any difference.
    """
    jumps = temperature_delta(_of_sensors_in(readings, updates), splits)
    jump = F.when(F.isnan("delta"), F.lit(float("-inf"))).otherwise(F.col("delta"))
    candidates = updates.where(~is_delete(F.col("threshold"))).select("sensor_id", "threshold")
    counts = cumulative_counts(jumps.select("sensor_id", jump.alias("threshold")), candidates)
    return counts.select("sensor_id", "threshold", F.col("total").alias("readings"), (F.col("total") - F.col("upto")).alias("alerts"))


def propose_thresholds(readings: DataFrame, splits: KeySplits, one_in: int = 100) -> DataFrame:
    """``sensor_id, threshold, jumps, alerts``: the lowest jump above zero that at most one jump in ``one_in`` exceeds.

    A sensor's first reading has no jump, and NaN jumps are left out.
    """
    previous = Scan("_previous", LAG, F.col("temperature"))
    jumps = prefix_scan(readings, SENSOR, "seq", splits, [previous], dedup=True)
    jumps = jumps.select("sensor_id", F.abs(F.col("temperature") - F.col("_previous")).alias("threshold")).where("threshold is not null and not isnan(threshold)")
    above = (F.col("total") - F.col("upto")).alias("alerts")
    fits = cumulative_counts(jumps).where((F.col("threshold") > 0) & (above * one_in <= F.col("total")))
    least = fits.groupBy("sensor_id").agg(F.min(F.struct("threshold", F.col("total").alias("jumps"), above)).alias("rule"))
    return least.select("sensor_id", "rule.*")


def _in_one_order(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Readings, which have no threshold, and updates, which have no temperature."""
    return readings.withColumn("threshold", F.lit(None).cast("double")).unionByName(updates, allowMissingColumns=True)


def _latest_rule() -> Scan:
    """``rule``, the sensor's latest threshold before a row."""
    return Scan("rule", LAST, F.col("threshold"))


def _watched() -> Column:
    return F.col("rule").isNotNull() & ~is_delete(F.col("rule"))


def disorder_audit(readings: DataFrame, updates: DataFrame, by_time: KeySplits, by_arrival: KeySplits) -> DataFrame:
    """Readings that alert in arrival order but not in event-time order (``spurious``), or the other way round (``hidden``).

    Readings of one sensor at one event time follow each other by arrival.
    """
    in_time = [Scan("_before", LAG, F.col("temperature"), default=0.0)]
    timed = prefix_scan(_of_sensors_in(readings, updates), SENSOR, ["ts_ms", "seq"], by_time, in_time, dedup=True)
    timed = timed.withColumn("diff_event", F.abs(F.col("temperature") - F.col("_before"))).drop("_before")
    # Temperatures are never null, so the last one among readings and updates is that of the previous reading.
    in_turn = [_latest_rule(), Scan("_before", LAST, F.col("temperature"), default=0.0)]
    arrived = prefix_scan(_in_one_order(timed, updates), SENSOR, "seq", by_arrival, in_turn, source=_in_one_order(readings, updates))
    judged = arrived.where(F.col("temperature").isNotNull() & _watched())
    judged = judged.withColumn("diff_arrival", F.abs(F.col("temperature") - F.col("_before")))
    spurious, hidden = (exceeds(F.col(diff), F.col("rule")) for diff in ("diff_arrival", "diff_event"))
    kind = F.when(spurious, "spurious").otherwise("hidden").alias("kind")
    return judged.where(spurious != hidden).select("seq", "sensor_id", "ts_ms", F.col("rule").alias("threshold"), "diff_arrival", "diff_event", kind)


def rule_lag(readings: DataFrame, updates: DataFrame, marks: DataFrame, splits: KeySplits, ranges: SeqRanges) -> DataFrame:
    """Per rule version, the first reading that it judged and the clock time from the update to that reading.

    Whatever comes next of a sensor after an update ends the search: a reading
    is the first one judged, and another update means that none was.  The clock
    of both moments is that of the latest mark before them; only the moments
    themselves are looked up, not all readings.
    """
    rows = _of_sensors_in(readings, updates).select("sensor_id", "seq", F.lit(None).cast("double").alias("threshold"))
    next_reading = Scan("first_seq", LEAD, F.when(F.col("threshold").isNull(), F.col("seq")))
    rows = prefix_scan(rows.unionByName(updates), SENSOR, "seq", splits, [next_reading], dedup=True)
    versions = rows.where(F.col("threshold").isNotNull() & ~is_delete(F.col("threshold")))
    moments = versions.withColumnRenamed("seq", "from_seq").withColumn("seq", F.explode(F.array("from_seq", "first_seq"))).where("seq is not null")
    clocked = moments.unionByName(marks.where("clock_ms is not null").select("seq", "clock_ms"), allowMissingColumns=True)
    clocked = prefix_scan(clocked, [], "seq", ranges, [Scan("at_ms", LAST, F.col("clock_ms"))]).where("from_seq is not null")
    at = lambda moment: F.max(F.when(F.col("seq") == F.col(moment), F.col("at_ms")))
    found = clocked.groupBy("sensor_id", "from_seq").agg(
        F.max("threshold").alias("threshold"), F.max("first_seq").alias("first_seq"), (at("first_seq") - at("from_seq")).alias("lag_ms")
    )
    return found.select("sensor_id", "from_seq", "threshold", "first_seq", "lag_ms")


def rule_coverage(readings: DataFrame, updates: DataFrame, splits: KeySplits) -> DataFrame:
    """Per sensor, its readings, those that came while it had no rule, and whether it has one after all input."""
    rows = prefix_scan(_in_one_order(readings.select("sensor_id", "seq"), updates), SENSOR, "seq", splits, [_latest_rule()], dedup=True)
    is_reading = F.col("threshold").isNull()
    latest = F.max(F.when(~is_reading, F.struct("seq", "threshold"))).getField("threshold")
    return rows.groupBy("sensor_id").agg(
        F.count_if(is_reading).alias("readings"),
        F.count_if(is_reading & ~_watched()).alias("unwatched"),
        F.coalesce(~is_delete(latest), F.lit(False)).alias("has_rule"),
    )
