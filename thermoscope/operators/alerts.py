"""Temperature-jump alerts against per-sensor rules, fixed or changing over time.

Semantics of the alert job:

* per sensor, the last temperature starts at 0.0, so a sensor's first reading
  is compared with 0.0; every reading becomes the last temperature, whether
  or not its sensor has a rule;
* a rule update sets the sensor's threshold; a threshold of 0.0 (or -0.0)
  deletes the rule, and a later reading must not see the old one;
* a reading alerts when its sensor has a rule and
  ``|temperature - last temperature| > threshold``; a NaN difference never
  alerts, and a negative threshold fires on every other difference.

Rules and readings are processed in one arrival (``seq``) order per sensor.
In batch this is an as-of lookup done as a running "last non-null" over the
union of both inputs, split into ``seq`` ranges so a hot sensor stays
parallel (:mod:`thermoscope.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.scan import LAG, LAST, LEAD, KeySplits, Scan, SeqRanges, prefix_scan


def is_delete(threshold: Column) -> Column:
    """A zero threshold (0.0 or -0.0) deletes a sensor's rule."""
    return threshold == F.lit(0.0)


def exceeds(diff: Column, threshold: Column) -> Column:
    """The strict alert comparison; NaN on either side never alerts."""
    return ~F.isnan(diff) & ~F.isnan(threshold) & (diff > threshold)


def temperature_delta(readings: DataFrame, ranges: SeqRanges | KeySplits, dedup: bool = True) -> DataFrame:
    """Adds ``delta``: absolute change from the sensor's previous reading (0.0 before the first)."""
    prev = Scan("_prev_temperature", LAG, F.col("temperature"), default=0.0)
    scanned = prefix_scan(readings, ["sensor_id"], "seq", ranges, [prev], dedup=dedup)
    return scanned.withColumn("delta", F.abs(F.col("temperature") - F.col("_prev_temperature"))).drop(
        "_prev_temperature"
    )


def current_thresholds(updates: DataFrame) -> DataFrame:
    """The rules now in force: the update with the greatest ``seq`` per sensor, deletes removed.

    A plain aggregate with a map-side partial step; replayed copies cannot
    change a maximum, so they need no separate removal.
    """
    latest = updates.groupBy("sensor_id").agg(F.max(F.struct("seq", "threshold")).alias("u"))
    return latest.where(~is_delete(F.col("u.threshold"))).select(
        "sensor_id", F.col("u.threshold").alias("threshold"), F.col("u.seq").alias("updated_seq")
    )


def rule_versions(updates: DataFrame, ranges: SeqRanges | KeySplits, dedup: bool = True) -> DataFrame:
    """Every rule version: a setting update, in force from its ``seq`` until the sensor's next update.

    ``to_seq`` is the next update of the sensor (setting or deleting), null
    when none follows.  Repeating a value still starts a new version.
    """
    nxt = Scan("to_seq", LEAD, F.col("seq"))
    scanned = prefix_scan(updates, ["sensor_id"], "seq", ranges, [nxt], dedup=dedup)
    return scanned.where(~is_delete(F.col("threshold"))).select(
        "sensor_id", "threshold", F.col("seq").alias("from_seq"), "to_seq"
    )


def static_threshold_alerts(readings: DataFrame, rules: DataFrame, ranges: SeqRanges | KeySplits, dedup: bool = True) -> DataFrame:
    """Alerts against a fixed rule table ``(sensor_id, threshold)``.

    The previous temperature is taken over all readings before the rules
    are applied.  A literal rule table has a known size, so Spark's size
    check broadcasts it; a large rule table is joined by shuffle.
    """
    # Only sensors with a rule can alert, and a sensor's previous temperature
    # depends on its own readings alone: filter before the scan.
    ruled = readings.join(rules.select("sensor_id").distinct(), on="sensor_id", how="left_semi")
    deltas = temperature_delta(ruled, ranges, dedup=dedup).withColumnRenamed("delta", "diff")
    joined = deltas.join(rules, on="sensor_id")
    return joined.where(exceeds(F.col("diff"), F.col("threshold"))).select("seq", "sensor_id", "temperature", "diff")


# Carried state of the alert function between micro-batches, one row per sensor.
ALERT_STATE_SCHEMA = "sensor_id string, last_seq bigint, last_temperature double, rule_seq bigint, threshold double"

_SEED_SEQ = -(1 << 63)


def _events(readings: DataFrame, updates: DataFrame, carry: DataFrame | None) -> DataFrame:
    r = readings.select(
        "seq",
        "sensor_id",
        "ts_ms",
        "temperature",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(True).alias("is_reading"),
        F.lit(False).alias("is_seed"),
    )
    u = updates.select(
        "seq",
        "sensor_id",
        F.lit(None).cast("long").alias("ts_ms"),
        F.lit(None).cast("double").alias("temperature"),
        "threshold",
        F.lit(False).alias("is_reading"),
        F.lit(False).alias("is_seed"),
    )
    both = r.unionByName(u)
    if carry is not None:
        # Earlier input enters as seed rows ahead of everything new: the last
        # temperature as a reading and the rule in force as an update.
        seed_t = carry.where(F.col("last_seq").isNotNull()).select(
            F.lit(_SEED_SEQ).alias("seq"),
            "sensor_id",
            F.lit(None).cast("long").alias("ts_ms"),
            F.col("last_temperature").alias("temperature"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(True).alias("is_reading"),
            F.lit(True).alias("is_seed"),
        )
        seed_u = carry.where(F.col("rule_seq").isNotNull()).select(
            F.col("rule_seq").alias("seq"),
            "sensor_id",
            F.lit(None).cast("long").alias("ts_ms"),
            F.lit(None).cast("double").alias("temperature"),
            "threshold",
            F.lit(False).alias("is_reading"),
            F.lit(True).alias("is_seed"),
        )
        both = both.unionByName(seed_t).unionByName(seed_u)
    return both


def next_alert_state(readings: DataFrame, updates: DataFrame, carry: DataFrame | None) -> DataFrame:
    """Per sensor, the last temperature and the latest rule update after this input."""
    temps = readings.select("sensor_id", "seq", "temperature")
    rules = updates.select("sensor_id", "seq", "threshold")
    if carry is not None:
        temps = temps.unionByName(
            carry.where(F.col("last_seq").isNotNull()).select(
                "sensor_id", F.col("last_seq").alias("seq"), F.col("last_temperature").alias("temperature")
            )
        )
        rules = rules.unionByName(
            carry.where(F.col("rule_seq").isNotNull()).select("sensor_id", F.col("rule_seq").alias("seq"), "threshold")
        )
    t = temps.groupBy("sensor_id").agg(F.max("seq").alias("last_seq"), F.max_by("temperature", "seq").alias("last_temperature"))
    u = rules.groupBy("sensor_id").agg(F.max("seq").alias("rule_seq"), F.max_by("threshold", "seq").alias("threshold"))
    return t.join(u, on="sensor_id", how="full").select("sensor_id", "last_seq", "last_temperature", "rule_seq", "threshold")


def dynamic_alert_scan(
    readings: DataFrame, updates: DataFrame, ranges: SeqRanges | KeySplits, dedup: bool = True, carry: DataFrame | None = None
) -> DataFrame:
    """Every reading with the state the alert function sees when it arrives.

    Columns: ``seq, sensor_id, ts_ms, temperature, last_temperature,
    rule_seq, threshold, diff, alert``.  ``rule_seq``/``threshold`` describe
    the latest update before the reading (null when none, and possibly a
    delete); ``alert`` applies the rule.  ``carry`` (``ALERT_STATE_SCHEMA``)
    is the state left by earlier input.
    """
    both = _events(readings, updates, carry)
    scans = [
        Scan("last_temperature", LAST, F.when(F.col("is_reading"), F.col("temperature")), default=0.0),
        Scan("rule_threshold", LAST, F.when(~F.col("is_reading"), F.col("threshold"))),
        Scan("rule_seq", LAST, F.when(~F.col("is_reading"), F.col("seq"))),
    ]
    scanned = prefix_scan(both, ["sensor_id"], "seq", ranges, scans, dedup=dedup).where(
        F.col("is_reading") & ~F.col("is_seed")
    )
    diff = F.abs(F.col("temperature") - F.col("last_temperature"))
    has_rule = F.col("rule_threshold").isNotNull() & ~is_delete(F.col("rule_threshold"))
    return scanned.select(
        "seq",
        "sensor_id",
        "ts_ms",
        "temperature",
        "last_temperature",
        "rule_seq",
        F.col("rule_threshold").alias("threshold"),
        diff.alias("diff"),
        (has_rule & exceeds(diff, F.col("rule_threshold"))).alias("alert"),
    )


def dynamic_threshold_alerts(
    readings: DataFrame, updates: DataFrame, ranges: SeqRanges | KeySplits, dedup: bool = True, carry: DataFrame | None = None
) -> DataFrame:
    """Alerts with the rule in force when each reading arrived: ``seq, sensor_id, temperature, diff, rule_seq, ts_ms``.

    Readings of sensors that never had a rule update (nor a carried rule)
    cannot alert and are left out before the scan.
    """
    ruled_sensors = updates.select("sensor_id")
    if carry is not None:
        ruled_sensors = ruled_sensors.unionByName(carry.where(F.col("rule_seq").isNotNull()).select("sensor_id"))
    readings = readings.join(ruled_sensors.distinct(), on="sensor_id", how="left_semi")
    scanned = dynamic_alert_scan(readings, updates, ranges, dedup=dedup, carry=carry)
    return scanned.where("alert").select("seq", "sensor_id", "temperature", "diff", "rule_seq", "ts_ms")
