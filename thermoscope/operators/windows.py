"""Tumbling event-time window aggregates and the window join.

Windows are half-open ``[start, start + size)`` intervals on the epoch-ms
event time, aligned to epoch 0 or to an offset.  The averages, counts and
minima are mergeable (``sum``/``count``/``min``), so Spark computes a partial
result per input split before the shuffle on ``(sensor, window)``; a hot
sensor spreads over its many windows.  The order-dependent halving average
is folded in runs that are then joined (see ``fold_runs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.time import window_start


def with_window(df: DataFrame, params: Params = DEFAULT, offset_ms: int = 0, start: str = "window_start_ms") -> DataFrame:
    """Adds the start of each reading's window, unless an earlier step already did."""
    if start in df.columns:
        return df
    return df.withColumn(start, window_start("ts_ms", params.window_ms, offset_ms))


def _with_end(df: DataFrame, params: Params) -> DataFrame:
    return df.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(params.window_ms))


def window_avg(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Mean temperature and reading count per sensor and window.

    The mean is ``sum / count`` of a mergeable accumulator; a NaN reading
    makes its window's mean NaN.
    """
    agg = (
        with_window(readings, params)
        .groupBy("sensor_id", "window_start_ms")
        .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("readings"))
    )
    return _with_end(agg, params).select(
        "sensor_id", "window_start_ms", "window_end_ms", "avg_temperature", "readings"
    )


def window_min_reading(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The coldest whole reading per sensor and window.

    Ordering is by temperature, then ``seq``: the earlier arrival wins a tie,
    and NaN ranks above every number, so it wins only when all are NaN.
    """
    coldest = F.min(F.struct("temperature", "seq", "ts_ms")).alias("m")
    agg = with_window(readings, params).groupBy("sensor_id", "window_start_ms").agg(coldest)
    return agg.select(
        "window_start_ms",
        "sensor_id",
        F.col("m.seq").alias("seq"),
        F.col("m.ts_ms").alias("ts_ms"),
        F.col("m.temperature").alias("temperature"),
    )


# Readings of a window are folded in runs of at most this many arrival places,
# so a dense window never has to be gathered whole.
FOLD_SPAN = 65_536


def fold_runs(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per sensor and window: ``first_ts`` and ``last_seq`` of its readings, and ``runs`` for ``halve_fold``.

    A run covers the window's readings in one span of ``seq``.  Folding
    ``n`` readings turns a carried value ``v`` into ``v / 2^n + b``, where
    ``b`` depends on the run alone, so each run is reduced to ``n`` and ``b``
    by itself; ``seeded`` is its fold with its own first reading as the seed.
    Replayed copies are removed from the sorted run.
    """
    keys = ["sensor_id", "window_start_ms"]
    run = F.expr(f"seq div {FOLD_SPAN}L - if(seq % {FOLD_SPAN}L < 0, 1L, 0L)").alias("run")
    ordered = F.array_sort(F.collect_list(F.struct("seq", "ts_ms", "temperature")))
    rows = with_window(readings, params).groupBy(*keys, run).agg(ordered.alias("_sorted"))
    rows = rows.select(
        *keys,
        "run",
        F.filter("_sorted", lambda x, i: (i == 0) | (x["seq"] != F.col("_sorted")[i - 1]["seq"])).alias("rows"),
    )
    step = lambda acc, r: (acc + r["temperature"]) / F.lit(2.0)
    seeded = F.aggregate(F.slice("rows", 2, F.size("rows")), F.col("rows")[0]["temperature"], step)
    folded = rows.select(
        *keys,
        F.col("rows")[0]["ts_ms"].alias("ts_ms"),
        F.element_at("rows", -1)["seq"].alias("last_seq"),
        F.struct("run", F.size("rows").alias("n"), F.aggregate("rows", F.lit(0.0), step).alias("b"), seeded.alias("seeded")).alias("part"),
    )
    return folded.groupBy(*keys).agg(
        F.min_by("ts_ms", "part.run").alias("first_ts"),
        F.max("last_seq").alias("last_seq"),
        F.array_sort(F.collect_list("part")).alias("runs"),
    )


def halve_fold(runs: Column, start: Column | None = None) -> Column:
    """Folds ``value = (value + temperature) / 2`` over all readings of ``runs`` in order.

    Without ``start`` the first reading seeds the value.  An infinite value
    stays infinite however many readings follow.
    """

    def step(acc: Column, run: Column) -> Column:
        faded = F.when(F.abs(acc) == F.lit(float("inf")), acc).otherwise(acc * F.pow(F.lit(2.0), -run["n"]))
        return faded + run["b"]

    if start is not None:
        return F.aggregate(runs, start, step)
    return F.aggregate(F.slice(runs, 2, F.size(runs)), F.try_element_at(runs, F.lit(1))["seeded"], step)


def window_pairwise_mean(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Folds ``value = (value + temperature) / 2`` in arrival order per sensor and window.

    The first reading seeds the value and gives the timestamp.  Every reading
    counts, so one NaN makes the result NaN.  Replayed copies may be present;
    they count once.
    """
    folded = fold_runs(readings, params)
    return folded.select("sensor_id", "window_start_ms", F.col("first_ts").alias("ts_ms"), halve_fold(F.col("runs")).alias("pairwise_mean"))


def window_count(readings: DataFrame, params: Params = DEFAULT, offset_ms: int = 0, per_sensor: bool = True) -> DataFrame:
    """Reading count per (sensor and) window, windows shifted by ``offset_ms``."""
    keys = ["sensor_id", "window_start_ms"] if per_sensor else ["window_start_ms"]
    agg = with_window(readings, params, offset_ms).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return _with_end(agg, params).select(*keys, "window_end_ms", "count")


def window_join(readings: DataFrame, sensor: str, params: Params = DEFAULT) -> DataFrame:
    """Pairs of one sensor's readings in the same window where the left is warmer.

    An equi-join on the window start with the strict ``>`` as a join
    condition; NaN never pairs (Spark orders NaN above every number, the JVM
    comparison is false).  A reading never pairs with itself.
    """
    one = with_window(readings.where(F.col("sensor_id") == F.lit(sensor)), params).where(~F.isnan("temperature"))
    left = one.select(
        "window_start_ms", "sensor_id", F.col("seq").alias("left_seq"), F.col("temperature").alias("left_temperature")
    )
    right = one.select(
        "window_start_ms", F.col("seq").alias("right_seq"), F.col("temperature").alias("right_temperature")
    )
    pairs = left.join(right, on="window_start_ms").where(F.col("left_temperature") > F.col("right_temperature"))
    return pairs.select(
        "window_start_ms", "sensor_id", "left_seq", "right_seq", "left_temperature", "right_temperature"
    )
