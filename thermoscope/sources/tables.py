"""Readers for the raw tables and the canonical cleaning steps.

A raw reading is usable when both its event time and its temperature are
present; NaN and device error values stay, since they are real deliveries.
A restarted source re-delivers blocks of rows, and rows equal in ``seq`` are
identical copies, so keeping one row per ``seq`` removes the replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.config import table_path
from thermoscope.sources import schemas


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings ``(seq, sensor_id, ts_ms, temperature)`` as delivered."""
    return _read(spark, root, "readings", schemas.READINGS)


def read_threshold_updates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rule changelog ``(seq, sensor_id, threshold)`` as delivered."""
    return _read(spark, root, "threshold_updates", schemas.THRESHOLD_UPDATES)


def read_keyed_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw count-window input ``(seq, key, value, clock_ms)``."""
    return _read(spark, root, "keyed_values", schemas.KEYED_VALUES)


def read_sink_records(spark: SparkSession, root: str) -> DataFrame:
    """Records handed to the buffered sink ``(seq, shard, key, value)``."""
    return _read(spark, root, "sink_records", schemas.SINK_RECORDS)


def read_clock_marks(spark: SparkSession, root: str) -> DataFrame:
    """The receiver's clock at places of the arrival order ``(seq, clock_ms)``."""
    return _read(spark, root, "clock_marks", schemas.CLOCK_MARKS)


def read_people(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "people", schemas.PEOPLE)


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "entries", schemas.ENTRIES)


def read_word_lists(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "word_lists", schemas.WORD_LISTS)


def reading_is_valid() -> Column:
    """A reading takes part in the job when event time and temperature are both present."""
    return F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()


def valid_readings(raw: DataFrame) -> DataFrame:
    """Drops readings with a missing field; copies of one ``seq`` are still there."""
    return raw.where(reading_is_valid())


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per group of identical copies (rows equal in ``seq`` are copies).

    Grouping on the non-floating columns and taking ``max`` of the floating
    ones keeps the aggregate hash-based with a map-side partial step, where
    ``dropDuplicates(["seq"])`` needs ``first`` over strings and falls back to
    a sort.  Floating values are not grouping keys, so ``-0.0`` and NaN come
    back exactly as stored.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    keys = [c for c in df.columns if c not in floating]
    if not floating:
        return df.distinct()
    agg = df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in df.columns if c in floating])
    return agg.select(*df.columns)


def clean_readings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid readings, one row per ``seq``.

    ``columns`` narrows the result to ``seq`` plus the named columns before
    copies are dropped, so a query that needs only event times shuffles only
    those.
    """
    valid = valid_readings(raw)
    if columns is not None:
        valid = valid.select("seq", *[c for c in columns if c != "seq"])
    return drop_copies(valid)


def valid_updates(raw: DataFrame) -> DataFrame:
    """Rule updates with a threshold; a null threshold neither sets nor deletes."""
    return raw.where(F.col("threshold").isNotNull())


def rule_table(spark: SparkSession, rules: list[tuple[str, float]]) -> DataFrame:
    """A literal rule table ``(sensor_id, threshold)``, the job's bounded control input.

    Built as an inline ``VALUES`` relation with bound parameters, so the
    planner knows its exact size and can broadcast it in joins.
    """
    if not rules:
        return spark.createDataFrame([], schemas.RULES)
    rows = ", ".join(f"(:s{i}, CAST(:t{i} AS DOUBLE))" for i in range(len(rules)))
    args = {}
    for i, (sensor, threshold) in enumerate(rules):
        args[f"s{i}"] = sensor
        args[f"t{i}"] = float(threshold)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rules(sensor_id, threshold)", args=args)
