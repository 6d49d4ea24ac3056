"""Scalar expressions at their edges: printed doubles, event time, 64-bit arithmetic, window starts."""

from __future__ import annotations

import types

import pytest

import datetime

from pyspark.sql import functions as F

from thermoscope.config import shared_dir
from thermoscope.functions.arithmetic import truncating_div, wrapping_add
from thermoscope.functions.time import event_time, window_start

LONG_MAX = (1 << 63) - 1
LONG_MIN = -(1 << 63)


def test_event_time_is_utc_wall_clock(spark):
    df = spark.createDataFrame([(1777881600138,), (0,), (-1,)], "ts_ms long")
    got = [r.t for r in df.select(event_time("ts_ms").alias("t")).collect()]
    assert got == [
        datetime.datetime(2026, 5, 4, 8, 0, 0, 138000),
        datetime.datetime(1970, 1, 1),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999000),
    ]
    assert df.select(event_time("ts_ms")).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_wrapping_add_and_truncating_div(spark):
    df = spark.createDataFrame([(LONG_MAX, 1), (LONG_MIN, -1), (-7, 0), (LONG_MAX, LONG_MAX), (3, 4)], "a long, b long")
    got = [(r.s, r.h) for r in df.select(wrapping_add(F.col("a"), F.col("b")).alias("s"), truncating_div(wrapping_add(F.col("a"), F.col("b")), 2).alias("h")).collect()]
    assert got == [(LONG_MIN, LONG_MIN // 2), (LONG_MAX, (LONG_MAX - 1) // 2), (-7, -3), (-2, -1), (7, 3)]


def test_window_start_with_offsets_and_negative_times(spark):
    df = spark.createDataFrame([(4999,), (5000,), (-1,), (0,), (9999,), (-5001,)], "ts_ms long")
    plain = [r.s for r in df.select(window_start("ts_ms", 10000).alias("s")).collect()]
    shifted = [r.s for r in df.select(window_start("ts_ms", 10000, 5000).alias("s")).collect()]
    assert plain == [0, 0, -10000, 0, 0, -10000]
    assert shifted == [-5000, 5000, -5000, -5000, 5000, -15000]


def test_a_cluster_needs_a_shared_folder():
    session = lambda master: types.SimpleNamespace(sparkContext=types.SimpleNamespace(master=master, getCheckpointDir=lambda: None, getConf=dict))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("spark://host:7077"))
