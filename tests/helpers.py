"""Test helpers: building small tables and comparing query results with reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from thermoscope.sources import schemas

PROJECT_TABLES = ["readings", "threshold_updates", "keyed_values", "sink_records", "people", "entries", "word_lists", "clock_marks"]


def readings_df(spark, rows):
    """Readings from ``(seq, sensor_id, ts_ms, temperature)`` tuples."""
    return spark.createDataFrame(rows, schemas.READINGS)


def updates_df(spark, rows):
    """Rule updates from ``(seq, sensor_id, threshold)`` tuples."""
    return spark.createDataFrame(rows, schemas.THRESHOLD_UPDATES)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable form: floats to 9 significant digits, NaN and null spelled out."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return "0" if v == 0 else f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else norm(float(v))
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return str(v)


def sorted_rows(rows) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in rows)


def assert_same_as_sql(df, con, sql: str) -> int:
    """Asserts that ``df`` holds exactly the rows of ``sql`` (floats to 9 digits); returns the count."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got = sorted_rows(df.collect())
    exp = sorted_rows(rel.fetchall())
    assert len(got) == len(exp)
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
    return len(got)
