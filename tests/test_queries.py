"""Every query with reference SQL returns exactly the rows of that SQL over the stored tables."""

from __future__ import annotations

import os

import pytest

from thermoscope.plans import alerts, streams, tables, upkeep, windows

from helpers import assert_same_as_sql, duck


def test_alert_job_rows_and_lines(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = streams.temperature_alert_job(spark, root)
    assert_same_as_sql(got.select("seq", "sensor_id", "temperature", "diff"), duck(root), streams.TEMPERATURE_ALERT_ROWS_SQL)
    for r in got.collect():
        assert r.line == f"({r.sensor_id},{java_repr(r.temperature)},{java_repr(r.diff)})"


def test_repaired_tables(spark, data_dir, scratch):
    """Readings and rules meet under one id, and repairing again changes nothing."""
    out = os.path.join(scratch, "repaired")
    repairs = upkeep.sensor_id_repair_job(spark, os.path.join(data_dir, "odd"), out)
    assert repairs.where("sensor_id <> repaired_id").count() > 0
    again = upkeep.sensor_id_repair_job(spark, out)
    assert again.where("sensor_id <> repaired_id").isEmpty()
    assert again.agg({"readings": "sum"}).first() == repairs.agg({"readings": "sum"}).first()


def java_repr(x: float) -> str:
    """The JVM's printed form of a double, modelled in Python."""
    import math

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        if "e" in s:
            s = format(x, "f")
        return s if "." in s else s + ".0"
    mantissa, exp = f"{x:.17e}".split("e")
    digits = repr(x).split("e")[0] if "e" in repr(x) else None
    if digits is None:
        from decimal import Decimal

        t = Decimal(repr(x)).as_tuple()
        ds = "".join(map(str, t.digits)).rstrip("0") or "0"
        e = len(t.digits) + t.exponent - 1
        return ("-" if x < 0 else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)
    sign = "-" if digits.startswith("-") else ""
    ds = digits.lstrip("-").replace(".", "")
    e = int(repr(x).split("e")[1])
    return sign + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)
