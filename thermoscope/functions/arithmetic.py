"""Integer arithmetic with the JVM's 64-bit semantics.

Spark in ANSI mode raises on ``bigint`` overflow; the count-window average
sums two values with wrap-around, like the JVM's ``Long`` addition.  The sum
is formed exactly as a decimal and folded back into the two's-complement
range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = 1 << 63


def _dec(value: int, precision: int = 21) -> Column:
    return F.lit(str(value)).cast(f"decimal({precision},0)")


def wrapping_add(a: Column, b: Column) -> Column:
    """``a + b`` on 64-bit integers, wrapping around on overflow."""
    exact = a.cast("decimal(20,0)") + b.cast("decimal(20,0)")
    folded = F.pmod(exact + _dec(_TWO_63), _dec(2 * _TWO_63)) - _dec(_TWO_63)
    return folded.cast("long")


def truncating_div(a: Column, n: int) -> Column:
    """Integer division truncated toward zero (``-7 / 2 = -3``), exact for any ``bigint``."""
    return (a.cast("decimal(20,0)") / F.lit(n).cast("decimal(20,0)")).cast("long")
