"""Event-time expressions on epoch-millisecond columns.

Windows are computed on the ``bigint`` milliseconds directly: the arithmetic
is exact, independent of the session time zone, and stays inside generated
code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the half-open tumbling window ``[start, start + size)`` holding ``ts_ms``.

    Windows are aligned to ``offset_ms`` past a multiple of ``size_ms``:
    ``start = ts - pmod(ts - offset, size)``, so negative times work too.
    """
    ts = _col(ts_ms)
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))


def event_time(ts_ms) -> Column:
    """The UTC wall-clock instant ``ts_ms`` milliseconds after the epoch, as ``timestamp_ntz``.

    Adding milliseconds to the ``timestamp_ntz`` epoch is exact and does not
    depend on the session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(ts_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
