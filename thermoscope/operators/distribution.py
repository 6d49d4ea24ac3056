"""How many values of a key lie at or below a value: the base of backtests and exact percentiles.

Equal values are counted together first.  Then a running sum per key goes
through the distinct values in order, divided between tasks where a key has
many of them.  No value is compared with another one by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from thermoscope.config import shared_dir
from thermoscope.operators.scan import SUM, TOTAL, KeySplits, Scan, prefix_scan


def cumulative_counts(values: DataFrame, at: DataFrame | None = None, min_ranges: int | None = None) -> DataFrame:
    """``(key, value, upto, total)`` for the distinct values of each key.

    ``values`` has two columns, a key and a value; ``upto`` is the number of the
    key's rows with this value or a lower one, and ``total`` that of all its
    rows.  With ``at``, of the same two columns, the result has the rows of that
    table instead, each once, also for keys without values.  NaN is the greatest
    value.

    The counts per distinct value are written once to the shared checkpoint
    folder, as both the split points and the running sum are taken from them.
    """
    key, value = values.columns
    rows = values.withColumns({"_n": F.lit(1), "_asked": F.lit(at is None)})
    if at is not None:
        rows = rows.union(at.select(key, value).withColumns({"_n": F.lit(0), "_asked": F.lit(True)}))
    shared_dir(values.sparkSession)
    counted, written = rows.groupBy(key, value).agg(F.sum("_n").alias("_n"), F.max("_asked").alias("_asked")), Observation()
    counted = counted.observe(written, F.count("*").alias("rows")).checkpoint()
    splits = KeySplits.of(counted, [key], [value], min_ranges=min_ranges, row_count=written.get["rows"])
    scans = [Scan("upto", SUM, F.col("_n"), inclusive=True), Scan("total", TOTAL, F.col("_n"))]
    return prefix_scan(counted, [key], value, splits, scans).where("_asked").select(key, value, "upto", "total")


def least_reaching(counts: DataFrame, **percents: int) -> DataFrame:
    """Per key, the least value that at least so many percent of its rows do not exceed, under the given names.

    ``counts`` is what :func:`cumulative_counts` returns.  The result also has the
    key's ``total``.
    """
    key, value = counts.columns[:2]
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col(value))).alias(name) for name, percent in percents.items()]
    return counts.groupBy(key).agg(F.max("total").alias("total"), *reached)
