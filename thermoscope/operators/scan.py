"""Running computations over arrival order that stay parallel under skew.

Many of the sensor job's results depend on what came *before* a row in
arrival order: the previous temperature of a sensor, the rule in force, the
greatest timestamp seen so far (the watermark), a row's number within its
key.  The direct form is an analytic window ``PARTITION BY key ORDER BY seq``,
but that sends every row of a key to one task: one hot sensor with a third
of the data, or the global watermark with no key at all, would run on a
single core.

:func:`prefix_scan` splits the order column into contiguous ranges
(:class:`SeqRanges`) and works in two levels:

1. inside each ``(key, range)`` chunk, an ordinary running window;
2. per chunk, a one-row summary (last value, maximum, count, ...); a running
   window over the summaries of each key gives what all earlier chunks carry
   into the chunk, and a join on ``(key, range)`` combines the two.

The chunk size is bounded by the range width whatever the key skew.
Optionally the same pass drops replayed copies of a row, so de-duplication
costs no extra shuffle.

A scan per key does better with :class:`KeySplits`: only keys with many rows
are divided, between split points taken from a sample, so the summary has at
most one row per range and not one per key and range.  It also takes an order
of several columns, or of numbers that are no integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAG = "lag"  # value of the previous row
LEAD = "lead"  # value of the next row
LAST = "last"  # last non-null value before the row (or up to it, when inclusive)
MAX = "max"  # running maximum
SUM = "sum"  # running sum; a running count is the sum of 1
TOTAL = "total"  # sum over the whole key

_RANGE = "_seq_range"
_LONG_MAX = (1 << 63) - 1

# Summary rows for one range of a global scan are three small columns; a
# broadcast of the summary is allowed while it stays below this many rows.
_BROADCAST_SUMMARY_ROWS = 200_000


@dataclass(frozen=True)
class Scan:
    """One running value to add: output column ``name`` of ``kind`` over ``value``."""

    name: str
    kind: str
    value: Column
    inclusive: bool = False
    default: object = None


@dataclass(frozen=True)
class SeqRanges:
    """Contiguous ranges of equal width over an integer order column.

    A range is ``seq`` divided by ``width`` and rounded down: monotone in
    ``seq``, so the ranges keep the order, and exact for any 64-bit values.
    ``lo`` to ``hi`` holds the bulk of the rows, in ``count`` ranges; ranges
    go on outside it at the same width, for at most ``outside`` rows.
    """

    lo: int
    hi: int
    width: int
    count: int
    outside: int = 0

    @staticmethod
    def of(
        df: DataFrame,
        order: str = "seq",
        rows_per_range: int = 2_000_000,
        min_ranges: int | None = None,
    ) -> "SeqRanges":
        """Measures ``df[order]`` (one small aggregate) and chooses the ranges.

        The number of ranges grows with the row count (``rows_per_range``),
        with at least four per core of the cluster.
        Pass the raw scan of the order column: min, max and count need no
        shuffle.
        """
        lo, hi, n = _spread(df, order)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return SeqRanges.from_stats(lo, hi, n, parallelism, rows_per_range, min_ranges)

    @staticmethod
    def from_stats(
        lo: int | None,
        hi: int | None,
        n: int,
        parallelism: int,
        rows_per_range: int = 2_000_000,
        min_ranges: int | None = None,
    ) -> "SeqRanges":
        """Ranges for ``n`` rows, of which all but the share outside the quantiles lie between ``lo`` and ``hi``."""
        if not n or lo is None:
            return SeqRanges(0, 0, 1, 1)
        if min_ranges is None:
            # Several ranges per core, so that hashing chunks onto shuffle
            # partitions leaves no core idle.
            min_ranges = 4 * parallelism
        wanted = max(1, min_ranges, math.ceil(n / rows_per_range))
        span = hi - lo + 1
        width = min(-(-span // wanted), _LONG_MAX)
        return SeqRanges(lo, hi, width, -(-span // width) + 1, math.ceil(n * _OUTSIDE_SHARE))

    def place(self, df: DataFrame, order: list[str]) -> DataFrame:
        """``df`` with each row's range."""
        return df.withColumn(_RANGE, self.column(order[0]))

    @property
    def carried_rows(self) -> int:
        """A bound for the ranges of a scan without keys."""
        return self.count + self.outside

    def column(self, order: str = "seq") -> Column:
        return F.expr(f"`{order}` div {self.width}L - if(`{order}` % {self.width}L < 0, 1L, 0L)")


# Sampled rows per range: enough for ranges of nearly equal size.
_SAMPLES = 16
# A bound for the sampled rows that are collected, and for the table of split points that is broadcast.
_MOST_RANGES = 20_000


@dataclass(frozen=True)
class KeySplits:
    """Split points over keys and an order, which divide only the keys with many rows.

    ``table`` has a row for each divided key: its columns, and ``_splits``, the
    order values at which its second and later ranges begin.  ``longest`` is the
    greatest number of them, 0 when no key is divided.
    """

    keys: tuple[str, ...]
    table: DataFrame
    longest: int

    @staticmethod
    def of(
        df: DataFrame,
        keys: list[str],
        order: list[str],
        rows_per_range: int = 2_000_000,
        min_ranges: int | None = None,
        row_count: int | None = None,
    ) -> "KeySplits":
        """Chooses split points from a sample of ``df``, which may still hold copies and rows to be left out.

        There are at least four ranges per core of the cluster and one per shuffle
        partition, and ``_MOST_RANGES`` at most; beyond that, ranges grow with the table.
        ``row_count`` saves counting the rows where their number is known.
        """
        n = df.count() if row_count is None else row_count
        if min_ranges is None:
            spark = df.sparkSession
            min_ranges = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        wanted = min(max(1, min_ranges, math.ceil(n / rows_per_range)), _MOST_RANGES)
        rows = df.select(*keys, _value_of(order).alias("_at"))
        if n > wanted * _SAMPLES:
            one_in = n // (wanted * _SAMPLES)
            rows = rows.where(F.pmod(F.xxhash64(*keys, "_at"), F.lit(one_in)) == 0)
        found: dict[tuple, list] = {}
        # The sample is small enough for one partition; ``orderBy`` would read the table twice, first to place its own ranges.
        for *key, at in rows.repartition(1).sortWithinPartitions(*keys, "_at").collect()[_SAMPLES::_SAMPLES]:
            found.setdefault(tuple(key), []).append(at)
        # A key with a single split point has fewer rows than two ranges and stays whole.
        divided = [(*key, splits) for key, splits in found.items() if len(splits) > 1 and None not in key]
        schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField("_splits", T.ArrayType(rows.schema["_at"].dataType))])
        return KeySplits(tuple(keys), df.sparkSession.createDataFrame(divided, schema), max((len(d[-1]) for d in divided), default=0))

    def place(self, df: DataFrame, order: list[str], how: str = "left") -> DataFrame:
        """``df`` with each row's range: the number of its key's split points up to it, and null for keys that stay whole.

        An inner join leaves only the rows of divided keys.
        """
        if not self.longest:
            return df.withColumn(_RANGE, F.lit(None).cast("int"))
        at = _value_of(order)
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(self.longest.bit_length()))])
        # A binary search: each step goes on if the split point there is not beyond the row.
        found = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get("_splits", i + step - 1) <= at, i + step).otherwise(i))
        placed = df.join(F.broadcast(self.table), list(self.keys), how)
        return placed.select(*df.columns, F.when(F.col("_splits").isNotNull(), found).alias(_RANGE))


def _value_of(order: list[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


# The width of a range follows from these quantiles of the order column, so a
# few extreme values cannot squeeze the bulk of the rows into one range.
SPREAD_QUANTILES = [0.001, 0.999]
# What lies outside them, with the error of the approximate quantiles.
_OUTSIDE_SHARE = 0.0022


def _spread(df: DataFrame, order: str) -> tuple[int | None, int | None, int]:
    """Low and high quantile and row count of one column: one scan with a partial aggregate per split."""
    row = df.agg(F.percentile_approx(order, SPREAD_QUANTILES, 10_000).alias("q"), F.count(order).alias("n")).first()
    if not row["n"]:
        return None, None, 0
    lo, hi = row["q"]
    return int(lo), int(hi), row["n"]


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    ranges: SeqRanges | KeySplits,
    scans: list[Scan],
    dedup: bool = False,
    keep_range: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Adds the running values in ``scans``, per ``keys`` in ascending ``order`` (one column or several).

    ``order`` must be unique within a key once copies are removed; set
    ``dedup`` when rows equal in ``order`` are replayed copies and only one
    should count.  With no ``keys`` the scan is global.  ``keep_range`` keeps
    the internal range column for a following scan over the same keys.  Where
    ``df`` is costly to compute, ``source`` can name a table with the same rows,
    perhaps with copies, from which what ranges hand on is read instead.
    """
    order = [order] if isinstance(order, str) else order
    by_key = isinstance(ranges, KeySplits)
    part = [*keys, _RANGE]
    # A frame that already carries the range column (the output of an earlier
    # scan with ``keep_range``) keeps its partitioning, so a second scan over
    # the same keys needs no new shuffle.
    local = df if _RANGE in df.columns else ranges.place(df, order)
    # Replayed copies cannot change a last value, a maximum or a neighbour,
    # so those summaries are aggregated before the shuffle (map-side partial
    # aggregation); only counts and sums need the de-duplicated rows.
    copy_sensitive = dedup and any(s.kind in (SUM, TOTAL) for s in scans)
    if by_key and _RANGE not in df.columns:
        # A key that stays whole hands nothing on.
        summary_source = ranges.place(df if source is None else source, order, "inner")
    else:
        summary_source = local if source is None else ranges.place(source, order)
    w = Window.partitionBy(*part).orderBy(*order)
    if dedup:
        # Co-locate each chunk once.  Copies sort next to each other, so a
        # row whose predecessor has the same order value is a copy; the
        # filter and the running windows below share one partitioning and
        # one sort by (key, range, order).
        local = local.repartition(*[F.col(c) for c in part])
        local = local.withColumn("_prev_order", F.lag(_value_of(order)).over(w))
        local = local.where(F.col("_prev_order").isNull() | (F.col("_prev_order") != _value_of(order))).drop("_prev_order")

    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner: dict[str, Column] = {
        "_first": F.lag(F.lit(True)).over(w).isNull(),
        "_last": F.lead(F.lit(True)).over(w).isNull(),
    }
    # Of fixed-width values, ``max_by`` and ``min_by`` are summed up by hashing; a
    # maximum of structs would sort all rows by chunk first.
    summary_aggs: list[Column] = []
    for s in scans:
        frame = upto if s.inclusive else before
        tag = f"_in_{s.name}"
        if s.kind == LAG:
            inner[tag] = F.lag(s.value).over(w)
            summary_aggs.append(F.max_by(s.value, _value_of(order)).alias(f"_s_{s.name}"))
        elif s.kind == LEAD:
            inner[tag] = F.lead(s.value).over(w)
            summary_aggs.append(F.min_by(s.value, _value_of(order)).alias(f"_s_{s.name}"))
        elif s.kind == LAST:
            inner[tag] = F.last(s.value, ignorenulls=True).over(frame)
            summary_aggs.append(F.max_by(s.value, F.when(s.value.isNotNull(), _value_of(order))).alias(f"_s_{s.name}"))
        elif s.kind == MAX:
            inner[tag] = F.max(s.value).over(frame)
            summary_aggs.append(F.max(s.value).alias(f"_s_{s.name}"))
        elif s.kind in (SUM, TOTAL):
            if s.kind == SUM:
                inner[tag] = F.sum(s.value).over(frame)
            elif by_key:
                inner[tag] = F.sum(s.value).over(Window.partitionBy(*part))
            summary_aggs.append(F.sum(s.value).alias(f"_s_{s.name}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    local = local.withColumns(inner)

    # One summary row per chunk, then what the earlier (or later) chunks of
    # the same key carry into it.
    chunks = local if copy_sensitive else summary_source
    summary = (chunks.where(F.col(_RANGE).isNotNull()) if by_key else chunks).groupBy(*part).agg(*summary_aggs)
    cw = Window.partitionBy(*keys).orderBy(_RANGE)
    cbefore = cw.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = [F.col(c) for c in part]
    for s in scans:
        src = F.col(f"_s_{s.name}")
        out = f"_c_{s.name}"
        if s.kind == LAG:
            carry_cols += [F.lag(src).over(cw).alias(out), F.lag(F.lit(True)).over(cw).isNotNull().alias(out + "_has")]
        elif s.kind == LEAD:
            carry_cols += [F.lead(src).over(cw).alias(out), F.lead(F.lit(True)).over(cw).isNotNull().alias(out + "_has")]
        elif s.kind == LAST:
            carry_cols.append(F.last(src, ignorenulls=True).over(cbefore).alias(out))
        elif s.kind == MAX:
            carry_cols.append(F.max(src).over(cbefore).alias(out))
        elif s.kind == SUM:
            carry_cols.append(F.sum(src).over(cbefore).alias(out))
        elif s.kind == TOTAL:
            carry_cols.append(F.sum(src).over(Window.partitionBy(*keys)).alias(out))
    carry = summary.select(*carry_cols)
    if by_key and not ranges.longest:
        joined = local.withColumns({c: F.lit(False if c.endswith("_has") else None) for c in carry.columns if c not in part})
    else:
        if by_key or not keys and ranges.carried_rows <= _BROADCAST_SUMMARY_ROWS:
            # One summary row per range, of all rows or of the divided keys.
            carry = F.broadcast(carry)
        joined = local.join(carry, on=part, how="left")

    results: dict[str, Column] = {}
    for s in scans:
        i, c = F.col(f"_in_{s.name}"), F.col(f"_c_{s.name}")
        default = F.lit(s.default)
        if s.kind == LAG:
            outer = F.when(F.col(f"_c_{s.name}_has"), c).otherwise(default)
            results[s.name] = F.when(F.col("_first"), outer).otherwise(i)
        elif s.kind == LEAD:
            outer = F.when(F.col(f"_c_{s.name}_has"), c).otherwise(default)
            results[s.name] = F.when(F.col("_last"), outer).otherwise(i)
        elif s.kind == LAST:
            results[s.name] = F.coalesce(i, c, default) if s.default is not None else F.coalesce(i, c)
        elif s.kind == MAX:
            results[s.name] = F.greatest(i, c)
        elif s.kind == SUM:
            results[s.name] = F.coalesce(i, F.lit(0)) + F.coalesce(c, F.lit(0))
        elif s.kind == TOTAL:
            results[s.name] = F.coalesce(c, i) if by_key else c
    internal = ["_first", "_last"] + ([] if keep_range else [_RANGE])
    for s in scans:
        internal += [f"_in_{s.name}", f"_c_{s.name}", f"_c_{s.name}_has"]
    return joined.withColumns(results).drop(*internal)
