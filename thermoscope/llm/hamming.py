"""Pairs of 64-bit fingerprints that differ in few bits, found by blocks of equal bits.

Of ``r + k`` blocks of bits, two fingerprints at most ``k`` bits apart agree in
``r`` blocks at least, so joining on every choice of ``r`` blocks finds all
such pairs.  ``r`` follows from the number of fingerprints, so that few pairs
meet by chance at any size.

A block shared by very many fingerprints would give a square of pairs.  Its
members meet at points between them instead (``_meeting_links``), which finds
the same groups with work in proportion to their number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.components import join_small, stored

BLOCK_LIMIT = 512


def signed(value: int) -> int:
    """An unsigned 64-bit value as the long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree in one at least.

    The masks are as long as needed for ``count`` random fingerprints to meet rarely.
    """
    for kept in range(1, 64 - max_bits):
        edges = [round(64 * i / (kept + max_bits)) for i in range(kept + max_bits + 1)]
        blocks = [(1 << hi) - (1 << lo) for lo, hi in itertools.pairwise(edges)]
        masks = [sum(chosen) for chosen in itertools.combinations(blocks, kept)]
        if min(m.bit_count() for m in masks) >= min(math.log2(max(count, 1)) + 3, 44):
            break
    return [signed(m) for m in masks]


def _meeting_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join the groups of ``prints`` without pairing them.

    Two fingerprints within ``k`` bits have a point between them, at most
    ``k // 2`` bits from one and ``k - k // 2`` from the other.  Whoever comes
    that near a point is within ``k`` bits of any fingerprint that is at most
    ``k // 2`` from it, so the smallest of those is linked with all.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [signed(sum(1 << i for i in at)) for n in range(far + 1) for at in itertools.combinations(range(64), n)]
    steps = F.from_json(F.lit(str(flips)), "array<bigint>")
    points = prints.select("bits", F.explode(steps).alias("step")).select("bits", F.expr("bits ^ step").alias("point"), (F.bit_count("step") <= near).alias("near"))
    hubs = points.filter("near").groupBy("point").agg(F.min("bits").alias("hub"))
    return points.join(hubs, "point").filter("bits <> hub").select(F.least("bits", "hub").alias("a"), F.greatest("bits", "hub").alias("b")).distinct()


def close_pairs(prints: DataFrame, max_bits: int, block_limit: int = BLOCK_LIMIT, table: Callable[[Column], Column] | None = None) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct longs ``bits`` in ``prints`` that connect all within ``max_bits``.

    Inside blocks of up to ``block_limit`` fingerprints every such pair is
    returned, in larger ones enough of them to connect the same groups.  A pair
    may come more than once.

    ``table(bits)`` may give an array of distances from the fingerprint to fixed
    points; pairs where one of them differs by more than ``max_bits`` are then
    discarded before their bits are compared.
    """
    masks = block_masks(prints.count(), max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("block")) for i, m in enumerate(masks)])
    known = prints.select("bits", *([table(F.col("bits")).alias("distances")] if table else []))
    keyed = known.select("*", F.explode(keys).alias("k")).select(*known.columns, F.xxhash64("k.mask", "k.block").alias("block"))
    shared = stored(keyed.groupBy("block").count().filter("count > 1"))
    crowded = shared.filter(F.col("count") > block_limit).select("block")
    found = None
    if not crowded.isEmpty():
        found = _meeting_links(join_small(keyed, crowded, "block", "left_semi").select("bits").distinct(), max_bits)
    keyed = join_small(keyed, shared.filter(F.col("count") <= block_limit).select("block"), "block", "left_semi")
    a, b = keyed.alias("a"), keyed.alias("b")
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    if table:
        close = (F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y))) <= max_bits) & close
    pairs = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.bits") < F.col("b.bits")) & close)
    pairs = pairs.select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    return pairs if found is None else pairs.union(found)
