"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's
repetition rate: target share over present share.  The number comes from the
document's own hash, so a rerun, or a task repeated after a lost executor,
gives the same corpus.  The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.text import let

# A Poisson count is drawn as a sum of counts with means up to _PART; above
# _TERMS a count of such a mean has a chance below 2**-53.
_PART, _TERMS = 8, 56
BROADCAST_SOURCES = 50_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """``(source, size)``: code points per source; a null source is a source of its own."""
    return docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """``(source, weight)`` with weights in proportion to ``size ** power``: small sources gain, large ones shrink."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(power)).alias("weight"))


def _uniform(key: Column) -> Column:
    """A hash as a number from 0 up to, but not including, 1."""
    return F.shiftrightunsigned(key, 11).cast("double") * F.lit(2.0**-53)


def poisson_table(rate: Column) -> Column:
    """What drawing Poisson counts of mean ``rate`` takes: the number of parts, and P(count <= 0), P(count <= 1), ... of a part."""
    parts = F.greatest(F.ceil(rate / _PART).cast("int"), F.lit(1))

    def chances(mean: Column) -> Column:
        first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
        step = lambda a, k: let(a["p"] * mean / k, lambda p: F.struct(p.alias("p"), F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + p)).alias("sums")))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), first, step, lambda a: a["sums"])

    return F.struct(parts.alias("parts"), let(rate / parts, chances).alias("sums"))


def poisson_count(table: Column, key: Column, seed: int) -> Column:
    """The Poisson count that the hash ``key`` stands for: where a uniform number falls among the summed chances."""
    one = lambda i: let(_uniform(F.xxhash64(key, i, F.lit(seed))), lambda u: F.size(F.filter(table["sums"], lambda c: c <= u)))
    return F.aggregate(F.sequence(F.lit(1), table["parts"]), F.lit(0), lambda n, i: n + one(i))


def mix_sources(docs: DataFrame, weights: DataFrame, sizes: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """``docs`` repeated to match ``weights``, with ``copy`` (from 1) added or replaced, in random order.

    ``weights`` has one row ``(source, weight)`` per wanted source; weights
    need not sum to 1.  The mix is as long as ``docs``, measured in characters.
    Sources without a weight, or with one that is null, zero or negative, are
    left out, and so are sources without text.  A document's hash is that of its
    id, or of its text where it has none; repeated rows are repeated alike.
    """
    sizes = source_sizes(docs) if sizes is None else sizes
    wanted = weights.filter("weight > 0").select(F.col("source").alias("wanted"), "weight")
    known = sizes.filter("size > 0").join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).select("wanted", "weight", "size")
    totals = known.agg(F.sum("weight").alias("weights")).crossJoin(sizes.agg(F.sum("size").alias("sizes"))).first()
    if not totals["weights"]:
        return docs.withColumn("copy", F.lit(1).cast("bigint")).limit(0)
    rate = F.col("weight") / totals["weights"] * totals["sizes"] / F.col("size")
    rates = known.select("wanted", poisson_table(rate).alias("table"))
    if known.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    doc = F.col("doc")
    identity = F.coalesce(F.xxhash64(doc["doc_id"], F.when(doc["doc_id"].isNull(), doc["text"])), F.lit(0))
    counted = docs.select(F.struct("*").alias("doc")).join(rates, doc["source"].eqNullSafe(F.col("wanted"))).select("doc", identity.alias("key"), poisson_count(F.col("table"), identity, seed).alias("times"))
    copies = counted.filter("times > 0").select("doc", "key", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times").cast("bigint"))).alias("copy"))
    placed = copies.select("doc", "copy", F.xxhash64(F.lit(seed), "key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select(*[doc[c].alias(c) for c in docs.columns if c != "copy"], "copy")
