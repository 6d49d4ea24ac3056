"""Connected groups of a distributed edge list."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import run_dir, shared_dir

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The largest table to broadcast.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, cut off from its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTables:
    """Intermediate tables of one run, in a new folder that all machines share."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder, self._numbers = spark, run_dir(spark, name), itertools.count()
        self._places: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written once, and read from there."""
        place = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(place)
        kept = self._spark.read.schema(df.schema).parquet(place)
        self._places[kept] = place
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Deletes tables that ``keep`` returned; nothing may read them afterwards."""
        for table in tables or list(self._places):
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._places.pop(table))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[ScratchTables]:
    """Tables that last as long as the block.  Inside it, a query's shuffle files go once the query has ended."""
    tables, before = ScratchTables(spark, name), spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield tables
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
        tables.drop()


def join_small(rows: DataFrame, few: DataFrame, on: str, how: str, row_bytes: int = 16) -> DataFrame:
    """``rows`` joined with ``few``, which is broadcast if its counted rows allow, and shuffled otherwise."""
    return rows.join(F.broadcast(few) if few.count() * row_bytes <= BROADCAST_BYTES else few, on, how)


def _nearest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Edges with ``low``, the smallest node that ``node`` has an edge to, or itself."""
    low = edges.groupBy(F.col(node).alias("of")).agg(F.min(other).alias("low"))
    return edges.join(low, edges[node] == low["of"]).select(node, other, F.least("low", F.col(node)).alias("low"))


def connected_components(edges: DataFrame, stored: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """``(node, component)`` for every node with an edge to another one; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Rows with a null, edges
    from a node to itself and repeated edges add nothing; no edges give an
    empty result.

    Each pass hangs the neighbours of a node on the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars around
    the smallest node of each group are left.  The passes grow with the
    logarithm of a group's diameter, edges never outnumber the input, and each
    minimum is aggregated before the shuffle, so a hub needs no task of its own.
    ``stored`` writes what a pass leaves to where all machines can read it.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter((F.col(a).isNotNull()) & (F.col(b).isNotNull()))
    links = stored(links.filter("a > b").distinct())
    state = _checksum(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        up = _nearest(both, "a", "b").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = _nearest(up.filter("a > b").distinct(), "a", "b")
        down = down.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(down.select("e.*").filter("a > b").distinct())
        before, state = state, _checksum(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _checksum(links: DataFrame) -> tuple:
    """The number of edges and a sum over their hashes that tells one edge set from another."""
    part = lambda seed: F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), part(1), part(2)).first())
