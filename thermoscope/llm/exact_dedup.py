"""Exact duplicates, with the most frequent texts settled before any shuffle.

A text copied into a large part of the corpus would send all its rows to one
task.  A Misra-Gries summary finds such texts in one pass and fixed memory,
an exact count confirms them, and the few confirmed winners are broadcast, so
that their copies are labelled where they lie.  All other rows are shuffled by
digest; none of their groups can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.components import stored

COUNTERS = 10_000


def _reduced(held: Counter, counters: int) -> Counter:
    """At most ``counters`` entries, each lowered by the count of the first that goes."""
    if len(held) <= counters:
        return held
    cut = sorted(held.values(), reverse=True)[counters]
    return Counter({d: n - cut for d, n in held.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that make up over ``2 / counters`` of the rows.

    Each partition keeps a Misra-Gries summary of ``counters`` entries, which
    undercounts a digest by at most one ``counters``-th of the partition's rows.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            held = _reduced(held, counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["digest", "seen"])

    parts = digests.select("digest").mapInArrow(summarise, "digest string, seen bigint")
    # A text seen once in a summary is no candidate unless other partitions hold it too.
    total = parts.groupBy("digest").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    return total.orderBy(F.desc("seen"), "digest").limit(counters).select("digest")


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: one row per row of ``docs``.

    Texts are equal when all their characters are; a null text is an empty one.
    Of equal texts the row with the largest id stays, a null id being the
    smallest.  Of rows that share that id too, exactly one stays.  Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows)
    place = F.struct("doc_id", "row")
    best, size = F.max(place), F.count("*")
    candidates = F.broadcast(frequent_digests(rows, counters))
    winners = stored(rows.join(candidates, "digest").groupBy("digest").agg(best.alias("best"), size.alias("group_size")))
    labelled = rows.join(F.broadcast(winners), "digest", "left")
    frequent = labelled.filter("group_size is not null")
    same = Window.partitionBy("digest")
    rest = labelled.filter("group_size is null").select("doc_id", "digest", "row").withColumns({"best": best.over(same), "group_size": size.over(same)})
    return frequent.select(*rest.columns).union(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256")
    )
