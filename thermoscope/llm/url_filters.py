"""Filtering captures by URL lists as they stood when each page was fetched.

A list is kept as dated changes: an entry is added one day and removed another.
The changes of an entry become intervals in which it was active, and each
capture is judged by the entries active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def url_host(url: Column) -> Column:
    """The host of ``url`` in lower case, without user, port or final dot; empty if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.rtrim(host, F.lit("."))


def listed_names(url: Column) -> Column:
    """What a list entry can be to cover ``url``: its host and every domain above it, from two labels up."""
    labels = F.split(url_host(url), r"\.")
    starts = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    names = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.filter(names, lambda n: n != "")


def active_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, category, from_ms, to_ms)``: when each entry was active; ``to_ms`` is exclusive, null for still active.

    ``changes`` has ``entry``, ``category``, ``changed_ms`` and ``added``
    (boolean).  Of several changes at one time a removal wins.  Rows with a
    null are ignored, and repeated changes change nothing.
    """
    valid = changes.select(F.lower("entry").alias("entry"), "category", "changed_ms", "added").dropna()
    # One state per entry and time, so that an entry's history is as long as its times of change.
    states = valid.groupBy("entry", "category", "changed_ms").agg(F.min("added").alias("added"))
    history = Window.partitionBy("entry", "category").orderBy("changed_ms")
    turns = states.withColumn("before", F.lag("added", 1, False).over(history)).filter("added <> before")
    spans = turns.withColumn("to_ms", F.lead("changed_ms").over(history)).filter("added")
    return spans.select("entry", "category", F.col("changed_ms").alias("from_ms"), "to_ms")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``(capture_id, fetched_ms, categories, blocked)``: one row per capture id and fetch time.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_ms``.  ``categories``
    lists, sorted, those of all entries that cover the URL and were active at
    ``fetched_ms``; ``blocked`` says whether there are any.  A capture with a
    null or unreadable URL, or without a fetch time, is not blocked.  Repeated
    rows give one.  Other columns are ignored.

    Host and time are joined together: the time from the first to the last
    fetch is cut into equal slices, an interval is listed in each slice that it
    touches, and a capture looks only at its own.  So a host with a large part
    of all captures is spread over the slices, and a long history is not
    compared as a whole.  Captures of one host, entry and moment are judged once.
    """
    span = captures.agg(F.min("fetched_ms").alias("low"), F.max("fetched_ms").alias("high")).first()
    low, high = span["low"] or 0, span["high"] or 0
    width = (high - low) // SLICES + 1
    slice_of = lambda ms: F.floor((ms - F.lit(low)) / F.lit(width)).cast("int")

    intervals = active_intervals(changes).filter((F.col("from_ms") <= high) & (F.col("to_ms").isNull() | (F.col("to_ms") > low)))
    first = slice_of(F.greatest("from_ms", F.lit(low)))
    last = slice_of(F.least(F.coalesce(F.col("to_ms") - 1, F.lit(high)), F.lit(high)))
    listed = intervals.select("entry", "category", "from_ms", "to_ms", F.explode(F.sequence(first, last)).alias("slice"))

    rows = captures.select("capture_id", "fetched_ms", F.explode_outer(listed_names(F.col("url"))).alias("entry"), slice_of(F.col("fetched_ms")).alias("slice"))
    active = (F.col("from_ms") <= F.col("fetched_ms")) & (F.col("to_ms").isNull() | (F.col("fetched_ms") < F.col("to_ms")))
    same = (rows["entry"] == listed["entry"]) & (rows["slice"] == listed["slice"])
    judged = rows.join(listed, same & active, "left").groupBy("capture_id", "fetched_ms").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    return judged.withColumn("blocked", F.size("categories") > 0)
