"""Resolving not-modified captures of a web archive.

A crawler that asks for a page it already has may get "304 Not Modified": a
record with headers but no content.  Its content is that of the latest earlier
full response for the same canonical URL, provided that the validators agree.
The record's own headers then update the stored ones where HTTP permits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.components import stored

#: Headers that a 304 response may update in a stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLICES = 64


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment and final slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _lower_keys(headers: Column) -> Column:
    """``headers`` with lower-case names; of names that differ in case only, the last one counts."""
    named = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = lambda es: F.filter(es, lambda e, i: ~F.exists(F.slice(es, i + 2, F.size(es)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(F.element_at(F.transform(F.array(named), last), 1))


def _latest_full(records: DataFrame) -> DataFrame:
    """``records`` with ``source``, the latest earlier full response for the URL.

    The whole time is cut into slices, so that a URL with a large part of all
    records is worked on in pieces.  Each piece finds the latest response
    inside it; a summary with one row per URL and slice carries on what earlier
    pieces end with.
    """
    span = records.agg(F.min("fetched_ms").alias("low"), F.max("fetched_ms").alias("high")).first()
    low, width = span["low"] or 0, ((span["high"] or 0) - (span["low"] or 0)) // SLICES + 1
    sliced = records.withColumn("slice", F.floor((F.col("fetched_ms") - low) / width).cast("int"))
    # Full responses fetched at the same moment are not earlier, so equal times are left out of the frame.
    earlier = Window.partitionBy("url_key", "slice").orderBy("fetched_ms").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("status") == 200, F.struct("fetched_ms", "record_id")))
    inside = sliced.withColumn("inside", latest.over(earlier))
    ends = sliced.groupBy("url_key", "slice").agg(latest.alias("end"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(ends.select("url_key", "slice", F.max("end").over(before).alias("carried")))
    found = inside.filter("status = 304").join(carried, ["url_key", "slice"], "left").withColumn("source_id", F.coalesce("inside", "carried")["record_id"])
    return found.drop("inside", "carried", "slice")


def resolve_revisits(records: DataFrame, permitted: tuple[str, ...] = PERMITTED_HEADERS) -> DataFrame:
    """``(record_id, url_key, fetched_ms, source_id, outcome, headers)``: one row per not-modified record.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_ms``, ``status``
    (200 for a full response, 304 for not modified; others are ignored) and
    ``headers`` (map of strings).  ``source_id`` names the full response whose
    content the record stands for.

    ``outcome`` is ``resolved``; ``no_response`` where the URL has no earlier
    full response; or ``changed`` where the latest one has another validator:
    its ETag if both records have one, weak marks aside, otherwise its
    Last-Modified if both have one.  Only resolved records have a source and
    merged ``headers``: the response's, updated with the ``permitted`` ones of
    the record.  Of full responses fetched at one moment the largest id counts.

    Records without id, URL or time are ignored, as are other columns; repeated
    rows count once.  Null headers are empty.
    """
    own = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_ms", "status", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    own = own.filter("status in (200, 304)").dropna(subset=["record_id", "url_key", "fetched_ms"]).withColumn("headers", _lower_keys(F.col("headers")))
    latest = _latest_full(own.select("record_id", "url_key", "fetched_ms", "status").distinct()).drop("status")
    revisits = own.filter("status = 304").select("record_id", F.col("headers").alias("own")).dropDuplicates(["record_id"])
    responses = own.filter("status = 200").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored")).dropDuplicates(["source_id"])
    both = latest.join(revisits, "record_id").join(responses, "source_id", "left")

    def differs(name: str) -> Column:
        value = lambda headers: F.regexp_replace(F.trim(F.col(headers)[name]), "^W/", "")
        return value("own") != value("stored")

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("source_id").isNull(), "no_response").when(changed, "changed").otherwise("resolved")
    update = F.map_filter("own", lambda k, v: k.isin(*permitted))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(update), k)), update)
    judged = both.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return judged.select("record_id", "url_key", "fetched_ms", F.when(resolved, F.col("source_id")).alias("source_id"), "outcome", F.when(resolved, merged).alias("headers"))
