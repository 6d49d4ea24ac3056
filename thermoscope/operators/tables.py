"""Table operators: case-insensitive ordering with positions, prefix lookup, array columns.

All per-row work here is built from Spark's array and string functions
(``transform``, ``filter``, ``aggregate``, ``array_min``...), so it runs in
generated code with no shuffle; only the global sort shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.config import shared_dir


def _ci(c: str) -> Column:
    """Each character in lower case; ``lower`` alone maps these two by their place or to two characters."""
    return F.lower(F.translate(F.col(c), "\u03a3\u0130", "\u03c3i"))


def sort_ignore_case(people: DataFrame, partitions: int | None = None) -> DataFrame:
    """People ordered by last name, then first name, ignoring case, with ``position`` 1, 2, ...

    Names compare by their lower-case code points, a null name first; rows
    equal on both names come in descending ``seq`` (the merge step of the
    original sort takes the right-hand element on a tie).

    The order is a range repartition into a fixed number of partitions plus
    a sort inside each.  A row's position is its index inside its partition
    (from ``monotonically_increasing_id``, which numbers rows in partition
    order) plus the row count of all earlier partitions.  The counts form a
    table with one row per partition, so nothing funnels through one task.
    The sorted rows are written once to the shared checkpoint folder, so the
    counts and the rows come from the same partitions.
    """
    spark = people.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [
        _ci("last_name").asc_nulls_first(),
        _ci("first_name").asc_nulls_first(),
        F.col("seq").desc(),
        F.col("person_id").asc(),
    ]
    ordered = (
        people.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    shared_dir(spark)
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``n`` rows: one per partition of the sort.
    offsets = F.broadcast(counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ordered.join(offsets, on="_part").select(
        "person_id", "first_name", "last_name", "seq", (F.col("_offset") + index_in_part + 1).alias("position")
    )


def prefix_lookup(entries: DataFrame, prefix: str) -> DataFrame:
    """Entries whose key starts with ``prefix``, returned as ``(suffix, value)`` with the prefix stripped.

    The match is exact (case, spaces and accents count); the entry equal to
    the prefix gives the empty suffix, and the empty prefix matches every
    key.  ``startswith`` is pushed into the Parquet scan.
    """
    matched = entries if prefix == "" else entries.where(F.col("key").startswith(prefix))
    suffix = F.expr(f"substring(key, {len(prefix) + 1})")
    return matched.select(suffix.alias("suffix"), "value")


def prefix_lookup_table(entries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every ``(prefix, suffix, value)`` where an entry's key starts with a prefix of the ``prefixes`` table.

    A key starts with a prefix of length ``n`` exactly when its first ``n``
    characters equal it, so each distinct prefix length is one equi-join on
    the key's head: no range or cross join.  The distinct lengths are a
    short list (bounded by the longest prefix).  A prefix shared by many keys
    is a skewed join key, which adaptive execution splits.
    """
    lengths = sorted(r[0] for r in prefixes.select(F.length("prefix")).distinct().collect() if r[0] is not None)
    found = None
    for n in lengths:
        heads = prefixes.where(F.length("prefix") == n).select("prefix").distinct()
        keyed = entries.withColumn("_head", F.expr(f"substring(key, 1, {n})"))
        matched = keyed.join(heads, keyed["_head"] == heads["prefix"]).select(
            "prefix", F.expr(f"substring(key, {n + 1})").alias("suffix"), "value"
        )
        found = matched if found is None else found.unionByName(matched)
    if found is None:
        return entries.sparkSession.createDataFrame([], "prefix string, suffix string, value int")
    return found


def longest_word(words: Column) -> Column:
    """``struct(word, position)`` of the longest non-null element; the first wins ties.

    Length counts code points; position is the 0-based index as stored.
    Null for a null, empty or all-null array.
    """
    ranked = F.transform(
        words,
        lambda w, i: F.when(
            w.isNotNull(), F.struct((-F.length(w)).alias("neg_len"), i.alias("position"), w.alias("word"))
        ),
    )
    best = F.array_min(F.filter(ranked, lambda x: x.isNotNull()))
    return F.when(best.isNotNull(), F.struct(best.getField("word").alias("word"), best.getField("position").alias("position")))


def longest_words(word_lists: DataFrame) -> DataFrame:
    """``row_id, word, position`` for every row with at least one non-null word."""
    best = word_lists.select("row_id", longest_word(F.col("words")).alias("b")).where(F.col("b").isNotNull())
    return best.select("row_id", F.col("b.word").alias("word"), F.col("b.position").cast("int").alias("position"))


def flatten_present(nested: Column) -> Column:
    """Concatenates the inner arrays in order, skipping null inner arrays."""
    return F.flatten(F.filter(nested, lambda x: x.isNotNull()))


def leading_run(numbers: Column, keep) -> tuple[Column, Column]:
    """Splits an array at its first element failing ``keep`` (a null fails): ``(run, rest)``."""
    failing = F.filter(
        F.transform(numbers, lambda x, i: F.when(x.isNull() | ~keep(x), i + 1)), lambda p: p.isNotNull()
    )
    cut = F.coalesce(F.array_min(failing), F.size(numbers) + 1)
    run = F.slice(numbers, 1, cut - 1)
    rest = F.slice(numbers, cut, F.greatest(F.size(numbers) - cut + 1, F.lit(0)))
    return run, rest


def array_transforms(word_lists: DataFrame) -> DataFrame:
    """One pass of array transformations over ``word_lists``.

    ``flat`` (nested lists concatenated), ``first3``, ``word_lengths`` and
    ``reversed_words`` (by code point), ``positive_prefix``/``rest`` (split at
    the first element that is not > 0), ``total`` (sum, nulls skipped, 0 when
    empty) and ``prepended`` (4 followed by the numbers).  A null input array
    gives null in every column made from it.
    """
    flat = flatten_present(F.col("nested"))
    numbers = F.col("numbers")
    run, rest = leading_run(numbers, lambda x: x > 0)
    total = F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")))
    return word_lists.select(
        "row_id",
        flat.alias("flat"),
        F.slice(flat, 1, 3).alias("first3"),
        F.transform("words", lambda w: F.length(w)).alias("word_lengths"),
        F.transform("words", lambda w: F.reverse(w)).alias("reversed_words"),
        F.when(numbers.isNotNull(), run).alias("positive_prefix"),
        F.when(numbers.isNotNull(), rest).alias("rest"),
        total.alias("total"),
        F.concat(F.array(F.lit(4)), numbers).alias("prepended"),
    )
