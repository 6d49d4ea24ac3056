"""The range-split running scans agree with a row-by-row model, whatever the split."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoscope.operators.scan import LAG, LAST, LEAD, MAX, SUM, TOTAL, KeySplits, Scan, SeqRanges, prefix_scan

ROW = st.tuples(
    st.sampled_from(["a", "b", "hot"]),
    st.one_of(st.none(), st.integers(-50, 50)),
)


def model(rows):
    """Row-by-row: per key in seq order, copies counted once."""
    seen = {}
    for seq, key, v in rows:
        seen.setdefault(seq, (key, v))
    by_key = defaultdict(list)
    for seq in sorted(seen):
        key, v = seen[seq]
        by_key[key].append((seq, v))
    out = {}
    for key, items in by_key.items():
        last = None
        best = None
        for i, (seq, v) in enumerate(items):
            prev_v = items[i - 1][1] if i else -999
            next_v = items[i + 1][1] if i + 1 < len(items) else -999
            out[seq] = (prev_v, next_v, last, best, i, len(items))
            if v is not None:
                last = v
                best = v if best is None else max(best, v)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40), width=st.integers(1, 9), copies=st.lists(st.integers(0, 39), max_size=5))
def test_prefix_scan_matches_model(spark, rows, width, copies):
    data = [(i * 3 - 20, k, v) for i, (k, v) in enumerate(rows)]
    data += [data[c] for c in copies if c < len(data)]
    df = spark.createDataFrame(data, "seq long, key string, v long")
    lo = min(d[0] for d in data)
    hi = max(d[0] for d in data)
    ranges = SeqRanges(lo, hi, width, -(-(hi - lo + 1) // width))
    got = prefix_scan(df, ["key"], "seq", ranges, scans(), dedup=True)
    assert by_seq(got) == model(data)


def scans():
    return [
        Scan("prev", LAG, F.col("v"), default=-999),
        Scan("next", LEAD, F.col("v"), default=-999),
        Scan("last", LAST, F.col("v")),
        Scan("best", MAX, F.col("v")),
        Scan("n", SUM, F.lit(1)),
        Scan("total", TOTAL, F.lit(1)),
    ]


def by_seq(scanned):
    return {r.seq: (r.prev, r.next, r.last, r.best, r.n, r.total) for r in scanned.collect()}


def keyed_rows(rng, n):
    """Half of the rows belong to one key; some occur twice."""
    rows = [(i * 3 - 20, "hot" if rng.random() < 0.5 else f"k{rng.randrange(30)}", rng.choice([None, *range(9)])) for i in range(n)]
    return rows + rows[: n // 20]


def test_ranges_are_summed_up_without_a_sort(spark):
    df = spark.createDataFrame([(i, "a", i) for i in range(20)], "seq long, key string, v long")
    plan = prefix_scan(df, ["key"], "seq", SeqRanges(0, 19, 5, 5), scans())._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_busy_keys_are_divided(spark):
    data = keyed_rows(random.Random(1), 2_000)
    df = spark.createDataFrame(data, "seq long, key string, v long")
    splits = KeySplits.of(df, ["key"], ["seq"], min_ranges=20)
    chunks = splits.place(df, ["seq"]).groupBy("key", "_seq_range").count().collect()
    assert {c["key"] for c in chunks if c["_seq_range"] is not None} == {"hot"}
    assert 8 <= sum(c["key"] == "hot" for c in chunks) <= 15 and max(c["count"] for c in chunks) < 250
    assert by_seq(prefix_scan(df, ["key"], "seq", splits, scans(), dedup=True)) == model(data)
    whole = KeySplits.of(df, ["key"], ["seq"], min_ranges=1)
    assert whole.longest == 0
    assert by_seq(prefix_scan(df, ["key"], "seq", whole, scans(), dedup=True)) == model(data)


def test_split_points_take_one_pass_for_the_sample(spark):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda seq: read.add(1) or True, "boolean").asNondeterministic()
    df = spark.createDataFrame(keyed_rows(random.Random(3), 500), "seq long, key string, v long")
    n, watched = df.count(), df.where(seen("seq"))
    known = KeySplits.of(watched, ["key"], ["seq"], min_ranges=10, row_count=n)
    assert read.value == n
    counted = KeySplits.of(watched, ["key"], ["seq"], min_ranges=10)
    assert read.value == 3 * n
    assert known.table.collect() == counted.table.collect() != []


def test_order_of_two_columns(spark):
    """Most rows share one first value, so only the second one can divide them."""
    rng = random.Random(2)
    data = keyed_rows(rng, 1_000)
    time = {seq: rng.choice([-5, 7, 7, 7, 7, 12]) for seq, _, _ in data}
    df = spark.createDataFrame([(time[s], s, k, v) for s, k, v in data], "ts long, seq long, key string, v long")
    splits = KeySplits.of(df, ["key"], ["ts", "seq"], min_ranges=20)
    assert splits.longest > 5
    place = {s: i for i, s in enumerate(sorted(time, key=lambda s: (time[s], s)))}
    expected = model([(place[s], k, v) for s, k, v in data])
    got = by_seq(prefix_scan(df, ["key"], ["ts", "seq"], splits, scans(), dedup=True))
    assert {place[s]: row for s, row in got.items()} == expected


def test_global_scan_and_ranges_cover_extremes(spark):
    big = (1 << 63) - 1
    df = spark.createDataFrame([(-big - 1, 5), (0, 9), (big, 1)], "seq long, ts long")
    r = SeqRanges.of(df, min_ranges=3)
    got = {row.seq: row.m for row in prefix_scan(df, [], "seq", r, [Scan("m", MAX, F.col("ts"))]).collect()}
    assert got == {-big - 1: None, 0: 5, big: 9}


def test_ranges_are_even_to_the_ends(spark):
    df = spark.range(1_000_000).withColumnRenamed("id", "seq")
    r = SeqRanges.of(df, rows_per_range=500)
    assert df.groupBy(r.column("seq")).count().agg({"count": "max"}).first()[0] <= 1_000


def test_outlying_seq_values_do_not_crowd_one_range(spark):
    # 10,000 made-up arrivals 1..10000 plus two far-off outliers.
    rows = [(i,) for i in range(1, 10_001)] + [(-(1 << 62),), (1 << 62,)]
    df = spark.createDataFrame(rows, "seq long")
    r = SeqRanges.of(df, min_ranges=20)
    used = df.select(r.column("seq").alias("range")).groupBy("range").count().collect()
    biggest = max(row["count"] for row in used)
    assert len(used) >= 15 and biggest < 2_000
