"""Hand-derived examples of the job's rules: alerts, windows, lateness, counts and tables.

All readings, rules and names below are made up for the tests.
"""

from __future__ import annotations

import math

from thermoscope.config import Params
from thermoscope.operators import alerts, counts, tables, windows
from thermoscope.operators.event_time import assign_watermark, on_time, tag_late
from thermoscope.operators.scan import SeqRanges
from thermoscope.sinks.buffered import chunk_records
from thermoscope.sources import rule_table, schemas

from helpers import norm, readings_df, updates_df


def ranges(df, width=None):
    if width is None:
        return SeqRanges.of(df.select("seq"))
    r = SeqRanges.of(df.select("seq"))
    return SeqRanges(r.lo, r.hi, width, -(-(r.hi - r.lo + 1) // width))


def test_changing_rules(spark):
    # seq, id, reading or update, in arrival order.
    readings = readings_df(
        spark,
        [
            (0, "sensor_1", 1, 65.0),
            (2, "sensor_1", 2, 66.5),
            (3, "sensor_1", 3, 64.0),
            (5, "sensor_1", 5, 80.0),
            (7, "sensor_1", 7, 80.0),
            (9, "sensor_2", 9, 70.0),
        ],
    )
    updates = updates_df(spark, [(1, "sensor_1", 1.5), (4, "sensor_1", 0.0), (6, "sensor_1", -1.0), (8, "sensor_2", 1.5)])
    seqs = readings.select("seq").unionByName(updates.select("seq"))
    for width in (None, 1, 3):
        got = alerts.dynamic_threshold_alerts(readings, updates, ranges(seqs, width)).orderBy("seq").collect()
        assert [(r.seq, r.sensor_id, r.temperature, r.diff) for r in got] == [
            (3, "sensor_1", 64.0, 2.5),
            (7, "sensor_1", 80.0, 0.0),
            (9, "sensor_2", 70.0, 70.0),
        ]


def test_negative_zero_deletes_and_nan_never_alerts(spark):
    readings = readings_df(
        spark,
        [(1, "a", 1, 10.0), (3, "a", 3, 50.0), (5, "a", 5, float("nan")), (6, "a", 6, 99.0), (8, "a", 8, 1.0)],
    )
    updates = updates_df(spark, [(0, "a", 1.0), (2, "a", -0.0), (4, "a", 1.0), (7, "a", float("nan"))])
    seqs = readings.select("seq").unionByName(updates.select("seq"))
    got = alerts.dynamic_threshold_alerts(readings, updates, ranges(seqs)).orderBy("seq").collect()
    # seq 1: 10 > 1 alerts; seq 3: rule deleted; seq 5: NaN; seq 6: NaN last temperature; seq 8: NaN rule.
    assert [r.seq for r in got] == [1]


def test_static_rule_table(spark):
    readings = readings_df(spark, [(1, "sensor_1", 1, 1.0), (2, "sensor_9", 2, 50.0), (3, "sensor_1", 3, 2.6), (4, "sensor_1", 4, 4.0)])
    rules = rule_table(spark, [("sensor_1", 1.5)])
    got = alerts.static_threshold_alerts(readings, rules, ranges(readings)).orderBy("seq").collect()
    assert [(r.seq, r.diff) for r in got] == [(3, 1.6)]


def test_current_thresholds_last_write_wins(spark):
    updates = updates_df(
        spark,
        [(1, "a", 2.0), (2, "a", 0.0), (3, "b", 1.0), (4, "b", float("nan")), (5, "c", -3.0), (6, "c", -3.0), (7, "d", 1.0), (8, "d", -0.0)],
    )
    got = {r.sensor_id: r.threshold for r in alerts.current_thresholds(updates).collect()}
    assert set(got) == {"b", "c"}
    assert got["c"] == -3.0 and got["b"] != got["b"]


def test_rule_versions_spans(spark):
    updates = updates_df(spark, [(1, "a", 2.0), (2, "a", 2.0), (3, "a", 0.0), (9, "a", 5.0), (4, "b", 1.0)])
    got = sorted((r.sensor_id, r.from_seq, r.to_seq) for r in alerts.rule_versions(updates, ranges(updates, 2)).collect())
    assert got == [("a", 1, 2), ("a", 2, 3), ("a", 9, None), ("b", 4, None)]


def _window_fixture(spark):
    # sensor_4 sends five readings, then sensor_13 sends one.
    return readings_df(
        spark,
        [
            (1, "sensor_4", 1000, 10.0),
            (2, "sensor_4", 4000, 20.0),
            (3, "sensor_4", 5000, 10.0),
            (4, "sensor_4", 9999, 40.0),
            (5, "sensor_4", 10000, 5.0),
            (6, "sensor_13", 2000, 7.0),
        ],
    )


def test_window_aggregates(spark):
    df = _window_fixture(spark)
    avg = {(r.sensor_id, r.window_start_ms): r.avg_temperature for r in windows.window_avg(df).collect()}
    assert avg == {("sensor_4", 0): 20.0, ("sensor_4", 10000): 5.0, ("sensor_13", 0): 7.0}
    low = {(r.sensor_id, r.window_start_ms): (r.seq, r.ts_ms) for r in windows.window_min_reading(df).collect()}
    assert low[("sensor_4", 0)] == (1, 1000)
    pm = {(r.sensor_id, r.window_start_ms): (r.ts_ms, r.pairwise_mean) for r in windows.window_pairwise_mean(df).collect()}
    assert pm[("sensor_4", 0)] == (1000, 26.25)
    off = {(r.sensor_id, r.window_start_ms): r["count"] for r in windows.window_count(df, offset_ms=5000).collect()}
    assert off == {("sensor_4", -5000): 2, ("sensor_4", 5000): 3, ("sensor_13", -5000): 1}
    everyone = {r.window_start_ms: r["count"] for r in windows.window_count(df, per_sensor=False).collect()}
    assert everyone == {0: 5, 10000: 1}


def test_window_join_pairs(spark):
    pairs = windows.window_join(_window_fixture(spark), "sensor_4").collect()
    got = sorted((r.left_temperature, r.right_temperature) for r in pairs)
    assert got == [(20.0, 10.0), (20.0, 10.0), (40.0, 10.0), (40.0, 10.0), (40.0, 20.0)]


def test_only_closed_windows_make_late(spark):
    # One sensor, temperature = event time in seconds, in four arrival groups.
    p = Params()
    rows = [(1, "k", 101_000, 101.0), (2, "k", 135_000, 135.0), (3, "k", 136_000, 136.0), (4, "k", 105_000, 105.0), (5, "k", 112_000, 112.0), (6, "k", 300_000, 300.0)]
    df = readings_df(spark, rows)
    tagged = tag_late(assign_watermark(df, ranges(df, 2), p), p)
    late = {r.seq: r.late for r in tagged.collect()}
    assert late == {1: False, 2: False, 3: False, 4: True, 5: False, 6: False}
    avg = sorted(r.avg_temperature for r in windows.window_avg(on_time(tagged)).collect())
    assert avg == [101.0, 112.0, 135.5, 300.0]


def test_pairwise_mean_folds_every_reading(spark):
    """Far more readings than a double can tell apart by weight, in several runs of arrival places."""
    temps = [20.0 + i % 7 for i in range(3000)]
    cases = {"plain": temps, "nan": [math.nan, *temps], "inf": [*temps[:5], math.inf, *temps], "huge": [1e300, *temps[:900]]}
    rows = [(i * 50, name, 1_000, t) for name, ts in cases.items() for i, t in enumerate(ts)]
    got = {r.sensor_id: r.pairwise_mean for r in windows.window_pairwise_mean(readings_df(spark, rows)).collect()}
    for name, ts in cases.items():
        value = ts[0]
        for t in ts[1:]:
            value = (value + t) / 2
        assert norm(got[name]) == norm(value)


def test_pairwise_mean_of_dense_window(spark):
    # One made-up sensor with 400 readings in one window, a third of them replayed.
    temps = [float((i * 37) % 101) / 7.0 for i in range(400)]
    df = readings_df(spark, [(i, "s", 1000 + i, t) for i, t in enumerate(temps)])
    expected = temps[0]
    for t in temps[1:]:
        expected = (expected + t) / 2
    got = windows.window_pairwise_mean(df.unionByName(df.where("seq % 3 = 0"))).collect()
    assert len(got) == 1 and got[0].ts_ms == 1000
    assert got[0].pairwise_mean == expected


def test_count_windows(spark):
    values = spark.createDataFrame(
        [(1, 1, 1, 0), (2, 1, 5, 0), (3, 1, 7, 0), (4, 1, 4, 0), (5, 1, 3, 0), (6, 1, 9, 0), (7, 2, -3, 0), (8, 2, -4, 0), (9, 2, 10, 0)],
        schemas.KEYED_VALUES,
    )
    got = sorted((r.key, r.avg) for r in counts.count_window_avg(values, ranges(values, 2)).collect())
    assert got == [(1, 3), (1, 5), (1, 6), (2, -3)]


def test_count_window_overflow_wraps(spark):
    big = (1 << 63) - 1
    values = spark.createDataFrame([(1, 1, big, 0), (2, 1, 1, 0), (3, 1, -7, 0), (4, 1, 0, 0)], schemas.KEYED_VALUES)
    got = sorted((r.seq, r.avg) for r in counts.count_window_avg(values, ranges(values)).collect())
    # big + 1 wraps to the smallest long; halving truncates toward zero.
    assert got == [(2, -(1 << 62)), (4, -3)]


def test_count_window_expiry(spark):
    values = spark.createDataFrame([(1, 1, 1, 0), (2, 1, 5, 1000), (3, 1, 7, 1500), (4, 1, 9, 1600)], schemas.KEYED_VALUES)
    got = [(r.key, r.avg) for r in counts.count_window_avg_expiring(values, ranges(values, 1)).collect()]
    assert got == [(1, 6)]


def test_timeout_counts(spark):
    p = Params(watermark_delay_ms=20_000, timeout_ms=600)
    df = readings_df(spark, [(1, "a", 0, 1.0), (2, "a", 1000, 1.0), (3, "b", 30000, 1.0), (4, "a", 31000, 1.0)])
    tagged = assign_watermark(df, ranges(df), p)
    got = sorted((r.sensor_id, r["count"], r.fire_ms) for r in counts.timeout_counts(tagged, ranges(df), p).collect())
    assert got == [("a", 2, 1600), ("a", 3, 31600), ("b", 1, 30600)]


def test_buffered_sink_chunks(spark):
    recs = spark.createDataFrame([(i, 0, f"w{i}", i) for i in range(7)], schemas.SINK_RECORDS)
    got = sorted((r.seq, r.chunk, r.flushed) for r in chunk_records(recs, ranges(recs, 2), threshold=3).collect())
    assert got == [(0, 0, True), (1, 0, True), (2, 0, True), (3, 1, True), (4, 1, True), (5, 1, True), (6, 2, False)]
    every = chunk_records(recs, ranges(recs), threshold=0).collect()
    assert all(r.flushed for r in every) and sorted(r.chunk for r in every) == list(range(7))


def test_sort_ignore_case(spark):
    people = spark.createDataFrame(
        [(1, "Larry", "Wall", 1), (2, "Anders", "Hejlsberg", 2), (3, "Guido", "zan Rossum", 3), (4, "Alan", "kay", 4), (5, "Yukihiro", "Matsumoto", 5), (6, "alan", "KAY", 6), (7, None, None, 7)],
        schemas.PEOPLE,
    )
    got = [r.person_id for r in tables.sort_ignore_case(people, partitions=3).orderBy("position").collect()]
    assert got == [7, 2, 6, 4, 5, 1, 3]


def test_prefix_lookup(spark):
    entries = spark.createDataFrame([("hello", 5), ("hi", 2), ("he", None), ("", 1), ("Hello", 3)], schemas.ENTRIES)
    he = sorted((r.suffix, r.value) for r in tables.prefix_lookup(entries, "he").collect())
    assert he == [("", None), ("llo", 5)]
    assert tables.prefix_lookup(entries, "x").count() == 0
    assert tables.prefix_lookup(entries, "").count() == 5


def test_array_transforms(spark):
    rows = [
        (1, ["the", "quick", "brown", "fox"], [1, 2, 3, -4, 5], [[1, 2], [3, 4]]),
        (2, None, None, None),
        (3, ["", None, "héllo"], [], [None, [], [7]]),
        (4, [], [None, 3], []),
    ]
    df = spark.createDataFrame(rows, schemas.WORD_LISTS)
    got = {r.row_id: r for r in tables.array_transforms(df).collect()}
    r1 = got[1]
    assert r1.flat == [1, 2, 3, 4] and r1.first3 == [1, 2, 3]
    assert r1.word_lengths == [3, 5, 5, 3] and r1.reversed_words == ["eht", "kciuq", "nworb", "xof"]
    assert r1.positive_prefix == [1, 2, 3] and r1.rest == [-4, 5] and r1.total == 7 and r1.prepended == [4, 1, 2, 3, -4, 5]
    r2 = got[2]
    assert all(getattr(r2, c) is None for c in ["flat", "first3", "word_lengths", "reversed_words", "positive_prefix", "rest", "total", "prepended"])
    r3 = got[3]
    assert r3.flat == [7] and r3.word_lengths == [0, None, 5] and r3.reversed_words == ["", None, "olléh"]
    assert r3.positive_prefix == [] and r3.rest == [] and r3.total == 0 and r3.prepended == [4]
    r4 = got[4]
    assert r4.positive_prefix == [] and r4.rest == [None, 3] and r4.total == 3


def test_longest_word(spark):
    df = spark.createDataFrame(
        [(1, ["the", "quick", "brown", "fox"], None, None), (2, [None, "", None], None, None), (3, [None], None, None), (4, [], None, None), (5, None, None, None), (6, ["ab", None, "cd", "éé"], None, None)],
        schemas.WORD_LISTS,
    )
    got = {r.row_id: (r.word, r.position) for r in tables.longest_words(df).collect()}
    assert got == {1: ("quick", 1), 2: ("", 1), 6: ("ab", 0)}


def test_prefix_lookup_table_matches_brute_force(spark, data_dir):
    import os

    from thermoscope.sources import read_entries

    entries = read_entries(spark, os.path.join(data_dir, "odd"))
    prefixes = ["", "ath", "athathlonis", "z", "Z", "zim_", " ", "nomatch", "ath"]
    table = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    got = sorted((r.prefix, r.suffix, r.value) for r in tables.prefix_lookup_table(entries, table).collect())
    rows = entries.collect()
    expected = sorted((p, r.key[len(p):], r.value) for p in set(prefixes) for r in rows if r.key.startswith(p))
    assert got == expected
