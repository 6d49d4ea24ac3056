"""Rule reviews agree with row-by-row models, also when one sensor's rows are divided between many ranges."""

from __future__ import annotations

import math
import random
from collections import Counter

from thermoscope.operators import rule_review
from thermoscope.operators.distribution import cumulative_counts, least_reaching
from thermoscope.operators.scan import KeySplits

from helpers import readings_df, sorted_rows, updates_df

NAN = float("nan")


def made_up_rows(n=1_500):
    """One sensor has most rows; temperatures and event times repeat; some rows come twice."""
    rng = random.Random(5)
    readings, updates = [], []
    for seq in range(n):
        sensor = rng.choice(["hot"] * 8 + ["a", "b", "quiet"])
        if rng.random() < 0.05 and sensor != "quiet":
            updates.append((seq, sensor, rng.choice([0.0, -0.0, 0.5, 1.0, 2.0, -1.0, NAN, 1e6])))
        else:
            readings.append((seq, sensor, rng.choice([7, 7, 7, seq, seq - 30]), rng.choice([NAN, *(x / 2 for x in range(9))])))
    updates.append((n, "silent", 1.0))
    return readings, updates


def jumps(readings, order):
    """Each reading's change from the one before it in ``order``."""
    last, found = {}, {}
    for r in sorted(readings, key=order):
        found[r[0]] = abs(r[3] - last.get(r[1], 0.0))
        last[r[1]] = r[3]
    return found


def inputs(spark, readings, updates):
    frames = readings_df(spark, readings + readings[::7]), updates_df(spark, updates + updates[::3])
    split = lambda *order: KeySplits.of(frames[0], ["sensor_id"], list(order), min_ranges=24)
    return *frames, split


def test_backtest(spark):
    readings, updates = made_up_rows()
    df, rules, split = inputs(spark, readings, updates)
    assert split("seq").longest > 10
    diffs = jumps(readings, lambda r: r[0])
    expected = []
    for sensor, threshold in {(s, "nan" if math.isnan(t) else t) for _, s, t in updates if t != 0}:
        own = [diffs[r[0]] for r in readings if r[1] == sensor]
        expected.append((sensor, float(threshold), len(own), sum(d > float(threshold) for d in own)))
    assert sorted_rows(rule_review.backtest_thresholds(df, rules, split("seq")).collect()) == sorted_rows(expected)


def test_disorder_audit(spark):
    readings, updates = made_up_rows()
    df, rules, split = inputs(spark, readings, updates)
    arrival, event = jumps(readings, lambda r: r[0]), jumps(readings, lambda r: (r[2], r[0]))
    expected = []
    for seq, sensor, ts, _ in readings:
        rule = max(((s, t) for s, own, t in updates if own == sensor and s < seq), default=(0, 0.0))[1]
        spurious, hidden = arrival[seq] > rule, event[seq] > rule
        if rule != 0 and spurious != hidden:
            expected.append((seq, sensor, ts, rule, arrival[seq], event[seq], "spurious" if spurious else "hidden"))
    found = rule_review.disorder_audit(df, rules, split("ts_ms", "seq"), split("seq"))
    assert expected and sorted_rows(found.collect()) == sorted_rows(expected)


def test_counts_and_percentiles_of_divided_keys(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot", "hot", "hot", "a"]), rng.randrange(-500, 500)) for _ in range(3_000)] + [("one", 4)]
    counts = cumulative_counts(spark.createDataFrame(rows, "key string, value long"), min_ranges=30)
    total = Counter(k for k, _ in rows)
    expected = {(k, v, sum(o == k and x <= v for o, x in rows), total[k]) for k, v in set(rows)}
    assert set(map(tuple, counts.collect())) == expected
    own = {k: sorted(v for o, v in rows if o == k) for k in total}
    least = lambda k, percent: own[k][max(0, -(-total[k] * percent // 100) - 1)]
    found = least_reaching(counts, low=0, median=50, p99=99, high=100).collect()
    assert set(map(tuple, found)) == {(k, total[k], least(k, 0), least(k, 50), least(k, 99), least(k, 100)) for k in total}


def test_no_rows(spark):
    df, rules, split = inputs(spark, [], [])
    assert rule_review.backtest_thresholds(df, rules, split("seq")).isEmpty()
    assert rule_review.disorder_audit(df, rules, split("ts_ms", "seq"), split("seq")).isEmpty()
    assert rule_review.propose_thresholds(df, split("seq")).isEmpty()
