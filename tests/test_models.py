"""Stateful operators against row-by-row models, on random small inputs with odd values.

Inputs are generated: made-up sensors, readings, rules and keyed values.
Every case is also run with several splits of the arrival order into
ranges, which must not change the result.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from thermoscope.config import Params
from thermoscope.operators import alerts, counts
from thermoscope.operators.event_time import assign_watermark
from thermoscope.operators.scan import SeqRanges
from thermoscope.sources import schemas

# Each example runs Spark jobs, so examples are few and failures are reported unshrunk.
SETTINGS = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)

TEMPS = st.one_of(st.sampled_from([0.0, -0.0, 1.5, 65.0, -127.0, 85.0, float("nan")]), st.floats(-50, 120, allow_nan=False))
RULES = st.one_of(st.sampled_from([0.0, -0.0, -1.0, 1.5, float("nan"), 1e6]), st.floats(0.1, 30))
EVENT = st.one_of(
    st.tuples(st.just("r"), st.sampled_from(["a", "b", "c"]), TEMPS),
    st.tuples(st.just("u"), st.sampled_from(["a", "b", "c", "d"]), RULES),
)


def _ranges(spark, seqs, width):
    lo, hi = min(seqs), max(seqs)
    return SeqRanges(lo, hi, width, -(-(hi - lo + 1) // width))


def alert_model(events):
    last, rule, out = {}, {}, []
    for seq, kind, sensor, value in events:
        if kind == "u":
            if value == 0.0:
                rule.pop(sensor, None)
            else:
                rule[sensor] = value
            continue
        prev = last.get(sensor, 0.0)
        diff = abs(value - prev)
        if sensor in rule and not math.isnan(diff) and diff > rule[sensor]:
            out.append((seq, sensor))
        last[sensor] = value
    return sorted(out)


@SETTINGS
@given(events=st.lists(EVENT, min_size=1, max_size=30), width=st.integers(1, 7), replay=st.lists(st.integers(0, 29), max_size=4))
def test_changing_rule_alerts(spark, events, width, replay):
    seqd = [(i * 2 + 1, k, s, v) for i, (k, s, v) in enumerate(events)]
    readings = [(q, s, q * 100, v) for q, k, s, v in seqd if k == "r"]
    updates = [(q, s, v) for q, k, s, v in seqd if k == "u"]
    readings += [readings[i] for i in replay if i < len(readings)]
    r = spark.createDataFrame(readings, schemas.READINGS)
    u = spark.createDataFrame(updates, schemas.THRESHOLD_UPDATES)
    got = alerts.dynamic_threshold_alerts(r, u, _ranges(spark, [q for q, *_ in seqd], width))
    assert sorted((x.seq, x.sensor_id) for x in got.collect()) == alert_model(seqd)


def count_model(rows, ttl):
    waiting, out = {}, []
    for seq, key, value, clock in sorted(rows):
        w = waiting.get(key)
        if w is not None and clock - w[1] < ttl:
            s = (w[0] + value + (1 << 63)) % (1 << 64) - (1 << 63)
            out.append((key, seq, s // 2 if s >= 0 else -((-s) // 2)))
            waiting.pop(key)
        else:
            waiting[key] = (value, clock)
    return sorted(out)


@SETTINGS
@given(
    steps=st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from([-7, 3, 10, (1 << 62) + 5, -(1 << 63)]), st.integers(0, 1500)), min_size=1, max_size=30),
    width=st.integers(1, 9),
)
def test_expiring_count_windows(spark, steps, width):
    rows, clock = [], 0
    for i, (key, value, gap) in enumerate(steps):
        clock += gap
        rows.append((i, key, value, clock))
    df = spark.createDataFrame(rows, schemas.KEYED_VALUES)
    got = counts.count_window_avg_expiring(df, _ranges(spark, [r[0] for r in rows], width), Params(ttl_ms=1000))
    assert sorted((x.key, x.seq, x.avg) for x in got.collect()) == count_model(rows, 1000)


def timeout_model(rows, delay, timeout):
    """A row-by-row timer model.

    Each reading sets its sensor's count and last time and registers a timer
    at time + timeout (one timer per sensor and time).  Timers fire when the
    watermark advances past them, before the next reading is handled, and
    emit only if they still match the sensor's last time.  End of input
    fires the rest.
    """
    state, timers, out = {}, set(), []
    max_ts, wm_prev = None, None

    def fire_upto(wm):
        nonlocal timers
        for fire, s in sorted(t for t in timers if t[0] <= wm):
            if state[s][1] + timeout == fire:
                out.append((s, state[s][0], fire))
        timers = {t for t in timers if t[0] > wm}

    for seq, sensor, ts in rows:
        wm = None if max_ts is None else max_ts - delay - 1
        if wm is not None and (wm_prev is None or wm > wm_prev):
            fire_upto(wm)
            wm_prev = wm
        count = state.get(sensor, (0, 0))[0] + 1
        state[sensor] = (count, ts)
        timers.add((ts + timeout, sensor))
        max_ts = ts if max_ts is None else max(max_ts, ts)
    fire_upto(float("inf"))
    return sorted(out)


@SETTINGS
@given(
    steps=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-2000, 6000)), min_size=1, max_size=25),
    width=st.integers(1, 9),
)
def test_timeout_counts(spark, steps, width):
    p = Params(watermark_delay_ms=1000, timeout_ms=600)
    rows, clock = [], 10_000
    for i, (sensor, jump) in enumerate(steps):
        clock += jump
        rows.append((i, sensor, clock))
    df = spark.createDataFrame([(q, s, t, 1.0) for q, s, t in rows], schemas.READINGS)
    ranges = _ranges(spark, [r[0] for r in rows], width)
    got = counts.timeout_counts(assign_watermark(df, ranges, p), ranges, p)
    assert sorted((x.sensor_id, x["count"], x.fire_ms) for x in got.collect()) == timeout_model(rows, p.watermark_delay_ms, p.timeout_ms)


def sink_model(rows, threshold):
    n = max(1, threshold)
    seen, per_shard = {}, {}
    for seq, shard, key, value in rows:
        seen.setdefault(seq, (shard, key, value))
    for seq in sorted(seen):
        per_shard.setdefault(seen[seq][0], []).append(seq)
    out = []
    for shard, seqs in per_shard.items():
        complete = len(seqs) // n
        for i, seq in enumerate(seqs):
            _, key, value = seen[seq]
            out.append((shard, seq, key, value, i // n, i // n < complete))
    return sorted(out, key=repr)


@SETTINGS
@given(
    shards=st.lists(st.sampled_from([0, 0, 0, 1, 2]), min_size=1, max_size=30),
    threshold=st.sampled_from([-1, 0, 1, 3, 7]),
    width=st.integers(1, 9),
    replay=st.lists(st.integers(0, 29), max_size=4),
)
def test_buffered_sink_chunks(spark, shards, threshold, width, replay):
    from thermoscope.sinks.buffered import chunk_records

    rows = [(i * 3, shard, None if i % 5 == 0 else f"w{i}", None if i % 7 == 0 else i) for i, shard in enumerate(shards)]
    rows += [rows[i] for i in replay if i < len(rows)]
    df = spark.createDataFrame(rows, schemas.SINK_RECORDS)
    got = chunk_records(df, _ranges(spark, [r[0] for r in rows], width), threshold)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sink_model(rows, threshold)
