"""The streaming sensor job equals the batch queries, across micro-batches, replays and a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.plans import alerts, streams
from thermoscope.plans.common import tagged_readings
from thermoscope.streaming.sensor_job import run_sensor_stream_job

from helpers import assert_same_as_sql, duck, readings_df, sorted_rows


def _split(table, bounds):
    seq = table.column("seq")
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = pc.and_(pc.greater_equal(seq, lo), pc.less(seq, hi))
        parts.append(table.filter(mask))
    return parts


def _write(folder, name, table, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_stream_with_replay_and_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    readings = pq.read_table(os.path.join(root, "readings.parquet"))
    updates = pq.read_table(os.path.join(root, "threshold_updates.parquet"))
    seqs = sorted(set(readings.column("seq").to_pylist()) | set(updates.column("seq").to_pylist()))
    n = len(seqs)
    bounds = [seqs[0], seqs[n // 4], seqs[n // 2], seqs[3 * n // 4], seqs[-1] + 1]
    r_parts, u_parts = _split(readings, bounds), _split(updates, bounds)
    src_r, src_u = os.path.join(scratch, "src_readings"), os.path.join(scratch, "src_updates")
    # Arrival order: batches 0 and 1, then a source restart re-delivers batch 0, then 2 and 3.
    order = [("p0", 0), ("p1", 1), ("replay0", 0), ("p2", 2), ("p3", 3)]
    out = os.path.join(scratch, "job")
    for i, (name, part) in enumerate(order[:3]):
        _write(src_r, f"{i:02d}_{name}.parquet", r_parts[part], 1_000_000 + i)
        _write(src_u, f"{i:02d}_{name}.parquet", u_parts[part], 1_000_000 + i)
    run_sensor_stream_job(spark, src_r, src_u, out, max_files_per_trigger=1, end_of_input=False)
    for i, (name, part) in enumerate(order[3:], start=3):
        _write(src_r, f"{i:02d}_{name}.parquet", r_parts[part], 1_000_000 + i)
        _write(src_u, f"{i:02d}_{name}.parquet", u_parts[part], 1_000_000 + i)
    job = run_sensor_stream_job(spark, src_r, src_u, out, max_files_per_trigger=1)

    con = duck(root)
    assert_same_as_sql(job.alerts().select("seq", "sensor_id", "temperature", "diff"), con, streams.TEMPERATURE_ALERT_ROWS_SQL)
    assert sorted_rows(job.alerts().select("seq", "line").collect()) == sorted_rows(
        alerts.dynamic_alerts(spark, root).select("seq", "line").collect()
    )
    assert_same_as_sql(job.windows(), con, streams.WINDOW_AVERAGE_JOB_SQL)
    assert_same_as_sql(job.machine(), con, streams.MACHINE_SIDE_OUTPUT_JOB_SQL)
    assert job.main_output().count() == 0
    late = tagged_readings(spark, root).where("late").select("seq")
    assert sorted_rows(job.late().select("seq").collect()) == sorted_rows(late.collect())


def test_single_batch_jobs_match_batch_queries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duck(root)
    assert_same_as_sql(streams.window_average_job(spark, root), con, streams.WINDOW_AVERAGE_JOB_SQL)
    combined = streams.sensor_stream_job(spark, root)
    late = tagged_readings(spark, root).where("late").select("seq").collect()
    expected = {("LATE", None, r.seq) for r in late}
    expected |= {("alerts", None, r[0]) for r in con.sql(f"SELECT seq FROM ({streams.TEMPERATURE_ALERT_ROWS_SQL})").fetchall()}
    expected |= {("MACHINE", None, r[0]) for r in con.sql(f"SELECT seq FROM ({streams.MACHINE_SIDE_OUTPUT_JOB_SQL})").fetchall()}
    expected |= {("windows", *r) for r in con.sql(f"SELECT sensor_id, window_start_ms FROM ({streams.WINDOW_AVERAGE_JOB_SQL})").fetchall()}
    rows = combined.collect()
    got = {(r.output, r.sensor_id if r.output == "windows" else None, r.window_start_ms if r.output == "windows" else r.seq) for r in rows}
    assert got == expected and len(rows) == len(expected)


def test_inputs_that_advance_unevenly_and_a_resumed_job(spark, data_dir, scratch):
    """One input comes whole at first and the other in two runs, each of which ends its input."""
    root = os.path.join(data_dir, "sf0.001")
    con = duck(root)
    for split in ("readings", "threshold_updates"):
        out, folders = os.path.join(scratch, split), {}
        for run in range(2):
            for name in ("readings", "threshold_updates"):
                table = pq.read_table(os.path.join(root, f"{name}.parquet"))
                seqs = sorted(set(table.column("seq").to_pylist()))
                parts = _split(table, [seqs[0], seqs[len(seqs) // 2], seqs[-1] + 1]) if name == split else [table]
                folders[name] = os.path.join(scratch, f"{split}_{name}")
                if run < len(parts):
                    _write(folders[name], f"{run}.parquet", parts[run], 3_000_000 + run)
            job = run_sensor_stream_job(spark, folders["readings"], folders["threshold_updates"], out, branches=("alerts", "windows"))
        assert_same_as_sql(job.alerts().select("seq", "sensor_id", "temperature", "diff"), con, streams.TEMPERATURE_ALERT_ROWS_SQL)
        assert_same_as_sql(job.windows(), con, streams.WINDOW_AVERAGE_JOB_SQL)


def test_output_folders_read_plainly_after_a_resumed_end(spark, data_dir, scratch):
    """Each of two runs ends its input; whoever reads the folders sees every row once."""
    from thermoscope.streaming.keyed_jobs import run_timeout_count_job

    root = os.path.join(data_dir, "sf0.001")
    folders = {}
    for run in range(2):
        for name in ("readings", "threshold_updates"):
            table = pq.read_table(os.path.join(root, f"{name}.parquet"))
            middle = sorted(pq.read_table(os.path.join(root, "readings.parquet")).column("seq").to_pylist())[9_000 // 4]
            folders[name] = os.path.join(scratch, name)
            _write(folders[name], f"{run}.parquet", _split(table, [-1, middle, 1 << 62])[run], 5_000_000 + run)
        for _ in range(2):  # the second time there is nothing new
            job = run_sensor_stream_job(spark, folders["readings"], folders["threshold_updates"], os.path.join(scratch, "job"), branches=("alerts", "windows"))
            timeouts = run_timeout_count_job(spark, folders["readings"], os.path.join(scratch, "timeouts"))
    plain = lambda folder, fmt="parquet": sorted_rows(spark.read.format(fmt).load(os.path.join(scratch, folder)).drop("batch").collect())
    assert plain("job/alerts") == sorted_rows(job.alerts().collect()) and len(plain("job/alerts")) > 0
    assert plain("job/alert_lines", "text") == sorted_rows(job.alerts().select("line").collect())
    assert plain("job/windows") == sorted_rows(job.windows().collect())
    assert_same_as_sql(job.alerts().select("seq", "sensor_id", "temperature", "diff"), duck(root), streams.TEMPERATURE_ALERT_ROWS_SQL)
    assert_same_as_sql(job.windows(), duck(root), streams.WINDOW_AVERAGE_JOB_SQL)
    assert plain("timeouts/timeouts") == sorted_rows(timeouts.timeouts().collect())
    assert plain("timeouts/lines", "text") == sorted_rows(timeouts.lines().collect())


def test_handover_from_history_to_stream(spark, data_dir, scratch):
    """History ends at one place, and the stream delivers rows from before it again."""
    from thermoscope.sources import read_readings, read_threshold_updates, valid_readings, valid_updates
    from thermoscope.streaming.history import write_alert_history

    root = os.path.join(data_dir, "sf0.001")
    history = os.path.join(scratch, "history")
    inputs = valid_readings(read_readings(spark, root)), valid_updates(read_threshold_updates(spark, root))
    seqs = sorted(r.seq for r in inputs[0].select("seq").union(inputs[1].select("seq")).distinct().collect())
    last, again = seqs[len(seqs) // 2], seqs[len(seqs) // 3]
    write_alert_history(*inputs, history, last)
    bounds = [again, seqs[3 * len(seqs) // 4], seqs[-1] + 1]
    for name in ("readings", "threshold_updates"):
        for i, part in enumerate(_split(pq.read_table(os.path.join(root, f"{name}.parquet")), bounds)):
            _write(os.path.join(scratch, name), f"{i}.parquet", part, 6_000_000 + i)
    job = run_sensor_stream_job(
        spark, os.path.join(scratch, "readings"), os.path.join(scratch, "threshold_updates"), os.path.join(scratch, "job"),
        branches=("alerts",), max_files_per_trigger=1, history=history,
    )
    later = f"SELECT * FROM ({streams.TEMPERATURE_ALERT_ROWS_SQL}) WHERE seq > {last}"
    assert assert_same_as_sql(job.alerts().select("seq", "sensor_id", "temperature", "diff"), duck(root), later) > 0


def test_the_first_micro_batch_is_read_once(spark, scratch):
    """A backlog is read by the write alone; a later batch is also measured, and copies of earlier rows are left out."""
    from thermoscope.sources import schemas
    from thermoscope.streaming.micro_batch import MicroBatchJob

    job, read = MicroBatchJob(spark, scratch), spark.sparkContext.accumulator(0)
    seen = F.udf(lambda seq: read.add(1) or True, "boolean").asNondeterministic()
    batch = lambda *seqs: readings_df(spark, [(s, "a", None if s % 2 else s, float(s)) for s in seqs]).where(seen("seq"))
    land = lambda rows, i: sorted(r.seq for r in job.land(rows, "readings", schemas.READINGS, i).collect())
    assert land(batch(3, 1, 2, 2), 0) == [1, 2, 3]
    assert read.value == 4
    assert land(batch(), 1) == []
    assert land(batch(2, 3, 4, 5), 2) == [4, 5]
    assert land(batch(1, 5), 3) == []
    assert job.reached("readings", 3) == 5


def test_a_timed_stop_leaves_windows_open(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    source, out = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    _write(source, "0.parquet", pq.read_table(os.path.join(root, "readings.parquet")), 4_000_000)
    job = run_sensor_stream_job(spark, source, None, out, branches=("windows",), trigger_interval="1 second", timeout_s=20)
    stopped = job.windows().count()
    resumed = run_sensor_stream_job(spark, source, None, out, branches=("windows",))
    assert 0 < stopped < resumed.windows().count()
    assert_same_as_sql(resumed.windows(), duck(root), streams.WINDOW_AVERAGE_JOB_SQL)


def _split_write(table, folder, parts=4, replay_of=0):
    """Writes ``table`` as arrival-order files, re-delivering part ``replay_of`` after part 1."""
    seqs = sorted(set(table.column("seq").to_pylist()))
    n = len(seqs)
    bounds = [seqs[0]] + [seqs[n * k // parts] for k in range(1, parts)] + [seqs[-1] + 1]
    chunks = _split(table, bounds)
    order = [0, 1, replay_of] + list(range(2, parts))
    files = []
    for i, part in enumerate(order):
        files.append((f"{i:02d}.parquet", chunks[part], 2_000_000 + i))
    return files


def _run_in_two_steps(spark, scratch, table, runner, first=3):
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "job")
    files = _split_write(table, src)
    for name, part, mtime in files[:first]:
        _write(src, name, part, mtime)
    runner(src, out, max_files_per_trigger=1, end_of_input=False)
    for name, part, mtime in files[first:]:
        _write(src, name, part, mtime)
    return runner(src, out, max_files_per_trigger=1)


def test_count_window_stream_restart(spark, data_dir, scratch):
    from thermoscope.plans import counts
    from thermoscope.streaming.keyed_jobs import run_count_window_job

    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "keyed_values.parquet"))
    job = _run_in_two_steps(spark, scratch, table, lambda s, o, **kw: run_count_window_job(spark, s, o, **kw))
    assert_same_as_sql(job.averages(), duck(root), counts.COUNT_WINDOW_AVG_EXPIRING_SQL)


def test_timeout_stream_restart(spark, data_dir, scratch):
    from thermoscope.plans import jobs
    from thermoscope.streaming.keyed_jobs import run_timeout_count_job

    root = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    job = _run_in_two_steps(spark, scratch, table, lambda s, o, **kw: run_timeout_count_job(spark, s, o, **kw))
    assert_same_as_sql(job.timeouts(), duck(root), jobs.TIMEOUT_COUNT_JOB_SQL)
    assert sorted(r.value for r in job.lines().collect()) == sorted(f"({r.sensor_id},{r['count']})" for r in job.timeouts().collect())


def test_timeout_stream_decides_each_increment_once(spark, data_dir, scratch, monkeypatch):
    """What fires and what waits are both read from one kept result; neither goes through the readings again."""
    from thermoscope.plans import jobs
    from thermoscope.streaming import keyed_jobs, state

    plans = {}

    def noted(name, write):
        def wrapped(*args):
            df = next(a for a in args if isinstance(a, DataFrame))
            plans.setdefault(name(*args), df._jdf.queryExecution().optimizedPlan().toString())
            return write(*args)

        return wrapped

    monkeypatch.setattr(keyed_jobs.TimeoutCountStreamJob, "_emit", noted(lambda *a: "fired", keyed_jobs.TimeoutCountStreamJob._emit))
    monkeypatch.setattr(state.VersionedState, "write", noted(lambda s, *a: os.path.basename(s.root), state.VersionedState.write))
    root = os.path.join(data_dir, "sf0.001")
    job = keyed_jobs.run_timeout_count_job(spark, os.path.join(root, "readings.parquet"), scratch)
    assert all(plans[name].count("InMemoryRelation") == 1 for name in ("fired", "pending"))
    assert_same_as_sql(job.timeouts(), duck(root), jobs.TIMEOUT_COUNT_JOB_SQL)


def test_buffered_sink_stream_restart(spark, data_dir, scratch):
    from thermoscope.operators.scan import SeqRanges
    from thermoscope.sinks.buffered import chunk_records
    from thermoscope.sources import read_sink_records
    from thermoscope.streaming.keyed_jobs import run_buffered_sink_job

    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "sink_records.parquet"))
    for threshold in (0, 7):
        job = _run_in_two_steps(
            spark, os.path.join(scratch, f"t{threshold}"), table,
            lambda s, o, **kw: run_buffered_sink_job(spark, s, o, threshold=threshold, **kw),
        )
        raw = read_sink_records(spark, root)
        expected = chunk_records(raw, SeqRanges.of(raw.select("seq")), threshold)
        assert sorted_rows(job.records().collect()) == sorted_rows(expected.collect())


def test_window_stream_jobs_restart(spark, data_dir, scratch):
    from thermoscope.operators import windows as window_ops
    from thermoscope.operators.event_time import on_time
    from thermoscope.plans import jobs
    from thermoscope.streaming.window_jobs import run_window_job

    root = os.path.join(data_dir, "sf0.001")
    con = duck(root)
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    cases = [
        ("count", dict(offset_ms=5000), jobs.OFFSET_WINDOW_COUNT_JOB_SQL),
        ("count", dict(per_sensor=False), jobs.ALL_WINDOW_COUNT_JOB_SQL),
        ("min", {}, jobs.WINDOW_MIN_READING_JOB_SQL),
        ("join", {}, jobs.SENSOR_WINDOW_JOIN_JOB_SQL),
        ("pairwise", {}, None),
    ]
    for i, (kind, options, sql) in enumerate(cases):
        job = _run_in_two_steps(
            spark, os.path.join(scratch, f"case{i}"), table,
            lambda s, o, **kw: run_window_job(spark, s, o, kind, **options, **kw),
        )
        if sql is not None:
            assert_same_as_sql(job.results(), con, sql)
        else:
            on = on_time(tagged_readings(spark, root))
            expected = window_ops.window_pairwise_mean(on)
            assert sorted_rows(job.results().collect()) == sorted_rows(expected.collect())
    plain = _run_in_two_steps(
        spark, os.path.join(scratch, "late"), table, lambda s, o, **kw: run_window_job(spark, s, o, "count", **kw)
    )
    assert_same_as_sql(plain.late(), con, jobs.LATE_REPORT_JOB_SQL)


def test_alert_stream_with_fixed_rules(spark, data_dir, scratch):
    from thermoscope.plans import alerts as alert_plans
    from thermoscope.sources import rule_table

    root = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    rules = rule_table(spark, alert_plans.DEFAULT_RULES)
    job = _run_in_two_steps(
        spark, scratch, table,
        lambda s, o, **kw: run_sensor_stream_job(spark, s, None, o, branches=("alerts",), rules=rules, **kw),
    )
    assert_same_as_sql(job.alerts().select("seq", "sensor_id", "temperature", "diff"), duck(root), alert_plans.THRESHOLD_ALERTS_SQL)
