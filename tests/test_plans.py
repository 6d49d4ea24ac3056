"""Physical plans of the batch queries: no Python in the plan, no raw rows funnelled into one task."""

from __future__ import annotations

import os
import re

import pytest

from thermoscope.plans import alerts, counts, jobs, lateness, tables, windows

BATCH_QUERIES = [
    windows.window_avg,
    windows.window_min_reading,
    windows.window_pairwise_mean,
    windows.window_count_offset,
    windows.window_count_all,
    windows.window_join,
    lateness.assign_watermark,
    lateness.late_per_window,
    lateness.late_share_per_sensor,
    lateness.window_avg_restated,
    alerts.temperature_delta,
    alerts.current_thresholds,
    alerts.rule_history,
    alerts.threshold_alerts,
    alerts.alerts_per_rule_version,
    alerts.alerts_per_window,
    alerts.dynamic_alerts,
    counts.count_window_avg,
    counts.count_window_avg_expiring,
    tables.sort_ignore_case,
    tables.longest_word,
    tables.prefix_lookup,
    tables.array_transforms,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """Column lists of every single-partition exchange in the plan."""
    found = []
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            found.append(lines[i + 1] if i + 1 < len(lines) else "")
    return found


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_batch_plan_shape(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for child in _single_partition_inputs(plan):
        # Only small summaries may meet in one task: per-range or per-partition rows.
        assert re.search(r"_seq_range|_part|_s_|_n\b|partial_", child) or "HashAggregate" in child, child


def test_readings_scan_is_pruned_and_pushed(spark, data_dir):
    plan = _plan(windows.window_join(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(sensor_id,sensor_4)" in plan
    count_plan = _plan(windows.window_count_all(spark, os.path.join(data_dir, "sf0.001")))
    # The count needs event times only; the temperature is read for the validity filter, not shuffled.
    assert "ReadSchema: struct<seq:bigint,ts_ms:bigint,temperature:double>" in count_plan
    assert "hashpartitioning(seq" in count_plan and "sensor_id" not in count_plan


def test_prefix_reaches_the_scan(spark, data_dir):
    plan = _plan(tables.prefix_lookup(spark, os.path.join(data_dir, "sf0.001"), "ath"))
    assert "StringStartsWith(key,ath)" in plan


def test_jobs_plans_have_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for q in (jobs.late_report_job, jobs.window_min_reading_job):
        plan = _plan(q(spark, root))
        assert "PythonUDF" not in plan
