"""Sinks: idempotent merges under replays and reordering, text folders, flushed chunks."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from thermoscope.plans import jobs

from helpers import duck


def _thirds(df, lo, hi):
    step = (hi - lo) // 3 + 1
    return [df.where(F.col("seq").between(lo + i * step, lo + (i + 1) * step - 1)) for i in range(3)]


def test_flushed_chunks_are_written(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "sink")
    table = jobs.buffered_sink_job(spark, root, out, threshold=5)
    flushed = spark.read.parquet(os.path.join(out, "flushed"))
    assert flushed.count() == table.where("flushed").count()
    assert table.where("NOT flushed").groupBy("shard").count().where("count >= 5").count() == 0
