"""Streaming event-time window jobs: counts, coldest reading, halving average, window join, late report.

Every job tags each reading with the watermark in force at its arrival (the
greatest earlier event time minus the delay, carried between micro-batches
as one number), diverts late readings, and keeps per-window partial results
of the windows still open as state.  A window is emitted once the watermark
passes its last millisecond; at end of input every open window is emitted.

Partial results per window and kind:

* ``count`` — the number of readings (per sensor, or of all sensors);
* ``min`` — the coldest reading as ``struct(temperature, seq, ts_ms)``;
* ``pairwise`` — the halving average folded so far, its first reading and
  the last ``seq`` folded; later readings continue the fold in ``seq`` order;
* ``join`` — the window's readings of one sensor; pairs are formed when the
  window closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.formats import late_line, window_report_line
from thermoscope.operators import windows
from thermoscope.operators.event_time import assign_watermark, late_only, on_time, tag_late
from thermoscope.sources import schemas
from thermoscope.sources.tables import reading_is_valid
from thermoscope.streaming.micro_batch import MicroBatchJob, measure_batch, stream_table
from thermoscope.streaming.state import read_output, write_batch_output

KINDS = ("count", "min", "pairwise", "join")

_OPEN = {
    "count": "sensor_id string, window_start_ms bigint, n bigint",
    "min": "sensor_id string, window_start_ms bigint, m struct<temperature: double, seq: bigint, ts_ms: bigint>",
    "pairwise": "sensor_id string, window_start_ms bigint, first_ts bigint, value double, last_seq bigint",
    "join": "sensor_id string, window_start_ms bigint, seq bigint, temperature double",
}
_RESULT = {
    "count": "sensor_id string, window_start_ms bigint, window_end_ms bigint, count bigint, line string",
    "min": "window_start_ms bigint, sensor_id string, seq bigint, ts_ms bigint, temperature double",
    "pairwise": "sensor_id string, window_start_ms bigint, ts_ms bigint, pairwise_mean double",
    "join": "window_start_ms bigint, sensor_id string, left_seq bigint, right_seq bigint, left_temperature double, right_temperature double",
}
_LATE = "seq bigint, sensor_id string, ts_ms bigint, line string"
_ALL = "*"


class WindowStreamJob(MicroBatchJob):
    """One window aggregate over a reading stream, with late readings written to ``late``.

    ``per_sensor=False`` counts all sensors together (``sensor_id`` is then
    ``"*"`` in the state and dropped from the result); ``sensor`` restricts
    the ``join`` kind to one sensor; ``offset_ms`` shifts the windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        kind: str,
        params: Params = DEFAULT,
        offset_ms: int = 0,
        per_sensor: bool = True,
        sensor: str = DEFAULT.join_sensor,
    ):
        super().__init__(spark, out)
        if kind not in KINDS:
            raise ValueError(f"unknown window kind {kind!r}")
        self.kind, self.params, self.offset_ms, self.per_sensor, self.sensor = kind, params, offset_ms, per_sensor, sensor
        self.event_clock = self.clock()
        self.open = self.state("open", _OPEN[kind])

    # -- one micro-batch -----------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        p = self.params
        readings = self.land(batch.select("seq", "sensor_id", "ts_ms", "temperature"), "readings", schemas.READINGS, batch_id)
        readings = readings.where(reading_is_valid())
        prior = self.event_clock.before(batch_id)
        ranges, batch_max = measure_batch(readings)
        tagged = tag_late(assign_watermark(readings, ranges, p, dedup=False, prior_max_ts=prior), p, self.offset_ms)
        late = late_only(tagged).select("seq", "sensor_id", "ts_ms", late_line().alias("line"))
        write_batch_output(late, f"{self.out}/late", batch_id)

        seen = max([v for v in (prior, batch_max) if v is not None], default=None)
        merged = self._merge(self._partial(on_time(tagged)), self.open.read_before(batch_id))
        if seen is None:
            closed = F.lit(False)
        else:
            closed = F.col("window_start_ms") + F.lit(p.window_ms - 1) <= F.lit(seen - p.watermark_lag_ms)
        merged = merged.withColumn("_closed", closed)
        write_batch_output(self._finalize(merged.where("_closed").drop("_closed")), f"{self.out}/windows", batch_id)
        self.open.write(merged.where(~F.col("_closed")).drop("_closed"), batch_id)
        self.event_clock.save(batch_id, seen)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df if self.per_sensor else df.withColumn("sensor_id", F.lit(_ALL))

    def _partial(self, rows: DataFrame) -> DataFrame:
        rows = self._keyed(rows)
        keys = ["sensor_id", "window_start_ms"]
        if self.kind == "count":
            return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        if self.kind == "min":
            return rows.groupBy(*keys).agg(F.min(F.struct("temperature", "seq", "ts_ms")).alias("m"))
        if self.kind == "join":
            return rows.where(F.col("sensor_id") == F.lit(self.sensor)).select(*keys, "seq", "temperature")
        # pairwise: this batch's readings per window, in arrival order
        return windows.fold_runs(rows, self.params).withColumnsRenamed({"first_ts": "new_first_ts", "last_seq": "new_last_seq"})

    def _merge(self, partial: DataFrame, opened: DataFrame | None) -> DataFrame:
        keys = ["sensor_id", "window_start_ms"]
        if self.kind == "join":
            return partial if opened is None else partial.unionByName(opened)
        if self.kind == "count":
            both = partial if opened is None else partial.unionByName(opened)
            return both.groupBy(*keys).agg(F.sum("n").alias("n"))
        if self.kind == "min":
            both = partial if opened is None else partial.unionByName(opened)
            return both.groupBy(*keys).agg(F.min("m").alias("m"))
        # pairwise: continue the fold of an open window with this batch's readings
        if opened is None:
            opened = self.spark.createDataFrame([], _OPEN["pairwise"])
        joined = partial.join(opened, on=keys, how="full")
        runs = F.col("runs")
        fresh = F.col("value").isNull() & F.col("first_ts").isNull()
        value = (
            F.when(runs.isNull(), F.col("value"))
            .when(fresh, windows.halve_fold(runs))
            .otherwise(windows.halve_fold(runs, F.col("value")))
        )
        return joined.select(
            *keys,
            F.when(fresh, F.col("new_first_ts")).otherwise(F.col("first_ts")).alias("first_ts"),
            value.alias("value"),
            F.coalesce("new_last_seq", "last_seq").alias("last_seq"),
        )

    def _finalize(self, closed: DataFrame) -> DataFrame:
        p = self.params
        end = (F.col("window_start_ms") + F.lit(p.window_ms)).alias("window_end_ms")
        if self.kind == "count":
            out = closed.select("sensor_id", "window_start_ms", end, F.col("n").alias("count"))
            return out.withColumn("line", window_report_line())
        if self.kind == "min":
            return closed.select(
                "window_start_ms", "sensor_id", F.col("m.seq").alias("seq"), F.col("m.ts_ms").alias("ts_ms"),
                F.col("m.temperature").alias("temperature"),
            )
        if self.kind == "pairwise":
            return closed.select("sensor_id", "window_start_ms", F.col("first_ts").alias("ts_ms"), F.col("value").alias("pairwise_mean"))
        return windows.window_join(closed.select("sensor_id", "window_start_ms", "seq", "temperature"), self.sensor, p)

    # -- end of input and results ------------------------------------------

    def finish(self) -> None:
        """End of input: every open window closes and is emitted."""
        opened = self.open.latest()
        if opened is not None:
            write_batch_output(self._finalize(opened), f"{self.out}/windows", self.open.next_batch())

    def results(self) -> DataFrame:
        done = read_output(self.spark, f"{self.out}/windows", _RESULT[self.kind])
        if self.kind == "count" and not self.per_sensor:
            done = done.drop("sensor_id")
        return done

    def late(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/late", _LATE)


def run_window_job(
    spark: SparkSession,
    source: str,
    out: str,
    kind: str,
    params: Params = DEFAULT,
    offset_ms: int = 0,
    per_sensor: bool = True,
    sensor: str = DEFAULT.join_sensor,
    max_files_per_trigger: int | None = None,
    **run,
) -> WindowStreamJob:
    """Runs one window job over the reading files in ``source``; see :class:`WindowStreamJob`."""
    job = WindowStreamJob(spark, out, kind, params, offset_ms, per_sensor, sensor)
    job.run(stream_table(spark, source, schemas.READINGS, max_files_per_trigger), **run)
    return job
