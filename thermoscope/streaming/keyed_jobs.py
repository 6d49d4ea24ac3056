"""Stateful streaming jobs keyed by key, sensor or shard: count windows, inactivity counts, the buffered sink.

Count windows and the buffered sink keep a little state per key, in order of
arrival, and leave it to Spark (:mod:`thermoscope.streaming.keyed_state`).
Inactivity counts need the watermark in force at each reading, which Spark does
not give; they run increments of the batch operator, as the rule table does, and
save their state per micro-batch.  Outputs are written under the id of their
micro-batch, so a restart loses no row and counts none twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.formats import tuple_line
from thermoscope.operators.counts import TIMEOUT_PENDING_SCHEMA, timeout_fired, timeout_flush, timeout_pending, timeout_step
from thermoscope.operators.event_time import assign_watermark
from thermoscope.sinks.buffered import effective_threshold
from thermoscope.sinks.merge import latest_rules, live_rules, merge_rules
from thermoscope.sources import schemas
from thermoscope.sources.tables import reading_is_valid
from thermoscope.streaming.keyed_state import ChunkedRecords, PairAverages, keyed_state_store, saved_list
from thermoscope.streaming.micro_batch import MicroBatchJob, measure_batch, stream_table
from thermoscope.streaming.state import read_output, write_batch_output

COUNT_AVG_SCHEMA = "key bigint, seq bigint, avg bigint"
TIMEOUT_SCHEMA = "sensor_id string, count bigint, fire_ms bigint"
# Flushed chunks are stored per batch and shard folder; both come back as columns.
_FLUSHED_FILES_SCHEMA = "seq bigint, key string, value int, chunk bigint, batch int, shard int"


class CountWindowStreamJob(MicroBatchJob):
    """Integer mean of each two successive values of a key; a waiting value expires after ``ttl_ms``.

    The waiting value of each key is Spark's keyed state; ``(key, avg)`` lines
    are written per micro-batch.  ``ttl_ms=None`` never expires.
    """

    def __init__(self, spark: SparkSession, out: str, ttl_ms: int | None = DEFAULT.ttl_ms):
        super().__init__(spark, out)
        self.ttl_ms = ttl_ms

    def run(self, stream: DataFrame, *args, **options) -> "CountWindowStreamJob":
        values = stream.where(F.col("value").isNotNull()).groupBy("key")
        averages = values.transformWithStateInPandas(PairAverages(self.ttl_ms), PairAverages.OUTPUT, "Append", "None")
        with keyed_state_store(self.spark):
            return super().run(averages, *args, **options)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, f"{self.out}/averages", batch_id)
        written = self.spark.read.schema(COUNT_AVG_SCHEMA).parquet(f"{self.out}/averages/batch={batch_id}")
        write_batch_output(written.select(tuple_line("key", "avg")), f"{self.out}/lines", batch_id, fmt="text")

    def averages(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/averages", COUNT_AVG_SCHEMA)


class TimeoutCountStreamJob(MicroBatchJob):
    """Per sensor, the running count each time the sensor has been quiet for ``timeout_ms`` of event time.

    State: the greatest event time so far (the watermark) and, per sensor,
    its last reading with its count and whether its timer has fired.
    """

    def __init__(self, spark: SparkSession, out: str, params: Params = DEFAULT):
        super().__init__(spark, out)
        self.params = params
        self.event_clock = self.clock()
        self.pending = self.state("pending", TIMEOUT_PENDING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        p = self.params
        readings = self.land(batch.select("seq", "sensor_id", "ts_ms", "temperature"), "readings", schemas.READINGS, batch_id)
        readings = readings.where(reading_is_valid())
        prior = self.event_clock.before(batch_id)
        pending = self.pending.read_before(batch_id)
        ranges, batch_max = measure_batch(readings, pending)
        with_wm = assign_watermark(readings, ranges, p, dedup=False, prior_max_ts=prior)
        seen = max([v for v in (prior, batch_max) if v is not None], default=None)
        wm_now = None if seen is None else seen - p.watermark_lag_ms
        # Both outputs come from one pass over the readings.  What is kept for them has only the rows that one of them needs.
        step = timeout_step(with_wm, ranges, pending, wm_now, p).persist(StorageLevel.DISK_ONLY)
        try:
            self._emit(timeout_fired(step, p), batch_id)
            self.pending.write(timeout_pending(step), batch_id)
        finally:
            step.unpersist()
        self.event_clock.save(batch_id, seen)

    def _emit(self, fired: DataFrame, part: int) -> None:
        write_batch_output(fired, f"{self.out}/timeouts", part)
        written = self.spark.read.schema(TIMEOUT_SCHEMA).parquet(f"{self.out}/timeouts/batch={part}")
        write_batch_output(written.select(tuple_line("sensor_id", "count")), f"{self.out}/lines", part, fmt="text")

    def finish(self) -> None:
        """End of input fires every timer still waiting."""
        pending = self.pending.latest()
        if pending is not None:
            self._emit(timeout_flush(pending, self.params), self.pending.next_batch())

    def timeouts(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/timeouts", TIMEOUT_SCHEMA)

    def lines(self) -> DataFrame:
        """The text line of every timeout."""
        return read_output(self.spark, f"{self.out}/lines", "value string", "text")


class BufferedSinkStreamJob(MicroBatchJob):
    """Per shard, records leave in chunks of ``threshold``; the unfinished chunk is Spark's keyed state.

    Flushed chunks are written to ``out/flushed`` (one folder per batch,
    partitioned by shard).  The pending rows are never flushed at end of
    input; they stay in the saved state and are reported with
    ``flushed = false``.
    """

    def __init__(self, spark: SparkSession, out: str, threshold: int = 0):
        super().__init__(spark, out)
        self.threshold = threshold

    def run(self, stream: DataFrame, *args, **options) -> "BufferedSinkStreamJob":
        chunker = ChunkedRecords(effective_threshold(self.threshold))
        chunks = stream.groupBy("shard").transformWithStateInPandas(chunker, ChunkedRecords.OUTPUT, "Append", "None")
        with keyed_state_store(self.spark):
            return super().run(chunks, *args, **options)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("shard").parquet(f"{self.out}/flushed/batch={batch_id}")

    def records(self) -> DataFrame:
        """Every record with its chunk: the flushed ones, then the pending ones (``flushed = false``)."""
        columns = ["shard", "seq", "key", "value", "chunk"]
        flushed = self.spark.read.schema(_FLUSHED_FILES_SCHEMA).parquet(f"{self.out}/flushed").select(*columns)
        pending = saved_list(self.spark, f"{self.out}/checkpoint", "pending").select("shard", "list_element.*").select(*columns)
        return flushed.withColumn("flushed", F.lit(True)).unionByName(pending.withColumn("flushed", F.lit(False)))


class RuleTableStreamJob(MicroBatchJob):
    """Upserts the rule changelog stream into a rule table keyed by sensor, one table version per micro-batch.

    Each version holds, per sensor, the update with the greatest ``seq`` so
    far, deletes kept as tombstones so a stale update cannot revive a rule;
    :meth:`rules` gives the rules in force.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = self.land(batch.select("seq", "sensor_id", "threshold"), "updates", schemas.THRESHOLD_UPDATES, batch_id)
        merge_rules(self.spark, updates, f"{self.out}/rules", batch_id)

    def rules(self) -> DataFrame:
        folder = latest_rules(self.spark, f"{self.out}/rules")
        if folder is None:
            return self.spark.createDataFrame([], "sensor_id string, threshold double, updated_seq bigint")
        return live_rules(self.spark, folder)


def run_rule_table_job(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, **run
) -> RuleTableStreamJob:
    job = RuleTableStreamJob(spark, out)
    job.run(stream_table(spark, source, schemas.THRESHOLD_UPDATES, max_files_per_trigger), **run)
    return job


def run_count_window_job(
    spark: SparkSession, source: str, out: str, ttl_ms: int | None = DEFAULT.ttl_ms, max_files_per_trigger: int | None = None, **run
) -> CountWindowStreamJob:
    job = CountWindowStreamJob(spark, out, ttl_ms)
    job.run(stream_table(spark, source, schemas.KEYED_VALUES, max_files_per_trigger), **run)
    return job


def run_timeout_count_job(
    spark: SparkSession, source: str, out: str, params: Params = DEFAULT, max_files_per_trigger: int | None = None, **run
) -> TimeoutCountStreamJob:
    job = TimeoutCountStreamJob(spark, out, params)
    job.run(stream_table(spark, source, schemas.READINGS, max_files_per_trigger), **run)
    return job


def run_buffered_sink_job(
    spark: SparkSession, source: str, out: str, threshold: int = 0, max_files_per_trigger: int | None = None, **run
) -> BufferedSinkStreamJob:
    job = BufferedSinkStreamJob(spark, out, threshold)
    job.run(stream_table(spark, source, schemas.SINK_RECORDS, max_files_per_trigger), **run)
    return job
