"""Common machinery of the ``foreachBatch`` jobs: landing replayed rows once, state, running.

Each micro-batch first lands its rows in ``<out>/landed/<name>/batch=<id>``,
keeping only ``seq`` values no earlier batch delivered (the anti-join reads
only the earlier rows within this batch's ``seq`` span).  The landed rows
are what the job's operators see, so a replay after a source restart is
counted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.scan import SPREAD_QUANTILES, SeqRanges
from thermoscope.sources.tables import drop_copies
from thermoscope.streaming.state import VersionedState, is_file, write_batch_output


CLOCK_SCHEMA = "max_ts bigint"

# One row per landed micro-batch: its id and the span of ``seq`` it delivered.
_INDEX_SCHEMA = "batch bigint, lo bigint, hi bigint"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema.

    ``path`` is a folder of files, or one file (read through its folder with
    a file-name filter).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def measure_batch(readings: DataFrame, extra_seqs: DataFrame | None = None) -> tuple[SeqRanges, int | None]:
    """The ``seq`` ranges of a micro-batch and its greatest event time, in one aggregate."""
    rows = readings.select("seq", "ts_ms")
    if extra_seqs is not None:
        rows = rows.unionByName(extra_seqs.select("seq", F.lit(None).cast("long").alias("ts_ms")))
    row = rows.agg(
        F.percentile_approx("seq", SPREAD_QUANTILES, 10_000).alias("q"), F.count("seq"), F.max("ts_ms")
    ).first()
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    lo, hi = row["q"] if row["q"] is not None else (None, None)
    return SeqRanges.from_stats(lo, hi, row[1], parallelism), row[2]


class EventClock:
    """The greatest event time seen by a job, saved per micro-batch.

    The value a batch saved is also kept in memory for the next batch of
    the same run; after a restart it is read back from the saved state.
    """

    def __init__(self, state: VersionedState):
        self.state = state
        self._last: tuple[int, int | None] | None = None

    def before(self, batch_id: int) -> int | None:
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        saved = self.state.read_before(batch_id)
        return saved.first()["max_ts"] if saved is not None else None

    def save(self, batch_id: int, max_ts: int | None) -> None:
        spark = self.state.spark
        self.state.write(spark.createDataFrame([(max_ts,)], CLOCK_SCHEMA), batch_id)
        self._last = (batch_id, max_ts)


class MicroBatchJob:
    """Base of the streaming jobs: ``process(batch, batch_id)`` is the ``foreachBatch`` handler."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def state(self, name: str, schema: str) -> VersionedState:
        return VersionedState(self.spark, f"{self.out}/state/{name}", schema)

    def clock(self) -> EventClock:
        return EventClock(self.state("clock", CLOCK_SCHEMA))

    def land(self, rows: DataFrame, name: str, schema, batch_id: int) -> DataFrame:
        """Rows of this batch whose ``seq`` no earlier batch delivered, one per ``seq``.

        An index of each landed batch's ``seq`` span (one row per batch)
        names the earlier batches that can hold a replayed ``seq``; only
        those are read, and only their row groups within the span.

        Spark reads the whole source again for each use of a micro-batch, so
        the first one, which holds any backlog, is read by the write alone.
        """
        table = f"{self.out}/landed/{name}"
        index = self.state(f"landed_{name}_index", _INDEX_SCHEMA)
        fresh = drop_copies(rows)
        span = F.min("seq").alias("lo"), F.max("seq").alias("hi")
        known = index.read_before(batch_id)
        if known is not None:
            lo, hi = rows.agg(*span).first()
            overlapping = known.where((F.col("hi") >= F.lit(lo)) & (F.col("lo") <= F.lit(hi))).select("batch")
            earlier = [r["batch"] for r in overlapping.collect()]
            if earlier:
                prior = self.spark.read.schema(schema).parquet(*[f"{table}/batch={b}" for b in earlier])
                prior = prior.where(F.col("seq").between(lo, hi)).select("seq")
                fresh = fresh.join(prior, on="seq", how="left_anti")
        landed = Observation()
        write_batch_output(fresh.observe(landed, *span).sortWithinPartitions("seq"), table, batch_id)
        entry = self.spark.createDataFrame([(batch_id, landed.get["lo"], landed.get["hi"])], _INDEX_SCHEMA)
        index.write(entry if known is None else known.unionByName(entry), batch_id)
        return self.spark.read.schema(schema).parquet(f"{table}/batch={batch_id}")

    def reached(self, name: str, batch_id: int) -> int | None:
        """The greatest ``seq`` that ``name`` has landed up to and including this batch."""
        index = self.state(f"landed_{name}_index", _INDEX_SCHEMA).read_before(batch_id + 1)
        return None if index is None else index.agg(F.max("hi")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def finish(self) -> None:
        """End of input; by default nothing is left to emit."""

    def run(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        timeout_s: float | None = None,
        end_of_input: bool = True,
    ) -> "MicroBatchJob":
        """Runs ``stream`` through :meth:`process` with the checkpoint in ``out/checkpoint``.

        With no ``trigger_interval`` the query processes everything available
        and stops (``availableNow``); otherwise it triggers periodically until
        ``timeout_s``.  Re-running with the same ``out`` resumes from the
        checkpoint and the saved state.  ``end_of_input`` calls
        :meth:`finish` once everything available is processed.  A stop by
        ``timeout_s`` is no end of input: windows and timers stay open for
        the next run.
        """
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.out}/checkpoint")
        writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
        query = writer.start()
        try:
            query.awaitTermination(timeout_s)
        finally:
            stopped = query.isActive
            if stopped:
                query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"streaming job failed: {query.exception()}")
        if end_of_input and not stopped:
            self.finish()
        return self
