"""The sensor streaming job: alerts, window averages with a late output, and the MACHINE side output.

One shared stream of readings and rule updates feeds three branches:

* **alerts** — each reading's jump from its sensor's previous reading is
  compared with the rule in force (rule updates arrive on the same stream);
  alerts are written as a table and as text lines;
* **windows** — mean temperature per sensor and 10 s event-time window under
  a 20 s bounded-disorder watermark; readings whose window had closed when
  they arrived go to a separate ``LATE`` output;
* **machine** — every reading of ``sensor_13`` goes to the side output
  ``MACHINE``; the main output carries nothing.

The watermark is defined per reading (the greatest event time of all
earlier readings, minus the delay), which Spark's own watermark — advanced
once per micro-batch — does not reproduce.  So each micro-batch is handled in
``foreachBatch`` by the same distributed batch operators, with what earlier
batches leave behind kept as small versioned tables in the checkpoint
folder (:mod:`thermoscope.streaming.state`):

* the landed rows of each batch, so a re-delivered ``seq`` counts once;
* per sensor, the last temperature and the latest rule update;
* the greatest event time so far and the partial sums of open windows.

Each input must arrive in arrival (``seq``) order across micro-batches, as a
source replaying its log does; rows inside a batch may be in any order.
Readings and updates may advance unevenly: alerts are decided up to the
``seq`` that both have reached, and later rows are held as state.  While no
updates come, alerts therefore wait; an update with a null threshold changes
no rule but shows how far its source has come.  End of input decides the rest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import DEFAULT, Params
from thermoscope.functions.formats import alert_line, late_line
from thermoscope.operators.alerts import ALERT_STATE_SCHEMA, dynamic_threshold_alerts, next_alert_state
from thermoscope.operators.event_time import assign_watermark, late_only, on_time, tag_late
from thermoscope.operators.routing import MAIN, route, side_output
from thermoscope.operators.scan import SeqRanges
from thermoscope.sources import schemas
from thermoscope.sources.tables import reading_is_valid
from thermoscope.streaming.history import AlertHistory
from thermoscope.streaming.micro_batch import MicroBatchJob, measure_batch, stream_table
from thermoscope.streaming.state import read_output, write_batch_output

BRANCHES = ("alerts", "windows", "machine")

ALERTS_SCHEMA = "seq bigint, sensor_id string, temperature double, diff double, line string"
WINDOWS_SCHEMA = "sensor_id string, window_start_ms bigint, window_end_ms bigint, avg_temperature double"
LATE_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double, line string"
MACHINE_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double, output string"
_OPEN_WINDOWS_SCHEMA = "sensor_id string, window_start_ms bigint, total double, n bigint"
_HELD_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double, threshold double"
_EVENTS_COLUMNS = ["kind", "seq", "sensor_id", "ts_ms", "temperature", "threshold"]


def event_stream(spark: SparkSession, readings_path: str, updates_path: str | None, max_files: int | None = None) -> DataFrame:
    """Readings and rule updates as one stream, told apart by ``kind``."""
    readings = stream_table(spark, readings_path, schemas.READINGS, max_files).select(
        F.lit("reading").alias("kind"), "seq", "sensor_id", "ts_ms", "temperature", F.lit(None).cast("double").alias("threshold")
    )
    if updates_path is None:
        return readings
    updates = stream_table(spark, updates_path, schemas.THRESHOLD_UPDATES, max_files).select(
        F.lit("update").alias("kind"),
        "seq",
        "sensor_id",
        F.lit(None).cast("long").alias("ts_ms"),
        F.lit(None).cast("double").alias("temperature"),
        "threshold",
    )
    return readings.unionByName(updates)


class SensorStreamJob(MicroBatchJob):
    """The ``foreachBatch`` handler of the sensor job, and the reader of its outputs."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        branches=BRANCHES,
        params: Params = DEFAULT,
        rules: DataFrame | None = None,
        history: str | None = None,
    ):
        super().__init__(spark, out)
        # A fixed rule table ``(sensor_id, threshold)`` is the rule state
        # before the first reading: in force from the start of the stream.
        self.rules = rules
        # The state that stored history leaves, and the last ``seq`` in it.
        if history is not None and tuple(branches) != ("alerts",):
            raise ValueError("only the alerts branch can go on from stored history")
        self.history = None if history is None else AlertHistory(spark, history)
        unknown = set(branches) - set(BRANCHES)
        if unknown:
            raise ValueError(f"unknown branches {sorted(unknown)}")
        self.branches = tuple(branches)
        self.params = params
        self.alert_state = self.state("alerts", ALERT_STATE_SCHEMA)
        self.held = self.state("held_for_alerts", _HELD_SCHEMA)
        self.open_windows = self.state("open_windows", _OPEN_WINDOWS_SCHEMA)
        self.event_clock = self.clock()

    # -- the batch handler --------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select(*_EVENTS_COLUMNS)
        if self.branches == ("machine",):
            events = events.where(F.col("sensor_id") == F.lit(self.params.machine_sensor))
        with ThreadPoolExecutor(max_workers=2) as pool:
            landing_readings = pool.submit(
                self.land,
                events.where(F.col("kind") == "reading").select("seq", "sensor_id", "ts_ms", "temperature"),
                "readings",
                schemas.READINGS,
                batch_id,
            )
            landing_updates = None
            if "alerts" in self.branches:
                landing_updates = pool.submit(
                    self.land,
                    events.where(F.col("kind") == "update").select("seq", "sensor_id", "threshold"),
                    "updates",
                    schemas.THRESHOLD_UPDATES,
                    batch_id,
                )
            readings = landing_readings.result().where(reading_is_valid())
            updates = None
            if landing_updates is not None:
                updates = landing_updates.result().where(F.col("threshold").isNotNull())
        if self.history is not None:
            # A source that restarts may deliver rows again that history holds.
            readings, updates = (rows.where(F.col("seq") > self.history.last_seq) for rows in (readings, updates))
        ranges, batch_max = measure_batch(readings, updates)
        work = []
        if "alerts" in self.branches:
            work.append(lambda: self._alerts(readings, updates, ranges, batch_id))
        if "windows" in self.branches:
            work.append(lambda: self._windows(readings, ranges, batch_max, batch_id))
        if "machine" in self.branches:
            work.append(lambda: self._machine(readings, batch_id))
        # The branches read the landed rows and write their own folders, so
        # their Spark jobs are submitted side by side.
        with ThreadPoolExecutor(max_workers=len(work)) as pool:
            for done in [pool.submit(branch) for branch in work]:
                done.result()

    def _due(self, readings: DataFrame, updates: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Readings and updates up to the ``seq`` that both inputs have reached; later ones are held for the next batch."""
        rows = readings.unionByName(updates, allowMissingColumns=True)
        held = self.held.read_before(batch_id)
        if held is not None:
            rows = rows.unionByName(held)
        reached = [self.reached(name, batch_id) for name in ("readings", "updates")]
        due = F.lit(False) if None in reached else F.col("seq") <= F.lit(min(reached))
        self.held.write(rows.where(~due), batch_id)
        return self._told_apart(rows.where(due))

    @staticmethod
    def _told_apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Readings, which have no threshold, and updates."""
        return rows.where("threshold is null").drop("threshold"), rows.where("threshold is not null").select("seq", "sensor_id", "threshold")

    def _alerts(self, readings: DataFrame, updates: DataFrame, ranges: SeqRanges, batch_id: int) -> None:
        if self.rules is None:
            readings, updates = self._due(readings, updates, batch_id)
        carry = self.alert_state.read_before(batch_id)
        if carry is None and self.history is not None:
            carry = self.history.alert_state()
        if carry is None and self.rules is not None:
            carry = self.rules.select(
                "sensor_id",
                F.lit(None).cast("long").alias("last_seq"),
                F.lit(None).cast("double").alias("last_temperature"),
                F.lit(-(1 << 63) + 1).cast("long").alias("rule_seq"),
                F.col("threshold").cast("double").alias("threshold"),
            )
        alerts = dynamic_threshold_alerts(readings, updates, ranges, dedup=False, carry=carry)
        with ThreadPoolExecutor(max_workers=2) as pool:
            published = pool.submit(self._publish_alerts, alerts, batch_id)
            state = pool.submit(self.alert_state.write, next_alert_state(readings, updates, carry), batch_id)
            published.result()
            state.result()

    def _publish_alerts(self, alerts: DataFrame, batch_id: int) -> None:
        """Writes alerts as a table, and their lines as text from what was written."""
        lines = alerts.select("seq", "sensor_id", "temperature", "diff", alert_line().alias("line"))
        write_batch_output(lines, f"{self.out}/alerts", batch_id)
        written = self.spark.read.schema(ALERTS_SCHEMA).parquet(f"{self.out}/alerts/batch={batch_id}")
        write_batch_output(written.select("line"), f"{self.out}/alert_lines", batch_id, "text")

    def _windows(self, readings: DataFrame, ranges: SeqRanges, batch_max: int | None, batch_id: int) -> None:
        p = self.params
        prior = self.event_clock.before(batch_id)
        tagged = tag_late(assign_watermark(readings, ranges, p, dedup=False, prior_max_ts=prior), p)
        late = late_only(tagged).select("seq", "sensor_id", "ts_ms", "temperature", late_line().alias("line"))
        write_batch_output(late, f"{self.out}/outputs/LATE", batch_id)

        partial = on_time(tagged).groupBy("sensor_id", "window_start_ms").agg(
            F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")
        )
        opened = self.open_windows.read_before(batch_id)
        if opened is not None:
            partial = partial.unionByName(opened)
        merged = partial.groupBy("sensor_id", "window_start_ms").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

        seen = max([v for v in (prior, batch_max) if v is not None], default=None)
        if seen is None:
            closed_now = F.lit(False)
        else:
            closed_now = F.col("window_start_ms") + F.lit(p.window_ms - 1) <= F.lit(seen - p.watermark_lag_ms)
        merged = merged.withColumn("_closed", closed_now)
        write_batch_output(self._averages(merged.where("_closed")), f"{self.out}/windows", batch_id)
        self.open_windows.write(merged.where(~F.col("_closed")).drop("_closed"), batch_id)
        self.event_clock.save(batch_id, seen)

    def _averages(self, sums: DataFrame) -> DataFrame:
        return sums.select(
            "sensor_id",
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(self.params.window_ms)).alias("window_end_ms"),
            (F.col("total") / F.col("n")).alias("avg_temperature"),
        )

    def _machine(self, readings: DataFrame, batch_id: int) -> None:
        routed = route(readings, [(F.col("sensor_id") == F.lit(self.params.machine_sensor), "MACHINE")])
        write_batch_output(side_output(routed, "MACHINE"), f"{self.out}/outputs/MACHINE", batch_id)
        # The process function emits nothing on its main output.
        write_batch_output(side_output(routed, MAIN), f"{self.out}/outputs/MAIN", batch_id)

    # -- end of input and results ------------------------------------------

    def finish(self) -> None:
        """End of input: held readings are judged, and every open window closes and is emitted."""
        opened = self.open_windows.latest() if "windows" in self.branches else None
        if opened is not None:
            write_batch_output(self._averages(opened), f"{self.out}/windows", self.open_windows.next_batch())
        held = self.held.latest() if "alerts" in self.branches else None
        if held is not None:
            readings, updates = self._told_apart(held)
            alerts = dynamic_threshold_alerts(readings, updates, SeqRanges.of(held), dedup=False, carry=self.alert_state.latest())
            self._publish_alerts(alerts, self.held.next_batch())

    def alerts(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/alerts", ALERTS_SCHEMA)

    def windows(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/windows", WINDOWS_SCHEMA)

    def late(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/outputs/LATE", LATE_SCHEMA)

    def machine(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/outputs/MACHINE", MACHINE_SCHEMA)

    def main_output(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/outputs/MAIN", MACHINE_SCHEMA)


def run_sensor_stream_job(
    spark: SparkSession,
    readings_path: str,
    updates_path: str | None,
    out: str,
    branches=BRANCHES,
    params: Params = DEFAULT,
    max_files_per_trigger: int | None = None,
    trigger_interval: str | None = None,
    timeout_s: float | None = None,
    end_of_input: bool = True,
    rules: DataFrame | None = None,
    history: str | None = None,
) -> SensorStreamJob:
    """Runs the sensor job with its checkpoint in ``out/checkpoint``.

    With no ``trigger_interval`` the query processes everything available
    and stops (``availableNow``); otherwise it triggers periodically until
    ``timeout_s``.  Re-running with the same ``out`` resumes from the
    checkpoint and the saved state.  ``end_of_input`` closes the remaining
    windows once the query has stopped.  With ``updates_path=None`` the alert
    branch judges readings against the fixed rule table ``rules``.  ``history`` is
    a folder that :func:`~thermoscope.streaming.history.write_alert_history` wrote:
    the alerts branch then goes on from there.
    """
    job = SensorStreamJob(spark, out, branches, params, rules, history)
    with_updates = "alerts" in branches and updates_path is not None
    events = event_stream(spark, readings_path, updates_path if with_updates else None, max_files_per_trigger)
    job.run(events, trigger_interval, timeout_s, end_of_input)
    return job
