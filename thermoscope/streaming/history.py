"""The handover of the alert job from stored history to a stream.

History up to some place in the arrival order is folded in batch into what the
job remembers: each sensor's last reading and its rule in force.  The table is
written together with the last ``seq`` that it covers.  A stream that starts
from it leaves out rows up to that ``seq``, so a row that is delivered on both
sides of the handover counts once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.alerts import is_delete

_TABLE_SCHEMA = "sensor_id string, last_seq bigint, last_ts_ms bigint, last_temperature double, threshold double"


def write_alert_history(readings: DataFrame, updates: DataFrame, out: str, last_seq: int | None = None) -> None:
    """Writes the alert job's state after ``readings`` and ``updates`` up to ``last_seq`` (by default all) to ``out``.

    The table ``out/sensors`` has a row for every sensor with a reading or a rule
    in force; ``out/covered`` tells the last ``seq`` in the state.  Copies of a
    row do not matter.
    """
    if last_seq is None:
        seqs = readings.select("seq").union(updates.select("seq"))
        last_seq = seqs.agg(F.max("seq")).first()[0]
    covered = F.lit(True) if last_seq is None else F.col("seq") <= last_seq
    last = readings.where(covered).groupBy("sensor_id").agg(F.max(F.struct("seq", "ts_ms", "temperature")).alias("r"))
    rule = updates.where(covered).groupBy("sensor_id").agg(F.max(F.struct("seq", "threshold")).alias("u"))
    in_force = rule.where(~is_delete(F.col("u.threshold")))
    sensors = last.join(in_force, "sensor_id", "full").select(
        "sensor_id",
        F.col("r.seq").alias("last_seq"),
        F.col("r.ts_ms").alias("last_ts_ms"),
        F.col("r.temperature").alias("last_temperature"),
        F.col("u.threshold").alias("threshold"),
    )
    sensors.write.parquet(f"{out}/sensors")
    readings.sparkSession.createDataFrame([(last_seq,)], "seq bigint").write.parquet(f"{out}/covered")


class AlertHistory:
    """What :func:`write_alert_history` wrote to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = spark.read.schema(_TABLE_SCHEMA).parquet(f"{folder}/sensors")
        self._covered = spark.read.schema("seq bigint").parquet(f"{folder}/covered")

    @cached_property
    def last_seq(self) -> int:
        """The last ``seq`` in the state; below all others if history was empty."""
        seq = self._covered.first()[0]
        return -(1 << 63) if seq is None else seq

    def alert_state(self) -> DataFrame:
        """The state in the form that the alert job carries from batch to batch."""
        rule_seq = F.when(F.col("threshold").isNotNull(), F.lit(self.last_seq).cast("bigint"))
        return self.table.select("sensor_id", "last_seq", "last_temperature", rule_seq.alias("rule_seq"), "threshold")
