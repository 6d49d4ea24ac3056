"""Job parameters and session helpers.

The defaults are the sensor job's own settings: 10-second tumbling windows,
a 20-second bounded-disorder watermark, a 5-second window offset, a
one-second state expiry and a 600 ms inactivity timeout.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Params:
    """Durations in milliseconds used by the window, watermark and state operators."""

    window_ms: int = 10_000
    offset_ms: int = 5_000
    watermark_delay_ms: int = 20_000
    ttl_ms: int = 1_000
    timeout_ms: int = 600
    machine_sensor: str = "sensor_13"
    join_sensor: str = "sensor_4"

    @property
    def watermark_lag_ms(self) -> int:
        """A watermark trails the greatest timestamp by the delay plus one millisecond."""
        return self.watermark_delay_ms + 1


DEFAULT = Params()

# Session settings the operators rely on: UTC clocks and adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast conversion
# from measured sizes).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_session_settings(spark: SparkSession) -> SparkSession:
    """Sets the runtime options the operators need on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints, state and job outputs.

    It is the session's checkpoint folder, which the cluster names in
    ``spark.checkpoint.dir``.  When a local session has none, a fresh folder
    is created and registered as the checkpoint folder, so later calls agree.
    On a cluster each machine would have its own, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="thermoscope-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/thermoscope/{name}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")
