"""Idempotent landing of replayed data into keyed tables.

* Readings table keyed by ``seq``: a batch adds only the ``seq`` values the
  table does not hold yet.  Each batch is written sorted by ``seq``, so the
  Parquet row-group statistics let the anti-join read only the row groups
  whose ``seq`` span overlaps the batch's.
* Rule table keyed by ``sensor_id``: holds, per sensor, the update with the
  greatest ``seq`` seen so far, deletes included as tombstones, so a stale
  update arriving late cannot revive a deleted rule.  The table has one row
  per sensor and is rewritten as a new version per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.operators.alerts import is_delete
from thermoscope.sources.tables import drop_copies


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions ``root/v=<n>`` (those with a ``_SUCCESS`` marker), ascending."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def latest_rules(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed rule-table version, or None before the first merge."""
    versions = _versions(spark, table_root)
    return os.path.join(table_root, f"v={versions[-1]}") if versions else None


def merge_readings(spark: SparkSession, batch: DataFrame, table: str, schema: T.StructType) -> None:
    """Merges a batch of raw readings into the table at ``table``.

    Rows whose ``seq`` is already present change nothing, and copies inside
    the batch collapse to one, so re-running a batch leaves the table as it
    was.
    """
    fresh = drop_copies(batch)
    if _exists(spark, table):
        span = batch.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if span["lo"] is None:
            return
        landed = spark.read.schema(schema).parquet(table).where(F.col("seq").between(span["lo"], span["hi"]))
        fresh = fresh.join(landed.select("seq"), on="seq", how="left_anti")
    fresh.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("append").parquet(table)


def merge_rules(spark: SparkSession, batch: DataFrame, table_root: str, version: int) -> str:
    """Upserts a batch of rule updates; returns the folder of the new table version.

    Versions live in ``table_root/v=<n>``; version ``n`` is built from the
    newest committed version below ``n`` and the batch, so re-running a
    batch rewrites the same version with the same content.
    """
    state_schema = "sensor_id string, threshold double, updated_seq bigint"
    older = [v for v in _versions(spark, table_root) if v < version]
    if older:
        current = spark.read.schema(state_schema).parquet(os.path.join(table_root, f"v={older[-1]}"))
    else:
        current = spark.createDataFrame([], state_schema)
    incoming = batch.where(F.col("threshold").isNotNull()).select(
        "sensor_id", "threshold", F.col("seq").alias("updated_seq")
    )
    merged = (
        current.unionByName(incoming)
        .groupBy("sensor_id")
        .agg(F.max(F.struct("updated_seq", "threshold")).alias("u"))
        .select("sensor_id", F.col("u.threshold").alias("threshold"), F.col("u.updated_seq").alias("updated_seq"))
    )
    target = os.path.join(table_root, f"v={version}")
    merged.write.mode("overwrite").parquet(target)
    return target


def live_rules(spark: SparkSession, version_folder: str) -> DataFrame:
    """The rules in force in a rule-table version: tombstones left out."""
    table = spark.read.schema("sensor_id string, threshold double, updated_seq bigint").parquet(version_folder)
    return table.where(~is_delete(F.col("threshold")))
