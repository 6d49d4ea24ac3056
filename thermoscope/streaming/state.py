"""Batch-versioned tables in a checkpoint folder: the state and outputs of ``foreachBatch`` jobs.

Structured Streaming re-runs a micro-batch with the same id after a failure.
Everything a batch writes therefore goes to a folder named after its id and
is overwritten on a re-run: outputs under ``<table>/batch=<id>``, state
under ``<state>/v=<id>``.  A batch reads the newest state version older than
itself, so a re-run sees exactly the state its first attempt saw.  All parts
of an output are valid together, so any reader can take the whole folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ids of the folders ``<root>/<prefix>=<id>`` whose write finished (a ``_SUCCESS`` marker)."""
    hroot, fs = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    for status in fs.listStatus(hroot):
        m = pattern.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


class VersionedState:
    """A small state table, one version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def read_before(self, batch_id: int) -> DataFrame | None:
        """The newest version written by a batch before ``batch_id``; None at the start.

        Micro-batch ids are consecutive, so the previous batch's version is
        looked up directly; the folder is listed only when it is missing.
        """
        previous = f"{self.root}/v={batch_id - 1}"
        if batch_id > 0 and exists(self.spark, previous + "/_SUCCESS"):
            return self.spark.read.schema(self.schema).parquet(previous)
        older = [v for v in committed_versions(self.spark, self.root, "v") if v < batch_id]
        if not older:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={older[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")

    def latest(self) -> DataFrame | None:
        versions = committed_versions(self.spark, self.root, "v")
        if not versions:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def next_batch(self) -> int:
        """The id that the next micro-batch will have.

        What the end of input adds to an output is written under this id.  If
        the job is resumed with more input, that batch replaces it, as a re-run
        batch does: windows and timers that were still open then go on.  So
        whoever reads the folder sees each row once.
        """
        return committed_versions(self.spark, self.root, "v")[-1] + 1


def write_batch_output(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch's rows of an output table, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/batch={batch_id}")


def read_output(spark: SparkSession, table: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All committed parts of an output table."""
    parts = committed_versions(spark, table, "batch")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load([f"{table}/batch={b}" for b in parts])
