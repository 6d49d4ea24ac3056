"""Per-key logic of the count window and the buffered sink, on Spark's own keyed state.

Spark hands over all rows that a micro-batch has for a key, in no order, and
keeps what the processor saves for it in the checkpoint.  The rows are put in
arrival order here.  They are held by one task, so the trigger's file limit is
what bounds them.  A source delivers a key's rows in arrival order from one
micro-batch to the next; what comes again after a restart is not above the
greatest ``seq`` seen, and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed state needs; the session's own choice comes back."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def _new_rows(chunks: Iterator[pd.DataFrame], last_seq: int | None) -> pd.DataFrame:
    """A key's rows that came for the first time, by ``seq``."""
    rows = pd.concat(list(chunks)).drop_duplicates("seq").sort_values("seq")
    return rows if last_seq is None else rows[rows["seq"] > last_seq]


class PairAverages(StatefulProcessor):
    """Integer means of each two successive values of a key; state: the last row, and its value while it waits for a partner."""

    OUTPUT = "key bigint, seq bigint, avg bigint"

    def __init__(self, ttl_ms: int | None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq bigint, clock_ms bigint, waiting bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seq, clock, waiting = self.last.get() or (None, None, None)
        new = _new_rows(rows, seq)
        if new.empty:
            return
        columns = [new[c].to_numpy() for c in ("seq", "clock_ms", "value")]
        if waiting is not None:
            columns = [np.insert(c, 0, old) for c, old in zip(columns, (seq, clock, waiting))]
        seqs, clocks, values = columns
        second = self._completes(clocks)
        # The sum wraps around in 64 bits, and the division goes towards zero.
        total = (values + np.roll(values, 1))[second]
        mean = total // 2 + ((total < 0) & (total % 2 == 1))
        self.last.update((int(seqs[-1]), int(clocks[-1]), None if second[-1] else int(values[-1])))
        yield pd.DataFrame({"key": key[0], "seq": seqs[second], "avg": mean})

    def _completes(self, clocks: np.ndarray) -> np.ndarray:
        """Which rows complete a pair: every second one since the start or the last gap of the expiry time."""
        place = np.arange(len(clocks))
        starts = np.zeros(len(clocks), bool)
        if self.ttl_ms is not None:
            starts[1:] = np.diff(clocks) >= self.ttl_ms
        return (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 1

    def close(self) -> None:
        pass


class ChunkedRecords(StatefulProcessor):
    """A shard's records in complete chunks; state: the records of the unfinished one."""

    OUTPUT = "shard int, seq bigint, key string, value int, chunk bigint"

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "last_seq bigint, chunks bigint")
        self.pending = handle.getListState("pending", "seq bigint, key string, value int, chunk bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last_seq, chunks = self.seen.get() or (None, 0)
        new = _new_rows(rows, last_seq)
        if new.empty:
            return
        held = [record[:3] for record in self.pending.get()]
        records = held + list(new[["seq", "key", "value"]].astype(object).where(new[["seq", "key", "value"]].notna(), None).itertuples(index=False, name=None))
        complete = len(records) // self.size
        numbered = [(int(s), k, None if v is None else int(v), chunks + i // self.size) for i, (s, k, v) in enumerate(records)]
        flushed, rest = numbered[: complete * self.size], numbered[complete * self.size :]
        self.seen.update((numbered[-1][0], chunks + complete))
        self.pending.put(rest) if rest else self.pending.clear()
        if flushed:
            out = pd.DataFrame(flushed, columns=["seq", "key", "value", "chunk"]).astype({"value": "Int32"})
            out.insert(0, "shard", key[0])
            yield out

    def close(self) -> None:
        pass


def saved_list(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The elements of a list that a query keeps per key, with the key's columns, after its last micro-batch."""
    return spark.read.format("statestore").option("stateVarName", name).load(checkpoint).select("key.*", "list_element")
