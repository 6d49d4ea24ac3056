"""The buffered sink: per shard, records leave in chunks of ``threshold`` rows.

Records of a shard are numbered 0, 1, 2, ... in arrival order; row ``i``
belongs to chunk ``i div n`` and a chunk is flushed once it holds ``n``
rows.  A threshold below 1 acts as 1.  The rows of a shard's last,
incomplete chunk are not flushed; they stay in the sink's saved state (the
streaming form keeps them across restarts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.scan import SUM, TOTAL, Scan, SeqRanges, prefix_scan


def effective_threshold(threshold: int) -> int:
    """The sink flushes at ``size >= threshold``, so anything below 1 acts as 1."""
    return max(1, int(threshold))


def chunk_records(records: DataFrame, ranges: SeqRanges, threshold: int = 0, dedup: bool = True) -> DataFrame:
    """``shard, seq, key, value, chunk, flushed`` for every record.

    Numbering within a shard is a running count split into ``seq`` ranges,
    so a shard holding most of the records still runs in parallel.
    """
    n = effective_threshold(threshold)
    scans = [Scan("_i", SUM, F.lit(1)), Scan("_total", TOTAL, F.lit(1))]
    numbered = prefix_scan(records, ["shard"], "seq", ranges, scans, dedup=dedup)
    chunk = F.expr(f"_i div {n}")
    complete_chunks = F.expr(f"_total div {n}")
    return numbered.select(
        "shard", "seq", "key", "value", chunk.alias("chunk"), (chunk < complete_chunks).alias("flushed")
    )


def write_flushed(chunks: DataFrame, path: str, mode: str = "append") -> None:
    """Writes the flushed chunks to Parquet under ``path``, one folder per shard."""
    chunks.where("flushed").write.mode(mode).partitionBy("shard").parquet(path)
