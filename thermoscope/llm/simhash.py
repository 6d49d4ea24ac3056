"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Equal fingerprints are one class, so copies cost nothing further.  Blocks of
equal bits propose pairs of the others (see ``hamming``), and a table of
distances to many fixed reference fingerprints discards most of them: where any
one distance differs by more than ``k``, so do the fingerprints.  The bits of
the survivors are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.components import connected_components, stored
from thermoscope.llm.hamming import BLOCK_LIMIT, close_pairs, signed

PIVOTS = 12
_CHUNK = 100_000


def fingerprint(text: bytes, length: int) -> int:
    """SimHash of the ``length``-word shingles of a UTF-8 text, as a signed long.

    A-Z count as a-z.  Fewer words give one shingle, no words give 0.
    """
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length)))) if len(words) >= length else iter([b" ".join(words)])
    votes, count = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, _CHUNK)), "<u8")):
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, bits)``: one row per row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or b"", shingle_length) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id {narrow.schema[0].dataType.simpleString()}, bits bigint")


def _pivot_distances(bits: Column) -> Column:
    """Hamming distances to the reference fingerprints, which are hashes of 0, 1, 2, ..."""
    pivots = [signed(xxhash.xxh64_intdigest(str(i), 0)) for i in range(PIVOTS)]
    return F.array(*[F.bit_count(bits.bitwiseXOR(F.lit(p))).cast("tinyint") for p in pivots])


def near_duplicates(docs: DataFrame, shingle_length: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text", block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the row's own included.  Texts without a word
    have fingerprint 0 and are linked like others.  A null id stays null and is
    never the smallest, unless its whole group has none.  Repeated rows are
    returned as often as they come; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_length, id_col, text_col))
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(classes.select("bits"), max_bits, block_limit, _pivot_distances))
    placed = classes.join(groups, classes["bits"] == groups["node"], "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    placed = stored(placed)
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = stored(placed.join(lowest, "component").select("bits", "component_id"))
    return prints.join(of_class, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
