"""Draws the documents whose language is most like that of a small target set.

Words and word pairs are hashed to buckets, and a bucket's gain says how much
more of the target's features fall into it than of the corpus's.  A document's
weight is the mean gain of its features.  To the weight comes random noise that
follows from the document's id; drawing the documents with the highest sums then
is drawing without replacement, with chances in proportion to the exponential
of the weights.

The cutoff is a number, and it is found by counting: each count over the stored
scores tells how many rows lie above a few thresholds, and so in which of the
ranges between them the cutoff lies.  Only the rows above it are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.config import run_dir

BUCKETS = 10_000
MIN_WORDS = 20
#: Thresholds counted at once; 15 of them halve the range four times.
_THRESHOLDS = 15
_PART_BYTES = 1 << 20
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: For each byte: itself in lower case if it belongs to a word, and otherwise a space. Bytes from 128 on do.
_WORD_BYTES = bytes(b if b in _LETTERS or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of a text's words and word pairs, with the number of words, for a part of the text at a time.

    Letters A-Z count as lower-case ones; words are what stands between other
    ASCII characters than letters and digits.
    """
    data = (text or "").encode().translate(_WORD_BYTES)
    start, before = 0, None
    while start < len(data):
        end = data.find(b" ", start + _PART_BYTES)
        end = end if end >= 0 else len(data)
        words = data[start:end].split()
        start = end
        if not words:
            continue
        singles = list(map(crc32, words))
        # A pair's checksum goes on from that of its first word.
        firsts = singles if before is None else [before, *singles]
        pairs = map(crc32, words if before is not None else words[1:], map(crc32, repeat(b" "), firsts))
        yield len(words), np.fromiter((*singles, *pairs), np.int64) % BUCKETS
        before = singles[-1]


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all ``texts`` (one column) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["bucket", "n"])

    counts = [0] * BUCKETS
    for bucket, n in texts.mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousand times the logarithm of how much larger a bucket's share is in the target, one added to each count."""
    every, aim = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * aim))) for s, t in zip(corpus, target)], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    names = ["n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                words = features = total = 0
                for n, buckets in feature_buckets(text.as_py()):
                    words, features, total = words + n, features + len(buckets), total + int(gains[buckets].sum())
                rows.append((words, features, total // features if features else 0))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, names)

    weigh = F.arrow_udf(run, "struct<n_words:bigint,n_features:bigint,weight:bigint>")
    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def _noise(seed: int) -> Column:
    """Thousand times a number of the standard Gumbel distribution, which follows from ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def _largest_reached(rows: DataFrame, value: str, wanted: int) -> int:
    """The largest number that at least ``wanted`` rows have as ``value`` or exceed; there have to be so many rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        # ``low`` is always reached by enough rows, and nothing above ``high`` is.
        steps = sorted({low + -(-(high - low) * i // _THRESHOLDS) for i in range(1, _THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(F.col(value) >= s) for s in steps]).first()
        reached = [s for s, n in zip(steps, counts) if n >= wanted]
        missed = [s for s, n in zip(steps, counts) if n < wanted]
        low, high = max([low, *reached]), min([high, *(s - 1 for s in missed)])
    return low


def _ranked(drawn: DataFrame, folder: str) -> DataFrame:
    """``drawn`` with ``rank`` from 1, by falling score and then by id.

    The rows are dealt by ranges of the order, sorted within each and stored,
    so a row's rank is its place in its range after the rows of all earlier ones.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    place = F.monotonically_increasing_id()
    drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place).write.parquet(folder)
    placed = drawn.sparkSession.read.parquet(folder)
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row for each range
    starts, total = [], 0
    for number, count in sizes:
        starts.append((number, total))
        total += count
    starts = F.broadcast(drawn.sparkSession.createDataFrame(starts, "part bigint, start bigint"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("part", part).join(starts, "part").withColumn("rank", rank).drop("part", "start", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``, all long, for every row of ``docs``.

    Of the documents with ``min_words`` at least, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, of equal ones those with
    smaller ids.  Their ranks count from 1; other documents have none.

    A null text has no words.  A row without an id has no score and is never
    drawn.  Repeated ids are ranked as rows of their own; where such rows tie at
    the cutoff, as many as fit are drawn.  An empty target leaves the weights to
    the corpus counts alone.
    """
    folder = run_dir(docs.sparkSession, "resampled")
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    scored = _weighed(docs, gains).withColumn("score", F.col("weight") + _noise(seed))
    scored.write.parquet(f"{folder}/scores")
    scored = docs.sparkSession.read.parquet(f"{folder}/scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    can = scored.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = scored.filter(F.col("n_words") >= min_words).count() * percent // 100
    wanted = min(wanted, can.count())
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    score = _largest_reached(can, "score", wanted)
    tied = can.filter(F.col("score") == score).select((-F.col("doc_id")).alias("falling"))
    last = -_largest_reached(tied, "falling", wanted - can.filter(F.col("score") > score).count())
    above = F.coalesce((F.col("n_words") >= min_words) & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))), F.lit(False))
    ranked = _ranked(scored.filter(above).select(*columns), f"{folder}/drawn")
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).union(scored.filter(~above).select(*columns, F.lit(None).cast("bigint")))
