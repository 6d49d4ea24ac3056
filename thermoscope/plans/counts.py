"""Count-window averages over keyed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import counts
from thermoscope.plans.common import key_splits
from thermoscope.sources import read_keyed_values


def count_window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean of each two successive values of a key, in arrival order, without expiry."""
    raw = read_keyed_values(spark, root)
    return counts.count_window_avg(raw.where(F.col("value").isNotNull()), key_splits(raw, "key"))


def count_window_avg_expiring(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`count_window_avg`, a waiting value expiring after one second of processing time."""
    raw = read_keyed_values(spark, root)
    return counts.count_window_avg_expiring(raw.where(F.col("value").isNotNull()), key_splits(raw, "key"))


_CLEAN_VALUES_SQL = "SELECT DISTINCT ON (seq) * FROM keyed_values WHERE value IS NOT NULL"
_PAIR_AVG_SQL = (
    "((((prev::HUGEINT + value::HUGEINT + 9223372036854775808::HUGEINT) % 18446744073709551616::HUGEINT"
    " + 18446744073709551616::HUGEINT) % 18446744073709551616::HUGEINT - 9223372036854775808::HUGEINT) // 2)::BIGINT"
)

COUNT_WINDOW_AVG_SQL = f"""
SELECT key, seq, {_PAIR_AVG_SQL} AS avg FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS n,
         lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev
  FROM ({_CLEAN_VALUES_SQL}))
WHERE n % 2 = 0
"""

COUNT_WINDOW_AVG_EXPIRING_SQL = f"""
SELECT key, seq, {_PAIR_AVG_SQL} AS avg FROM (
  SELECT *, row_number() OVER (PARTITION BY key, run ORDER BY seq) AS pos FROM (
    SELECT *, sum(CASE WHEN prev_clock IS NULL OR clock_ms - prev_clock >= 1000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY seq) AS run
    FROM (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev,
                 lag(clock_ms) OVER (PARTITION BY key ORDER BY seq) AS prev_clock
          FROM ({_CLEAN_VALUES_SQL}))))
WHERE pos % 2 = 0
"""
