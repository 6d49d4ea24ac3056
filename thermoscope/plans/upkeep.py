"""Jobs that fill or mend the tables that the alert job reads: proposed rules, and repaired sensor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.config import run_dir
from thermoscope.operators.rule_review import propose_thresholds
from thermoscope.operators.sensor_ids import repair_ids, with_repaired_ids
from thermoscope.plans.common import CLEAN_READINGS_SQL, CLEAN_UPDATES_SQL, key_splits
from thermoscope.sources import clean_readings, read_readings, read_threshold_updates, valid_readings, valid_updates


def rule_proposal_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a rule for every sensor: the lowest threshold that at most one in a hundred of its jumps exceeds.

    The table can be given to the alert job as its ``rules``.
    """
    target = out or run_dir(spark, "proposed_rules")
    readings = valid_readings(read_readings(spark, root))
    propose_thresholds(readings, key_splits(readings, "sensor_id")).write.parquet(target)
    return spark.read.parquet(target)


def sensor_id_repair_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes readings and updates with one id per sensor, and returns which spelling became which.

    The folder ``out`` gets the tables ``repairs``, ``readings`` and ``threshold_updates``.
    """
    target = out or run_dir(spark, "repaired_ids")
    readings, updates = read_readings(spark, root), read_threshold_updates(spark, root)
    repair_ids(clean_readings(readings, ["sensor_id"]), valid_updates(updates)).write.parquet(f"{target}/repairs")
    repairs = spark.read.parquet(f"{target}/repairs")
    with_repaired_ids(readings, repairs).write.parquet(f"{target}/readings.parquet")
    with_repaired_ids(updates, repairs).write.parquet(f"{target}/threshold_updates.parquet")
    return repairs


RULE_PROPOSAL_JOB_SQL = f"""
SELECT sensor_id, min(jump) AS threshold, any_value(jumps) AS jumps, arg_min(above, jump) AS alerts FROM (
  SELECT *, count(*) OVER (PARTITION BY sensor_id) AS jumps,
         count(*) OVER (PARTITION BY sensor_id) - count(*) OVER (PARTITION BY sensor_id ORDER BY jump) AS above
  FROM (SELECT sensor_id, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) AS jump FROM ({CLEAN_READINGS_SQL}))
  WHERE jump IS NOT NULL AND NOT isnan(jump))
WHERE jump > 0 AND above * 100 <= jumps GROUP BY sensor_id
"""

SENSOR_ID_REPAIR_JOB_SQL = f"""
SELECT sensor_id, first_value(sensor_id) OVER (PARTITION BY same ORDER BY readings DESC, sensor_id) AS repaired_id, readings FROM (
  SELECT sensor_id, count(seq) AS readings, translate(trim(sensor_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same
  FROM (SELECT sensor_id, seq FROM ({CLEAN_READINGS_SQL}) UNION ALL SELECT sensor_id, NULL FROM ({CLEAN_UPDATES_SQL}))
  GROUP BY sensor_id)
"""
