"""Declared schemas of the raw tables.

Reading with a declared schema means no inference pass over the files and a
type error, not a silent cast, when a file does not match.
"""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

THRESHOLD_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

KEYED_VALUES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
    ]
)

SINK_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

CLOCK_MARKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

WORD_LISTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("numbers", T.ArrayType(T.IntegerType())),
        T.StructField("nested", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)

RULES = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)
