"""From raw documents to piece ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before it kept and ``root`` the folder of stored tables, and returns a
DataFrame.  ``run`` writes each stage's result as Parquet to the cluster's
shared folder and reads it again for the next one.

Documents keep the columns of the ``documents`` table.  Rows without a
``doc_id`` cannot be named by stages that compare documents; those stages pass
them on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.config import run_dir, table_path
from thermoscope.llm import line_dedup, mixing, pieces, quality, queries, simhash


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return quality.rate_documents(docs, labels).filter("kept").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that stand elsewhere; ``n_chars`` follows the text, and emptied documents go."""
    rest = line_dedup.drop_repeated_lines(docs).filter("dropped_lines = 0 or trim(text) <> ''")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; repeated rows give one."""
    groups = simhash.near_duplicates(docs, shingle_length=3, max_bits=3)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_copy", copy).filter("_copy = 1")
    return kept.select(*docs.columns).union(docs.filter("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that a source's share follows the square root of its size, in random order."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix_sources(docs, mixing.tempered_weights(sizes), sizes).select(*docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return pieces.encode_pieces(docs, pieces.load_vocabulary(queries.piece_model()))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
