"""Ready-made corpus queries: ``(spark, root) -> DataFrame`` over the folder ``root`` of stored tables.

Each applies one operator, with the settings meant for production, to every
row and whole text of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.config import table_path
from thermoscope.llm import clustering, exact_dedup, licenses, line_dedup, mixing, personal_data, pieces, quality, resampling, secret_scan, simhash


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def piece_model(folder: str | None = None) -> str:
    """The sentence-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """``(doc_id, piece_ids, decoded)``: every document's piece ids, and the text they stand for."""
    vocabulary = pieces.load_vocabulary(model_file or piece_model())
    encoded = pieces.encode_pieces(documents(spark, root).select("doc_id", "text"), vocabulary)
    return pieces.decode_pieces(encoded, vocabulary).select("doc_id", "piece_ids", "decoded")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size, in random order."""
    docs = documents(spark, root)
    sizes = mixing.source_sizes(docs)
    return mixing.mix_sources(docs, mixing.tempered_weights(sizes), sizes)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of documents with fingerprints at most 3 bits apart."""
    return simhash.near_duplicates(documents(spark, root), shingle_length=3, max_bits=3)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: which copy of each text stays."""
    return exact_dedup.label_copies(documents(spark, root))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that stand elsewhere in the same or nearly the same words."""
    return line_dedup.drop_repeated_lines(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, score and verdict for every document; see ``quality.rate_documents``."""
    labels = spark.read.parquet(table_path(root, "labels"))
    rated = quality.rate_documents(documents(spark, root), labels)
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per document, where three common license phrases stand, and the labels of all licenses named."""
    found = licenses.scan_licenses(documents(spark, root).select("doc_id", "text"))
    join = lambda c: F.array_join(c, ",")
    starts = F.col("phrase_starts")
    return found.select("doc_id", "n_words", F.size(starts).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), join("phrase_labels").alias("base_labels"), join("labels").alias("labels"), "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts of rule-checked personal data, a digest of its places, and all spans to redact."""
    found = personal_data.find_personal_data(documents(spark, root).select("doc_id", "text"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("checked").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts of secrets that patterns find, a digest of their places, and all secrets, decoded ones too."""
    found = secret_scan.find_secrets(documents(spark, root).select("doc_id", "text"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.PATTERN_KINDS), F.sha2(listed("matched").cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's language, and the rank of the quarter drawn by it."""
    target = spark.read.parquet(table_path(root, "benchmark"))
    return resampling.resample(documents(spark, root), target, percent=25, seed=7)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every stored vector's cluster of 16, with distances and a digest of the centroid."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    found = clustering.cluster_vectors(vectors, k=16, rounds=3, seed=1)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
