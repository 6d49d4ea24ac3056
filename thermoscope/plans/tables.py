"""Table queries: case-insensitive name order, longest word, prefix lookup, array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import tables
from thermoscope.sources import read_entries, read_people, read_word_lists

# Prefix used when none is given: a family of keys that nest inside each
# other ("ath", "athathlonis", ...), so the stripped suffixes are telling.
DEFAULT_PREFIX = "ath"


def sort_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """People ordered by last name, then first name, ignoring case, with their positions."""
    return tables.sort_ignore_case(read_people(spark, root))


def longest_word(spark: SparkSession, root: str) -> DataFrame:
    """Per row of words, the longest word and its 0-based position, the first one winning ties."""
    return tables.longest_words(read_word_lists(spark, root))


def prefix_lookup(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Entries under ``prefix``, with the prefix stripped from their keys."""
    return tables.prefix_lookup(read_entries(spark, root), prefix)


def array_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Flatten, take three, word lengths and reversals, leading positive run, sum and prepend."""
    return tables.array_transforms(read_word_lists(spark, root))


SORT_IGNORE_CASE_SQL = """
SELECT person_id, first_name, last_name, seq,
       row_number() OVER (ORDER BY lower(last_name) NULLS FIRST, lower(first_name) NULLS FIRST, seq DESC) AS position
FROM people
"""

LONGEST_WORD_SQL = """
SELECT row_id, word, position::INTEGER AS position FROM (
  SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM word_lists)
WHERE word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(word) DESC, position) = 1
"""

PREFIX_LOOKUP_SQL = f"""
SELECT substr(key, {len(DEFAULT_PREFIX) + 1}) AS suffix, value FROM entries WHERE starts_with(key, '{DEFAULT_PREFIX}')
"""

ARRAY_TRANSFORMS_SQL = """
SELECT row_id,
  flatten(list_filter(nested, lambda x: x IS NOT NULL)) AS flat,
  list_slice(flatten(list_filter(nested, lambda x: x IS NOT NULL)), 1, 3) AS first3,
  list_transform(words, lambda w: length(w)::INTEGER) AS word_lengths,
  list_transform(words, lambda w: reverse(w)) AS reversed_words,
  list_slice(numbers, 1, cut - 1) AS positive_prefix,
  list_slice(numbers, cut, len(numbers)) AS rest,
  CASE WHEN numbers IS NULL THEN NULL ELSE coalesce(list_sum(numbers), 0)::BIGINT END AS total,
  CASE WHEN numbers IS NULL THEN NULL ELSE list_prepend(4, numbers) END AS prepended
FROM (SELECT *, coalesce(list_position(list_transform(numbers, lambda x: x IS NULL OR x <= 0), true),
                         len(numbers) + 1) AS cut FROM word_lists)
"""
