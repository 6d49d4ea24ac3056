"""Quality rules for documents: repetition and length limits, and a comparison with trusted text.

A document is scored by how much likelier its n-grams are in trusted documents
than in the corpus as a whole.  N-grams are words, word endings and pairs of
successive words, hashed to a fixed number of buckets; a bucket's weight is the
log of the ratio between its share among the trusted documents' n-grams and its
share among all n-grams.  The score is the mean weight, so a document's length
does not matter.  The threshold lies below what trusted documents score.  For
that, each is scored by weights learned without its own fifth of them, so every
trusted document counts for the weights and for the threshold.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.components import join_small
from thermoscope.llm.text import let, pair_hashes, split_words

BUCKETS = 1 << 14
#: Buckets of word pairs, which follow the others.
PAIR_BUCKETS = 1 << 15
#: Parts of the trusted documents, each of which is scored by what the others teach.
FOLDS = 5
#: The threshold is the score that this share of the trusted documents stays below, less the margin.
LOWEST_SHARE, MARGIN = 0.005, 0.2
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SMOOTHING = 1.0
#: Added to a pair's observed and expected number, so that pairs too rare to tell hardly count.
_PAIR_SMOOTHING = 4.0


def _word_pairs(words: Column) -> Column:
    """A hash for each word with the next one; the last word stands alone."""
    return pair_hashes(F.transform(words, lambda w: F.xxhash64(w)), 1)


def _pair_bucket(pair: Column) -> Column:
    return (F.pmod(pair, F.lit(PAIR_BUCKETS)) + BUCKETS).cast("int")


def _ngrams(word: Column) -> list[Column]:
    """Buckets of a word's n-grams: the word, and its last three characters."""
    return [F.pmod(h, F.lit(BUCKETS)).cast("int") for h in (F.xxhash64(word), F.xxhash64(F.lit(3), F.right(word, F.lit(3))))]


def good_folds(labels: DataFrame) -> DataFrame:
    """``(doc_id, fold)``: all documents labelled as good and not toxic, dealt by hash into ``FOLDS`` parts."""
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.withColumn("fold", F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(FOLDS)).cast("int"))


def good_ids(labels: DataFrame, held_out: bool, sample: int | None = None) -> DataFrame:
    """Ids of the first part of ``good_folds``, or of all others, or of up to ``sample`` of them, chosen by hash."""
    good = good_folds(labels).filter(F.col("fold") == 0 if held_out else F.col("fold") != 0).select("doc_id")
    return good if sample is None else good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The weight of each bucket, from the n-grams of all ``docs`` and of those whose ids are in ``trusted``."""
    return fold_weights(docs, trusted.select("doc_id", F.lit(0).alias("fold")))[0]


def fold_weights(docs: DataFrame, trusted: DataFrame) -> tuple[list[float], list[list[float]]]:
    """The weight of each bucket from all ``trusted`` documents, ``(doc_id, fold)``, and for each fold from the others."""
    marked = join_small(docs.select("doc_id", "text"), trusted, "doc_id", "left")
    with_next = lambda words: F.transform(words, lambda w, i: F.struct(w.alias("word"), F.get(words, i + 1).alias("next")))
    words = marked.select("fold", F.explode(let(split_words(F.col("text")), with_next)).alias("w")).select("fold", "w.*")
    pair = F.xxhash64(F.xxhash64("word"), F.when(F.col("next").isNotNull(), F.xxhash64("next")))
    ngrams = words.select("fold", F.explode(F.array(*_ngrams(F.col("word")), _pair_bucket(pair))).alias("bucket"))
    counts = ngrams.groupBy("bucket").agg(F.count("*").alias("all"), *[F.count_if(F.col("fold") == k).alias(f"fold{k}") for k in range(FOLDS)])
    counted = {bucket: (every, folds) for bucket, every, *folds in counts.collect()}  # at most BUCKETS + PAIR_BUCKETS rows
    every = [counted.get(b, (0, [0] * FOLDS)) for b in range(BUCKETS + PAIR_BUCKETS)]
    totals = lambda part: [sum(n) for n in zip(*part)]

    def weights(without: int | None) -> list[float]:
        known = [(sum(folds) - (0 if without is None else folds[without]), n) for n, folds in every]
        single, pairs = known[:BUCKETS], known[BUCKETS:]
        return _log_ratios(single, *totals(single)) + _pair_log_ratios(pairs, *totals(pairs))

    return weights(None), [weights(k) for k in range(FOLDS)]


def _log_ratios(counts: list[tuple[int, int]], good: int, everything: int) -> list[float]:
    """Log of the trusted share over the whole share per bucket; all 0 where nothing is trusted.

    The trusted share is smoothed towards the whole one, so a bucket too rare
    to tell has a weight near 0.
    """
    if not good:
        return [0.0] * len(counts)
    pull = _SMOOTHING * len(counts)
    ratio = lambda t, a: ((t + pull * a / everything) / (good + pull)) / (a / everything) if a else 1.0
    return [round(math.log(ratio(t, a)), 5) for t, a in counts]


def _pair_log_ratios(counts: list[tuple[int, int]], good: int, everything: int) -> list[float]:
    """Log of a pair's number in trusted text over the number expected from its share of all pairs."""
    expected = lambda a: a * good / max(everything, 1)
    return [round(math.log((t + _PAIR_SMOOTHING) / (expected(a) + _PAIR_SMOOTHING)), 5) for t, a in counts]


def _as_column(spark: SparkSession, weights: list) -> Column:
    """``weights`` as the value of a one-row table, which keeps these many numbers out of the text of every plan."""
    return spark.createDataFrame(pa.table({"weights": [weights]})).scalar()


def _score(words: Column, pairs: Column, weights: Column) -> Column:
    """The mean weight of the words and their endings, plus that of the word pairs; 0 without words."""
    of_words = lambda known: F.aggregate(words, F.lit(0.0), lambda s, w: s + sum((F.get(known, b) for b in _ngrams(w)), F.lit(0.0)))
    of_pairs = lambda known: F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.get(known, _pair_bucket(p)))
    # The weights are a large value, which the plan should name once.
    return let(weights, lambda known: of_words(known) / 2 + of_pairs(known)) / F.greatest(F.size(words), F.lit(1))


def score_threshold(docs: DataFrame, trusted: DataFrame, weights: Column) -> float:
    """The least score of a document to keep, from all ``trusted`` ones, ``(doc_id, fold)``; without any, no limit.

    ``weights`` has an array for each fold.
    """
    held = join_small(docs.select("doc_id", "text"), trusted, "doc_id", "inner")
    held = held.select("text", F.get(weights, F.col("fold")).alias("weights"))
    score = let(split_words(F.col("text")), lambda words: let(_word_pairs(words), lambda pairs: _score(words, pairs, F.col("weights"))))
    # Rounded scores are few, however many documents there are.
    counts = held.select(F.round(score, 4).alias("score")).groupBy("score").count()
    lowest = counts.agg(F.percentile("score", LOWEST_SHARE, F.col("count"))).first()[0]
    return -math.inf if lowest is None else lowest - MARGIN


def repeated_words(pairs: Column) -> Column:
    """How many words lie in a run of eight that the text has twice or more, the first one included.

    ``pairs`` are the hashes of the text's word pairs.
    """
    hashes = pair_hashes(pair_hashes(pairs, 2), 4)
    runs = F.slice(hashes, 1, F.greatest(F.size(pairs) - 7, F.lit(0)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r)))


def _covered(runs: Column) -> Column:
    """The number of places covered by runs of eight whose hash comes twice; the hashes are sorted to find those."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    twice = lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
    starts = F.array_sort(F.transform(let(placed, twice), lambda x: x["i"]))
    new = lambda s: F.transform(s, lambda i, k: F.least(F.coalesce(F.get(s, k + 1) - i, F.lit(8)), F.lit(8)))
    return F.aggregate(let(starts, new), F.lit(0), lambda n, x: n + x)


def rate_documents(docs: DataFrame, labels: DataFrame, min_score: float | None = None) -> DataFrame:
    """``docs`` with counts, ``score``, ``base_failed`` and ``kept`` added or replaced.

    Counts (long): ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in runs of eight
    that occur twice or more.  ``base_failed`` means under 20 words, or over 30
    percent of them in such runs.  ``kept`` needs a passed base and a score of
    ``min_score`` at least, by default ``score_threshold``.

    A null text has no words.  Every row is rated by itself, so null or
    repeated ids change nothing but which documents count as trusted.  These
    are all that are labelled as good.  Without any, every score is 0 and
    rejects nothing.
    """
    trusted = good_folds(labels)
    learned, by_fold = fold_weights(docs, trusted)
    if min_score is None:
        min_score = score_threshold(docs, trusted, _as_column(docs.sparkSession, by_fold))
    text = F.coalesce(F.col("text"), F.lit(""))
    with_word = lambda lines: F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column, pairs: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
            repeated_words(pairs).cast("bigint").alias("n_repeat_words"),
            _score(words, pairs, F.col("weights")).alias("score"),
        )

    added = {
        "n_words": F.col("m.n_words"),
        "word_chars": F.col("m.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": let(with_word(F.split(text, "\n")), lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint"),
        "n_repeat_words": F.col("m.n_repeat_words"),
        "score": F.col("m.score"),
        "base_failed": (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words")),
    }
    weighed = docs.select(F.struct("*").alias("doc"), "text", _as_column(docs.sparkSession, learned).alias("weights"))
    rated = weighed.select("doc", "text", let(split_words(text), lambda words: let(_word_pairs(words), lambda pairs: measured(words, pairs))).alias("m"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added and c != "kept"]
    rated = rated.select(*own, *[value.alias(name) for name, value in added.items()])
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
