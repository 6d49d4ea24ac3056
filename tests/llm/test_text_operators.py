"""Operators that handle each document by itself, against plain Python versions on small rows."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from thermoscope.llm import licenses, personal_data, pieces, quality, queries

# Addresses and numbers in these texts are made up for the test.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0",
    "This work is licensed under the GNU General Public License, version 3.",
    "a..b@c.d. x_1@e.f_g@h.i a@b.c_d@e.f a@b @x.y 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111-1111 1111 4111--1111",
    "+1 (743) 555-3824+49 30 123456 +1 2 é +44 20 7946 0958",
    "the same eight words stand here again now " * 5 + "tail",
    "x\nx\n\ny\nx\n \n ",
    "1 " * 9000 + "a." * 9000 + "@" + "b." * 9000 + "c 1.1.1.1",
    "emoji 😀 ▁ marks \x00 and\x01 ｆｕｌｌ width  double  spaces ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de", 7) for i, t in enumerate(TEXTS)] + [(3, "one", "de", 7), (None, "one", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_words int")


@pytest.fixture(scope="module")
def model_file():
    return queries.piece_model(os.environ["TOKENIZER_DIR"])


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_pieces_round_trip(docs, model_file):
    vocabulary = pieces.load_vocabulary(model_file)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r.decoded == r.text for r in rows)
    assert {r.piece_ids is None for r in rows if r.text is None} == {True}


def test_pieces_are_the_best_segmentation(model_file):
    """The reference library segments alike when given the same scores and the same kind of search."""
    vocabulary = pieces.load_vocabulary(model_file)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(open(model_file, "rb").read())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    codec = pieces.PieceCodec(vocabulary)
    score = lambda ids: sum(vocabulary.scores[i] for i in ids)
    for text in ["Hello world, this is a test.", "Vièle aile mentoiier éanment", "thntblere of then edtioner", "a  b\nc"]:
        assert math.isclose(score(codec.encode(text)), score(reference.encode(text)), rel_tol=1e-5)


def test_quality_counts(spark, docs):
    labels = spark.createDataFrame([(4, 1, 0), (5, 1, 1), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    for row in quality.rate_documents(docs, labels).collect():
        words, seen, repeated = words_of(row.text), set(), 0
        for line in (row.text or "").split("\n"):
            if words_of(line):
                repeated += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated, len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_rejects_what_is_unlike_trusted_text(spark):
    rng = random.Random(5)
    good = [(i, " ".join(f"word{rng.randrange(500)}" for _ in range(2000))) for i in range(40)]
    junk = [(100 + i, " ".join(f"x{rng.randrange(500)}$$$" for _ in range(2000))) for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.rate_documents(docs, labels).filter("kept").collect()}
    assert kept == {i for i, _ in good}
    none = quality.rate_documents(docs, labels.limit(0)).collect()
    assert {r.score for r in none} == {0.0}
    assert all(r.kept != r.base_failed for r in none)


def test_every_good_label_counts(spark):
    labels = spark.range(60_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    assert quality.good_ids(labels, False).count() + quality.good_ids(labels, True).count() == 60_000
    docs = labels.selectExpr("doc_id", "'good words' as text")
    # Each word, its ending and its pair come once in each document: all are equally frequent in trusted text.
    assert quality.bucket_weights(docs, quality.good_ids(labels, False)) == quality.bucket_weights(docs, labels.select("doc_id"))
    rated = quality.rate_documents(docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, "good words").otherwise("other terms")), labels)
    assert {round(r.score, 2) for r in rated.select("score").distinct().collect()} == {0.0}


def test_every_good_document_counts_for_the_threshold(spark):
    """The worst good document sets the threshold, whichever part it is in."""
    docs = spark.createDataFrame([(i, "plain words here " * 10) for i in range(20)] + [(i, "odd terms there " * 10) for i in range(20, 40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    folds = quality.good_folds(labels)
    even = F.array(*[F.array_repeat(F.lit(float(k)), quality.BUCKETS + quality.PAIR_BUCKETS) for k in range(quality.FOLDS)])
    for fold in {r.fold for r in folds.collect()}:
        # Each word and each pair weighs as much as the number of the fold.
        found = quality.score_threshold(docs, folds.filter(F.col("fold") >= fold), even)
        assert 2 * fold - quality.MARGIN <= found + 1e-9 < 2 * fold + 1
    learned, by_fold = quality.fold_weights(docs, folds)
    assert learned == quality.bucket_weights(docs, labels.select("doc_id"))
    assert by_fold[0] == quality.bucket_weights(docs, quality.good_ids(labels, False))


def test_quality_plans_do_not_spell_out_the_weights(spark, capsys):
    """Spark keeps the text of each plan in the driver's memory."""
    docs = spark.createDataFrame([(i, f"some words {i} " * 10) for i in range(20)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int")
    quality.rate_documents(docs, labels).explain(True)
    assert len(capsys.readouterr().out) < 100_000


def test_quality_scores_follow_their_definition(spark):
    """Scores against counts in plain Python, of texts made of fixed phrases and of the same texts in random order."""
    rng = random.Random(6)
    phrases = [" ".join(f"w{rng.randrange(300)}" for _ in range(6)) for _ in range(40)]
    good = {i: " ".join(rng.choices(phrases, k=20)) for i in range(60)}
    mixed = {i + 100: " ".join(rng.sample(t.split(), len(t.split()))) for i, t in good.items()}
    docs = spark.createDataFrame(list({**good, **mixed}.items()), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id bigint, quality int, toxic int")
    rated = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    trusted, held_out = ({r.doc_id for r in quality.good_ids(labels, part, 100).collect()} for part in (False, True))
    assert trusted | held_out == set(range(50)) and not trusted & held_out and held_out

    # Word order alone tells shuffled texts from good ones that nobody labelled.
    assert min(rated[i].score for i in range(50, 60)) > max(rated[i].score for i in mixed) + 0.1

    pairs = {i: list(zip(t.split(), [*t.split()[1:], None])) for i, t in {**good, **mixed}.items()}
    words = {i: [f for w in t.split() for f in (w, (w[-3:],))] for i, t in {**good, **mixed}.items()}
    count = lambda grams, ids: collections.Counter(g for i in ids for g in grams[i])
    scores = dict.fromkeys(rated, 0.0)
    for grams, weight in ((words, lambda t, a, share: math.log((t + quality.BUCKETS * a) / (share + quality.BUCKETS) / a)), (pairs, None)):
        seen, every = count(grams, trusted | held_out), count(grams, rated)
        n, total = seen.total(), every.total()
        for i in rated:
            value = lambda g: weight(seen[g], every[g] / total, n) if weight else math.log((seen[g] + 4) / (every[g] * n / total + 4))
            scores[i] += sum(map(value, grams[i])) / len(grams[i])
    # Pairs that share a bucket shift a score a little.
    assert max(abs(scores[i] - rated[i].score) for i in rated) < 0.03
    lowest = min(rated[i].score for i in held_out)
    assert all(r.kept for r in rated.values() if r.score >= lowest and not r.base_failed)


def test_license_phrases_and_rules(docs):
    rows = licenses.scan_licenses(docs).collect()
    for row in rows:
        lowered = (row.text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        starts = [i for phrase in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, sorted(row.phrase_starts)) == (len(words), sorted(starts))
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[4] == ["apache-2", "cc-by-nc", "mit"]
    assert labels[5] == ["gpl-3"]
    assert labels[0] == labels[3] == []


def test_a_better_detection_suppresses_what_it_contains(spark):
    docs = spark.createDataFrame([("SPDX-License-Identifier: CC-BY-NC-SA-4.0",)], "text string")
    found = licenses.scan_licenses(docs).first()
    assert [d.label for d in found.detections] == ["cc-by-nc-sa"]


def test_licenses_in_their_usual_spellings(spark):
    """However the words are separated, and also where only a sentence of the license text stands."""
    texts = {
        "it is under the GPL v2": "gpl-2",
        "GPLv3": "gpl-3",
        "Apache License v2.0": "apache-2",
        "released under the GPL": "gpl",
        "under the Apache license": "apache",
        "released\nunder the GNU GPL 3": "gpl-3",
        "released  only under the GNU GPL 3": "gpl-3",
        "covered under the GNU GPL 3": "gpl-3",
        "LGPL-2.1": "lgpl-2.1",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "you may not use this file except in compliance with the License.": "apache-2",
        "a text about nothing under the sun": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: ",".join(r.labels) for r in found} == texts


def test_every_license_sentence_is_found(spark):
    plain = [(label, words) for label, words in licenses.SENTENCES if not set(words) & set("(?[")]
    found = licenses.scan_licenses(spark.createDataFrame(plain, "label string, text string")).collect()
    assert [r.label for r in found if r.label not in r.labels] == []


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def checked(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_data(docs):
    for row in personal_data.find_personal_data(docs).collect():
        expected = checked(row.text or "")
        assert [tuple(s) for s in row.checked] == expected
        assert set(map(tuple, row.spans)) >= set(expected)


def test_trees_tell_held_out_spans_apart(spark):
    cards = [(i, f"my card {4111111111111111} and the mail user{i}@example.com but the sum 12.{i}.7 of {i}55 {i}66") for i in range(60)]
    docs = spark.createDataFrame(cards, "doc_id bigint, text string")
    trees = personal_data.fit_trees(personal_data.training_spans(docs.filter("doc_id < 40")))
    held_out = personal_data.training_spans(docs.filter("doc_id >= 40")).collect()

    def margin(node, features):
        while node.subtreeDepth():
            split = node.split()
            node = node.leftChild() if features[split.featureIndex()] <= split.threshold() else node.rightChild()
        return node.prediction()

    right = [(sum(w * margin(t, r) for w, t in trees) > 0) == (r.label == 1) for r in held_out]
    assert len(right) > 20 and sum(right) / len(right) >= 0.95


def test_proposals_are_redacted(spark):
    """Numbers and addresses are made up for the test."""
    train = [(i, f"phone +1 555 {200 + i} {1000 + i} or +49 30 {123456 + i}, card 4111 1111 1111 1111, mail user{i}@example.com, host 10.0.0.{i}, sum 12.{i}.7 of {i}55 {i}66 and {i}00 200 300") for i in range(80)]
    right = ["555-123-4567", "3782 822463 10005", "030 1234567", "06 12 34 56 78", "2001:db8::8a2e:370:7334", "jo at mail dot host dot com"]
    wrong = ["2024-01-31", "31.01.2024", "12:34:56", "1055 1066"]
    rows = train + [(1000 + i, f"this is {t} indeed") for i, t in enumerate(right + wrong)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).filter("doc_id >= 1000").collect()
    redacted = {r.text[8:-7]: [r.text[s.start : s.end] for s in r.spans] for r in found}
    assert redacted == {t: [t] for t in right} | {t: [] for t in wrong}


def test_all_spans_are_learned_from(spark):
    """The addresses are made up for the test."""
    docs = spark.range(7_000).selectExpr("concat('mail user', id, '@example.com') as text")
    spans = personal_data.training_spans(docs)
    assert spans.count() == 14_000
    counted = personal_data._counted(spans)
    assert counted.count() < 20 and counted.agg({"n": "sum"}).first()[0] == 14_000


def test_each_kind_has_the_lowest_threshold_of_its_precision():
    assert personal_data.lowest_margin([(2.0, 1), (1.0, 1), (0.0, 0), (-1.0, 0)], 0.9) == 0.5
    assert personal_data.lowest_margin([(2.0, 1), (1.0, 0), (0.0, 1)], 0.6) == 0.0
    assert personal_data.lowest_margin([(1.0, 0)], 0.9) == float("inf")
    assert personal_data.lowest_margin([(2.0, 1, 1), (1.0, 0, 1), (0.0, 1, 8)], 0.9) == 0.0


def test_no_rows(docs, spark, model_file):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert pieces.encode_pieces(empty, pieces.load_vocabulary(model_file)).isEmpty()
    assert quality.rate_documents(empty, labels).isEmpty()
    assert licenses.scan_licenses(empty).isEmpty()
    assert personal_data.find_personal_data(empty).isEmpty()
