"""Operators that compare documents with each other, against brute force on small rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from thermoscope.llm import components, exact_dedup, hamming, line_dedup, mixing, revisits, simhash, url_filters

DOC = "doc_id bigint, text string, source string, kept string, bits int"


def groups_of(nodes, linked):
    """The smallest member of each node's group, by following all links."""
    low = dict.fromkeys(nodes)
    for node in sorted(nodes):
        todo = [node] if low[node] is None else []
        while todo:
            at = todo.pop()
            if low[at] is None:
                low[at] = node
                todo += [n for n in nodes if linked(at, n)]
    return low


def test_connected_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, 5), (None, 3), (7, 8), (7, 8)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    both = {frozenset(e) for e in edges if None not in e and e[0] != e[1]}
    nodes = {n for e in both for n in e}
    assert found == groups_of(nodes, lambda a, b: frozenset((a, b)) in both)
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


@pytest.mark.parametrize("block_limit", [512, 2])
def test_close_pairs_connect_the_same_groups(spark, block_limit):
    """With blocks of two at most, all links come from meeting points."""
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints)[:6]:
        for _ in range(6):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    bits = [hamming.signed(p) for p in prints]
    rows = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    pairs = hamming.close_pairs(rows, 3, block_limit, simhash._pivot_distances)
    found = {r.node: r.component for r in components.connected_components(pairs).collect()}
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    assert {b: found.get(b, b) for b in bits} == groups_of(bits, close)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def documents(spark):
    base = [" ".join(f"w{i * 31 + k}" for k in range(400)) for i in range(5)]
    rows = [(10 * i + j, text.replace(f"w{i * 31 + 40 * j}", "other", 1) if j else text) for i, text in enumerate(base) for j in range(4)]
    rows += [(100, None), (101, ""), (102, "É è A"), (103, "two words"), (104, base[0].upper()), (105, base[1]), (105, base[1]), (None, base[1]), (106, "x " * 150_000)]
    return rows, spark.createDataFrame([(i, t, "s", "k", 1) for i, t in rows], DOC)


def test_near_duplicates(spark):
    rows, docs = documents(spark)
    prints = {(i, plain_fingerprint(t)) for i, t in rows}
    ids = groups_of({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {g: min(i for i, p in prints if i is not None and ids[p] == g) for g in set(ids.values())}
    found = simhash.near_duplicates(docs).collect()
    assert sorted(map(str, found)) == sorted(str(type(found[0])(doc_id=i, fingerprint=f"{(p := plain_fingerprint(t)):016x}", component_id=smallest[ids[p]])) for i, t in rows)
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("counters", [10_000, 2])
def test_exact_copies(spark, counters):
    rows, docs = documents(spark)
    found = exact_dedup.label_copies(docs, counters=counters).collect()
    assert len(found) == len(rows)
    for row in found:
        same = [i for i, t in rows if hashlib.sha256((t or "").encode()).hexdigest() == row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(i for i in same if i is not None), len(same))
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(r.kept for r in found) == len({t or "" for _, t in rows})
    assert exact_dedup.label_copies(docs.limit(0)).isEmpty()


def test_frequent_digests_hold_every_heavy_one(spark):
    rows = [("hot",)] * 400 + [("warm",)] * 200 + [(f"d{i}",) for i in range(400)]
    random.Random(3).shuffle(rows)
    found = exact_dedup.frequent_digests(spark.createDataFrame(rows, "digest string").repartition(6), counters=12).collect()
    assert {"hot", "warm"} <= {r.digest for r in found} and len(found) <= 12


def test_repeated_lines_go(spark):
    line = " ".join(f"term{i}" for i in range(120))
    edited = line.replace("term60", "changed")
    rows = [(1, f"{line}\n\nown words here"), (2, f"{line.upper()}\nother words\nother words"), (3, edited), (4, None), (5, ""), (None, line), (6, "words other")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id bigint, text string, dropped_lines int")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("other words", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (line, 0), 6: ("words other", 0)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_are_those_of_a_brute_force_comparison(spark):
    """Lines of 4 to 40 words, up to a quarter of them edited, and a family that shares most of its words."""
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    lines = []
    for n in [*range(4, 41), 30]:
        base = [word() for _ in range(n)]
        lines.append(base)
        for _ in range(40 if len(lines) > 145 else 3):
            line = list(base)
            for _ in range(rng.randint(1, max(n // 4, 1))):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
                line = line or [word()]
            lines.append(line)
    lines = sorted({" ".join(line) for line in lines})
    similar = lambda a, b: word_edits(lines[a].split(), lines[b].split()) <= max(len(lines[a].split()), len(lines[b].split())) // 5
    first = set(groups_of(range(len(lines)), similar).values())
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    kept = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).filter("dropped_lines = 0").collect()}
    assert len(first) < len(lines) * 0.7
    assert kept == first


def test_lines_with_a_frequent_passage_are_compared_by_the_rest(spark):
    """A passage in very many unlike lines hides no similar ones; long lines are found too, with a fifth of their words changed."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    passage, lines = words(6), []
    for n in (20, 60, 120) * 30:
        line = passage + words(n - 6)
        edited = list(line)
        for at in rng.sample(range(6, n), n // 5):
            edited[at] = "changed"
        lines += [line, edited]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    kept = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).filter("dropped_lines = 0").collect()}
    assert kept == set(range(0, len(lines), 2))


def test_lines_are_listed_under_rare_pairs_of_words(spark):
    """Unlike lines with a passage in common do not meet; a line with a fifth of its words changed meets the first one."""
    lines = [[f"p{i}" for i in range(6)] + [f"w{n}-{i}" for i in range(24)] for n in range(300)]
    edited = [f"changed{i}" if i % 5 == 4 else word for i, word in enumerate(lines[0])]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate([*lines, edited])], "doc_id bigint, text string")
    listed = line_dedup.under_rare_pairs(line_dedup.lettered_lines(docs).withColumnRenamed("doc_id", "id"), 0.8)
    keys = {}
    for r in listed.collect():
        keys.setdefault(r.key, set()).add(r.id)
    assert sum(map(len, keys.values())) <= 301 * 14
    assert {frozenset(ids) for ids in keys.values() if len(ids) > 1} == {frozenset((0, 300))}


def test_lines_that_share_many_runs_are_paired_once(spark):
    """Lines of ten words: two with equal parities, one with others, and a group whose members are not paired."""
    line = lambda i: i << 12 | 10
    rows = [(key, line(i), p, 0, line(i)) for key in range(5) for i, p in ((1, 0), (2, 0), (3, 0xFFFFF))]
    rows += [(9, line(i), 0, 0, line(4)) for i in range(4, 40)]
    met = spark.createDataFrame(rows, "key bigint, id bigint, p bigint, q bigint, group bigint")
    assert [tuple(r) for r in line_dedup._between_groups(met, 0.8).collect()] == [(line(1), line(2))]


def test_mix_follows_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") < 4000, "a").when(F.col("id") < 5900, "b").alias("source"), F.lit(1).alias("copy"), F.lit(2).alias("weight"))
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0), ("b", 0.0), ("c", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "weight", "copy"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", None} and all(abs(n - 3000) < 200 for n in counts.values())
    assert mixing.mix_sources(docs, weights.limit(0)).isEmpty() and mixing.mix_sources(docs.limit(0), weights).isEmpty()
    order = [r.doc_id for r in mixed.collect()]
    assert order != sorted(order)
    assert sorted(order) == sorted(r.doc_id for r in mixing.mix_sources(docs, weights).collect())


def test_each_document_comes_as_often_as_its_hash_says(spark):
    """Counts against an inverted Poisson distribution in plain Python, with null ids and texts and repeated rows."""
    texts = {"a": "x" * 900, "b": "y" * 30, None: "z" * 5}
    rows = [(i, texts[s], s) for i, s in enumerate(["a"] * 40 + ["b"] * 60 + [None] * 80)] + [(3, texts["a"], "a"), (500, None, "b"), (None, texts["b"], "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {"a": 1.0, "b": 2.0, None: 3.0}
    found = collections.Counter(r.doc_id for r in mixing.mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), seed=3).collect())

    size = {s: sum(len(t or "") for _, t, of in rows if of == s) for s in weights}
    rate = {s: w / sum(weights.values()) * sum(size.values()) / size[s] for s, w in weights.items()}
    most = max(math.ceil(r / 8) for r in rate.values())
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    hashes = docs.select("doc_id", "source", *[F.xxhash64(key, F.lit(i), F.lit(3)).alias(f"h{i}") for i in range(1, most + 1)]).collect()

    def count(mean, uniform):
        n, chance = 0, math.exp(-mean)
        below = chance
        while below <= uniform:
            n += 1
            chance *= mean / n
            below += chance
        return n

    expected = collections.Counter()
    for doc_id, source, *drawn in hashes:
        parts = max(math.ceil(rate[source] / 8), 1)
        expected[doc_id] += sum(count(rate[source] / parts, ((h % (1 << 64)) >> 11) / 2**53) for h in drawn[:parts])
    assert most > 1 and found == +expected


def test_captures_are_judged_by_the_list_of_their_day(spark):
    rng = random.Random(4)
    changes = [("bad.com", "spam", 10, True), ("bad.com", "spam", 20, False), ("bad.com", "spam", 20, True), ("BAD.com", "spam", 30, True), ("a.bad.com", "ads", 5, True), (None, "ads", 5, True)]
    urls = ["http://a.bad.com/x", "https://user@Bad.com:80/", "http://notbad.com", None, "nothing", ""]
    captures = [(i, rng.choice(urls), rng.randrange(50)) for i in range(300)] + [(999, urls[0], None)]
    found = url_filters.judge_captures(spark.createDataFrame(captures, "capture_id bigint, url string, fetched_ms bigint"), spark.createDataFrame(changes, "entry string, category string, changed_ms bigint, added boolean"))
    rows = {r.capture_id: r.categories for r in found.collect()}
    assert len(rows) == len(captures)
    for i, url, at in captures:
        spam = at is not None and url in urls[:2] and (10 <= at < 20 or at >= 30)
        assert rows[i] == ["ads"] * (at is not None and url == urls[0] and at >= 5) + ["spam"] * spam


def test_revisits_take_the_latest_earlier_response(spark):
    header = lambda tag, **more: {"ETag": tag, **more}
    rows = [
        (1, "http://www.x.org/p/#top", 10, 200, header('"a"', **{"Content-Type": "text", "Date": "1"})),
        (2, "https://X.org/p", 20, 200, header('"b"', **{"Content-Type": "html"})),
        (3, "http://x.org/p", 20, 304, header('W/"a"', date="2", **{"content-type": "no"})),
        (4, "http://x.org/p", 900, 304, header('"b"')),
        (5, "http://x.org/p", 900, 304, header('"c"')),
        (6, "http://x.org/p", 5, 304, None),
        (7, "http://x.org/p", 901, 304, None),
        (7, "http://x.org/p", 901, 304, None),
        (8, None, 901, 304, None),
        (9, "http://x.org/p", 902, 404, None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, fetched_ms bigint, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.source_id, r.outcome) for i, r in found.items()} == {3: (1, "resolved"), 4: (2, "resolved"), 5: (None, "changed"), 6: (None, "no_response"), 7: (2, "resolved")}
    assert found[3].headers == {"etag": 'W/"a"', "content-type": "text", "date": "2"}
    assert revisits.resolve_revisits(records.limit(0)).isEmpty()


def test_revisits_are_those_of_a_search_through_all_records(spark):
    """Random records of few URLs, with many at one moment, against a search record by record."""
    rng = random.Random(8)
    tags = lambda: {k: rng.choice("ab") for k in ("etag", "last-modified") if rng.random() < 0.6}
    records = [(i, f"http://x.org/{rng.choice('aaaab')}", rng.randrange(60), rng.choice([200, 304, 304, 404]), tags()) for i in range(400)]
    found = revisits.resolve_revisits(spark.createDataFrame(records + records[:50], "record_id bigint, url string, fetched_ms bigint, status int, headers map<string,string>")).collect()

    def resolved(url, at, own):
        earlier = [(t, i, stored) for i, u, t, status, stored in records if status == 200 and u == url and t < at]
        if not earlier:
            return None, "no_response"
        _, source, stored = max(earlier, key=lambda r: r[:2])
        name = next((n for n in ("etag", "last-modified") if n in own and n in stored), None)
        return (None, "changed") if name and own[name] != stored[name] else (source, "resolved")

    expected = {i: resolved(url, at, own) for i, url, at, status, own in records if status == 304}
    assert len(found) == len(expected) and {r.record_id: (r.source_id, r.outcome) for r in found} == expected
    assert {outcome for _, outcome in expected.values()} == {"resolved", "changed", "no_response"}
