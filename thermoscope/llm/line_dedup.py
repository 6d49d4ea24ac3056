"""Removing lines that occur elsewhere in the corpus, in the same or nearly the same words.

Lines are compared by their words in lower case.  Lines with the same words in
the same order are equal.  Others belong together if their edit similarity,
counted in words, is high enough.  Of each connected group of lines one
occurrence stays, the first by document and place.

An edit changes at most two pairs of neighbouring words.  If every line is
listed under a few more of its pairs than edits can change, in one order of all
pairs, any two similar lines meet.  Rare pairs come first in that order, so
unlike lines seldom meet, and a line is listed under less than half of its pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.components import BROADCAST_BYTES, ScratchTables, connected_components, scratch_tables, stored

MIN_SIMILARITY = 0.8
#: Characters that stand for words: this one and the 2**20 - 1 after it, each of four bytes in UTF-8.
_FIRST_LETTER = 0x10000
#: A line's id has its number of words, up to 4095, in its lowest bits.
_SIZE_BITS = 12
#: Bytes of text that are split into words at a time.
_SLICE = 1 << 18
#: Bits of a word and of a pair of words that tell under which number their occurrences are counted.
_WORD_BITS, _PAIR_BITS = 16, 18
#: Columns of 64 bits each with the parities of a line's words.
_PARITIES = [f"p{i}" for i in range(4)]
#: Lines that are sorted at a time, and the bits of the keys that they are listed under.
_ROWS, _KEY_BITS = 1 << 14, 50
#: Keys are compared in so many parts, one after the other, which divides the disk space that they take.
_PARTS = 4
_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_BYTES = np.where(_SPACES, 0, np.random.RandomState(7).randint(1, 1 << 62, 256)).astype(np.uint64)


def _mixed(x: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Numbers of 64 bits, each of which depends on all bits of the one in ``x``; different ones stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def _sequence_hashes(values: np.ndarray, starts: np.ndarray, factor: int) -> np.ndarray:
    """A hash of each sequence of ``values``; one ends where the next one starts."""
    sizes = np.diff(starts, append=len(values))
    powers = np.multiply.accumulate(np.full(sizes.max(initial=1), factor, np.uint64))
    return np.add.reduceat(values * powers[np.arange(len(values)) - np.repeat(starts, sizes)], starts)


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of a column without nulls, and where each one starts, with the end of the last."""
    column = column.cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, line_no, h1, h2, letters)`` for the lines with a word of ``(doc_id, text)``."""
    for batch in batches:
        ends = _strings(batch.column(1))[1][1:]
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _SLICE)), len(ends)))
        for low, high in zip(cuts, cuts[1:]):
            data, docs = _strings(batch.column(1).slice(low, high - low))
            space = _SPACES[data]
            begins = ~space
            begins[1:] &= space[:-1]
            filled = docs[:-1][docs[:-1] < docs[1:]]
            begins[filled] = ~space[filled]
            words = np.flatnonzero(begins)
            if not len(words):
                continue
            hashes = _mixed(_sequence_hashes(_BYTES[data[words[0] :]], words - words[0], 0xD6E8FEB86659FD93))
            feeds = np.flatnonzero(data == 10)
            doc = np.searchsorted(docs, words, "right") - 1
            line_no = np.searchsorted(feeds, words) - np.searchsorted(feeds, docs[doc])
            lines = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(line_no, prepend=-1) != 0))
            point = (hashes >> np.uint64(44)).astype(np.uint32) + np.uint32(_FIRST_LETTER)
            letters = np.stack([0xF0 | point >> 18, 0x80 | point >> 12 & 63, 0x80 | point >> 6 & 63, 0x80 | point & 63], axis=1).astype(np.uint8)
            places = np.append(lines, len(words)).astype(np.int32) * 4
            both = [_mixed(_sequence_hashes(h, lines, f)).view(np.int64) for h, f in ((hashes, 0xCA5A826395121157), (_mixed(hashes, 0xFF51AFD7ED558CCD), 0xC4CEB9FE1A85EC53))]
            text = pa.StringArray.from_buffers(len(lines), pa.py_buffer(places), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc[lines] + low)), pa.array(line_no[lines].astype(np.int32)), *map(pa.array, both), text], ["doc_id", "line_no", "h1", "h2", "letters"])


def lettered_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, h1, h2, letters)`` for each line with a word of documents with an id.

    ``h1`` and ``h2`` are hashes of the line's words in order, ``letters`` has a character for each word.
    """
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.lower("text").alias("text"))
    return texts.mapInArrow(_lines_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line_no int, h1 bigint, h2 bigint, letters string")


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of all words of ``(id, letters)``, the row of each, and the number of words of each row."""
    data, starts = _strings(batch.column(1))
    b = data.reshape(-1, 4).astype(np.uint64) & np.array([7, 63, 63, 63], np.uint64)
    sizes = np.diff(starts) // 4
    point = b[:, 0] << np.uint64(18) | b[:, 1] << np.uint64(12) | b[:, 2] << np.uint64(6) | b[:, 3]
    return point - np.uint64(_FIRST_LETTER), np.repeat(np.arange(len(sizes)), sizes), sizes


def _pairs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of neighbouring words start, and a hash of each pair."""
    at = np.flatnonzero(rows[1:] == rows[:-1])
    return at, _mixed(_mixed(words[at] << np.uint64(20) | words[at + 1]))


def _frequencies(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often words occur, and of how much more often than most pairs the frequent pairs do.

    Words and pairs are counted under a fixed number of hashes.
    """
    n_words, n_pairs = 1 << _WORD_BITS, 1 << _PAIR_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, double = np.zeros(n_words, np.int64), np.zeros(n_pairs, np.int64)
        for batch in batches:
            words, rows, _ = _words(batch)
            single += np.bincount((words & np.uint64(n_words - 1)).astype(np.int64), minlength=n_words)
            double += np.bincount((_pairs(words, rows)[1] >> np.uint64(64 - _PAIR_BITS)).astype(np.int64), minlength=n_pairs)
        often = np.append(single > 0, double > 4 * double.mean() + 4)
        slots = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(single, double)[slots])], ["slot", "n"])

    counted = lines.select("id", "letters").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_words + n_pairs)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    single, double = counts[:n_words], counts[n_words:]
    return np.log2(single + 1).astype(np.float32), np.log2(np.maximum(double * n_pairs / max(single.sum(), 1), 1)).astype(np.float32)


def under_rare_pairs(lines: DataFrame, min_similarity: float) -> DataFrame:
    """``(key, id)``: lines listed under their rarest pairs of words, so that any two similar ones share a key.

    ``k`` edits leave all but ``2 k`` pairs of the longer line, and all but
    ``2 k + 1`` of the shorter one if ``k`` is what a line of its size allows.
    At a low similarity short lines may share no pair; single words serve then.
    """
    width = 2 if min_similarity > 2 / 3 else 1
    of_word, of_pair = _frequencies(lines)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, _ROWS) for batch in batches for at in range(0, batch.num_rows, _ROWS)):
            words, rows, sizes = _words(batch)
            often = of_word[(words & np.uint64((1 << _WORD_BITS) - 1)).astype(np.int64)]
            if width == 2:
                at, hashes = _pairs(words, rows)
                often = often[at] + often[at + 1] + of_pair[(hashes >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)] * np.float32(8 / 3)
                rows = rows[at]
            else:
                hashes = _mixed(words)
            keys = np.minimum(often * 3, 255).astype(np.uint64) << np.uint64(_KEY_BITS - 8) | hashes & np.uint64((1 << _KEY_BITS - 8) - 1)
            keys = np.sort(rows.astype(np.uint64) << np.uint64(_KEY_BITS) | keys)
            rows = (keys >> np.uint64(_KEY_BITS)).astype(np.int64)
            first = np.searchsorted(rows, np.arange(len(sizes)))
            edits = np.floor(sizes * (1 - min_similarity) + 1e-9).astype(np.int64)
            chosen = np.arange(len(rows)) < (first + width * (edits + 1))[rows]
            chosen[1:] &= keys[1:] != keys[:-1]
            keys = (keys[chosen] & np.uint64((1 << _KEY_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).take(pa.array(rows[chosen]))], ["key", "id"])

    # Shorter lines have no similar ones but their equals.
    longer = lines.filter(F.floor(F.length("letters") / min_similarity + 1e-9) > F.length("letters"))
    return longer.select("id", "letters").mapInArrow(listed, "key bigint, id bigint")


def _with_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, id, hub)`` for rows ``(key, id)`` in the order of keys: one id of each key is the hub of the others."""
    last = None
    for batch in batches:
        if batch.num_rows:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            hubs = np.minimum.reduceat(ids, starts)
            if last and last[0] == keys[0]:
                hubs[0] = last[1]
            last = keys[-1], hubs[-1]
            hubs = np.repeat(hubs, np.diff(starts, append=len(keys)))
            others = ids != hubs
            yield pa.RecordBatch.from_arrays([pa.array(x[others]) for x in (keys, ids, hubs)], ["key", "id", "hub"])


def _parities(lines: DataFrame) -> DataFrame:
    """``id`` and 256 bits, each of which tells whether the line has an odd number of the words that belong to it."""

    def odd(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _, sizes = _words(batch)
            if len(words):
                bit, of = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(3)
                starts = np.cumsum(sizes) - sizes
                sets = [np.bitwise_xor.reduceat(np.where(of == i, bit, np.uint64(0)), starts).view(np.int64) for i in range(len(_PARITIES))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sets)], ["id", *_PARITIES])

    return lines.select("id", "letters").mapInArrow(odd, "id bigint, " + ", ".join(f"{p} bigint" for p in _PARITIES))


def _may_be_similar(a: Callable[[str], Column], b: Callable[[str], Column], parities: list[str], min_similarity: float) -> Column:
    """Whether the sizes and parities of two lines allow them to be similar: an edit changes two parities at most."""
    size = lambda x: x("id").bitwiseAND(F.lit((1 << _SIZE_BITS) - 1))
    longer, shorter = F.greatest(size(a), size(b)), F.least(size(a), size(b))
    changed = sum(F.bit_count(a(c).bitwiseXOR(b(c))) for c in parities)
    return (shorter >= longer * min_similarity - 1e-9) & (changed <= 2 * F.floor(longer * (1 - min_similarity) + 1e-9) - (longer - shorter))


def _between_groups(met: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of lines that share a key, are in different groups and may be similar.

    Two such lines are not both in the largest group of their key, so its
    members are not paired with each other.  Lines with many keys in common are
    not paired again under a key that follows another common one in both.
    """
    parities = [c for c in met.columns if c not in ("key", "id", "group")]
    sized = met.withColumns({"members": F.count("*").over(Window.partitionBy("key", "group")), "last": F.lag("key").over(Window.partitionBy("id").orderBy("key"))})
    sized = sized.withColumn("main", F.max(F.struct("members", "group")).over(Window.partitionBy("key"))["group"] == F.col("group")).drop("members")
    a, b = sized.filter("not main").alias("a"), sized.alias("b")
    of = lambda side: lambda c: F.col(f"{side}.{c}")
    once = (F.col("b.main") | (F.col("a.id") < F.col("b.id"))) & F.coalesce(F.col("a.last") != F.col("b.last"), F.lit(True))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") != F.col("b.group")) & once & _may_be_similar(of("a"), of("b"), parities, min_similarity))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _similar(pairs: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` of ids whose lines have similar words."""
    a, b = (lines.select(F.col("id").alias(x), F.col("letters").alias(f"of_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b")
    allowed = F.floor(F.greatest(F.length("of_a"), F.length("of_b")) * (1 - min_similarity) + 1e-9).cast("int")
    within = lambda limit: F.call_function("levenshtein", F.col("of_a"), F.col("of_b"), limit) >= 0
    # Most candidates differ in a few words, which a narrow band shows much sooner in long lines.
    return both.filter(within(F.least(allowed, F.lit(16))) | within(allowed)).select("a", "b")


def similar_lines(lines: DataFrame, min_similarity: float, scratch: ScratchTables) -> DataFrame:
    """Pairs ``(a, b)`` of ids that connect all lines with similar words.

    ``lines`` has one row ``(id, letters)`` per distinct line, with the number
    of words in the id, so that lines of unlike length are not paired.  Under each key
    all lines are first compared with one of them, the hub, which connects
    large families without pairing their members.  Lines that share a key and
    are not connected then are compared with each other.
    """
    keyed = under_rare_pairs(lines, min_similarity).repartition("key").sortWithinPartitions("key")
    met = scratch.keep(keyed.mapInArrow(_with_hubs, "key bigint, id bigint, hub bigint"))
    parities = scratch.keep(_parities(lines))
    size = lambda c: F.col(c).bitwiseAND(F.lit((1 << _SIZE_BITS) - 1))
    fits = F.least(size("id"), size("hub")) >= F.greatest(size("id"), size("hub")) * min_similarity - 1e-9
    with_hub = met.filter(fits).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    of = lambda side: lambda c: F.col(f"{side}.{c}")
    with_hub = with_hub.join(parities.alias("x"), F.col("a") == F.col("x.id")).join(parities.alias("y"), (F.col("b") == F.col("y.id")) & _may_be_similar(of("x"), of("y"), _PARITIES, min_similarity))
    links = scratch.keep(_similar(scratch.keep(with_hub.select("a", "b")), lines, min_similarity))
    groups = scratch.keep(connected_components(links, scratch.keep).select(F.col("node").alias("id"), "component"))
    same = Window.partitionBy("key")
    pairs = []
    for part in range(_PARTS):
        rest = met.filter(F.col("key") % _PARTS == part).join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
        rest = rest.withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same)}).filter("low < high").drop("low", "high")
        rest = scratch.keep(rest)
        pairs.append(scratch.keep(_between_groups(rest.join(parities, "id"), min_similarity).distinct()))
        scratch.drop(rest)
    scratch.drop(met, parities, links)
    return groups.toDF("a", "b").union(_similar(functools.reduce(DataFrame.union, pairs).distinct(), lines, min_similarity))


def repeated_lines(docs: DataFrame, min_similarity: float, scratch: ScratchTables) -> DataFrame:
    """``(doc_id, line_no)``, from 0, of every line that an earlier one of its group makes superfluous."""
    distinct = lettered_lines(docs).groupBy("h1", "h2").agg(F.first("letters").alias("letters"), F.min(F.struct("doc_id", "line_no")).alias("first"))
    size = F.least(F.length("letters"), F.lit((1 << _SIZE_BITS) - 1)).cast("bigint")
    distinct = scratch.keep(distinct.select(F.shiftleft(F.monotonically_increasing_id(), _SIZE_BITS).bitwiseOR(size).alias("id"), "letters", "first"))
    groups = connected_components(similar_lines(distinct.select("id", "letters"), min_similarity, scratch), scratch.keep)
    grouped = distinct.join(groups, distinct["id"] == groups["node"], "left")
    first = grouped.groupBy(F.coalesce("component", "id")).agg(F.min("first").alias("first")).select("first.*")
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"[^ \t\x0B\f\r]")).select("doc_id", "line_no").join(first, ["doc_id", "line_no"], "left_anti")


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines and ``dropped_lines`` (long) added or replaced.

    Lines are what stands between line feeds.  Lines without a word
    stay where they are.  A document all of whose lines go has an empty text.
    Rows with a null id or text are returned as they are.  Rows that share an
    id count as one document: they lose the same places.
    """
    with scratch_tables(docs.sparkSession, "lines") as scratch:
        gone = repeated_lines(docs, min_similarity, scratch).distinct()
        gone = stored(gone.groupBy("doc_id").agg(F.collect_list("line_no").alias("places")).select(F.col("doc_id").alias("id"), "places"))
    size = gone.agg(F.sum(F.size("places") * 4 + 40)).first()[0] or 0
    few = F.broadcast(gone) if size <= BROADCAST_BYTES else gone
    marked = docs.select(F.struct("*").alias("doc")).join(few, F.col("doc.doc_id") == F.col("id"), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    rest = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return marked.select(*rest, F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("dropped_lines"))
