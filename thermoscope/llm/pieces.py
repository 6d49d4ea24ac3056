"""Sentence-piece encoding and decoding of whole texts.

A text's pieces are those of its best segmentation: the one with the largest
sum of piece scores.  An Aho-Corasick automaton over all pieces reads the text
once; at each position it follows its output links to every piece that ends
there, and each such piece may improve the best score of that position.

Encoding loses nothing: characters that no piece covers, and the space mark
itself, are spelled in byte pieces, so ``decode`` returns the text as it was.
"""

from __future__ import annotations

import array
import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
_CACHED_SEGMENTS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``byte_ids[b]`` spells the byte ``b``; ``special`` ids stand for no text."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    special: frozenset[int]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads a model file with byte pieces.

    A byte-pair model holds merge ranks, not probabilities: 0, -1, -2, ...
    They are turned into log-probabilities by Zipf's law, which gives the piece
    of rank ``r`` a probability in proportion to ``1 / (r + 1)``.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    scores = [model.get_score(i) for i in ids]
    by_byte = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
    if len(by_byte) < 256:
        raise ValueError(f"{model_file} has no byte pieces, so it cannot spell every text")
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    plain = [scores[i] for i in ids if i not in special and not model.is_byte(i)]
    if all(s <= 0 and s == int(s) for s in plain):
        total = math.log(sum(1 / (1 - s) for s in plain))
        scores = [-math.log(1 - s) - total for s in scores]
    return Vocabulary(pieces, tuple(scores), tuple(by_byte[b] for b in range(256)), special)


class PieceCodec:
    """Encodes and decodes texts with one vocabulary; holds a bounded cache of encoded segments."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        v = self._v = vocabulary
        outside = set(v.byte_ids) | v.special
        own = {p: (len(p), v.scores[i], i) for i, p in enumerate(v.pieces) if i not in outside and p}
        # Worse than any piece, so bytes are used only where no piece fits.
        spelled = min(score for _, score, _ in own.values()) - 10
        letters = set().union(*own)
        self._automaton = ahocorasick.Automaton()
        for piece, found in ({c: (1, spelled, -1) for c in letters} | own).items():
            self._automaton.add_word(piece, found)
        self._automaton.make_automaton()
        self._covered = (letters - {SPACE_MARK} | {" "} if SPACE_MARK in letters else letters - {" "}).__contains__
        self._bytes = [b"" if i in v.special else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(v.pieces)]
        for b, i in enumerate(v.byte_ids):
            self._bytes[i] = bytes([b])
        # No piece goes on from a letter to a space, or holds a line feed: there the text can be cut first.
        cut = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in own)
        self._segments = re.compile(r" *[^ \n]+| +|\n" if cut else r"(?s).+").findall
        self._segment_ids = functools.lru_cache(_CACHED_SEGMENTS)(self._encode_segment)

    def _encode_segment(self, segment: str) -> bytes:
        """Ids of ``segment`` as 32-bit integers; runs of characters that no piece holds are spelled in bytes."""
        ids: list[int] = []
        for covered, run in itertools.groupby(segment, self._covered):
            text = "".join(run)
            ids += self._best(text) if covered else map(self._v.byte_ids.__getitem__, text.encode())
        return array.array("i", ids).tobytes()

    def _best(self, text: str) -> list[int]:
        """Ids of the segmentation of ``text`` with the best score; of equal ones, that of the longest last piece."""
        # best[i] belongs to the pieces that end with character i, and best[-1] to the start.
        best = [-math.inf] * len(text) + [0.0]
        last: list[tuple[int, float, int]] = [(0, 0.0, -1)] * len(text)
        for end, found in self._automaton.iter(text.replace(" ", SPACE_MARK)):
            score = best[end - found[0]] + found[1]
            if score > best[end]:
                best[end], last[end] = score, found
        ids: list[int] = []
        at = len(text) - 1
        while at >= 0:
            length, _, piece = last[at]
            ids += [piece] if piece >= 0 else [self._v.byte_ids[b] for b in reversed(text[at].encode())]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``, to which a space is put in front; an empty text has none."""
        segments = self._segments(" " + text) if text else ()
        return np.frombuffer(b"".join(map(self._segment_ids, segments)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.lru_cache(1)
def _codec(vocabulary: Vocabulary) -> PieceCodec:
    return PieceCodec(vocabulary)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) added, or replaced.

    A null text has null ids, an empty one no ids.  Every row is handled by
    itself, so repeated rows and other columns do not matter.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _codec(vocabulary).encode
        for batch in batches:
            yield pa.array([encode(t.as_py()) if t.is_valid else None for t in batch], pa.list_(pa.int32()))

    return docs.withColumn("piece_ids", F.arrow_udf(run, "array<int>")(F.col(text_col)))


def decode_pieces(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of ``ids_col``, added or replaced; null ids have a null text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _codec(vocabulary).decode
        for batch in batches:
            yield pa.array([decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(run, "string")(F.col(ids_col)))
