"""Secrets in texts: what three patterns match, and keys and tokens confirmed by what they decode to.

Key material comes encoded, and an encoded key looks like any other long run of
letters.  So every base64 or hex run that may begin a key is decoded and read
as the structure it claims to be: nested lengths have to add up to the last
byte, and the fields have to be those of a private key.  A signed token is
reported if its first part decodes to a header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

#: What the patterns find, and what only decoding finds, in the order of spans that start together.
PATTERN_KINDS = ("assign", "access", "hex")
DECODED_KINDS = ("key", "signed")

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}")

# A line break inside a key, also as it is spelled in quoted strings.
_BREAK = r"(?:\\[nr]|[\r\n\t ])*"
# In each encoding, the first letters of a byte 0x30, which begins a DER sequence.
_BASE64_KEY = re.compile(r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[A-P][A-Za-z0-9+/]{6}")
_HEX_KEY = re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{10}")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Four letters stand for three bytes; a single one left over is no part of the key.
_LETTER = f"{_BREAK}[A-Za-z0-9+/]"
_OPENSSH_KEY = re.compile(rf"b3BlbnNzaC1rZXktdjEA(?:(?:{_LETTER}){{4}})+(?:(?:{_LETTER}){{2,3}})?")
# A JSON object begins with a brace and a quote or blank.
_SIGNED = re.compile(r"e(?<![A-Za-z0-9_-]e)[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _from_base64(text: str) -> bytes:
    """The bytes of ``text`` in either base64 alphabet, with or without padding and line breaks; none if it has a wrong length."""
    plain = re.sub(_BREAK, "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return b""


def _content(data: bytes, at: int = 0) -> tuple[int, int]:
    """Where the content of the DER element at ``at`` starts and ends; ``(0, 0)`` if it has no length of up to two bytes."""
    size = data[at + 1] if at + 1 < len(data) else 0xFF
    if size < 0x80:
        return at + 2, at + 2 + size
    more = size - 0x80
    if more not in (1, 2) or at + 2 + more > len(data):
        return 0, 0
    return at + 2 + more, at + 2 + more + int.from_bytes(data[at + 2 : at + 2 + more])


def _elements(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of the DER elements that fill ``data``; none if their lengths do not add up to it."""
    found, at = [], 0
    while at < len(data):
        start, end = _content(data, at)
        if not start or end > len(data):
            return []
        found.append((data[at], data[start:end]))
        at = end
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence with the fields of an RSA, DSA, elliptic-curve or PKCS #8 private key."""
    outer = _elements(data)
    if len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    fields = _elements(outer[0][1])
    tags = [tag for tag, _ in fields]
    if not fields or tags[0] != _INTEGER or fields[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        return [tag for tag, _ in _elements(fields[1][1])][:1] == [_OBJECT_ID]
    return tags[1:2] == [_OCTETS] or tags in ([_INTEGER] * 6, [_INTEGER] * 9)


def openssh_key_length(data: bytes) -> int:
    """The length of the OpenSSH private key at the start of ``data``, or 0 if its fields do not fit."""
    at, left = len(_OPENSSH_MAGIC), 3
    if not data.startswith(_OPENSSH_MAGIC):
        return 0
    for counted in (True, False):
        for _ in range(left):
            at += 4 + int.from_bytes(data[at : at + 4])
            if at > len(data):
                return 0
        if counted:
            # Cipher and derivation are followed by the number of public keys, those keys, and the private part.
            left, at = int.from_bytes(data[at : at + 4]) + 1, at + 4
    return at if at <= len(data) and left > 1 else 0


def is_signed_token(text: str) -> bool:
    """Whether the first part of ``text`` decodes to a JSON header that names an algorithm, and the others decode at all."""
    header, *rest = text.split(".")
    try:
        fields = json.loads(_from_base64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str) and all(map(_from_base64, rest))


def pattern_spans(text: str) -> list[Span]:
    """Assigned passwords and tokens, access key ids, and long hex numbers, by start; places count characters."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: s[1])


def _base64_run(text: str, start: int, size: int) -> re.Match | None:
    """The letters from ``start`` that stand for ``size`` bytes, with line breaks among them."""
    return re.compile(rf"(?:{_LETTER}){{{-(-4 * size // 3)}}}={{0,2}}").match(text, start) if size else None


def _keys(text: str) -> Iterator[Span]:
    """Private keys in base64 or hex; the lengths in a key tell where it ends."""
    for m in _BASE64_KEY.finditer(text):
        run = _base64_run(text, m.start(), _content(_from_base64(m[0]))[1])
        if run and is_private_key(_from_base64(run[0])):
            yield "key", *run.span()
    for m in _OPENSSH_KEY.finditer(text):
        run = _base64_run(text, m.start(), openssh_key_length(_from_base64(m[0])))
        if run:
            yield "key", *run.span()
    for m in _HEX_KEY.finditer(text):
        run = text[m.start() : m.start() + 2 * _content(bytes.fromhex(m[0]))[1]]
        if re.fullmatch("(?:[0-9A-Fa-f]{2})+", run) and is_private_key(bytes.fromhex(run)):
            yield "key", m.start(), m.start() + len(run)


def decoded_spans(text: str) -> list[Span]:
    """Private keys and signed tokens that decode to what they look like."""
    return [*_keys(text), *(("signed", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0]))]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``matched`` and ``secrets`` added or replaced: arrays of ``(kind, start, end)``.

    ``matched`` has what the patterns find, ``secrets`` that and what decoding
    confirms, both by start and then by kind.  Places count characters, the end
    exclusive.  Spans of unlike kinds may overlap.  A null text has no secrets.
    Every row is read by itself, so repeated rows and other columns do not matter.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kinds = PATTERN_KINDS + DECODED_KINDS

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            matched, secrets = [], []
            for text in (t.as_py() or "" for t in batch):
                found = pattern_spans(text)
                matched.append(row(found))
                secrets.append(row(sorted(found + decoded_spans(text), key=lambda s: (s[1], kinds.index(s[0])))))
            yield pa.StructArray.from_arrays([pa.array(matched, pa.list_(span)), pa.array(secrets, pa.list_(span))], ["matched", "secrets"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    found = F.arrow_udf(run, f"struct<matched:{spans},secrets:{spans}>")(F.col(text_col))
    others = [c for c in docs.columns if c not in ("matched", "secrets")]
    scanned = docs.select(F.struct(*others).alias("doc"), found.alias("found"))
    return scanned.select("doc.*", "found.matched", "found.secrets")
