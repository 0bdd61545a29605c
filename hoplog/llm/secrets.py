"""Secret scans: keywords find the places, anchored patterns read them, embedded checksums confirm them.

One pass of an Aho-Corasick automaton over each text yields the places of all
keywords.  A pattern is tried only at such a place.  Kinds whose strings carry
a proof of their own (a checksum, a length, an encoded header) count only if
the proof holds, so look-alikes in documentation stay out.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from hoplog.llm.columns import text_or_empty

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Shortest run of hexadecimal digits that counts as a secret.
HEX_DIGITS = 32
#: Marks each hexadecimal digit of a text with an x and everything else with a blank.
_HEX_MARKS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))


def ends_with_crc(found: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of those before, as a number to the base 62."""
    body, rest = found[1][:-6], zlib.crc32(found[1][:-6])
    digits = ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return len(body) > 0 and found[1][-6:] == digits.encode()


def has_token_header(found: re.Match) -> bool:
    """Whether the first part is the encoded header of a signed token."""
    try:
        header = json.loads(base64.urlsafe_b64decode(found[1] + b"=" * (-len(found[1]) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def is_whole_key(found: re.Match) -> bool:
    """Whether the encoded body is as long as its first bytes say."""
    try:
        body = base64.b64decode(b"".join(found[2].split()), validate=True)
    except (binascii.Error, ValueError):
        return False
    if body.startswith(b"openssh-key-v1\0"):
        return True
    if len(body) < 2 or body[0] != 0x30:
        return False
    more = body[1] - 0x80
    size = body[1] if more <= 0 else int.from_bytes(body[2 : 2 + more], "big")
    return len(body) == 2 + max(more, 0) + size


@dataclass(frozen=True)
class Kind:
    """Strings of one kind: keywords in lower case that begin them, their pattern, and what a match must fulfil."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    holds: Callable[[re.Match], bool]


KINDS = (
    Kind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
        lambda m: len(m[2]) >= 8,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_DIGITS),
    Kind(
        "github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_with_crc,
    ),
    Kind("npm", ("npm_",), re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_with_crc),
    Kind(
        "jwt", ("eyj",),
        re.compile(rb"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), has_token_header,
    ),
    Kind(
        "key", ("-----begin ",),
        re.compile(rb"-----BEGIN ((?:[A-Z]+ )*)PRIVATE KEY-----([^-]+)-----END \1PRIVATE KEY-----"), is_whole_key,
    ),
)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            found.add_word(keyword, (number, len(keyword)))
    found.make_automaton()
    return found


def _hits(raw: bytes) -> Iterator[tuple[int, int]]:
    """Kind and place of every keyword, and the beginning of every long run of hexadecimal digits."""
    for end, (number, length) in _automaton().iter(raw.lower().decode("latin-1")):
        yield number, end + 1 - length
    marks, run = raw.translate(_HEX_MARKS), b"x" * HEX_DIGITS
    number = next(n for n, kind in enumerate(KINDS) if kind.name == "hex")
    at = marks.find(run)
    while at >= 0:
        yield number, at
        end = marks.find(b" ", at)
        at = marks.find(run, end) if end >= 0 else -1


def secret_spans(raw: bytes) -> list[tuple[str, int, int]]:
    """Kind, first byte and byte after the last of every secret in a UTF-8 text, by start and then kind.

    Spans of one kind don't overlap: the leftmost match wins, and one that
    turns out to be no secret still uses up its characters.
    """
    after = [0] * len(KINDS)
    spans = []
    for number, at in _hits(raw):
        kind = KINDS[number]
        if at >= after[number] and (match := kind.pattern.match(raw, at)):
            after[number] = match.end()
            if kind.holds(match):
                spans.append((at, number, match.end()))
    return [(KINDS[number].name, start, end) for start, number, end in sorted(spans)]


def _in_characters(raw: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The spans counted in characters instead of bytes."""
    places, at, passed = {}, 0, 0
    for place in sorted({p for span in spans for p in span[1:]}):
        passed += len(raw[at:place].decode())
        places[place], at = passed, place
    return [{"kind": kind, "start": places[start], "end": places[end]} for kind, start, end in spans]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = [_in_characters(raw, secret_spans(raw)) for raw in (text.as_py() for text in texts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text: doc_id and ``spans`` of (kind, start, end); one row per row of ``docs``.

    Places count characters from 0, ``end`` is the one after the last.  A NULL
    or empty text has no spans.  Rows that repeat give repeated rows, and other
    columns of ``docs`` are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        _scan, f"doc_id {key}, spans array<struct<kind:string,start:long,end:long>>"
    )
