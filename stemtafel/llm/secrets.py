"""Secrets in texts: assigned passwords and keys, access key ids, hex keys, checked tokens.

An Aho-Corasick automaton finds the keywords of all kinds in one pass over a text, and
each kind's regular expression is tried only where one of its keywords starts. Tokens
that carry a checksum count only if it is right. Runs of hex digits have no keyword; one
plain search finds them.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..tables import read_table
from .frames import with_columns_last
from .spans import SPANS, count_kind, digest_of_kinds, spans_text

#: The order in which spans of one start are listed; the last kind is checked by its checksum.
KINDS = ("assign", "access", "hex", "signed")

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "signed": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_PATTERNS = {
    "assign": re.compile(
        r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "signed": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
_HEX = re.compile(r"[0-9a-f]{32,}")
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def token_checksum(body: str) -> str:
    """The six base-62 digits of a token body's CRC-32 that end an access token."""
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return token_checksum(match[1]) == match[2]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Every secret of a text as (kind, start, end), by start; none overlap within a kind."""
    if not text:
        return []
    # Only A-Z are lowered, so that positions stay those of the text.
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    near: dict[str, list[int]] = {}
    for last, (kind, length) in _automaton().iter(lowered):
        near.setdefault(kind, []).append(last - length + 1)
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    for kind, starts in near.items():
        free = 0
        for start in sorted(starts):
            if start >= free and (match := _PATTERNS[kind].match(text, start)):
                free = match.end()
                if _valid(kind, match):
                    spans.append((kind, start, free))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the secrets of each whole ``text``; a null text has none."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(kind=k, start=s, end=e) for k, s, e in secret_spans(x)])

    return with_columns_last(docs, {"spans": scan("text")})


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        digest_of_kinds(spans, KINDS[:3]).alias("base_sha256"),
        spans_text(spans).alias("spans"),
        count_kind(spans, "signed").alias("n_signed"),
    )
