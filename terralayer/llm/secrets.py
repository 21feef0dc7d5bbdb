"""Find credentials: keyword automaton first, anchored patterns only at its hits, then checksums.

One Aho-Corasick pass over the lower-cased text finds the keywords that can open a credential. Patterns
are matched only where a keyword starts. Tokens that embed a checksum (GitHub's and npm's formats: 30
random characters, then their CRC-32 in six base-62 digits) count only when it agrees. Long hexadecimal
runs have no keyword and are found by their length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from terralayer.sources.tables import load

MIN_ASSIGNED = 8
MIN_ACCESS_KEY = 16
_HEX = re.compile(r"[0-9a-f]{32,}")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "checked")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}

Span = tuple[str, int, int]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def checksum_agrees(payload: str, digits: str) -> bool:
    value = zlib.crc32(payload.encode())
    written = ""
    for _ in digits:
        value, digit = divmod(value, len(_DIGITS))
        written = _DIGITS[digit] + written
    return written == digits


def _at_keywords(text: str) -> Iterator[Span]:
    """Matches at keyword hits, leftmost first and without overlap within a kind; a match that fails its
    length or checksum still uses up its characters."""
    free = dict.fromkeys(KINDS, 0)
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}
    for last, (kind, length) in _automaton().iter(_lower(text)):
        start = last - length + 1
        if start < free[kind] or not (match := patterns[kind].match(text, start)):
            continue
        free[kind] = match.end()
        if (
            (kind == "assign" and len(match[1]) >= MIN_ASSIGNED)
            or (kind == "access" and len(match[0]) >= MIN_ACCESS_KEY)
            or (kind == "checked" and checksum_agrees(match[1], match[2]))
        ):
            yield kind, start, match.end()


def find_spans(text: str | None) -> list[Span]:
    """(kind, start, end) of every secret by start, then kind; positions are code points."""
    if not text:
        return []
    spans = [*_at_keywords(text), *(("hex", m.start(), m.end()) for m in _HEX.finditer(text))]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


_SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


@F.pandas_udf(_SPANS)
def secret_spans(text: pd.Series) -> pd.Series:
    """Every secret of each text; none for null."""
    return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t)] for t in text])


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those of the first three kinds, and all spans."""
    found = load(spark, base_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "checked")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        count("checked").alias("n_checked"),
    )
