"""Secrets in text: known formats, and strings too random to be prose.

Three formats are always reported: values assigned to a name such as
``token``, cloud access keys and long hexadecimal strings.  Beyond them a
window slides over every long unbroken string; where the Shannon entropy of
the window's characters is high for the character class of the string, the
string is reported as well, unless an allow-list pattern matches it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
ENTROPY_KIND = "entropy"
KINDS = (*FORMATS, ENTROPY_KIND)

WINDOW = 20
# Character classes, narrowest first, with the least entropy in bits per
# character that a window of a random string of that class is taken to have.
CLASSES = (
    (re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+"), 3.45),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])[0-9a-z]+"), 3.5),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+"), 3.9),
)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Part of a candidate that is judged alone where the whole fits no class, as after "key_live_".
PIECE = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
# Strings that look random but are not secret: UUIDs, documentation keys and paths.
# What a group named "path" matches must also be made of names, not of random characters.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",
    r"(?i:.*example.*)",
    r"(?P<path>/?(?:[A-Za-z0-9_-]{1,19}/)+[A-Za-z0-9_-]{0,19})",
)
# Words and numbers in a name such as "myFile2"; in random strings they are short.
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
LEAST_NAME_PART = 2.5      # characters they have on average in a path

_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def random_part(text: str, least: float) -> tuple[int, int] | None:
    """The part of ``text`` covered by windows of at least ``least`` bits per character.

    The character counts of a window follow from those of the one before by
    one character in and one out, and so does the sum its entropy needs.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += _PLOGP[n + 1] - _PLOGP[n]
        counts[char] = n + 1
        if i >= WINDOW:
            out = text[i - WINDOW]
            n = counts[out]
            total += _PLOGP[n - 1] - _PLOGP[n]
            counts[out] = n - 1
        if i >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= least:
            first = i - WINDOW + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def format_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the known formats, leftmost and not overlapping within a kind."""
    for kind, (pattern, group, least) in FORMATS.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def is_allowed(text: str, allowed: re.Pattern) -> bool:
    """Whether an allow-list pattern matches, and a path is one of names."""
    match = allowed.fullmatch(text)
    if match is None or not match.groupdict().get("path"):
        return match is not None
    parts = _NAME_PARTS.findall(text)
    return sum(map(len, parts)) >= LEAST_NAME_PART * len(parts)


def least_entropy(text: str) -> float | None:
    """Threshold of the narrowest class that ``text`` fits."""
    return next((bits for chars, bits in CLASSES if chars.fullmatch(text)), None)


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order; overlapping spans give one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """All spans of ``text``, by start and then kind; ends are exclusive."""
    found = list(format_spans(text))
    known, at = joined((start, end) for _, start, end in found), 0
    for match in CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] <= match.start():
            at += 1
        if at < len(known) and known[at][0] < match.end():
            continue
        if is_allowed(match[0], allowed):
            continue
        whole = least_entropy(match[0]) is not None
        for piece in [match] if whole else PIECE.finditer(text, match.start(), match.end()):
            least = least_entropy(piece[0])
            part = least and random_part(piece[0], least)
            if part:
                found.append((ENTROPY_KIND, piece.start() + part[0], piece.start() + part[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def allow_list(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)")


def find_secrets(text: str | Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Array of the secret spans of a text column; NULL and empty text give an empty array.

    Offsets count code points.  ``allowed`` patterns suppress entropy spans
    only: a known format is always reported.
    """
    suppress = allow_list(allowed)

    def scan(column: pa.Array) -> pa.Array:
        spans = ([{"kind": k, "start": s, "end": e}
                  for k, s, e in secret_spans(t.as_py() or "", suppress)] for t in column)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        return pa.array(spans, type=kind)

    scan.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, SPAN_TYPE)(text)


def redacted(text: str, spans: Iterable[tuple[int, int]], mask: str) -> str:
    """``text`` with every span replaced by ``mask``; overlapping spans give one mask."""
    parts, at = [], 0
    for start, end in joined(spans):
        parts += text[at:start], mask
        at = end
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]",
                   allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced; nothing else changes, NULL stays."""
    suppress = allow_list(allowed)

    def redact(column: pa.Array) -> pa.Array:
        texts = (t.as_py() for t in column)
        return pa.array([t and redacted(t, [s[1:] for s in secret_spans(t, suppress)], mask)
                         for t in texts], type=pa.string())

    redact.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return docs.withColumn(text, F.arrow_udf(redact, "string")(text))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known format, a digest of them, and all spans."""
    found = (spark.read.parquet(f"{folder}/documents.parquet")
             .select("doc_id", find_secrets("text").alias("spans")))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != ENTROPY_KIND)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in FORMATS],
                        F.sha2(spans_text(known), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
