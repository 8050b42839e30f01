"""Find credentials in texts: by their written form, and by how random they look.

Strings that no pattern names are tested for randomness. The encoding that could
have written a string gives its alphabet. In that alphabet the symbols of a key
are spread evenly (chi-squared), rise above and fall below the middle as often
as chance has it (runs), and do not predict the next one (serial correlation).
The evidence against ordinary writing, which prefers some letters and seldom
changes between letters, capitals and digits, is weighed for that alphabet and
grows with the length; a text's strings are then accepted under a bound on false
discoveries.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds with a written form, in the order that breaks ties: pattern, the group measured, its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
RANDOM = "random"
#: Encodings from the narrowest alphabet to the widest, with their symbols in order.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_")
#: A long string and the padding of its encoding. "=" otherwise stands between a name and its value.
CANDIDATE = re.compile(r"([A-Za-z0-9+/_-]{20,})(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Writing is made of pieces: words, capitals, numbers and signs, of six symbols on average.
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+|[+/_-]+")
PIECE_STARTS, PIECE_GOES_ON = math.log(1 / 4 * 1 / 6), math.log(5 / 6)
#: How often each letter from a to z comes in a thousand letters of European languages, roughly.
LETTERS = (87, 14, 34, 47, 146, 14, 17, 31, 71, 4, 5, 45, 28, 76, 60, 20, 6, 66, 74, 68, 43, 10, 11, 2, 8, 5)
#: Log chance of each symbol within a piece of its kind.
WRITTEN = {c: math.log(n / sum(LETTERS)) for letters in (LOWER, UPPER) for c, n in zip(letters, LETTERS)}
WRITTEN |= dict.fromkeys(DIGITS, math.log(1 / 10)) | dict.fromkeys("+/_-", math.log(1 / 4))
#: Accepted share of false discoveries.
FALSE_DISCOVERIES = 1e-4
SPANS = "array<struct<kind: string, start: int, end: int>>"


def encoding_of(word: str) -> str | None:
    """The narrowest alphabet that could have written a string; None for a number."""
    if not word.strip(DIGITS):
        return None
    return next((symbols for symbols in ENCODINGS if set(word) <= set(symbols)), None)


def looks_random(word: str, symbols: str, limit: float = 3.0) -> bool:
    """True if no test of the battery finds a string less random than ``limit`` deviations."""
    n, k = len(word), len(symbols)
    spread = k / n * sum(c * c for c in Counter(word).values()) - n  # chi-squared with k - 1 degrees
    if spread - (k - 1) > limit * math.sqrt(2 * (k - 1)):
        return False
    values = [symbols.index(c) - (k - 1) / 2 for c in word]
    high = sum(v > 0 for v in values)
    low = n - high
    if not high or not low:
        return False
    runs = 1 + sum((a > 0) != (b > 0) for a, b in zip(values, values[1:]))
    mean = 1 + 2 * high * low / n
    if abs(runs - mean) > limit * math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9)) + 1:
        return False
    serial = sum(a * b for a, b in zip(values, values[1:])) / sum(v * v for v in values)
    return abs(serial) <= limit / math.sqrt(n)


def written_chance(word: str, symbols: str) -> float:
    """Bound on the chance that ordinary writing looks as much like a key of this alphabet.

    It is the likelihood of the string as writing over its likelihood as a key,
    which writing brings below x with a chance of at most x.
    """
    pieces = sum(1 for _ in PIECE.finditer(word))
    written = sum(map(WRITTEN.__getitem__, word)) + pieces * PIECE_STARTS + (len(word) - pieces) * PIECE_GOES_ON
    return math.exp(min(0.0, written + len(word) * math.log(len(symbols))))


def scan(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in characters, by start, then by kind."""
    spans = [
        (kind, *m.span())
        for kind, (pattern, group, least) in FORMS.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    taken = sorted(s[1:] for s in spans)
    tested = []
    for m in CANDIDATE.finditer(text):
        symbols = encoding_of(m[1])
        if symbols and not any(a < m.end() and m.start() < b for a, b in near(taken, m.start(), m.end())):
            tested.append((written_chance(m[1], symbols), m, symbols))
    tested.sort(key=lambda x: x[0])
    accepted = max((i for i, x in enumerate(tested, 1) if x[0] <= FALSE_DISCOVERIES * i / len(tested)), default=0)
    spans += [(RANDOM, *m.span()) for _, m, symbols in tested[:accepted] if looks_random(m[1], symbols)]
    order = [*FORMS, RANDOM]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def near(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Those of some sorted spans that may overlap a range."""
    from bisect import bisect_left

    at = bisect_left(spans, (end, 0))
    return spans[max(0, at - 4) : at]


def find_secrets(text: Column) -> Column:
    """Spans of credentials in each whole text, in characters; an empty array for a null text."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scan(x.as_py() or "")] for x in texts], pa.list_(kind))

    return found(text)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Texts with a mark in place of their secrets; overlapping spans share one mark."""
    start = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
            F.struct(
                F.when(s["start"] < a["at"], a["done"])
                .otherwise(F.concat(a["done"], text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(mark)))
                .alias("done"),
                s["end"].alias("at"),
            )
        ),
        lambda a: F.concat(a["done"], text.substr(a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, start).otherwise(text)
