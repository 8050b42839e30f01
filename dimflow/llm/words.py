"""Words and word windows of whole text columns as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters. All
functions work on a whole Arrow column at once, so that a task touches each
byte a fixed number of times however long a text or a word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (splitmix64)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(seed: int, n: int) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64 for an odd base b drawn from the seed."""
    base = np.full(max(n, 1), mix(np.array([seed]))[0] | np.uint64(1))
    base[0] = 1
    return np.multiply.accumulate(base)


def blocks(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most about ``most`` bytes of text each; a longer text comes alone."""
    size = np.diff(text_buffer(batch.column(column))[1])
    at = 0
    while at < batch.num_rows:
        n = max(1, int(np.searchsorted(np.cumsum(size[at : at + 65536]), most)))
        yield batch.slice(at, n)
        at += n


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets in them; a null row is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a text column: byte ranges, the first word of each row, and 64-bit hashes."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, rows = text_buffer(texts)
        word = ~SPACE[self.data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = rows[(rows > 0) & (rows < len(word))]
        first[edges] |= word[edges]
        last[edges - 1] |= word[edges - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row_at = np.searchsorted(self.start, rows)
        self.count = np.diff(self.row_at)
        self.lower = lower

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A hash of each word's bytes; different seeds give independent hashes."""
        size = self.end - self.start
        out = np.empty(len(size), np.uint64)
        code = mix(np.arange(256, dtype=np.uint64) + np.uint64(1000 * seed + 1))
        if self.lower:
            code = code[LOWER]
        power = powers(seed + 7, int(size.max(initial=0)))
        until = np.cumsum(size)
        at = 0
        while at < len(size):  # so many words at a time that the temporary arrays stay small
            n = max(1, int(np.searchsorted(until, (until[at - 1] if at else 0) + (1 << 20), "right")) - at)
            part = size[at : at + n]
            begin = np.cumsum(part) - part
            place = np.arange(int(part.sum())) - np.repeat(begin, part)
            letters = self.data[place + np.repeat(self.start[at : at + n], part)]
            out[at : at + n] = np.add.reduceat(code[letters] * power[place], begin)
            at += n
        return mix(out + size.astype(np.uint64))

    def windows(self, width: int, seed: int = 0, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row and first word of each run of ``width`` words within a row.

        With ``whole_short`` a row with fewer words, but at least one, gives one
        window that covers them all.
        """
        word = self.hashes(seed)
        row = np.repeat(np.arange(len(self.count)), self.count)
        n = max(0, len(word) - width + 1)
        power = powers(seed + 13, width)
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total += word[k : k + n] * power[k]
        inside = np.flatnonzero(row[:n] == row[width - 1 : width - 1 + n]) if n else np.zeros(0, np.int64)
        value, of, at = mix(total[inside]), row[inside], inside
        short = np.flatnonzero((self.count > 0) & (self.count < width)) if whole_short else ()
        if len(short):
            power = powers(seed + 17, width)
            place = np.arange(len(word)) - np.repeat(self.row_at[:-1], self.count)
            few = np.repeat(self.count < width, self.count)
            sums = np.zeros(len(self.count), np.uint64)
            np.add.at(sums, row[few], word[few] * power[place[few]])
            value = np.concatenate([value, mix(sums[short] + self.count[short].astype(np.uint64))])
            of, at = np.concatenate([of, short]), np.concatenate([at, self.row_at[short]])
        return value, of, at
