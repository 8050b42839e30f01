"""Byte-pair encoding decided one prefix at a time.

The encoding of a prefix ends in exactly one token, and that token settles the
rest: what comes before it is the encoding of the shorter prefix. So one token
per prefix describes the encodings of all prefixes, and whether a token may end
a prefix depends only on the token before it.
"""

from __future__ import annotations


class MergeTable:
    """Which tokens a merge order can build, and which may stand side by side.

    ``ranks`` maps each token (bytes or text) to its merge priority, lowest
    first. Single units need no merge and may be missing from ``ranks``.
    """

    def __init__(self, ranks: dict):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.halves: dict = {}
        #: Pairs of tokens and whether they stay apart, as far as asked.
        self.known: dict = {}
        for token in sorted((t for t in ranks if len(t) > 1), key=ranks.get):
            for cut in range(1, len(token)):
                left, right = token[:cut], token[cut:]
                if self.has(left) and self.has(right) and self._survive(left, right, ranks[token]):
                    self.halves[token] = left, right
                    break

    def has(self, token) -> bool:
        """True if merges can build the token."""
        return len(token) == 1 or token in self.halves

    def _survive(self, left, right, limit: float) -> bool:
        """True if no merge of priority under ``limit`` crosses the border between two tokens."""
        ranks, halves = self.ranks, self.halves
        while True:
            joint = ranks.get(left + right)
            if joint is not None and joint < limit:
                return False
            a = ranks[left] if len(left) > 1 else -1
            b = ranks[right] if len(right) > 1 else -1
            if a < 0 and b < 0:
                return True
            if a > b:  # undo the later merge; on a tie the left one came first
                limit, left = a, halves[left][1]
            else:
                limit, right = b + 1, halves[right][0]

    def apart(self, left, right) -> bool:
        """True if two tokens side by side both survive when their joint text is encoded."""
        pair = left, right
        known = self.known.get(pair)
        if known is None:
            if len(self.known) > 250_000:
                self.known.clear()
            known = self.known[pair] = self._survive(left, right, float("inf"))
        return known


def extend(table: MergeTable, units: bytes | str, last: list, end: int | None = None) -> None:
    """Append the last token of each further prefix of ``units`` to ``last``, up to ``end`` units."""
    halves, known, apart = table.halves, table.known, table.apart
    for stop in range(len(last) + 1, (len(units) if end is None else end) + 1):
        start = stop - 1
        token = units[start:stop]
        while start:  # exactly one token fits, so the search goes on until it is found
            fits = known.get((last[start - 1], token))
            if fits is None:
                fits = apart(last[start - 1], token)
            if fits:
                break
            start -= 1
            token = units[start:stop]
            while start and token not in halves:
                start -= 1
                token = units[start:stop]
        last.append(token)


def encode(table: MergeTable, units: bytes | str) -> list:
    """The tokens of one piece of text."""
    last: list = []
    extend(table, units, last)
    return follow(last)


def follow(last: list) -> list:
    """The encoding that the last tokens of all prefixes describe, read from the end."""
    found, end = [], len(last)
    while end:
        found.append(last[end - 1])
        end -= len(last[end - 1])
    return found[::-1]


class PrefixTokens:
    """An encoding that can grow and be edited: the last token of every prefix.

    ``units`` is bytes or text. ``append`` costs only the new units; ``replace``
    encodes again from the edit until the old and new prefixes agree.
    """

    def __init__(self, table: MergeTable, units: bytes | str = b""):
        self.table, self.units, self.last = table, units, []
        extend(table, units, self.last)

    def append(self, units: bytes | str) -> None:
        self.units += units
        extend(self.table, self.units, self.last)

    def replace(self, start: int, stop: int, units: bytes | str) -> int:
        """Put ``units`` in place of a range; returns how many prefixes were encoded again."""
        old, moved = self.last, len(units) - (stop - start)
        self.units = self.units[:start] + units + self.units[stop:]
        self.last, agree = old[:start], 0
        for end in range(start + 1, len(self.units) + 1):
            extend(self.table, self.units, self.last, end)
            # A last token depends on no more than the last tokens within the longest
            # token's reach, so after that many equal ones nothing further can differ.
            agree = agree + 1 if end > start + len(units) and old[end - moved - 1] == self.last[-1] else 0
            if agree >= 2 * self.table.longest:
                self.last += old[end - moved :]
                return end - start
        return len(self.units) - start

    def tokens(self) -> list:
        return follow(self.last)
