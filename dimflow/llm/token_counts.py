"""Token counts of texts without building the tokens.

The merges of a sentence-piece vocabulary are compiled, state by state as texts
need them, into a deterministic transducer: it reads one character at a time and
says by how many tokens the encoding has grown. A state holds the token that
ends the text so far and the token beginnings that are still open, so the number
of states depends on the vocabulary, not on the text. Where no token spans two
neighbouring characters, the state forgets what came before; so chunks of a text
can be read apart and their results composed in any grouping.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from .bpe import MergeTable, encode
from .byte_tokens import read_vocabulary
from .columns import Remembered, kept

SPACE = "▁"
#: Characters in a chunk of a text that has no spaces.
CHUNK = 4096
#: States kept; compilation starts anew beyond them.
STATES = 200_000


class Chunk(NamedTuple):
    """What reading a chunk does after any text: its head depends on that text, the rest does not."""

    head: str
    count: int
    state: int | None  # None: no border within the chunk, so the head is all of it


class Transducer:
    def __init__(self, table: MergeTable, weight: Callable[[str], int]):
        """``weight``: how many tokens a character gives that no merge takes up."""
        self.table, self.weight = table, weight
        self.open = {t[:i] for t in table.halves for i in range(1, len(t))}
        self.joined = {t[i : i + 2] for t in table.halves for i in range(len(t) - 1)}
        self.reset()

    def reset(self) -> None:
        start = (("", None, 0),)  # open beginning, the token before it, tokens up to there less tokens now
        self.states, self.number, self.moves = [start], {start: 0}, [{}]

    def move(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the growth of the token count."""
        grown = []
        for text, before, count in self.states[state]:
            if before and not text and before[-1] + char not in self.joined:
                before = None  # no token spans this border
            grown.append((text + char, before, count))
        for token, before, count in grown:
            if self.table.has(token) and (before is None or self.table.apart(before, token)):
                break
        growth = count + (self.weight(token) if len(token) == 1 else 1)
        after = tuple((t, b, n - growth) for t, b, n in grown if t in self.open) + (("", token, 0),)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[state][char] = self.number[after], growth
        return self.moves[state][char]

    def read(self, text: str, state: int = 0) -> tuple[int, int]:
        """The state after a text and the tokens it adds."""
        moves, total = self.moves, 0
        for char in text:
            state, growth = moves[state].get(char) or self.move(state, char)
            total += growth
        return state, total

    def chunk(self, text: str) -> Chunk:
        cut = next((i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.joined), None)
        if cut is None:
            return Chunk(text, 0, None)
        state, count = self.read(text[cut:])
        return Chunk(text[:cut], count, state)

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """Two neighbouring chunks as one; associative."""
        if a.state is None:
            return Chunk(a.head + b.head, b.count, b.state)
        state, count = self.read(b.head, a.state)
        return Chunk(a.head, a.count + count + b.count, state if b.state is None else b.state)

    def count(self, text: str) -> int:
        """Tokens of a text, its chunks composed pair by pair in rounds."""
        if len(self.states) > STATES:
            self.reset()
        if len(text) <= CHUNK:
            return self.read(text)[1]
        chunks = [self.chunk(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(chunks) > 1:
            pairs = [self.compose(*chunks[i : i + 2]) for i in range(0, len(chunks) - 1, 2)]
            chunks = pairs + chunks[2 * len(pairs) :]
        return self.read(chunks[0].head)[1] + chunks[0].count


class PieceCounter:
    """Counts the tokens that a BPE sentence-piece model with byte fallback gives a text.

    Runs of spaces merge last and all with one priority, from the left, so they
    are counted by their length, apart from the words.
    """

    def __init__(self, model: bytes):
        self.vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        v = self.vocabulary
        special = (v.is_control, v.is_unknown, v.is_byte, v.is_unused)
        pieces = {v.id_to_piece(i): -v.get_score(i) for i in range(v.get_piece_size()) if not any(f(i) for f in special)}
        ranks = {piece: rank for piece, rank in pieces.items() if len(piece) == 1 or piece.strip(SPACE)}
        merged = [rank for piece, rank in ranks.items() if len(piece) > 1]
        if v.encode(" a  b ", out_type=str) != v.encode(f"{SPACE}a{SPACE * 2}b{SPACE}", out_type=str):
            raise ValueError("the model changes white space before it encodes")
        if any(SPACE in piece[1:] for piece in ranks) or len(set(merged)) < len(merged):
            raise ValueError("the model has tokens that go on after a space, or merges of equal priority")
        self.table = MergeTable(ranks)
        self.transducer = Transducer(self.table, lambda c: 1 if c in pieces else len(c.encode()))
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known = Remembered(self.word)

    def spaces(self, n: int) -> int:
        return n if n < 2 else len(self.vocabulary.encode(SPACE * (n - 1)))  # the model puts one more in front

    def word(self, text: str) -> int:
        """Tokens of a word with the spaces before it, or of spaces alone."""
        if 2 < len(text) <= 64 and SPACE not in text[-2:] and text[-2:] not in self.transducer.joined:
            return self.known[text[:-1]] + self.transducer.weight(text[-1])  # no token spans the last border
        word = text.lstrip(SPACE)
        spaces = len(text) - len(word)
        if not word:
            return self.spaces(spaces)
        if spaces < 2:
            return self.transducer.count(text)
        alone = encode(self.table, SPACE + word)[0] == SPACE
        return self.spaces(spaces) + self.transducer.count(word) if alone else self.spaces(spaces - 1) + self.transducer.count(SPACE + word)

    def count(self, text: str) -> int:
        """No token spans the border before a space, so the words' counts add up."""
        return sum(map(self.known.__getitem__, self.words((SPACE + text).replace(" ", SPACE)))) if text else 0


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count(text: Column, model: str) -> Column:
    """Tokens of each whole text, without begin or end tokens; 0 for a null or empty text."""
    data = read_vocabulary(model)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = kept(PieceCounter, data)
        return pa.array([counter.count(x.as_py() or "") for x in texts], pa.int64())

    return count(text)
