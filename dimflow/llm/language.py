"""Language identification by known words first, then by ever shorter letter groups.

A word seen in training scores by its log frequency in each language. An unseen
word scores by the longest letter groups in it that training has seen, from
``LONGEST`` letters down to single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import Remembered, forget

LONGEST = 5
LETTERS = regex.compile(r"\p{L}+").findall
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]  # log frequency per language
    groups: dict[str, tuple[float, ...]]

    def word(self, word: str) -> tuple[float, ...]:
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"<{word}>"
        for size in range(min(LONGEST, len(marked)), 0, -1):
            found = [g for i in range(len(marked) - size + 1) if (g := self.groups.get(marked[i : i + size]))]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.languages)


class Reader:
    """Scores texts, remembering each word's place in a table of scores."""

    def __init__(self, model: LanguageModel, most: int = 300_000):
        self.model, self.most = model, most
        self.scores = np.zeros((most + 1, len(model.languages)))
        self.place = Remembered(self.add, most)

    def add(self, word: str) -> int:
        at = len(self.place) if len(self.place) < self.most else 0
        self.scores[at] = self.model.word(word)
        return at

    def read(self, text: str | None) -> tuple[str, float]:
        words = LETTERS(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            if len(self.place) + len(part) >= self.most:
                self.place.clear()
            long = [w for w in part if len(w) > 64]  # not remembered, so scored on the spot
            total += self.scores[[self.place[w] for w in part if len(w) <= 64]].sum(0)
            total += np.sum([self.model.word(w) for w in long], 0) if long else 0
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000, words: int = 40_000, groups: int = 60_000) -> LanguageModel:
    """Learn word and letter-group frequencies from labelled texts.

    Reads all labels and about ``per_language`` different texts of each language,
    drawn by a hash of the text. The model keeps the most frequent ``words``
    and letter ``groups``, so its size has a bound. Rows without text or label
    teach nothing; with none left the model knows no language.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, {})
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    spoken = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = spoken.groupBy("lang", "word").agg(F.count("*").alias("n")).cache()
    marked = counts.select("lang", "n", F.concat(F.lit("<"), "word", F.lit(">")).alias("word"))
    sizes_of = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("word")))).alias("size")
    starts = F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)).alias("start")
    letters = marked.select("*", sizes_of).select("*", starts).select("lang", "n", F.col("word").substr(F.col("start"), F.col("size")).alias("word"))
    known = _frequencies(counts, languages, words), _frequencies(letters, languages, groups)
    counts.unpersist()
    return LanguageModel(languages, *known)


def _frequencies(counts: DataFrame, languages: tuple[str, ...], most: int) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequencies of the most frequent strings, per language."""
    of = [F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(f"n{i}") for i, k in enumerate(languages)]
    rows = counts.groupBy("word").agg(F.sum("n").alias("n"), *of).orderBy(F.desc("n"), "word").limit(most).collect()
    table = np.array([r[2:] for r in rows], float).reshape(len(rows), len(languages)) + 0.5
    return dict(zip([r["word"] for r in rows], map(tuple, np.log(table / table.sum(0)).tolist())))


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>`` for each whole text.

    ``lang`` is a language of the model, or ``und`` with score 0 for a text that
    is null or has no letters; ``score`` is the language's probability among
    those of the model. A tie goes to the first language by name.
    """

    @F.arrow_udf("lang string, score double")
    def identified(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        reader = Reader(model)
        for texts in columns:
            read = [reader.read(x.as_py()) for x in texts]
            langs, scores = pa.array([r[0] for r in read], pa.string()), pa.array([r[1] for r in read], pa.float64())
            yield pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    # Otherwise a filter on the result would have Spark read every text twice.
    return identified.asNondeterministic()(text)
