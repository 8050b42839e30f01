"""Quality of texts by a learned list of readable rules, as plain Spark expressions.

Rules are learned by sequential covering: a rule grows by the threshold that best
separates bad from good labelled texts, is cut back on texts it has not grown on,
and the next rule is learned from what no rule covers yet. Learning reads only
counts per threshold, and the list becomes one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import stored

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and words in repeated phrases.

    ``n_repeat_words`` counts words in three-word runs that the text has more
    than once. A null text has no words. Columns of these names are replaced.
    All steps take time in proportion to the text, but for one sort of its runs.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in COUNTS]
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    split = docs.select(
        F.struct(*kept).alias("row"),
        F.array_remove(F.split(body, SPACE), "").alias("words"),
        lines.alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
    )
    # Each step is a projection of its own and used more than once in the next, so Spark evaluates it once a row.
    hashed = split.select(
        "row",
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    counts = ["row", *COUNTS[:4]]
    at = F.sequence(F.lit(0), F.size("h") - 3)
    runs = F.when(F.size("h") >= 3, F.transform(at, lambda i: F.xxhash64(F.get("h", i), F.get("h", i + 1), F.get("h", i + 2))))
    threes = hashed.select(*counts, runs.alias("runs"))
    several = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    ordered = threes.select(*counts, F.when(several, placed).alias("runs"))

    def repeats(x: Column, i: Column) -> Column:
        return x["run"].eqNullSafe(F.get("runs", i - 1)["run"]) | x["run"].eqNullSafe(F.get("runs", i + 1)["run"])

    covered = F.flatten(F.transform(F.filter("runs", repeats), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    repeated = F.when(F.col("runs").isNotNull(), F.size(F.array_distinct(covered))).otherwise(0).cast("bigint")
    return ordered.select("row.*", *COUNTS[:4], repeated.alias("n_repeat_words"))


def features() -> dict[str, Column]:
    """What rules may test, from the counts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "repeated_lines": F.col("n_dup_lines").cast("double"),
        "repeat_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


@dataclass(frozen=True)
class DecisionList:
    """Rules for bad texts in order; a text that none covers is good."""

    rules: tuple[Rule, ...]

    def good(self) -> Column:
        """The list as one conditional expression over the columns of ``with_counts``."""
        out = None
        for rule in self.rules:
            out = F.when(holds(rule), False) if out is None else out.when(holds(rule), False)
        return F.lit(True) if out is None else out.otherwise(True)

    def __str__(self) -> str:
        return "\n".join(f"bad if {' and '.join(map(str, rule))}" for rule in self.rules) + "\ngood otherwise"


def learn(labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, precision: float = 0.9, least: int = 5) -> DecisionList:
    """Learn a list from texts with counts and a boolean ``bad``.

    Two thirds of the rows, drawn by a hash of their counts, grow the rules and
    the rest cut them back. A rule must cover ``least`` bad texts of the rest,
    with at least ``precision`` of its texts bad. Without labels the list is empty.
    """
    grown_on = F.pmod(F.xxhash64(*COUNTS), F.lit(3)) > 0
    left = stored(labelled.select(*COUNTS, F.col("bad").cast("int").alias("bad"), grown_on.alias("grow")).where("bad is not null"))
    shares = F.array(*[F.lit(i / 20) for i in range(1, 20)])
    row = left.agg(*[F.percentile_approx(c, shares, F.lit(1000)).alias(n) for n, c in features().items()]).first()
    cuts = {name: sorted(set(row[name] or ())) for name in features()}
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = cut_back(left.where("not grow"), grow(left.where("grow"), cuts, most_conditions), precision, least)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return DecisionList(tuple(rules))


def grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Add the condition with the largest information gain until no good text is covered."""
    rule: Rule = ()
    bins = [
        F.struct(F.lit(name).alias("feature"), sum(((column > cut).cast("int") for cut in cuts[name]), F.lit(0)).alias("bin"))
        for name, column in features().items()
        if cuts[name]
    ]
    while len(rule) < most and bins:
        counts = rows.where(holds(rule)).select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        found: dict[str, dict[int, tuple[int, int]]] = {}
        for r in counts.collect():  # a few dozen counts, however many texts
            found.setdefault(r["feature"], {})[r["bin"]] = r["bad"], r["n"] - r["bad"]
        if not found:
            break
        bad, good = (sum(x[i] for x in next(iter(found.values())).values()) for i in (0, 1))
        best = (0.0, None)
        for name, bin_counts in sorted(found.items()):
            for i, cut in enumerate(cuts[name]):
                for above in (True, False):
                    covered = [x for b, x in bin_counts.items() if (b > i) == above]
                    p, n = sum(x[0] for x in covered), sum(x[1] for x in covered)
                    if p:
                        gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                        best = max(best, (gain, Condition(name, above, float(cut))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def cut_back(rows: DataFrame, rule: Rule, precision: float, least: int) -> Rule:
    """The beginning of a rule that does best on other texts; none if it falls short there."""
    if not rule:
        return ()
    parts = [rule[: i + 1] for i in range(len(rule))]
    sums = [F.sum(F.when(holds(p), x).otherwise(0)) for p in parts for x in (F.col("bad"), 1 - F.col("bad"))]
    counts = [x or 0 for x in rows.agg(*sums).first()]
    scored = [((p - n) / (p + n), p, part) for part, p, n in zip(parts, counts[::2], counts[1::2]) if p >= least and p >= precision * (p + n)]
    return max(scored, key=lambda x: x[:2])[2] if scored else ()


def labelled_counts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 20_000) -> DataFrame:
    """Counts and ``bad`` of about ``sample`` labelled texts (labels: doc_id, quality 0 or 1), drawn by a hash of the id."""
    known = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    # The sample has a bound, so it can go to every task.
    return with_counts(texts.join(F.broadcast(drawn), "doc_id")).withColumn("bad", F.col("quality") == 0)
