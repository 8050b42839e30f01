"""Ranked search against scores computed in plain Python for every pair of item and document."""

import math
import random
import re
from collections import Counter

from dimflow.llm import ranked_search
from dimflow.llm.queries import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    own = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text in docs) if t]
    n_docs, total = len(own), sum(n for *_, n in own)
    df = Counter(t for _, c, _ in own for t in c)
    out = []
    for item, text in items:
        wanted, scores = Counter(terms(text)), []
        for doc_id, counts, n in own:
            m, score = 75 + 25 * n * n_docs // total, 0
            for t, times in wanted.items():
                if tf := counts.get(t):
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += times * w * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranks_equal_brute_force(spark, monkeypatch):
    """Invented texts with ties, copies, odd characters and rows without terms; queries in several blocks and buckets."""
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2000)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "日本", "x\x85y"]
    spread = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, spread, k=draw.choice([1, 5, 60, 400])))) for i in range(900)]
    docs += [(1000 + i, docs[i % 3][1].upper()) for i in range(40)] + [(2000, None), (2001, " .,"), (None, docs[5][1]), docs[7], (2002, "w1 " * 200_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 4, 30])))) for i in range(60)] + [(70, None), (71, "nowhere"), (72, "w0 w0, W0")]
    out = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(6),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int"),
    )
    assert sorted(map(tuple, out.collect()), key=str) == expected(docs, items)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.rank_documents(none, some).count() == 0
    assert ranked_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_job_over_tables_with_nulls_and_repeated_rows(spark, data_root):
    docs, items = (list(map(tuple, spark.read.parquet(f"{data_root}/odd/{n}.parquet").select(k, "text").collect())) for n, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, rank_documents(spark, f"{data_root}/odd").collect()), key=str) == expected(docs, items)
