"""Url rules and inner products against brute force."""

import random

from pyspark.sql import functions as F

from dimflow.llm import top_products, url_rules


def test_longest_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {
        "http://Example.NET/en/1?x": ("example.net", "/en/1", "example.net/en/"),
        "http://a.b.net/q": ("a.b.net", "/q", "net/"),
        "http://anet/q": ("anet", "/q", None),
        "x://net": ("net", "", None),
        "http://example.com/de": ("example.com", "/de", None),
        "http://org/fr/#a/b": ("org", "/fr/", "org/fr/"),
        "no scheme/net/": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    out = url_rules.judge(pages, rules).collect()
    assert len(out) == len(cases) + 1
    for r in out:
        assert (r.host, r.path, r.rule) == cases[r.url] and r.verdict == rules.get(r.rule, "allow")
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_rules.build_cascade(keys.where("key % 37 = 0"), keys)
    table = keys.select("key", *url_rules.hashed(F.col("key"))).toPandas()
    found = cascade.has(table["a"].to_numpy(), table["b"].to_numpy())
    assert (found == (table["key"].astype(int) % 37 == 0)).all() and len(cascade.levels) > 1


def test_products_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 9) for _ in range(6)]) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # many equal vectors
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, []), (2004, [1e3])]
    table = top_products.usable(spark.createDataFrame(rows, "id bigint, v array<double>"), "v").select("id", top_products.scaled("v", 256).alias("vector"))
    vectors = {r.id: r.vector for r in table.collect()}
    assert set(vectors) == {r[0] for r in rows} - {2000, 2001, 2002}
    want = set()
    for q in (k for k in vectors if k % 50 == 0):
        scores = sorted((-int(sum(a * b for a, b in zip(vectors[q], v))), k) for k, v in vectors.items() if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_products.top_products(table.where("id % 50 = 0"), table).collect()} == want
    assert top_products.top_products(table.limit(0), table.limit(0)).count() == 0


def test_queries_are_not_broadcast_once_for_every_lane(spark):
    table = spark.range(200).select("id", F.array((F.col("id") % 7).cast("double"), F.lit(1.0)).alias("vector"))
    best = top_products.top_products(table.where("id % 50 = 0"), table)
    assert best.count() == 20
    best.collect()
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
