"""The conversation trie against one built in plain Python from whole rebuilt conversations."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from dimflow.llm import conversation_trie
from dimflow.llm.queries import grow_conversation_trie

BASE = "conv_id - conv_id % 100"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def crc_head(c):
    return zlib.crc32(str(c).encode()) % 6


def expected(rows, head=crc_head):
    own = {}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = {}, {}
    for c in sorted(own):
        turns = tuple(own.get(c - c % 100, [])[: head(c)] + own[c][head(c) :])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
        ends.setdefault(turns, []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, m in members.items()
    )


def got(df):
    return sorted(tuple(r) for r in df.select(COLUMNS).collect())


def conversations(seed):
    """Invented chat turns, few enough to repeat, with nulls, ties, repeated rows and one very long conversation."""
    pick = random.Random(seed)
    rows = []
    for c in [*range(0, 40), *range(90, 130), *range(205, 215)]:
        for t in range(pick.randrange(1, 9)):
            rows.append((c, t, pick.choice(["user", "assistant"]) if t > 2 else "user", pick.choice(["hi", "yes 😀", "no"]) if t else "hello"))
    rows += [(7, None, None, None), (8, 0, "user", None), (8, 0, "user", None), (None, 1, "user", "lost"), (12, 1, "user", "b"), (12, 1, "user", "a")]
    rows += [(111, t, "user", f"{t % 7}") for t in range(20, 6000)]
    return [(*r, "other") for r in rows]


@pytest.mark.parametrize("lanes, prime", [(3, conversation_trie.PRIME), (1, 251)])
def test_trie_equals_brute_force_even_when_fingerprints_collide(spark, lanes, prime):
    rows = conversations(lanes)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    head = F.crc32(F.col("conv_id").cast("string")) % 6
    assert got(conversation_trie.prefix_trie(df, F.expr(BASE), head, 5, lanes, prime)) == expected(rows)


def test_no_turns_give_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA), F.expr(BASE), F.lit(2), 5).count() == 0


def test_job_over_tables_with_nulls_and_repeated_rows(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert got(grow_conversation_trie(spark, f"{data_root}/odd")) == expected(rows)
