"""The prefix trie of conversations that are rebuilt from another's head and their own rest.

The fingerprint of a sequence of turns is its length and its product: the sum of
hash i times BASE^i, modulo a prime, in several lanes. Fingerprints compose: that
of two sequences, one after the other, follows from their own two. So a rebuilt
conversation's fingerprints come from the head it borrows and from its own turns,
whose texts are never copied, and a long conversation is taken in parts. Equal
fingerprints make a node of the trie. That its conversations really agree is
checked on the turns they refer to; if any differ, all is done anew with other
hashes and one lane more.

A node is named by its smallest member and its depth. The nodes of one name form a
chain, and each chain hangs from a node of another, so sums over subtrees are sums
along chains to which every chain adds its total once per chain above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import Scratch, look_up, stored
from .words import mix

PRIME, BASE = 2**31 - 1, 1_103_515_245
#: Steps of a chain that are summed in one go.
BLOCK = 4096


def powers(n: int, prime: int) -> np.ndarray:
    """BASE^0, BASE^1, ... modulo a prime."""
    found = np.ones(1, np.int64)
    while len(found) < n:
        found = np.concatenate([found, found * pow(BASE, len(found), prime) % prime])
    return found[:n]


def hashed(turns: DataFrame, seed: int) -> DataFrame:
    """Turns with two hashes of role and text in place of them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    halves = (F.xxhash64(F.lit(2 * seed + k), role, text).alias(name) for k, name in enumerate(("left", "right")))
    order = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 16).alias("begin")).alias("order")
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), order, *halves, F.length(text).cast("bigint").alias("chars"), role.alias("role"), text.alias("text"))


def multiplied(turns: DataFrame, lanes: list[str], prime: int) -> DataFrame:
    """Each turn's place in its conversation and the product up to it, both counted anew in every partition."""
    names = ["part", "conv_id", "place", "left", "right", "chars", *lanes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, length, sums = TaskContext.get().partitionId(), None, 0, [0] * len(lanes)
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, left, right = (batch.column(i).to_numpy() for i in range(3))
            at = np.arange(len(conv))
            new = np.concatenate([[conv[0] != last], conv[1:] != conv[:-1]])
            start = np.maximum.accumulate(np.where(new, at, -1))
            place = np.where(start < 0, length + at + 1, at - start + 1)
            power, products = powers(int(place.max()) + 1, prime)[place], []
            for k in range(len(lanes)):
                turn = (mix(left.view(np.uint64) ^ mix(right.view(np.uint64) + np.uint64(k))) % np.uint64(prime)).astype(np.int64)
                total = np.concatenate([[0], np.cumsum(turn * power % prime)])
                products.append((total[1:] + np.where(start < 0, sums[k], -total[np.maximum(start, 0)])) % prime)
                sums[k] = int(products[k][-1])
            last, length = conv[-1], int(place[-1])
            columns = [pa.array(c) for c in (np.full(len(conv), part), conv, place, left, right)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(3), *map(pa.array, products)], names)

    order = "conv_id", "order", "left", "right"
    sorted_ = turns.select(*order, "chars").repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_.select("conv_id", "left", "right", "chars").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def joined_parts(own: DataFrame, lanes: list[str], prime: int) -> DataFrame:
    """Places and products counted from the start of each conversation, also where partitions cut it."""
    whole = own.groupBy("conv_id", "part").agg(F.max(F.struct("place", *lanes)).alias("whole"))
    # A border between two partitions cuts one conversation at most, so these rows are few.
    cut = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "whole"))).alias("parts")).where("size(parts) > 1").collect()
    seams = []
    for conv_id, parts in cut:
        before, products = 0, [0] * len(lanes)
        for part, (length, *more) in parts:
            power = pow(BASE, before, prime)
            seams.append((conv_id, part, before, power, *products))
            before, products = before + length, [(a + power * b) % prime for a, b in zip(products, more)]
    if not seams:
        return own.drop("part")
    table = own.sparkSession.createDataFrame(seams, "conv_id bigint, part bigint, before bigint, power bigint, " + ", ".join(f"{k}_before bigint" for k in lanes))
    placed = own.join(F.broadcast(table), ["conv_id", "part"], "left").withColumn("place", F.col("place") + F.coalesce("before", F.lit(0)))
    return placed.withColumns({k: F.when(F.col("power").isNull(), F.col(k)).otherwise((F.col(f"{k}_before") + F.col("power") * F.col(k)) % prime) for k in lanes}).drop("part", "before", "power", *(f"{k}_before" for k in lanes))


def rebuilt(own: DataFrame, base: Column, head: Column, most: int, lanes: list[str], prime: int, scratch: Scratch) -> DataFrame:
    """Every prefix of every rebuilt conversation: its depth, product and last turn."""
    turn = F.struct("place", "left", "right", "chars", *lanes)
    heads = scratch.keep(own.groupBy("conv_id").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(F.when(F.col("place") <= most, turn))).alias("first")))
    lent = heads.select(F.col("conv_id").alias("base"), F.col("first").alias("lent"))
    plans = heads.withColumns({"base": base.cast("bigint"), "head": head.cast("int")}).join(lent, "base", "left")
    plans = plans.withColumn("lent", F.coalesce(F.slice("lent", 1, F.col("head")), F.array().cast(lent.schema["lent"].dataType)))
    # The rest of a conversation moves up if the base has fewer turns than it should lend.
    shift = F.col("head") - F.size("lent")
    back = F.element_at(F.array(*(F.lit(pow(BASE, -k, prime)) for k in range(most + 1))), shift + 1)
    zero = F.lit(0).cast("bigint")
    add = {}
    for k in lanes:
        skipped, borrowed = (F.coalesce(F.try_element_at(c, n)[k], zero) for c, n in ((F.col("first"), F.nullif("head", F.lit(0))), (F.col("lent"), F.nullif(F.size("lent"), F.lit(0)))))
        add[f"{k}_add"] = (borrowed + back * (prime - skipped)) % prime
    plans = scratch.keep(plans.withColumns({"shift": shift, "back": back, **add}).select("conv_id", "turns", "head", "lent", "shift", "back", *add))
    root = F.struct(*(F.lit(0).cast("bigint").alias(n) for n in ("place", "left", "right", "chars", *lanes)))
    top = plans.select("conv_id", F.explode(F.concat(F.array(root), "lent")).alias("turn")).select("conv_id", "turn.*")
    rest = look_up(own, plans.drop("lent"), ["conv_id"], "turns", own.count()).where("place > head")
    rest = rest.withColumn("place", F.col("place") - F.col("shift")).withColumns({k: (F.col(f"{k}_add") + F.col("back") * F.col(k)) % prime for k in lanes})
    return scratch.keep(top.unionByName(rest.select(top.columns)).withColumnRenamed("place", "depth"))


def texts_differ(turns: DataFrame, own: DataFrame, scratch: Scratch) -> bool:
    """True if turns with equal hashes differ."""
    keys = ["left", "right"]
    repeated = scratch.keep(own.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1"))
    if repeated.isEmpty():
        return False
    same = look_up(turns.select(*keys, "role", "text"), repeated, keys, "copies", own.count())
    text = F.struct("role", "text")
    return not same.groupBy(*keys).agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a <> b").isEmpty()


def summed_below(nodes: DataFrame, values: list[str]) -> DataFrame:
    """For each node of a chain the sums over itself and the nodes below it, block by block."""
    nodes = nodes.withColumn("block", F.expr(f"depth div {BLOCK}"))
    down = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = nodes.groupBy("conv_id", "block").agg(*(F.sum(v).alias(v) for v in values))
    after = totals.select("conv_id", "block", *(F.coalesce(F.sum(v).over(later), F.lit(0)).alias(f"{v}_after") for v in values))
    within = nodes.withColumns({v: F.sum(v).over(down) for v in values})
    return within.join(after, ["conv_id", "block"]).withColumns({v: F.col(v) + F.col(f"{v}_after") for v in values}).drop("block", *(f"{v}_after" for v in values))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids at each node, comma-joined.

    Ids are first joined piece by piece, so that only few long pieces of a node
    with many ids meet in the task that must hash them in order.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, list]]:
        for node, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[:2]):
            yield node, [r[2:] for r in rows]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*node, ids[0][0], ",".join(str(i) for i, in ids)) for node, ids in runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["conv_id", "depth", "first", "ids"]) if rows else pa.RecordBatch.from_pylist([], pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for new, rows in runs(batch):
                if new != node:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha, comma = new, hashlib.sha256(), b""
                for _, ids in rows:
                    sha.update(comma + ids.encode())
                    comma = b","
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, sha.hexdigest())], names)

    pieces = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    names = ["conv_id", "depth", "ends_sha256"]
    texts = ends.repartitionByRange("conv_id", "depth", "member").sortWithinPartitions("conv_id", "depth", "member").mapInArrow(join, "conv_id bigint, depth bigint, first bigint, ids string")
    return texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, head: Column, most: int, lanes: int = 3, prime: int = PRIME) -> DataFrame:
    """The trie of rebuilt conversations, one row per node.

    ``turns`` has conv_id, turn, role and text. ``base`` and ``head`` are
    expressions over conv_id: a conversation begins with the first ``head`` turns
    (at most ``most``) of conversation ``base``, all if it has fewer and none if
    there is no such conversation, and goes on with its own turns after its first
    ``head``. Turns follow by turn, null first, then role and text; repeated rows
    are turns of their own. A null role or text is empty; rows without a conv_id
    belong to no conversation and are left out. No turns, no nodes. Other columns
    are not read.

    Per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves`` below or at it;
    ``saved_tokens``, what its subtree saves in characters if each node is stored
    once; ``ends_sha256`` of the ids of the conversations that end at it.
    """
    with Scratch(turns.sparkSession) as scratch:
        for seed in count():
            names = [f"p{k}" for k in range(lanes + seed)]
            source = hashed(turns, seed)
            own = joined_parts(scratch.keep(multiplied(source, names, prime)), names, prime)
            paths = rebuilt(own, base, head, most, names, prime, scratch)
            at = ["depth", *names]
            bounds = (f(c).alias(f"{f.__name__}_{c}") for c in ("left", "right", "chars") for f in (F.min, F.max))
            nodes = scratch.keep(paths.groupBy(*at).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), *bounds))
            if nodes.where("min_left <> max_left or min_right <> max_right").isEmpty() and not texts_differ(source, own, scratch):
                break
        passed = look_up(paths.select("conv_id", *at), nodes.select(*at, "node", "n_convs"), at, "n_convs", paths.count())
        # Each conversation's way through the chains, and where it leaves them.
        ways = scratch.keep(passed.groupBy("conv_id", "node").agg(F.min("depth").alias("top"), F.max("depth").alias("leaves_at")))
        nodes = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("max_chars")).alias("saved_tokens"))
        saved = nodes.groupBy("conv_id").agg(F.sum("saved_tokens").alias("saved"))
        chains = ways.where("conv_id = node").select("conv_id", "top", F.col("leaves_at").alias("bottom")).join(saved, "conv_id")
        above = ways.where("conv_id <> node").join(chains.select("conv_id", "top", "bottom", "saved").withColumnRenamed("top", "chain_top"), "conv_id")
        above = scratch.keep(above.select("conv_id", "node", "leaves_at", "chain_top", "bottom", "saved", (F.col("leaves_at") == F.col("chain_top") - 1).alias("is_parent")))
        hung = above.where("is_parent").select(F.col("node").alias("conv_id"), F.col("leaves_at").alias("bottom")).distinct()
        leaf = chains.join(hung, ["conv_id", "bottom"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
        added = above.join(leaf, "conv_id", "left").groupBy(F.col("node").alias("conv_id"), F.col("leaves_at").alias("depth")).agg(
            F.sum("saved").alias("saved_below"), F.count("leaf").alias("leaves_below"), F.count_if("is_parent").alias("hanging")
        )
        parents = above.where("is_parent").select("conv_id", F.col("chain_top").alias("depth"), F.col("node").alias("parent"))
        ends = ways.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("leaves_at", "node")).alias("end"))
        digests = id_digests(ends.select(F.col("end.node").alias("conv_id"), F.col("end.leaves_at").alias("depth"), "member"))
        node = ["conv_id", "depth"]
        bottoms = chains.select("conv_id", F.col("bottom").alias("depth"), F.lit(True).alias("last"))
        known = nodes.join(added, node, "left").join(parents, node, "left").join(bottoms, node, "left").join(digests, node, "left")
        n_children = F.coalesce("hanging", F.lit(0)) + F.when(F.col("last"), 0).otherwise(1)
        known = known.withColumn("n_children", n_children).withColumns({
            "n_leaves": F.coalesce("leaves_below", F.lit(0)) + F.when(F.col("n_children") == 0, 1).otherwise(0),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved_below", F.lit(0)),
        })
        parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
        return stored(summed_below(known, ["n_leaves", "saved_tokens"]).select(
            "conv_id", "depth", parent, "n_convs", *(F.col(c).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ))
