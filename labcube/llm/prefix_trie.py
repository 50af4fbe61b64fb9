"""Prefix trie of conversations: which turns many conversations have in common.

A node is a distinct sequence of first turns; its members are the conversations that start with it.
Every prefix gets a fingerprint of 128 bits, so equal sequences meet by a plain grouping, whatever their length.

What a node shows of its whole subtree is found by parallel tree contraction.  Each round *rakes* all leaves
into their parents, and *compresses* chains: of the nodes with one child, some (never two in a row) are taken out
and their child moves up.  The number of rounds grows with the logarithm of the tree's size, not with its
depth.  Afterwards the rounds are walked back, and each node that was taken out gets its child's total plus its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcube.llm.common import saved

# Turns of a conversation that are put in order together; longer ones are ordered block by block.
BLOCK = 1000
# Conversation ids in one piece of text when the members of a node are listed.
PIECE = 4096
# Rounds that are walked back before the totals are written.
ROUNDS = 8

PREFIX = ["depth", "p1", "p2"]


def in_blocks(rows: DataFrame, group: str, block: Column, order: list[Column], value: Column, combine) -> DataFrame:
    """Adds ``sofar``: ``combine`` over ``value`` of all rows of the group up to this one.

    ``block`` must not fall along the order.  Blocks are combined on their own first, so a long
    group is spread over tasks.
    """
    rows = rows.withColumn("block", block).withColumn("value", value)
    parts = rows.groupBy(group, "block").agg(combine("value").alias("part"))
    earlier = Window.partitionBy(group).orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col(group).alias("g"), F.col("block").alias("b"), F.coalesce(combine("part").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("within", combine("value").over(within))
    found = rows.join(before, (F.col(group) == F.col("g")) & F.col("block").eqNullSafe(F.col("b")))
    return found.withColumn("sofar", combine_two(combine, F.col("within"), F.col("before"))).drop("block", "value", "within", "before", "g", "b")


def combine_two(combine, a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b) if combine is F.bit_xor else a + b


def ordered(turns: DataFrame, key: str = "conv_id", turn: str = "turn", ties: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """Adds ``sofar``, the place of each turn in its conversation, from 1.

    Turns go by number, null first; equal numbers go by ``ties``.
    """
    order = [F.asc_nulls_first(turn), *map(F.asc_nulls_first, ties)]
    return in_blocks(turns, key, F.floor(F.col(turn) / BLOCK), order, F.lit(1).cast("long"), F.sum)


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, p1, p2, q1, q2, size`` per turn: fingerprints of the turns up to it and up to the one before."""
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("f1"), F.xxhash64(F.lit(2), "text", "role").alias("f2"),
        F.octet_length("text").cast("long").alias("size"))
    placed = ordered(turns, ties=("f1", "f2", "size")).withColumnRenamed("sofar", "depth")
    placed = saved(placed.select("conv_id", "depth", "size", *(F.xxhash64(F.lit(i), "depth", "f1", "f2").alias(f"h{i}") for i in (1, 2))), "turns")
    for i in (1, 2):
        block = F.floor(F.col("depth") / BLOCK)
        placed = in_blocks(placed, "conv_id", block, [F.col("depth")], F.col(f"h{i}"), F.bit_xor).withColumnRenamed("sofar", f"p{i}")
    before = [F.col(f"p{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"q{i}") for i in (1, 2)]
    return placed.select("conv_id", *PREFIX, *before, "size")


def listed(ends: DataFrame) -> DataFrame:
    """``depth, p1, p2, ends_sha256``: SHA-256 of the ids of each prefix, ascending and joined by commas.

    Ids are joined to pieces of bounded length first; a task then reads the pieces of a prefix in order
    and never holds them all.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            done = []
            for *prefix, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if prefix == last:
                    sha.update(b",")
                else:
                    if last:
                        done.append((*last, sha.hexdigest()))
                    last, sha = prefix, hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        if last:
            yield rows([(*last, sha.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        names, types = [*PREFIX, "ends_sha256"], [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names)

    piece = F.floor(F.col("conv_id") / PIECE).alias("piece")
    pieces = ends.groupBy(*PREFIX, piece).agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "piece").mapInArrow(
        digests, "depth long, p1 long, p2 long, ends_sha256 string")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each value over the node's subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null for roots), ``n``, the node's number of children, and the values.
    """
    coin = lambda node, i: F.pmod(F.xxhash64(F.lit(i), node), F.lit(2)) == 1
    own = F.struct("node", *values)
    # ``way_``: values of the nodes taken out between a node and its present parent; they count for all nodes above.
    ways = [f"way_{v}" for v in values]
    nothing = F.lit(None).cast(tree.select(own.alias("o")).schema["o"].dataType)
    state = tree.select("node", "parent", "n", *values, *(F.lit(0).cast("long").alias(w) for w in ways), nothing.alias("over"))
    states = []
    while True:
        state = saved(state, "trie-round")
        states.append(state)
        inner = state.where("n > 0")
        if inner.isEmpty():
            break
        raked = state.where("n = 0 and parent is not null").groupBy(F.col("parent").alias("to")).agg(
            F.count(F.lit(1)).alias("raked"), *(F.sum(F.col(v) + F.col(w)).alias(f"more_{v}") for v, w in zip(values, ways)))
        inner = inner.join(raked, F.col("node") == F.col("to"), "left").select(
            "node", "parent", (F.col("n") - F.coalesce("raked", F.lit(0))).alias("n"),
            *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values), *ways)
        taken_out = (F.col("n") == 1) & F.col("parent").isNotNull() & coin(F.col("node"), len(states)) & ~coin(F.col("parent"), len(states))
        inner = inner.withColumn("out", F.coalesce(taken_out, F.lit(False)))
        out = inner.where("out").select(
            F.struct("parent", *values, *ways).alias("u"), F.col("node").alias("above"))
        joined = inner.where("not out").join(out, F.col("parent") == F.col("above"), "left")
        # What the node taken out has in its subtree beyond that of the node that moves up.
        over = F.struct(F.col("above").alias("node"), *((F.col(f"u.{v}") + F.col(w)).alias(v) for v, w in zip(values, ways)))
        state = joined.select(
            "node", F.coalesce("u.parent", "parent").alias("parent"), "n", *values,
            *((F.col(w) + F.coalesce(F.col(f"u.{v}") + F.col(f"u.{w}"), F.lit(0))).alias(w) for v, w in zip(values, ways)),
            F.when(F.col("above").isNotNull(), over).alias("over"))

    totals = None
    for i, state in reversed([*enumerate(states)]):
        found = state.where("n = 0").select("node", *values, "over")
        if totals is not None:
            inner = state.where("n > 0").select("node", "over").join(totals, "node")
            found = found.unionByName(inner)
        above = F.struct(F.col("over.node").alias("node"), *((F.col(v) + F.col(f"over.{v}")).alias(v) for v in values))
        both = F.when(F.col("over").isNull(), F.array(own)).otherwise(F.array(own, above))
        totals = found.select(F.inline(both))
        if i and i % ROUNDS == 0:
            totals = saved(totals, "trie-totals")
    return totals


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text``.

    ``conv_id`` is the node's smallest member and, with ``depth``, names it; ``parent_conv_id`` is that of the node one
    turn shorter (null for the root, which all conversations share).  ``n_convs`` members, ``n_children``, ``n_leaves`` in the
    subtree; ``saved_tokens``: bytes of turns that need not be stored again in the subtree; ``ends_sha256``: fingerprint of the
    members that have no further turn.

    Turns go by number, null first; equal numbers are put in an order that depends on their contents only.  A null role or text is
    empty; rows without a conversation are left out; repeated rows are turns of their own.  ``conversations`` may name further
    ``conv_id`` that have no turns.  Without any conversation there is no node.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    found = saved(prefixes(turns), "prefixes")
    ids = found.select("conv_id") if conversations is None else found.select("conv_id").union(conversations.select("conv_id"))
    zero = [F.lit(0).cast("long").alias(c) for c in (*PREFIX, "q1", "q2", "size")]
    members = found.unionByName(ids.where(F.col("conv_id").isNotNull()).distinct().select("conv_id", *zero))

    nodes = saved(members.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.min(c).alias(c) for c in ("q1", "q2", "size"))), "nodes")
    inner = nodes.where("depth > 0")
    children = inner.groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(F.count(F.lit(1)).alias("n"))
    last = F.max(F.struct(*PREFIX)).alias("last")
    ends = listed(members.groupBy("conv_id").agg(last).select("conv_id", "last.*"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(children, PREFIX, "left").join(ends, PREFIX, "left")
    whole = saved(whole.join(parents, ["depth", "q1", "q2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")), "trie")

    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = whole.select(node.alias("node"), parent.alias("parent"), F.col("n_children").alias("n"),
                        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    return whole.join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
