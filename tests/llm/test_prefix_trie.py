"""The conversation trie against a plain version that walks every prefix."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from labcube.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, size string"


def plain(turns, extra=()):
    convs = {c: [] for c in extra}
    for c, turn, role, text, *_ in sorted(turns, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or 0)):
        if c is not None:
            convs.setdefault(c, []).append((role or "", text or ""))
    nodes = {}
    for c, found in convs.items():
        for d in range(len(found) + 1):
            nodes.setdefault(tuple(found[:d]), []).append(c)
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}

    def below(p):
        """Leaves and saved bytes of a subtree, without recursion."""
        leaves = saved = 0
        stack = [p]
        while stack:
            q = stack.pop()
            stack += children[q]
            leaves += not children[q]
            saved += (len(nodes[q]) - 1) * len(q[-1][1].encode()) if q else 0
        return leaves, saved

    ends = lambda p: ",".join(map(str, sorted(c for c in nodes[p] if len(convs[c]) == len(p))))
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p), hashlib.sha256(ends(p).encode()).hexdigest())
                  for p, m in nodes.items())


def found(spark, turns, extra=None):
    df = spark.createDataFrame([(*r, 1, "x") for r in turns], SCHEMA)
    extra = None if extra is None else spark.createDataFrame([(c,) for c in extra], "conv_id long")
    return sorted(tuple(r) for r in prefix_trie.trie(df, extra).fillna(-1, ["parent_conv_id"]).collect())


def test_trie_matches_the_plain_version(spark):
    # Invented chat turns from a small set, so that many conversations begin alike.
    rng = random.Random(2)
    turns = [(c * 911, t * 2 if t else None, rng.choice(["user", None]), rng.choice(["hi", "é", "", None])) for c in range(-3, 60) for t in range(rng.randrange(1, 7))]
    turns += [(None, 1, "user", "nobody's")]
    extra = [7, 7, 0, None]
    assert found(spark, turns, extra) == plain(turns, [7, 0])


def test_long_and_repeated_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 10)
    monkeypatch.setattr(prefix_trie, "PIECE", 2)
    turns = [(c, t, "user", f"{t} {c if t > 70 else ''}") for c in range(6) for t in range(73 if c else 40)]
    turns += [(9, 1, "user", "twice"), (9, 1, "user", "twice")]
    assert found(spark, turns) == plain(turns)


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4]) == [(4, 0, -1, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def test_equal_turn_numbers_go_by_contents(spark):
    turns = [(c, 1, "user", text) for c, texts in ((1, "abc"), (2, "cab")) for text in texts]
    assert [r[3] for r in found(spark, turns)] == [2, 2, 2, 2]
    placed = prefix_trie.ordered(spark.createDataFrame([(*r, 1, "x") for r in turns], SCHEMA))
    assert {(r["text"], r["sofar"]) for r in placed.orderBy(F.rand(1)).collect()} == {("a", 1), ("b", 2), ("c", 3)}
