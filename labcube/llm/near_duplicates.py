"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every distinct text gets a MinHash signature; texts that agree on all values of
   some band become candidates.
2. Candidates compare their signatures a few values at a time.  After each step
   the posterior probability that the similarity reaches the threshold, given the
   matches so far, decides whether a pair is worth going on with.
3. What is left forms groups, within which all similarities are computed exactly.

Exact copies are one node from the first step on.  Groups are worked on in blocks
of bounded size, and each block returns its members' numbers of links and a few links
that hold the group together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcube.llm.common import fresh_name, let, numbered, read_table, saved, words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold agrees on some band with probability 0.9999.
BANDS, BAND_ROWS = 25, 5
HASHES = 128
# Signature values compared before each decision, and the chance of a link below which a pair is dropped.
STEPS, TOLERANCE = (16, 32, 64, 128), 1e-6
# Members of groups, of about 100 bytes each, that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Members of a group that meet in one task.
BLOCK = 512


def shingles(text: Column) -> Column:
    """Distinct 64-bit hashes of the runs of five words; a shorter text is one run, an empty one has none."""
    def runs(ws: Column) -> Column:
        starts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(ws, i + k) for k in range(1, SHINGLE_WORDS)))))

    return let(words(text), runs)


def signatures(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """MinHash signatures of non-empty sets, given as one run of hashes and the places where each set starts."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, HASHES, np.uint64)
    out = np.empty((len(offsets) - 1, HASHES), np.uint32)
    # Some sets at a time, so that what is computed stays in the processor's cache.
    cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + 1, 50_000), "left").clip(0, len(offsets) - 1))
    for a, b in zip(cuts, [*cuts[1:], len(offsets) - 1]):
        if a < b:
            part, starts = values[offsets[a] : offsets[b]], offsets[a:b] - offsets[a]
            for k in range(HASHES):
                out[a:b, k] = np.minimum.reduceat((part * factors[k] + shifts[k]) >> np.uint64(32), starts)
    return out


@cache
def least_matches(n: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among n values with which a pair stays.

    With every similarity equally likely beforehand, the posterior after m of n matches
    is a beta distribution, whose upper tail is a binomial sum.
    """
    tail = 0.0
    for m in range(n + 1):
        tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if tail >= tolerance:
            return m
    return n


def promising(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the other signatures may still reach the threshold with this one."""
    left, matches, done = np.arange(len(others)), np.zeros(len(others), int), 0
    for n in STEPS:
        matches = matches + (others[left, done:n] == one[done:n]).sum(1)
        keep = matches >= least_matches(n)
        left, matches, done = left[keep], matches[keep], n
    return left


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among n members; linked(i, others) gives the places of i's links in others."""
    free = np.arange(n)
    while len(free):
        root, free = free[0], free[1:]
        reached = [root]
        while reached and len(free):
            places = linked(reached.pop(), free)
            for i in free[places]:
                yield root, i
            reached += free[places].tolist()
            free = np.delete(free, places)


def with_blocks(members: DataFrame, group: str) -> DataFrame:
    """Adds ``n_blocks``, the number of blocks that each member's group is dealt to; one for up to ``BLOCK`` members.

    The groups' sizes are counted before anything is shuffled, so a large group doesn't meet in one task.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    return members.join(sizes, group)


def in_blocks(members: DataFrame, node: str) -> DataFrame:
    """Lets every two blocks of a group meet: adds ``i, j`` and ``own``, the member's block."""
    own = F.pmod(F.xxhash64(node), F.col("n_blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    return (
        members.withColumn("own", own).withColumn("other", F.explode(all_blocks))
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "n_blocks")
    )


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` links: the smallest node that can be reached."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        stepped = roots.join(near, roots["node"] == near["a"]).select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = saved(stepped.join(further, "root").select("node", F.least("root", "next").alias("root"), "old"), "roots")
        roots = after.select("node", "root")
        if after.where("root != old").isEmpty():
            return roots


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and band hashes of each text; a text that the task has seen lately is left out."""
    seen: set[bytes] = set()
    for batch in batches:
        keys, sets = batch.column("node"), batch.column("shingles")
        lengths = np.diff(sets.offsets.to_numpy())
        keep = np.zeros(len(keys), bool)
        for i, key in enumerate(keys.to_pylist()):
            keep[i] = lengths[i] > 0 and key not in seen
            seen.add(key)
        if len(seen) > 1_000_000:
            seen = set()
        if keep.any():
            sets, keys = sets.filter(pa.array(keep)), keys.filter(pa.array(keep))
            offsets = np.concatenate([[0], np.cumsum(lengths[keep])])
            signed = signatures(offsets, sets.flatten().to_numpy().view(np.uint64))
            mix = np.random.default_rng(7).integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
            parts = signed[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            bands = (parts * mix).sum(2, dtype=np.uint64)
            bands ^= bands >> np.uint64(29)
            bands = (bands * mix[:, 0]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                # One byte of each value is enough to compare them: texts that differ agree on it by chance once in 256 times.
                keys, pa.array([s.tobytes() for s in signed.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
            ], ["node", "signature", "bands"])


def _compare(group: pa.Table) -> pa.Table:
    """Links that join the members of a band which stay promising."""
    signed = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
    pairs = [*forest(group.num_rows, lambda i, others: promising(signed[i], signed[others]))]
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": group["node"].take(pa.array(a, pa.int64())), "b": group["node"].take(pa.array(b, pa.int64()))})


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = count[column] > 1  # an element of one set alone is in no intersection
    member, column = member[kept], column[kept]
    order = np.argsort(column, kind="stable")
    member, column = member[order], np.unique(column[order], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)))
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, column.max(initial=-1) + 1 + width, width))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        holds = np.zeros((len(sets), width), np.float32)
        holds[member[a:b], column[a:b] - k * width] = 1
        total += holds @ holds.T
    return total


def _verify(group: pa.Table) -> pa.Table:
    """For each member of two blocks, the number of documents that it is linked to across them; and links that connect them."""
    seen = dict(zip(reversed(group["node"].to_pylist()), range(group.num_rows - 1, -1, -1)))  # a repeated row brings its text twice
    group = group.take(pa.array(sorted(seen.values())))
    sets = [s.values.to_numpy() for s in group["shingles"]]
    size, own = np.array([len(s) for s in sets]), group["own"].to_numpy()
    common = shared(sets)
    links = common >= THRESHOLD * (size[:, None] + size - common) - 1e-9
    np.fill_diagonal(links, False)
    if group["i"][0] != group["j"][0]:  # links within a block are counted where it meets itself
        links &= own[:, None] != own
    pairs = [*forest(len(sets), lambda i, others: np.flatnonzero(links[i, others]))]
    to = dict((b, a) for a, b in pairs)
    return pa.table({
        "a": group["node"], "b": group["node"].take(pa.array([to.get(i, i) for i in range(len(sets))])),
        "n": pa.array((links * group["copies"].to_numpy()).sum(1).astype(np.int64))})


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, class_id, n_links`` for each row of ``docs``.

    class_id: the smallest key among the documents that links connect with this one; n_links:
    how many other documents reach the threshold with it, copies included.  Equal texts are
    copies.  Null and empty texts are linked to nothing and have their own key as class.  A row with
    a null key takes part and gets the class of the others.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("id"), value.alias("text"), F.unhex(F.md5(value)).alias("node"))
    filled = F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""
    ids = saved(rows.select("id", "node", filled.alias("filled")), "text-nodes")
    texts = ids.where("filled").groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))

    signed = saved(rows.select("node", shingles(F.col("text")).alias("shingles"))
                   .mapInArrow(_sign, "node binary, signature binary, bands array<long>"), "signatures")
    band = Window.partitionBy("band")
    met = (signed.select("node", F.explode("bands").alias("band"))
           .withColumn("low", F.min("node").over(band)).withColumn("high", F.max("node").over(band))
           .where("low != high").select("band", "node").distinct())
    met = in_blocks(with_blocks(saved(met, "band-members"), "band"), "node").join(signed.select("node", "signature").dropDuplicates(["node"]), "node")
    groups = components(met.groupBy("band", "i", "j").applyInArrow(_compare, "a binary, b binary"))

    members = saved(with_blocks(saved(groups.join(texts, "node"), "group-members"), "root"), "group-blocks")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    # The first copy alone brings the text along.
    sets = (rows.join(members, (rows["node"] == members["node"]) & rows["id"].eqNullSafe(members["first"]))
            .select(members["node"], "root", "copies", "n_blocks", shingles(F.col("text")).alias("shingles")))
    checked = saved(in_blocks(sets, "node").groupBy("root", "i", "j").applyInArrow(_verify, "a binary, b binary, n long"), "checked-links")
    classes = components(checked).withColumnRenamed("root", "class")
    degrees = checked.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    firsts = texts.join(classes, "node", "left").join(degrees, "node", "left").withColumn("class", F.coalesce("class", "node"))
    smallest = firsts.groupBy("class").agg(F.min("first").alias("class_id"))
    found = firsts.join(smallest, "class").select("node", "class_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return ids.join(found, (ids["node"] == found["node"]) & ids["filled"], "left").select(
        F.col("id").alias(key), F.when(F.col("filled"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each class of near duplicates, with its columns unchanged; all documents without words."""
    row = fresh_name(docs, "row")
    rows = numbered(docs, row)
    kept = near_duplicates(rows, text, row).where(F.col("class_id") == F.col(row)).select(row)
    return rows.join(kept, row, "left_semi").drop(row)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
