"""Exact top-k search by inner product with M-trees.

The vectors are dealt evenly to blocks, and each block becomes an M-tree: a
tree of pages whose entries keep a centre, a covering radius and the distance
to the centre of the page above.  Queries visit pages best first, by the
highest score that their radius allows, and leave out pages that can't beat their
k-th result.  The stored distances often show by the triangle inequality
alone that an entry can't matter, without computing its distance.

M-trees need a metric and an inner product isn't one.  With one more component
``sqrt(M^2 - |x|^2)``, where ``M`` is the largest length in the tree, all vectors get the
same length, and the nearest in Euclidean distance are those with the highest
inner product.

Queries go through a tree together: a page is compared with all queries that still need it by one matrix
product.  Each tree returns at most k rows per query, and the best of those are the result.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcube.llm.common import read_table, saved

TREE_ROWS = 8192
PAGE = 128
# Queries that go through a tree together.
QUERY_BLOCK = 1024
# Tasks that the meetings of trees and query blocks are dealt to at most.
MOST_TASKS = 20_000
# Distances are floating-point numbers: bounds give way by this share so that no tie is lost.
SLACK = 1e-6


def _exact_type(vectors: np.ndarray, others: np.ndarray) -> type:
    """The fastest type in which inner products of integer vectors are exact."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(others).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


class MTree:
    """One block of integer vectors with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        self.top = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.top - squares, 0))])
        self.root = self._page(np.arange(len(ids)), self.points.mean(0), np.random.default_rng(len(ids)))

    def __getstate__(self) -> dict:
        """Searching needs no points, and the vectors in the smallest type that holds them."""
        small = self.vectors.astype(np.result_type(*map(np.min_scalar_type, (self.vectors.min(initial=0), self.vectors.max(initial=0)))))
        return {**self.__dict__, "points": None, "vectors": small}

    def _page(self, rows: np.ndarray, centre: np.ndarray, random: np.random.Generator) -> dict:
        """A page with the rows below it; to_centre holds each entry's distance to the page's centre."""
        distance = np.sqrt(((self.points[rows] - centre) ** 2).sum(1))
        if len(rows) <= PAGE:
            return {"rows": rows, "to_centre": distance, "centre": centre}
        seeds = self.points[random.choice(rows, min(PAGE, math.ceil(2 * len(rows) / PAGE)), replace=False)]
        nearest = (-2 * self.points[rows] @ seeds.T + (seeds**2).sum(1)).argmin(1)
        groups = [rows[nearest == i] for i in range(len(seeds))]
        groups = [g for g in groups if len(g)]
        if max(map(len, groups)) > 0.9 * len(rows):  # mostly equal vectors: any split is as good
            groups = np.array_split(rows, math.ceil(len(rows) / PAGE))[: len(rows)]
        centres = np.stack([self.points[g].mean(0) for g in groups])
        radii = np.array([np.sqrt(((self.points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
        return {"centres": centres, "radii": radii, "to_centre": np.sqrt(((centres - centre) ** 2).sum(1)), "centre": centre,
                "below": [self._page(g, c, random) for g, c in zip(groups, centres)]}

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> "Best":
        """The k best rows for each query other than its own, ties to the smaller id."""
        exact = _exact_type(self.vectors, queries)
        vectors, wanted = self.vectors.astype(exact), queries.astype(exact)
        points = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        squares = (points**2).sum(1)
        best = Best(len(queries), k, squares + self.top)

        def distances(who: np.ndarray, centres: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares[who, None] - 2 * points[who] @ centres.T + (centres**2).sum(1), 0))

        everyone = np.arange(len(queries))
        at = distances(everyone, self.root["centre"][None])[:, 0]
        queue, n = [(0.0, 0, self.root, everyone, at, np.zeros(len(queries)))], 1
        while queue:
            _, _, page, who, at, least = heapq.heappop(queue)
            open_still = least <= best.reach[who]
            who, at = who[open_still], at[open_still]
            if not len(who):
                continue
            reach = best.reach[who]
            if "rows" in page:
                rows = page["rows"][(page["to_centre"] >= (at - reach).min()) & (page["to_centre"] <= (at + reach).max())]
                scores = wanted[who] @ vectors[rows].T
                q, row = np.nonzero(scores >= best.last[who, None])
                other = self.ids[rows[row]] != query_ids[who[q]]
                q, row = q[other], row[other]
                best.add(who[q], self.ids[rows[row]], scores[q, row].astype(np.int64))
                continue
            near = np.flatnonzero((np.abs(page["to_centre"] - at[:, None]) - page["radii"] <= reach[:, None]).any(0))
            distance = distances(who, page["centres"][near])
            lowest = np.maximum(distance - page["radii"][near], 0)
            for j, i in enumerate(near):
                some = lowest[:, j] <= reach
                if some.any():
                    heapq.heappush(queue, (float(lowest[some, j].mean()), n, page["below"][i], who[some], distance[some, j], lowest[some, j]))
                    n += 1
        best.settle()
        return best


class Best:
    """The best results so far of several queries, and how far each must still look."""

    def __init__(self, n: int, k: int, lengths: np.ndarray):
        self.k, self.lengths = k, lengths
        # The k-th score of each query, and the distance at which a row could equal it.
        self.last, self.reach = np.full(n, -math.inf), np.full(n, math.inf)
        self.found = [np.empty(0, np.int64)] * 3
        self.new: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.new.append((query, ids, scores))
        self.waiting += len(ids)
        if self.waiting > self.k * len(self.last):
            self.settle()

    def settle(self) -> None:
        """Keeps the k best of each query, in order."""
        query, ids, scores = (np.concatenate(c) for c in zip(self.found, *self.new))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        full = rank == self.k - 1
        self.last[query[full]] = scores[full]
        far = np.maximum(self.lengths[query[full]] - 2.0 * scores[full], 0)
        self.reach[query[full]] = np.sqrt(far) + SLACK * np.sqrt(self.lengths[query[full]])
        self.found, self.new, self.waiting = [query[kept], ids[kept], scores[kept]], [], 0


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of integers as rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _padded(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))[:, :width]


def _stacked(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept).combine_chunks() if kept else None


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the highest inner product for each query.

    vectors: ``vec_id long, vector array<long>``.  Rows with a null id or vector or a
    null component take no part.  Vectors of different lengths count as filled up
    with zeros.  A query's own id is no result; ties go to the smaller id.  A query
    repeated as an equal row is answered once.
    """
    whole = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    whole = saved(whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")), "vectors")
    queries = whole.where(is_query).distinct()
    n_trees, n_blocks = max(1, math.ceil(whole.count() / TREE_ROWS)), max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _stacked(batches)) is not None:
            vectors = _matrix(rows["vector"].combine_chunks())
            tree = pickle.dumps(MTree(rows["vec_id"].to_numpy(), vectors), 5)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([tree], pa.binary())], ["tree", "pages"])

    def search(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if trees.num_rows and queries.num_rows:
            tree: MTree = pickle.loads(trees["pages"][0].as_buffer())
            ids, matrix = queries["vec_id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
            width = max(matrix.shape[1], tree.vectors.shape[1])
            if tree.vectors.shape[1] < width:
                tree = MTree(tree.ids, _padded(tree.vectors, width))
            query, *rest = tree.search(ids, _padded(matrix, width), k).found
            found = [ids[query], *rest]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def up_to(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    # Every block of queries meets every tree.  A partition number of our own keeps small but costly meetings in tasks of their own.
    n_tasks, meeting = min(2 * n_trees * n_blocks, MOST_TASKS), ["tree", "block"]
    trees = saved(whole.repartition(n_trees).mapInArrow(build, "tree long, pages binary"), "m-trees")
    left = trees.withColumn("block", up_to(n_blocks)).repartition(n_tasks, *meeting).groupBy(*meeting)
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).withColumn("tree", up_to(n_trees))
    right = dealt.repartition(n_tasks, *meeting).groupBy(*meeting)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in steps of 1/64."""
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = read_table(spark, data_dir, "embeddings").where(finite)
    return top_k(rows.select("vec_id", F.transform(x, lambda v: F.floor(v * 64)).alias("vector")), F.col("vec_id") % 20 == 0, 20)
