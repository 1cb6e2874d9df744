"""Exact top-k search by inner product with a pair of cover trees.

Vectors and queries are dealt out in blocks of bounded size, and every block of
queries meets every block of vectors in a task of its own.  There, both are
indexed by a cover tree: each node has a centre, and a radius around it that
covers all its points.  A pair of nodes is skipped if not even the best
conceivable product between them reaches the worst of the k best scores that
any query of the node already has; so whole groups of queries skip whole
groups of vectors at once, and nothing that could matter is skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unionframe.staging import Scratch
from unionframe.sources.tables import read_table

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
LEAF_POINTS = 48
# A child's radius is at most this share of its parent's.
SHRINK = 0.7
MOST_CHILDREN = 24


class Node(NamedTuple):
    centre: np.ndarray
    length: float
    radius: float
    points: np.ndarray
    children: list[Node]


def cover_tree(x: np.ndarray, points: np.ndarray) -> Node:
    """Index the given rows of ``x``.

    Children are centred on points far from one another, added until they
    cover the node at the smaller radius.  Where the data is too spread out for
    that, the children take what radius their points need.
    """
    centre = x[points].mean(axis=0)
    away = np.sqrt(((x[points] - centre) ** 2).sum(axis=1))
    radius = float(away.max())
    children = []
    if len(points) > LEAF_POINTS and radius > 0:
        nearest, owner, n = np.full(len(points), np.inf), np.zeros(len(points), np.int64), 0
        while n < MOST_CHILDREN and (n < 2 or nearest.max() > SHRINK * radius):
            far = int(away.argmax() if n == 0 else nearest.argmax())
            distance = np.sqrt(((x[points] - x[points[far]]) ** 2).sum(axis=1))
            closer = distance < nearest
            nearest[closer], owner[closer] = distance[closer], n
            n += 1
        children = [cover_tree(x, points[owner == i]) for i in range(n) if (owner == i).any()]
    return Node(centre, float(np.sqrt((centre**2).sum())), radius, points, children)


class Search:
    """The k best scores so far of every query in a block."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
        # Products of integers are exact in floating point up to 2**53.
        largest = np.abs(x).max(initial=0) * np.abs(queries).max(initial=0) * x.shape[1]
        self.kind = np.float64 if largest < 2**53 else np.int64
        self.x, self.queries = x.astype(self.kind), queries.astype(self.kind)
        self.ids, self.query_ids, self.k = ids, query_ids, k
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, self.kind), np.zeros(0, np.int64))] * len(queries)
        self.worst = np.full(len(queries), -np.inf)

    def run(self) -> None:
        if len(self.x) and len(self.queries):
            points, queries = self.x.astype(np.float64), self.queries.astype(np.float64)
            self._visit(cover_tree(queries, np.arange(len(queries))), cover_tree(points, np.arange(len(points))))

    def _visit(self, q: Node, v: Node) -> None:
        if self._most(q, v) < self.worst[q.points].min():
            return
        if not q.children and not v.children:
            self._compare(q.points, v.points)
        elif q.children and (not v.children or q.radius > v.radius):
            for child in q.children:
                self._visit(child, v)
        else:  # the most promising first, so that the others can be skipped
            for child in sorted(v.children, key=lambda c: -self._most(q, c)):
                self._visit(q, child)

    @staticmethod
    def _most(q: Node, v: Node) -> float:
        """The highest product that a point of each node could have."""
        most = float(q.centre @ v.centre) + q.length * v.radius + v.length * q.radius + q.radius * v.radius
        return most + 1e-9 * (1 + (q.length + q.radius) * (v.length + v.radius))

    def _compare(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[queries] @ self.x[points].T
        ids = self.ids[points]
        for i in np.flatnonzero(scores.max(axis=1) >= self.worst[queries]):
            query = queries[i]
            fits = (scores[i] >= self.worst[query]) & (ids != self.query_ids[query])
            best, owners = self.found[query]
            best, owners = np.concatenate([best, scores[i][fits]]), np.concatenate([owners, ids[fits]])
            order = np.lexsort((owners, -best))[: self.k]
            self.found[query] = best[order], owners[order]
            if len(order) == self.k:
                self.worst[query] = best[order[-1]]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each row marked by ``is_query``, the k other rows of highest inner product.

    Vectors hold whole numbers.  Returns ``query_id, rank, vec_id, score``; ties go
    to the smaller id, and fewer than k rows come back where there are no more.
    Rows with a NULL id, vector or component take no part, rows repeated exactly
    count once, and shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        vectors[id_column].cast("long").alias("id"), vectors[vector_column].cast("array<long>").alias("v"), is_query.alias("q")
    ).where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", F.isnull))
    rows = Scratch(spark, "top-products").write(rows, "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("queries"), F.max(F.size("v")).alias("width")).first()
    blocks = max(1, -(-size.n // VECTORS_PER_BLOCK))
    groups = max(1, -(-size.queries // QUERIES_PER_BLOCK))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size.width or 0) - F.size("v")))
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    points = rows.select("id", filled.alias("v"), F.lit(False).alias("q"), block.alias("block"), every(groups).alias("group"))
    queries = rows.where("q").select("id", filled.alias("v"), "q", group.alias("group"), every(blocks).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["q"].to_numpy()
        matrix = _matrix(table["v"], len(ids))
        unique = np.unique(np.column_stack([asks, ids, matrix]), axis=0)
        asks, ids, matrix = unique[:, 0] == 1, unique[:, 1], unique[:, 2:]
        found = Search(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k)
        found.run()
        counts = [len(best) for best, _ in found.found]
        return pa.table(
            {
                "query_id": np.repeat(ids[asks], counts),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *(owners for _, owners in found.found)]),
                "score": np.concatenate([np.zeros(0), *(best for best, _ in found.found)]).astype(np.int64)
                if found.kind is np.float64
                else np.concatenate([np.zeros(0, np.int64), *(best for best, _ in found.found)]),
            }
        )

    best = points.unionByName(queries).groupBy("group", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth row of ``embeddings`` among all others.

    Components are compared as whole multiples of 1/1024, so scores are exact.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    part = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(finite, F.transform(part, lambda x: F.floor(x * 1024)))
    return top_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0)
