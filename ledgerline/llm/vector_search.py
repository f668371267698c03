"""Exact search for the greatest inner products, by branch and bound on ball trees.

The vectors are dealt into shards, and each shard builds a ball tree.  A query visits the tree's nodes in the order
of the greatest inner product they could hold, and stops when that falls below its k-th score so far.  All queries
search one shard first; the k-th scores found there are their lower bounds in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .vectors import finite, stacked

_FOUND = "query_id long, query_row long, vec_id long, score long"


class BallTree:
    """Balls around halves of halves of the points.  Node i has the children 2 i + 1 and 2 i + 2."""

    def __init__(self, points: np.ndarray, leaf: int = 128):
        self.order = np.arange(len(points))
        self.nodes: dict[int, tuple[np.ndarray, float, int, int]] = {}
        self.leaf = leaf
        todo = [(0, 0, len(points))]
        while todo:
            node, a, b = todo.pop()
            inside = points[self.order[a:b]]
            centre = inside.mean(axis=0)
            self.nodes[node] = centre, float(np.sqrt(((inside - centre) ** 2).sum(axis=1).max())), a, b
            if b - a > leaf:
                line = inside[:, np.argmax(inside.var(axis=0))]
                self.order[a:b] = self.order[a:b][np.argsort(line, kind="stable")]
                todo += [(2 * node + 1, a, (a + b) // 2), (2 * node + 2, (a + b) // 2, b)]

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Leaves as (greatest inner product possible, rows), best first."""
        length = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            centre, radius, *_ = self.nodes[node]
            return -(float(query @ centre) + length * radius) * (1 + 1e-9 * np.sign(float(query @ centre) + length * radius)) - 1e-6

        heap = [(bound(0), 0)]
        while heap:
            most, node = heapq.heappop(heap)
            _, _, a, b = self.nodes[node]
            if b - a <= self.leaf:
                yield -most, self.order[a:b]
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (bound(child), child))


def _long(x: int):
    return F.lit(x).cast("long")


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k rows of a shard for each query, but none below the score the query already has k times."""
    out = []
    if len(queries) and len(rows):
        points, wanted, ids = stacked(rows["vector"], np.int64), stacked(queries["vector"], np.int64), rows["vec_id"].to_numpy()
        exact = float(np.abs(points).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * points.shape[1] < 2**53
        points = points.astype(float) if exact else points
        tree = BallTree(points.astype(float))
        for query_id, query_row, query, least in zip(queries["query_id"], queries["query_row"], wanted, queries["least"]):
            best: list[tuple[int, int]] = []
            least = -np.inf if pd.isna(least) else float(least)
            for most, some in tree.visit(query.astype(float)):
                if most < least:
                    break
                scores = points[some] @ (query.astype(float) if exact else query)
                fit = (scores >= least) & (ids[some] != query_id)
                best = sorted([*best, *((-int(s), int(i)) for s, i in zip(scores[fit], ids[some][fit]))])[:k]
                if len(best) == k:
                    least = max(least, -best[-1][0])
            out += [(query_id, query_row, i, -s) for s, i in best]
    return pd.DataFrame(out, columns=["query_id", "query_row", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16384, query_rows: int = 2048,
                       max_tasks: int = 20_000) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k greatest inner products with whole-number vectors.

    vectors and queries hold vec_id and vector (array of long).  Equal scores rank by vec_id.  Rows with the query's
    own id are no answers to it; a query repeated row by row is answered once; vectors of other lengths never match.
    Rows without an id or a vector take no part.  Every block of queries meets every shard, each pair of them in a task
    of its own as far as max_tasks allows, so no task holds more than one of each at a time.
    """
    vectors, queries = (df.select("vec_id", "vector").dropna() for df in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_rows))
    asked = queries.distinct().select(F.col("vec_id").alias("query_id"), F.xxhash64("vec_id", "vector").alias("query_row"), "vector")
    blocks = max(1, -(-asked.count() // query_rows))
    asked = saved(asked.withColumn("block", F.pmod("query_row", F.lit(blocks))), "queries")
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    key = [F.size("vector").alias("length"), "shard", "block"]

    def found(among: list[int], bounds: DataFrame) -> DataFrame:
        left = bounds.withColumn("shard", F.explode(F.sequence(*map(_long, among)))).select("*", key[0])
        right = (dealt.filter(F.col("shard").between(*among)).withColumn("block", F.explode(F.sequence(_long(0), _long(blocks - 1)))).select("*", key[0]))
        tasks = min(max_tasks, (among[1] - among[0] + 1) * blocks)  # given, as the few small partitions would be merged into one
        left, right = (df.repartition(tasks, "length", "shard", "block").groupBy("length", "shard", "block") for df in (left, right))
        return left.cogroup(right).applyInPandas(lambda q, r: _search(q, r, k), _FOUND)

    first = saved(found([0, 0], asked.withColumn("least", F.lit(None).cast("long"))), "first-shard")
    answers = first
    if shards > 1:
        bound = first.groupBy("query_row").agg(F.min("score").alias("least"), F.count("*").alias("n")).filter(F.col("n") == k).drop("n")
        answers = first.union(found([1, shards - 1], asked.join(bound, "query_row", "left").select("query_id", "query_row", "vector", "block", "least")))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, factor: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, the columns to keep, and vector: every component times factor, rounded down.

    Vectors with null or non-finite parts are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    return vectors.filter(finite(F.col("embedding"))).select("vec_id", *keep, whole.alias("vector"))
