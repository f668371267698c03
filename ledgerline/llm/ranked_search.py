"""Ranked lexical search: the documents whose terms fit a query best, found by sparse ball trees.

A document is a vector with one whole number per term, which grows with the term's frequency and falls with the
document's length.  A query is a vector of term weights, and a score is the inner product of both.

Each task builds ball trees over its documents, a piece at a time.  A ball has a centre and a radius, so no document in
it can score above the centre's score plus the radius times the query's length.  Balls are opened in the order of this
bound, and the rest is left out once it falls below the query's k-th score so far, which tasks carry from piece to
piece.  Bounds are rounded up, and documents are scored in whole numbers, so results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .words import Words, terms_of


@dataclass
class Sparse:
    """Rows of positive whole numbers: row i has the columns and values from edges[i] to edges[i + 1].  No row is empty."""

    edges: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    def take(self, rows: np.ndarray) -> Sparse:
        sizes = np.diff(self.edges)[rows]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(edges[-1]) + np.repeat(self.edges[rows] - edges[:-1], sizes)
        return Sparse(edges, self.columns[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of every row with a vector that has a place for each column; whole numbers stay whole."""
        return np.add.reduceat(vector[self.columns] * self.values, self.edges[:-1])


@dataclass
class Ball:
    """Documents around a centre, either split into two smaller balls or kept as rows."""

    columns: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None
    points: Sparse | None
    ids: np.ndarray | None

    def most(self, weights: np.ndarray, length: float) -> float:
        """No document of the ball scores higher; the slack covers all rounding of centres and radii."""
        return (float(weights[self.columns] @ self.centre) + length * self.radius) * (1 + 1e-9) + 1


def ball_tree(points: Sparse, ids: np.ndarray, scratch: np.ndarray, leaf: int = 256) -> Ball:
    """scratch: zeros for every column, in which vectors are spread out and cleared again."""
    squares = np.add.reduceat(points.values.astype(float) ** 2, points.edges[:-1])

    def apart(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Squared distance of every point from a vector."""
        scratch[columns] = values
        found = squares - 2 * points.times(scratch) + float(values @ values)
        scratch[columns] = 0
        return found

    columns, place = np.unique(points.columns, return_inverse=True)
    centre = np.bincount(place, weights=points.values) / len(points)
    far = apart(columns, centre)
    radius = math.sqrt(max(0.0, far.max()) + 1e-9 * (squares.max() + float(centre @ centre)))
    if len(points) <= leaf:
        return Ball(columns, centre, radius, None, points, ids)

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(points.edges[i], points.edges[i + 1])
        return points.columns[part], points.values[part].astype(float)

    to_one = apart(*row(int(np.argmax(far))))
    to_other = apart(*row(int(np.argmax(to_one))))
    order = np.argsort(to_one - to_other, kind="stable")
    halves = [ball_tree(points.take(some), ids[some], scratch, leaf) for some in np.array_split(order, 2)]
    return Ball(columns, centre, radius, (halves[0], halves[1]), None, None)


def best_of(tree: Ball, weights: np.ndarray, length: float, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The k best of (-score, id) in best and in the tree, without scores of 0.  weights: whole numbers for every column."""
    heap = [(-tree.most(weights, length), 0, tree)]
    n = 1
    while heap:
        most, _, ball = heapq.heappop(heap)
        if len(best) == k and -most < -best[-1][0]:
            break
        if ball.halves:
            for half in ball.halves:
                heapq.heappush(heap, (-half.most(weights, length), n, half))
                n += 1
            continue
        scores = ball.points.times(weights)
        fit = scores >= (-best[-1][0] if len(best) == k else 1)
        if fit.any():
            best = sorted([*best, *zip((-scores[fit]).tolist(), ball.ids[fit].tolist())])[:k]
    return best


def _rows_of_terms(terms: Words) -> Iterator[np.ndarray]:
    for a, b in zip(terms.bounds[:-1], terms.bounds[1:]):
        yield terms.key[a:b]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [row.view(np.int64) for terms in terms_of(batch.column("text")) for row in _rows_of_terms(terms)]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(keys, pa.list_(pa.int64()))], ["item_id", "terms"])


def _term_counts(vocabulary: np.ndarray):
    """Documents to id, number of terms, and places in the sorted vocabulary with the frequency of each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in terms_of(batch.column("text")):
                place = np.minimum(np.searchsorted(vocabulary, terms.key), len(vocabulary) - 1)
                known = vocabulary[place] == terms.key
                pairs = terms.row_of_word()[known] * len(vocabulary) + place[known]
                pairs, counts = np.unique(pairs, return_counts=True)
                edges = np.searchsorted(pairs // len(vocabulary), np.arange(terms.rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), counts)]
                ids = batch.column("doc_id").slice(terms.first_row, terms.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(terms.bounds).astype(np.int64)), *lists], ["doc_id", "n_terms", "places", "counts"])
    return count


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, n = np.unique(batch.column("places").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(n)], ["place", "n"])


def _search(queries: list[tuple], n_places: int, n_docs: int, n_terms: int, k: int):
    """queries: (item, places, weights).  The best k documents of a task for each."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        weights, scratch = np.zeros(n_places, np.int64), np.zeros(n_places)
        for batch in batches:
            if not len(batch):
                continue
            places, counts = batch.column("places"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            edges = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
            longer = 25 + 75 * batch.column("n_terms").to_numpy() * n_docs // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(longer, np.diff(edges)))
            tree = ball_tree(Sparse(edges, places.flatten().to_numpy(), values), batch.column("doc_id").to_numpy(), scratch)
            for i, (_, own, weight) in enumerate(queries):
                weights[own] = weight
                best[i] = best_of(tree, weights, math.sqrt(float((weight.astype(float) ** 2).sum())), k, best[i])
                weights[own] = 0
        found = [(i, doc_id, -score) for i, rows in enumerate(best) for score, doc_id in rows]
        columns = [np.array(x, np.int64) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "doc_id", "score"])
    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 2_000_000) -> DataFrame:
    """item_id, rank, doc_id and score: the k documents that score highest for each item, but none that scores 0.

    docs hold doc_id (long) and text, items hold item_id and text.  Terms are runs of letters, digits and characters
    beyond ASCII.  Rare terms weigh more, repeated ones count with falling gain, and long documents are discounted.
    Equal scores rank by smaller doc_id.

    Null and empty texts have no terms: such a document is never found, and such an item finds nothing.  Documents
    without an id count in all statistics but are not found.  A repeated document row is ranked as often as it stands;
    a repeated item row is answered once, while different texts with one item_id are answered each.

    Items are searched in blocks of about block_terms terms, which bounds what every task holds.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    items = saved(items.mapInArrow(_keys, f"item_id {kind}, terms array<long>").filter(F.size("terms") > 0), "items")
    total = items.agg(F.sum(F.size("terms"))).first()[0]
    blocks = -(-(total or 0) // block_terms)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_block(docs, items.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == i), k) for i in range(blocks)]
    answers = [x for x in found if x is not None]
    if not answers:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for more in answers[1:]:
        answers[0] = answers[0].union(more)
    return answers[0]


def _block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """The search for items that fit in memory."""
    spark = docs.sparkSession
    rows = items.collect()
    if not rows:
        return None
    terms = [np.array(row["terms"], np.int64).view(np.uint64) for row in rows]
    vocabulary = np.unique(np.concatenate(terms))
    counted = saved(docs.mapInArrow(_term_counts(vocabulary), "doc_id long, n_terms long, places array<int>, counts array<int>"), "term-counts")
    n_docs, n_terms = counted.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for place, n in counted.select("places").mapInArrow(_document_frequencies, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        holding[place] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
    queries = []
    for i, own in enumerate(terms):
        places, repeats = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        queries.append((i, places, weight[places] * repeats))
    hits = counted.filter("doc_id IS NOT NULL AND size(places) > 0")
    best = saved(hits.mapInArrow(_search(queries, len(vocabulary), n_docs, n_terms, k), "query long, doc_id long, score long"), "found")
    named = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).join(named, "query").select("item_id", "rank", "doc_id", "score")
