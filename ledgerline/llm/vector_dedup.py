"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two close vectors have close projections on any direction.  Vectors that share a cell of a coarse grid over a few
projections meet in a task.  There each further projection is sorted, and every vector's window on it marks the
vectors it collides with.  Pairs that collide on enough projections are verified by their cosine.  How many are
enough follows from the wanted recall of a pair exactly at the limit.  Equal vectors of a label are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components, in_blocks, in_packs
from .tables import saved
from .vectors import finite, stacked

#: Grids, projections per grid, and a cell's width in units of the greatest distance of a linked pair.
GRIDS, GRID_PROJECTIONS, CELL = 8, 3, 6.0
#: Projections on which collisions are counted, and half a window's width in the same unit.
COUNTED, WINDOW = 16, 2.0


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


def enough_collisions(recall: float = 0.9995) -> int:
    """The greatest count that a pair at the limit still reaches with this probability."""
    hit, total = math.erf(WINDOW / math.sqrt(2)), 0.0
    for count in range(COUNTED, 0, -1):
        total += math.comb(COUNTED, count) * hit**count * (1 - hit) ** (COUNTED - count)
        if total >= recall:
            return count
    return 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cells(reach: float):
    """A column function: the cell of a vector in every grid."""

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = _unit(np.stack([vectors[i].values.to_numpy() for i in at.tolist()]).astype(float))
            shift = np.random.default_rng(1).uniform(size=GRIDS * GRID_PROJECTIONS)
            place = np.floor(unit @ _directions(size, len(shift), 1) / (CELL * reach) + shift).astype(np.int64)
            place = place.reshape(len(at), GRIDS, GRID_PROJECTIONS) & 0x7FFF
            packed = (place << (15 * np.arange(GRID_PROJECTIONS))).sum(axis=2)
            for i, row in zip(at.tolist(), packed):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))

    return cells


def _collisions(queries: np.ndarray, others: np.ndarray, half: float) -> np.ndarray:
    """On how many projections (columns) each other row lies in the window around each query row."""
    count = np.zeros((len(queries), len(others)), np.int8)
    row = np.arange(len(queries))
    for mine, line in zip(queries.T, others.T):
        order = np.argsort(line)
        marks = np.zeros((len(queries), len(others) + 1), np.int8)
        marks[row, np.searchsorted(line[order], mine - half, "left")] += 1
        marks[row, np.searchsorted(line[order], mine + half, "right")] -= 1
        count[:, order] += np.cumsum(marks[:, :-1], axis=1, dtype=np.int8)
    return count


def _link(rows: pd.DataFrame, cosine: float, reach: float, needed: int) -> pd.DataFrame:
    """For the vectors of one cell: how many vectors each links with, and the smallest node its links reach here.

    A pair that shares several cells counts in the first grid where it does.
    """
    unit, cells = _unit(stacked(rows["embedding"])), stacked(rows["cells"], np.int64)
    grid, node, copies = int(rows["grid"].iloc[0]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    across = rows["block_a"].iloc[0] != rows["block_b"].iloc[0]
    own = rows["own_block"].to_numpy()
    projected = unit @ _directions(unit.shape[1], COUNTED, 2)
    links, left, right = np.zeros(len(rows), np.int64), [], []
    for i in range(0, len(rows), 512):
        likely = _collisions(projected[i:i + 512], projected, WINDOW * reach) >= needed
        a, b = np.nonzero(likely)
        a += i
        keep = (a != b) & ((own[a] != own[b]) | (not across))
        a, b = a[keep], b[keep]
        fits = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        a, b = a[fits], b[fits]
        first = ~(cells[a, :grid] == cells[b, :grid]).any(axis=1)
        np.add.at(links, a[first], copies[b[first]])
        left.append(a)
        right.append(b)
    left, right = np.concatenate(left), np.concatenate(right)
    root = node.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        if (root == before).all():
            break
    found = pd.DataFrame({"node": node, "links": links, "root": root})
    return found[(found["links"] > 0) | (found["root"] != found["node"])]


def duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, cell_rows: int = 2048) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding, label).

    Vectors of equal label and length link if their cosine reaches the limit.  Vectors without a label, null, zero or
    with components that are null or not finite link with nothing.  component_id is the smallest vec_id that links
    reach; kept marks the rows that have it.
    """
    reach = math.sqrt(2 - 2 * cosine)
    usable = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"), "label", "embedding")
    distinct = saved(rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
                     .withColumn("cells", _cells(reach)("embedding")), "vectors")
    placed = distinct.select("node", "label", F.size("embedding").alias("length"), F.posexplode("cells").alias("grid", "cell"))
    cell = ["label", "length", "grid", "cell"]
    shared = placed.groupBy(*cell).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    met = in_blocks(placed.join(shared, cell), cell, "node", cell_rows).join(distinct.drop("label"), "node")
    needed = enough_collisions()
    together = [*cell, "block_a", "block_b"]

    def link(pack: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_link(rows, cosine, reach, needed) for _, rows in pack.groupby(together)])

    found = saved(in_packs(met, together, distinct.count() * GRIDS).groupBy("pack").applyInPandas(link, "node long, links long, root long"), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = distinct.select("node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
    grouped = rows.select("vec_id", "node").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    return (grouped.join(smallest, "root", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
