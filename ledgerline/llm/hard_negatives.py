"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

All rows are dealt into shards, and a search meets every shard with every block of anchors.  Within a shard, rows lie
in buckets of similar length, and each bucket holds a sorted list per coordinate.  For a score to reach what an anchor
still asks for, the angle between it and a row must be small enough, and so the row's direction must lie in a certain
range of each coordinate.  The ranges of the anchor's largest coordinates are cut out of the sorted lists, and only
rows in all of them are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .vectors import stacked

_SLACK = 1e-9  # far above the rounding of a product of two unit vectors


class Bucket:
    """Rows of similar length, with every coordinate of their directions in sorted order."""

    def __init__(self, points: np.ndarray, lengths: np.ndarray, rows: np.ndarray):
        self.rows, self.points, self.longest = rows, points, float(lengths.max())
        directions = points / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0).T.copy()

    def candidates(self, direction: np.ndarray, length: float, least: float, focus: np.ndarray) -> np.ndarray | None:
        """Rows whose product with a vector may reach least; None: any row may."""
        if least <= 0:
            return None
        cosine = least / max(length * self.longest, 1e-300) - _SLACK
        if cosine > 1:
            return np.zeros(0, int)
        angle = np.arccos(cosine)
        own = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - _SLACK, np.cos(np.maximum(own - angle, 0)) + _SLACK
        edges = [(np.searchsorted(self.sorted[f], a, "left"), np.searchsorted(self.sorted[f], b, "right"), f) for f, a, b in zip(focus, low, high)]
        if min(b - a for a, b, _ in edges) > len(self.rows) // 2:
            return None  # cheaper to score them all
        inside = np.zeros(len(self.rows), np.int8)
        for a, b, f in edges:
            inside[self.order[a:b, f]] += 1
        return np.flatnonzero(inside == len(focus))


class Lengths:
    """A shard's rows in buckets, longest first."""

    def __init__(self, points: np.ndarray, bucket_rows: int = 1024):
        lengths = np.sqrt((points * points).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = [Bucket(points[some], lengths[some], some) for some in np.split(order, range(bucket_rows, len(order), bucket_rows)) if len(some)]

    def visit(self, anchor: np.ndarray, least, n_focus: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) that hold every row whose score is least() or more; least may rise meanwhile."""
        length = float(np.sqrt(anchor @ anchor))
        direction = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(direction))[:n_focus]
        for bucket in self.buckets:
            found = bucket.candidates(direction, length, least(), focus)
            if found is None:
                yield bucket.rows, bucket.points @ anchor
            elif len(found):
                yield bucket.rows[found], bucket.points[found] @ anchor


class Best:
    """The k highest scores so far, equal ones by smaller id, within a range that includes both ends."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def least(self) -> float:
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.least()) & (scores <= self.high)
        if fit.any():
            scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
            first = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[first], ids[first]


def _parts(anchors: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors as doubles, in which all their products are exact."""
    a, b = stacked(anchors["vector"], np.int64), stacked(rows["vector"], np.int64)
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * b.shape[1] >= 2**53:
        raise ValueError("vectors too large for exact scores")
    return a.astype(float), b.astype(float)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    out = []
    if len(anchors) and len(rows):
        wanted, points = _parts(anchors, rows)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for label, asked in anchors.reset_index(drop=True).groupby("label"):
            same = np.flatnonzero(labels == label)
            if not len(same):
                continue
            shard = Lengths(points[same])
            for at, anchor_id in zip(asked.index, asked["anchor_id"]):
                best = Best(k)
                for found, scores in shard.visit(wanted[at], best.least):
                    other = ids[same[found]] != anchor_id
                    best.add(scores[other], ids[same[found]][other])
                out += [(anchor_id, int(i), int(s)) for i, s in zip(best.ids, best.scores)]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, least_percent: int) -> pd.DataFrame:
    out = []
    if len(anchors) and len(rows):
        wanted, points = _parts(anchors, rows)
        ids, labels, shard = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Lengths(points)
        for anchor_id, label, anchor, positives in zip(anchors["anchor_id"], anchors["label"], wanted, anchors["positives"]):
            best = [Best(k, -(-least_percent * int(p["positive_score"]) // 100), int(p["positive_score"])) for p in positives if p["positive_score"] >= 0]
            if not best:
                continue  # no score is both above a part of a negative number and below that number
            for found, scores in shard.visit(anchor, lambda: min(b.least() for b in best)):
                other = labels[found] != label
                for b in best:
                    b.add(scores[other], ids[found][other])
            scored = [p for p in positives if p["positive_score"] >= 0]
            out += [(anchor_id, p["positive_id"], p["positive_score"], int(i), int(s)) for p, b in zip(scored, best) for i, s in zip(b.ids, b.scores)]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80, shard_rows: int = 8192, anchor_rows: int = 8192) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    rows and anchors hold vec_id, label and vector (array of long); scores are inner products.  An anchor's positives
    are the n_positives highest scoring other rows of its label.  Each positive's negatives are the n_negatives highest
    scoring rows of other labels with a score of least_percent to 100 percent of the positive's.  Equal scores rank by
    smaller vec_id.

    Rows and anchors without an id, a label or a vector take no part.  vec_id must be unique among rows and among
    anchors.  Vectors of different lengths never meet.  Without rows or anchors the result is empty.  No task holds more
    than a shard and a block, and each is sent once for every block or shard of the other side.
    """
    def whole(df: DataFrame, vec_id: str) -> DataFrame:
        named = [F.col("vec_id").alias(vec_id), F.col("label").cast("long").alias("label"), F.col("vector").alias("vector")]
        return df.dropna(subset=["vec_id", "label", "vector"]).select(*named, F.size("vector").alias("length"))

    rows, anchors = whole(rows, "vec_id"), whole(anchors, "anchor_id")
    shards, blocks = (max(1, -(-df.count() // most)) for df, most in ((rows, shard_rows), (anchors, anchor_rows)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = ["length", "shard", "block"]
    right = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", each(blocks)).groupBy(*group))

    def met(asked: DataFrame, search, schema: str) -> DataFrame:
        dealt = asked.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("shard", each(shards))
        return saved(dealt.groupBy(*group).cogroup(right).applyInPandas(search, schema), "shard-answers")

    def first(found: DataFrame, by: list[str], kind: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    near = met(anchors, lambda a, r: _positives(a, r, n_positives), "anchor_id long, positive_id long, positive_score long")
    positives = (first(near, ["anchor_id"], "positive", n_positives).groupBy("anchor_id")
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    far = met(anchors.join(positives, "anchor_id"), lambda a, r: _negatives(a, r, n_negatives, least_percent),
              "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (first(far, ["anchor_id", "positive_id"], "negative", n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
