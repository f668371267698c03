"""Text quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

A document's features are its words and word pairs, and the runs of one to three word shapes (upper, lower,
digits, closing punctuation, a repeat of the word before).  All are hashed into one table of weights; a score is
the sparse dot product of a document's n-gram frequencies with that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .words import Words, mix, words_of

#: Number of weights, as a power of two.
BITS = 18
#: Weight of a whole n-gram kind in a document, so that each kind's frequencies sum to it.
KIND_SUM = 8.0

_KIND = np.full(256, 8, np.uint8)  # other bytes: punctuation
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def _ngrams(words: Words) -> Iterator[tuple[np.ndarray, int]]:
    """For every kind: the buckets of the n-grams that start at each word, and how many words they span."""
    key = words.key
    shape = np.bitwise_or.reduceat(_KIND[words.text], words.start).astype(np.uint64)
    last = words.text[words.end - 1]
    shape |= np.where(_KIND[last] == 8, last, 0).astype(np.uint64) << np.uint64(8)
    shape[1:] |= (key[1:] == key[:-1]).astype(np.uint64) << np.uint64(16)
    shift = np.uint64(64 - BITS)
    for salt, part, spans in ((1, key, (1, 2)), (2, shape, (1, 2, 3))):
        so_far = np.full(len(part), salt, np.uint64)
        for span in range(1, max(spans) + 1):
            so_far = mix(so_far[:len(part) - span + 1] * np.uint64(31) + part[span - 1:])
            if span in spans:
                yield so_far >> shift, span


def _kinds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every kind: buckets by word, and a weight by word, 0 for n-grams that leave their document."""
    counts = np.diff(words.bounds)
    last = np.repeat(words.bounds[1:], counts)
    for buckets, span in _ngrams(words):
        n = np.maximum(np.repeat(counts, counts) - span + 1, 1)
        value = np.where(np.arange(len(last)) + span <= last, KIND_SUM / n, 0.0)
        yield buckets, value[:len(buckets)]


def _margins(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    out = np.full(len(column), bias)
    for words in words_of(column, lower=False):
        if len(words.key):
            total = np.zeros(len(words.key) + 1)
            for buckets, value in _kinds(words):
                total[1:len(buckets) + 1] += weights[buckets] * value
            np.cumsum(total, out=total)
            out[words.first_row:words.first_row + words.rows] += total[words.bounds[1:]] - total[words.bounds[:-1]]
    return out


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse features of every row: distinct buckets and their values."""
    found = []
    for words in words_of(column, lower=False):
        kinds = list(_kinds(words)) if len(words.key) else []
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            buckets = np.concatenate([k[a:b] for k, _ in kinds] or [np.zeros(0, np.uint64)])
            values = np.concatenate([v[a:b] for _, v in kinds] or [np.zeros(0)])
            distinct, place = np.unique(buckets, return_inverse=True)
            found.append((distinct, np.bincount(place, values, len(distinct))))
    return found


def train_ftrl(texts: pa.Array, labels: np.ndarray, epochs: int = 6, alpha: float = 0.2, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> np.ndarray:
    """Weights and, last, the bias.  Each document is one update of the leader's state (z, n) at its features."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    rows = [(np.append(b.astype(np.int64), 2**BITS), np.append(v, 1.0)) for b, v in _features(texts)]

    def weights(at):
        free = np.abs(z[at]) > np.where(np.asarray(at) == 2**BITS, 0.0, l1)
        return np.where(free, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(np.arange(2**BITS + 1))


def train_quality(examples: DataFrame, rows_per_shard: int = 2500) -> np.ndarray:
    """Learn from text and label.  Shards of the examples train side by side; their weights are averaged."""
    shards = -(-examples.count() // rows_per_shard)
    if not shards:
        return np.zeros(2**BITS + 1, np.float32)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["hash", "label"])
        learnt = train_ftrl(pa.array(rows["text"], pa.large_string()), rows["label"].to_numpy(float))
        return pd.DataFrame({"weights": [learnt.astype("<f4").tobytes()]})

    spread = examples.withColumn("hash", F.xxhash64("text")).withColumn("shard", F.pmod("hash", F.lit(shards)))
    models = spread.groupBy("shard").applyInPandas(train, "weights binary").collect()
    return np.mean([np.frombuffer(m.weights, "<f4") for m in models], axis=0)


def quality_scorer(weights: np.ndarray) -> Callable:
    """A column function: the chance, from 0 to 1, that a text is good.  Null and empty texts get the bias alone."""
    table, bias = weights[:-1].astype(np.float32), float(weights[-1])

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-_margins(text, table, bias))))

    return score
