"""Toxic texts, found by a recurrent network over overlapping windows of their words.

Each word enters as a few numbers: how much more often the word itself (word input) and its runs of five
characters (character inputs: greatest, least and mean) occur in toxic than in clean examples.  The character
inputs let the network know inflected and unseen words.  A text's score is that of its most toxic window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from . import recurrent
from .words import Words, mix, words_of

#: Words in a window, and from one window's start to the next one's.  Any 33 words in a row lie whole in some window.
WINDOW, STRIDE = 64, 32
#: Size of the evidence tables, as a power of two, and the length of a character run.
BITS, RUN = 20, 5


@dataclass
class Evidence:
    """How much more often than all texts those with a hashed word or character run are toxic."""

    words: np.ndarray
    runs: np.ndarray


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: recurrent.Weights


@dataclass
class _Distinct:
    """The distinct words of some texts: hashed words, hashed character runs, and where each word's runs begin."""

    place: np.ndarray  # of every word among the distinct ones
    word: np.ndarray
    run: np.ndarray
    first_run: np.ndarray


def _distinct(words: Words) -> _Distinct:
    _, first, place = np.unique(words.key, return_index=True, return_inverse=True)
    start, size = words.start[first], (words.end - words.start)[first]
    # every word with a mark before it and enough after it for one run
    length = np.maximum(size + 1, RUN)
    begin = np.concatenate([[0], np.cumsum(length)])
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], length) - 1
    filled = (inside >= 0) & (inside < np.repeat(size, length))
    letters = np.zeros(begin[-1] + RUN, np.uint64)
    letters[:begin[-1]][filled] = words.text[(np.repeat(start, length) + inside)[filled]]
    packed = np.zeros(begin[-1], np.uint64)
    for i in range(RUN):
        packed = (packed << np.uint64(8)) | letters[i:begin[-1] + i]
    runs = length - RUN + 1
    within = np.arange(begin[-1]) - np.repeat(begin[:-1], length) < np.repeat(runs, length)
    shift = np.uint64(64 - BITS)
    return _Distinct(place, (words.key[first] >> shift).astype(np.int64), (mix(packed[within]) >> shift).astype(np.int64),
                     np.concatenate([[0], np.cumsum(runs)[:-1]]))


def _inputs(found: _Distinct, evidence: Evidence) -> np.ndarray:
    """A row for every distinct word, and a last row of zeros for places past a text's end."""
    runs = evidence.runs[found.run]
    count = np.diff(np.append(found.first_run, len(runs)))
    rows = np.zeros((len(found.word) + 1, 4), np.float32)
    rows[:-1] = np.stack([evidence.words[found.word], np.maximum.reduceat(runs, found.first_run),
                          np.minimum.reduceat(runs, found.first_run), np.add.reduceat(runs, found.first_run) / count], axis=1)
    return rows


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions (WINDOW, windows) of all windows, -1 past a text's end, and each text's first window."""
    n = np.diff(bounds)
    count = 1 + -(-np.maximum(n - WINDOW, 0) // STRIDE)
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    start = np.minimum((np.arange(first[-1]) - first[text]) * STRIDE, np.maximum(n - WINDOW, 0)[text])
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < n[text], at + bounds[text], -1), first


def _collect_evidence(texts: list[_Distinct], labels: np.ndarray, prior: float = 4.0) -> Evidence:
    """The toxic share of the texts with a feature, less that of all texts.  prior texts of the usual share are
    added to each feature's, so rare features say little."""
    rate = labels.mean() if len(labels) else 0.5

    def table(features: list[np.ndarray]) -> np.ndarray:
        seen, toxic = np.zeros(2**BITS), np.zeros(2**BITS)
        for buckets, label in zip(features, labels):
            buckets = np.unique(buckets)
            seen[buckets] += 1
            toxic[buckets] += label
        return ((toxic + prior * rate) / (seen + prior) - rate).astype(np.float32)

    return Evidence(table([t.word for t in texts]), table([t.run for t in texts]))


def train_network(texts: pa.Array, labels: np.ndarray, steps: int = 400, folds: int = 5, hidden: int = 8,
                  batch: int = 192, seed: int = 5) -> ToxicityModel:
    """Learn from texts of which only some passage is toxic.

    Inputs for the examples of one fold use the evidence of the others, so that rare words don't give the labels
    away.  Each epoch finds every text's most toxic window, by the network so far, and learns from that one.
    """
    found, bounds = [], []
    for i in range(len(texts)):
        words = next(words_of(texts.slice(i, 1)))
        found.append(_distinct(words))
        bounds.append(words.bounds)
    fold = np.random.default_rng(seed).permutation(len(found)) % folds
    inputs, places, owner, offset = [], [], [], 0
    for k in range(folds):
        others = _collect_evidence([f for f, g in zip(found, fold) if g != k], labels[fold != k])
        for i in np.flatnonzero(fold == k):
            rows = _inputs(found[i], others) if len(found[i].word) else np.zeros((1, 4), np.float32)
            at, _ = _windows(bounds[i])
            inputs.append(rows)
            places.append((offset + np.where(at < 0, len(rows) - 1, np.append(found[i].place, 0)[at])).astype(np.int32))
            owner.append(np.full(at.shape[1], i))
            offset += len(rows)
    weights = recurrent.new_weights(4, hidden)
    if len(set(labels.tolist())) == 2:
        table, windows, owner = np.concatenate(inputs), np.concatenate(places, axis=1), np.concatenate(owner)
        adam, draw = recurrent.Adam(weights), np.random.default_rng(seed)
        score = table.sum(axis=1)[windows].sum(axis=0)
        batches = -(-len(texts) // batch)
        for epoch in range(min(max(20, steps // batches), 100)):
            order = np.lexsort([score, owner])
            top = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
            for some in np.array_split(draw.permutation(top), batches):
                adam.step(weights, recurrent.gradients(weights, table, windows[:, some], labels[owner[some]]))
            if epoch % 4 == 3:
                score = _all_logits(weights, table, windows)
    return ToxicityModel(_collect_evidence(found, labels), weights)


def _all_logits(weights: recurrent.Weights, table: np.ndarray, windows: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """Logits of all windows.  Those of one text stand together, and so do its words, so a slice needs few of them."""
    found = []
    for i in range(0, windows.shape[1], at_once):
        some = windows[:, i:i + at_once]
        low = some.min()
        found.append(recurrent.logits(weights, table[low:some.max() + 1], some - low))
    return np.concatenate(found)


def train_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn from text and label.  The examples are a bounded sample, so one task holds them."""

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["text", "label"])
        model = train_network(pa.array(rows["text"], pa.large_string()), rows["label"].to_numpy(float))
        parts = {"words": model.evidence.words, "runs": model.evidence.runs} | model.weights
        return pd.DataFrame({"name": list(parts), "shape": [list(v.shape) for v in parts.values()],
                             "data": [v.astype("<f4").tobytes() for v in parts.values()]})

    rows = examples.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(train, "name string, shape array<int>, data binary").collect()
    parts = {r["name"]: np.frombuffer(r["data"], "<f4").reshape(r["shape"]) for r in rows}
    if not parts:
        return ToxicityModel(Evidence(*np.zeros((2, 2**BITS), np.float32)), recurrent.new_weights(4, 8))
    return ToxicityModel(Evidence(parts.pop("words"), parts.pop("runs")), parts)


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The logit of every text's most toxic window; null and empty texts are one window without words."""
    out = np.zeros(len(column))
    for words in words_of(column):
        if len(words.key):
            found = _distinct(words)
            inputs, place = _inputs(found, model.evidence), found.place
        else:
            inputs, place = np.zeros((1, 4), np.float32), np.zeros(0, int)
        at, first = _windows(words.bounds)
        place = np.append(place, len(inputs) - 1)  # position -1: past the end
        logit = recurrent.logits(model.weights, inputs, place[at])
        out[words.first_row:words.first_row + words.rows] = np.maximum.reduceat(logit, first[:-1])
    return out


def toxicity_scorer(model: ToxicityModel) -> Callable:
    """A column function: the chance, from 0 to 1, that some passage of a text is toxic."""

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-score_texts(text, model))))

    return score
