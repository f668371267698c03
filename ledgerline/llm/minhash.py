"""Near-duplicate texts by b-bit MinHash.

A text is the set of its distinct shingles (runs of words).  Of each of 128 minima over hashed shingles only the low
four bits are kept, packed into 64 bytes.  Texts whose whole minima agree in some band are candidates; counting equal
nibbles, corrected for chance, estimates their similarity; the full sets then decide.

Texts with equal sets are one class.  Candidates whose estimates come near the limit form families, and the full sets of
a family meet in blocks of bounded size.  There, and among the candidates of a bucket, only comparisons that can still
join two groups are made, and at most one link a text is passed on.  So large groups of copies cost little, and no
link that matters is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .links import components, in_blocks, stars
from .tables import saved
from .words import Words, mix, words_of

MINIMA, BAND = 128, 6
_FACTORS = np.random.default_rng(3).integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = "class long, n_shingles long, bands array<long>, signature binary"


def _shingle_sets(words: Words, span: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a text of fewer words is one shingle."""
    key, sets = words.key, []
    runs = key
    for k in range(1, span):
        runs = mix(runs[:max(len(key) - k, 0)] * np.uint64(31) + key[k:])
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= span:
            sets.append(np.unique(runs[a:b - span + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for k in key[a:b]:
                whole = mix(np.array([whole]) * np.uint64(31) + k)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _sketch(sets: list[np.ndarray]) -> Iterator[tuple]:
    size = np.array([len(s) for s in sets])
    filled = np.flatnonzero(size)
    if len(filled):
        shingles = np.concatenate(sets)
        begin = (np.cumsum(size) - size)[filled]
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat(small * f, begin) for f in _FACTORS], axis=1)
        classes = np.add.reduceat(mix(shingles), begin)
        signature = (minima[:, ::2] & 15 | (minima[:, 1::2] & 15) << 4).astype(np.uint8)
        bands = []
        for first in range(0, MINIMA - BAND + 1, BAND):
            key = np.full(len(filled), first, np.uint64)
            for k in range(first, first + BAND):
                key = mix(key * np.uint64(31) + minima[:, k])
            bands.append(key.view(np.int64))
        found = iter(zip(classes.view(np.int64).tolist(), np.stack(bands, axis=1), signature))
    for n in size.tolist():
        yield (*(f := next(found))[:1], n, f[1], f[2].tobytes()) if n else (None, 0, None, None)


def _with_sketches(docs: DataFrame, span: int) -> DataFrame:
    """doc_id with the class (a hash of the shingle set), the set's size, band keys and signature; null without words."""

    @F.arrow_udf(_SKETCH)
    def sketch(text: pa.Array) -> pa.Array:
        rows = [row for words in words_of(text) for row in _sketch(_shingle_sets(words, span))]
        classes, counts, bands, signatures = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays([pa.array(classes, pa.int64()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                                           pa.array(signatures, pa.binary())], ["class", "n_shingles", "bands", "signature"])

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def _shingles_of(span: int):
    @F.arrow_udf("array<long>")
    def shingles(text: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for words in words_of(text) for s in _shingle_sets(words, span)], pa.list_(pa.int64()))

    return shingles


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of every left to every right signature (rows of 64-bit words), from the count of equal nibbles."""
    equal = np.full((len(left), len(right)), MINIMA, np.int16)
    for a, b in zip(left.T, right.T):
        off = a[:, None] ^ b
        off |= off >> np.uint64(2)
        off |= off >> np.uint64(1)
        equal -= np.bitwise_count(off & np.uint64(0x1111111111111111))
    return (equal / MINIMA - 1 / 16) / (1 - 1 / 16)


def _alike(rows: pd.DataFrame, least: float) -> list[tuple[int, int]]:
    """Links between the classes of a bucket whose estimated similarity reaches least."""
    ids, marks = rows["class"].to_numpy(), np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(rows), -1)
    return [(ids[a], ids[b]) for a, b in stars(len(ids), lambda i, others: estimated_similarity(marks[i:i + 1], marks[others])[0] >= least)]


class _Sets:
    """Full shingle sets of the texts of a block, side by side."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.size, self.percent = np.array([len(s) for s in sets]), percent
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.all = np.split(places, np.cumsum(self.size)[:-1])
        self.marked = np.zeros(len(places), bool)
        self._hold(np.arange(len(sets)))

    def _hold(self, rows: np.ndarray) -> None:
        self.held, self.places = rows, np.concatenate([self.all[i] for i in rows])
        self.starts = np.cumsum(self.size[rows]) - self.size[rows]

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(self.held):
            self._hold(others)
        self.marked[self.all[i]] = True
        both = np.add.reduceat(self.marked[self.places], self.starts, dtype=np.int64)[np.searchsorted(self.held, others)]
        self.marked[self.all[i]] = False
        return 100 * both >= self.percent * (self.size[i] + self.size[others] - both)


def _similar(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between the classes of a block whose full sets are similar enough."""
    ids = rows["class"].to_numpy()
    return [(ids[a], ids[b]) for a, b in stars(len(ids), _Sets(rows["shingles"].tolist(), percent).similar)]


def _links(rows: DataFrame, keys: list[str], packs: int, find: Callable[[pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
    """a and b: what find returns for each group of rows by keys.  Groups share packs, so that a Python call serves many."""
    def search(pack: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([p for _, group in pack.groupby(keys) if len(group) > 1 for p in find(group)], columns=["a", "b"], dtype="int64")

    return rows.withColumn("pack", F.pmod(F.xxhash64(*keys), F.lit(max(1, packs)))).groupBy("pack").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, span: int = 5, block_rows: int = 4096, block_shingles: int = 1_000_000) -> DataFrame:
    """doc_id, class, n_shingles, component_id (the smallest doc_id reachable by links) and kept, for every row of docs.

    Two texts are linked if their shingle sets share at least percent of their union.  Null texts and texts without
    words have no shingles and link with nothing.  Rows without a doc_id, or that repeat one, are compared like any others;
    a null doc_id never names a component that has another id.  Of each component one doc_id and class (see text_class) is kept.
    No task holds more than two blocks of a family, each of about block_rows texts and block_shingles shingles at most.
    """
    sketches = saved(_with_sketches(docs, span), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("class").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    banded = classes.select("class", "signature", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = saved(in_blocks(banded.join(shared, "bucket"), ["bucket"], "class", block_rows), "buckets")
    alike = _links(buckets, ["bucket", "block_a", "block_b"], buckets.count() // 8192, lambda rows: _alike(rows, percent / 100 - 0.15))
    families = saved(components(alike).withColumnRenamed("node", "class").join(classes.select("class", "n_shingles"), "class"), "families")

    named = sketches.join(families.select("class"), "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.join(named.select("doc_id").distinct(), "doc_id").select("text").union(docs.filter("doc_id is null").select("text").distinct())
    sets = texts.select(_shingles_of(span)("text").alias("shingles")).withColumn("class", _class_of("shingles")).dropDuplicates(["class"])
    blocked = in_blocks(families, ["root"], "class", block_rows, F.sum("n_shingles") / block_shingles)
    volume = blocked.agg(F.sum("n_shingles")).first()[0] or 0
    keys = ["root", "block_a", "block_b"]
    linked = _links(blocked.select(*keys, "class").join(sets, "class"), keys, 8 * volume // block_shingles, lambda rows: _similar(rows, percent))
    roots = saved(components(linked), "roots")

    grouped = sketches.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "class")
    first = grouped.filter("root is not null").groupBy("root").agg(F.min(order).alias("first"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.coalesce(F.col("class") == F.col("first.class"), F.lit(True))
    return (grouped.join(first, "root", "left").withColumn("component_id", F.coalesce("first.doc_id", "doc_id"))
            .select("doc_id", "class", "n_shingles", "component_id", kept.alias("kept")))


def text_class(text: str, span: int = 5) -> Column:
    """A hash of the text's set of shingles, the same for texts with equal sets; null without words."""
    return _class_of(_shingles_of(span)(text))


def _class_of(shingles: str | Column) -> Column:
    @F.arrow_udf("long")
    def name(sets: pa.Array) -> pa.Array:
        return pa.array([int(mix(s.values.to_numpy(zero_copy_only=False).view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) if len(s.values) else None for s in sets], pa.int64())

    return name(shingles)
