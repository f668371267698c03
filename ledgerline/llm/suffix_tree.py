"""Text probabilities by a probabilistic suffix tree over words.

A text is its words in order and then one end.  The chance of each depends on the longest context before it that the
tree holds.  A context is held if the words seen after it diverge enough from those after its own suffix; one of three
words or more only if that suffix is held too.  So contexts are as long as the corpus supports.  Every distribution is
smoothed with that of the shorter context, down to add-one word frequencies, which leave one unseen word's chance to the unseen words.

Every run that occurs twice after a held context is in the tree, whatever the size of the corpus, so the tree grows with
the corpus and is a Spark table.  A text's log probability is a sum with one part for each run in it: what a context leaves to
unlisted words, and how a listed word's chance differs from that of an unlisted one.  So one join by run scores all texts.
The most frequent runs, of which there are few in any corpus, are looked up in memory instead: they would crowd single tasks.
Bitmaps keep most runs out of the shuffles.  A run can only occur twice if the runs without its first and without its last word
do, and only runs in the tree need a look-up.  Where a bitmap marks a run too many, counting or the join still drops it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .tables import saved, working_folder
from .words import mix, words_of

#: Keys of a text's start and end; a word's key is a 64-bit hash.
START, END = np.uint64(1), np.uint64(2)

#: Greatest size of a bitmap: 128 MB.  Smaller ones have at least sixteen places for each key, which takes two.
_MOST_BITS = 1 << 30
_BUCKET_BYTES = 4096  # what Spark's bitmap functions gather in one row

_SCORED = "row long, doc_id long, trained boolean, n_tokens long, n_known long, base double, score double, others array<long>"


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of a run from those of the run without its last word and without its first."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + suffix)


@F.arrow_udf(LongType())
def _run_key(context: pa.Array, suffix: pa.Array) -> pa.Array:
    return pa.array(_joined(*(k.to_numpy(zero_copy_only=False).view(np.uint64) for k in (context, suffix))).view(np.int64))


def _marks(keys: DataFrame) -> np.ndarray:
    """The bitmap of the given keys, gathered in rows of 4 KB, of which there are never more than fill it."""
    bits = min(1 << max(16 * keys.count(), 8 * _BUCKET_BYTES).bit_length(), _MOST_BITS)
    mask = F.lit(bits - 1).cast("long")
    places = keys.select(F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", 32).bitwiseAND(mask))).alias("place"))
    place = F.col("place") + 1
    marks = np.zeros(bits // 8, np.uint8)
    for row in places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        marks[(row.bucket - 1) * _BUCKET_BYTES:row.bucket * _BUCKET_BYTES] = np.frombuffer(row.bits, np.uint8)
    return marks


def _marked(marks: np.ndarray, key: np.ndarray) -> np.ndarray:
    found = np.ones(len(key), bool)
    for shift in (0, 32):
        place = ((key >> np.uint64(shift)) & np.uint64(8 * len(marks) - 1)).astype(np.int64)
        found &= (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """About a megabyte of whole texts at a time: their rows, the start, words and end of each in order, and each one's row."""
    for batch in batches:
        for found in words_of(batch.column("text")):
            word = np.insert(found.key, np.repeat(found.bounds, 2)[1:-1], np.tile([START, END], found.rows))
            yield batch.slice(found.first_row, found.rows), word, np.repeat(np.arange(found.rows), np.diff(found.bounds) + 2)


def _longer(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, suffix and row of the runs of one word more; key: of the runs of one length, text by text."""
    inside = row[1:] == row[:-1]
    return key[:-1][inside], key[1:][inside], row[1:][inside]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, word, _ in _pieces(batches):
        key, n = np.unique(word, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _count_longer(length: int, repeated: np.ndarray, held: np.ndarray | None):
    """Counts the runs of so many words that may occur twice, from four on only those whose context's own suffix is held.

    repeated: marks of the runs of one word less that occur twice; held: of the contexts of two words less.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key, row in _pieces(batches):
            context = None
            for _ in range(length - 1):
                shorter = None if context is None else _longer(context, row)[1]
                context, suffix, row = _longer(key, row)
                key = _joined(context, suffix)
            wanted = _marked(repeated, suffix)
            if length <= 4:  # of the contexts of four words or more, only some were counted
                wanted &= _marked(repeated, context)
            if length > 3:
                wanted &= _marked(held, shorter)
            at = np.flatnonzero(wanted)
            _, first, n = np.unique(key[at], return_index=True, return_counts=True)
            order = np.argsort(context[at[first]])  # neighbours with the same context compress well
            at = at[first[order]]
            parts = {"context": context, "suffix": suffix} | ({"shorter": shorter} if length > 3 else {})
            yield pa.RecordBatch.from_arrays([pa.array(n[order]), *(pa.array(k[at].view(np.int64)) for k in parts.values())], ["n", *parts])

    return count


def _with_contexts(length: int, held: np.ndarray):
    """Keeps the texts in which a held context of so many words may occur; held: marks of these contexts."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, key, row in _pieces(batches):
            for _ in range(length - 1):
                context, suffix, row = _longer(key, row)
                key = _joined(context, suffix)
            yield rows.filter(pa.array(np.isin(np.arange(rows.num_rows), row[_marked(held, key)])))

    return keep


def _repeated_runs(learned: DataFrame, length: int, runs: DataFrame, held: DataFrame | None) -> DataFrame:
    """Context, suffix and n of the runs of so many words that occur twice; runs and held: those of one word less."""
    run = ["context", "suffix"] + ["shorter"] * (length > 3)
    count = _count_longer(length, _marks(runs.filter("n > 1")), _marks(held) if length > 3 else None)
    counts = learned.mapInArrow(count, ", ".join(f"{c} long" for c in ["n", *run])).groupBy(*run).agg(F.sum("n").alias("n")).filter("n > 1")
    if length > 3:  # the bitmap may have let in others
        counts = counts.join(held.select(F.col("key").alias("shorter")), "shorter", "left_semi").drop("shorter")
    return counts


def _add_runs(counts: DataFrame, shorter: DataFrame, tokens: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The next longer runs, and which of the contexts before their last word the tree holds.

    A context is held if the sum over its listed words, and all others as one, of n * ln(own share / share after the
    shorter context) reaches ln(tokens) for each listed word, so that words met by accident do not make a context.

    shorter: key, n and chance (of the last word after the others) of the runs of one word less.  Returns key, n, chance
    and part (log10 of the chance over that of an unlisted word) of the longer ones; and key, n and part (log10 of what an
    unlisted word's chance after the shorter context is multiplied by) of the contexts held.
    """
    n, total, kinds, short, others = map(F.col, ("n", "total", "kinds", "short", "others"))
    with working_folder(counts.sparkSession, "suffix-tree-counts") as scratch:
        runs = saved(counts.join(shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("short")), "suffix"), "counts", scratch)
        unlisted = F.greatest(1 - F.col("shares"), F.lit(1e-12))
        gain = F.col("gain") - F.col("listed") * F.log(total) + others * F.log(F.greatest(others, F.lit(1)) / total / unlisted)
        held = (runs.groupBy("context").agg(F.count("*").alias("kinds"), F.sum("n").alias("listed"), F.sum(n * F.log(n / short)).alias("gain"), F.sum("short").alias("shares"))
                .join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context").withColumn("others", total - F.col("listed"))
                .filter(gain >= float(np.log(max(tokens, 2))) * kinds)
                .select("context", "total", "kinds", ((others + kinds) / (total + kinds)).alias("rest")))
        held = saved(held, "contexts", folder)
        own = n / (total + kinds) + F.col("rest") * short
        longer = runs.join(held, "context", "left").select(
            _run_key("context", "suffix").alias("key"), "n", F.coalesce(own, short).alias("chance"), F.coalesce(F.log10(own / F.col("rest") / short), F.lit(0.0)).alias("part"))
        longer = saved(longer, "runs", folder)
    return longer, held.select(F.col("context").alias("key"), F.col("total").alias("n"), F.log10("rest").alias("part"))


def _score(key: np.ndarray, base: np.ndarray, part: np.ndarray, marks: np.ndarray, context_words: int):
    """Adds up the parts of the given runs (sorted by key) in whole texts, and lists the texts' other runs in the tree."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for rows, run, row in _pieces(batches):
            size = np.bincount(row) - 1
            listed = _marked(marks, run)
            runs, owners, shorter = [run[listed]], [row[listed]], listed
            for _ in range(context_words):
                open_texts = np.isin(np.arange(len(size)), row[shorter])[row]  # no longer run of the other texts is in the tree
                run, row, shorter = run[open_texts], row[open_texts], shorter[open_texts]
                inside = row[1:] == row[:-1]
                near = (shorter[:-1] | shorter[1:])[inside]  # the tree holds the context of each of its runs, or the suffix
                context, suffix, row = _longer(run, row)
                run = _joined(context, suffix)
                shorter = near & _marked(marks, run)
                runs.append(run[shorter])
                owners.append(row[shorter])
            run, row = np.concatenate(runs), np.concatenate(owners)
            place = np.minimum(np.searchsorted(key, run), max(len(key) - 1, 0))
            found = key[place] == run if len(key) else np.zeros(len(run), bool)
            place, owner = place[found], row[found]
            sums = [np.bincount(owner, v[place], len(size)) for v in (base > 0, base, part)]
            order = np.flatnonzero(~found)
            order = order[np.argsort(row[order], kind="stable")]
            edges = np.searchsorted(row[order], np.arange(len(size) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at + np.arange(len(size))), rows.column("doc_id"), rows.column("trained"), pa.array(size), pa.array(sums[0].astype(np.int64)),
                 *map(pa.array, sums[1:]), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(run[order].view(np.int64)))],
                ["row", "doc_id", "trained", "n_tokens", "n_known", "base", "score", "others"])
            at += len(size)

    return score


def _tree(learned: DataFrame, folder: str) -> tuple[int, float, int, DataFrame]:
    """Number of tokens, chance of a word never seen, words of the longest contexts examined, and the parts by run."""
    words = saved(learned.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words", folder)
    is_word = F.col("key") != int(START)
    tokens, distinct = words.filter(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = 1 / (tokens + distinct + 1)

    more = F.when(is_word, F.log10(F.col("n") + 1)).otherwise(0.0)
    parts = words.select("key", "n", more.alias("base"), more.alias("part"))
    runs = words.withColumn("chance", (F.col("n") + 1) * unit)
    held, context_words = None, 0
    while held is None or not held.isEmpty():
        context_words += 1
        if context_words % 5 == 0:  # few texts hold long contexts, and only those can hold longer ones
            learned = saved(learned.mapInArrow(_with_contexts(context_words - 1, _marks(held)), "text string"), "texts", folder)
        runs, held = _add_runs(_repeated_runs(learned, context_words + 1, runs, held), runs, tokens, folder)
        for found in (runs.filter("part != 0"), held):
            parts = parts.union(found.select("key", "n", F.lit(0.0).alias("base"), "part"))
    parts = parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("base").alias("base"), F.sum("part").alias("part"))
    return tokens, unit, context_words, saved(parts, "parts")


def score_texts(docs: DataFrame, trained: Column, share: float = 1e-6) -> DataFrame:
    """Scores every row of docs (doc_id, text), learning from those where trained is true.

    Runs of words that make up share of the words to learn from are looked up in memory, all others by a join; the
    scores do not depend on it.

    Returns doc_id, trained, n_tokens and n_known (words and the end; known: seen in training), train_tokens,
    base_score (log10 by add-one word frequencies) and score (log10 by the tree).  A null text is an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    learned = texts.filter("trained").select("text")
    with working_folder(docs.sparkSession, "suffix-tree") as folder:
        tokens, unit, context_words, parts = _tree(learned, folder)
    frequent = F.col("n") >= share * tokens
    known = parts.filter(frequent).drop("n").toPandas()
    key = known["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(key)
    look_up = _score(key[order], *(known[c].to_numpy(float)[order] for c in ("base", "part")), _marks(parts), context_words)
    scored = saved(texts.mapInArrow(look_up, _SCORED), "scored")
    others = (scored.select("row", F.explode("others").alias("key")).join(parts.filter(~frequent), "key")
              .groupBy("row").agg(F.sum((F.col("base") > 0).cast("long")).alias("more_known"), F.sum("base").alias("more_base"), F.sum("part").alias("more")))
    unseen = F.col("n_tokens") * float(np.log10(unit))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "trained", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (unseen + F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), (unseen + F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
