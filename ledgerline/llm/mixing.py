"""Mixing sources to target weights by entropy balancing.

Every source gets a token target.  Among all ways to weight the documents that meet the targets, entropy
balancing takes the one closest to "every document once" (least relative entropy) with no document above
max_copies.  Its convex dual has one multiplier per source; a document of the source with s words gets the rate
min(max_copies, exp(multiplier * s)).  The multipliers are found by Newton iterations, each one distributed
aggregation over the numbers of documents per source and size.  The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .words import WORD_PATTERN

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_copies: float, weights=WEIGHTS) -> DataFrame:
    """Adds target to one row per source (source, source_size).

    The targets sum to share times all words and follow the weights, but none exceeds max_copies times its
    source's size; the excess goes to the others by weight.  So target = min(cap, level * weight), where level is
    the greatest of the levels that filling the first i sources to their caps would leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    return (sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
            .withColumn("left", F.sum("source_size").over(everything) * float(share) - F.sum("cap").over(by_cap) + F.col("cap"))
            .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: float, tolerance: float = 1e-6,
            max_steps: int = 60) -> DataFrame:
    """The multiplier of each source.  sizes: source, size, n (documents of that size, without empty ones).

    Newton's step on the logarithm of the words taken, kept inside a bracket that always holds the solution; a
    step that leaves it is replaced by the bracket's middle.  A source whose target is all it can give has the
    multiplier infinity.
    """
    least = sizes.groupBy("source").agg(F.min("size").alias("least"))
    ratio = F.log(F.col("target") / F.col("source_size"))
    state = saved(
        targets.filter("source_size > 0").join(least.withColumnRenamed("source", "key"), F.col("source").eqNullSafe(F.col("key")))
        .select("source", "target", F.lit(0.0).alias("at"), F.lit(math.inf).alias("off"),
                F.least(ratio / F.col("least"), F.lit(0.0)).alias("low"), (F.lit(math.log(max_copies)) / F.col("least")).alias("top"),
                (F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)).alias("full")), "multipliers")
    for _ in range(max_steps):
        rate = F.least(F.exp(F.col("at") * F.col("size")), F.lit(float(max_copies)))
        words = F.col("n") * F.col("size") * rate
        taken = (sizes.withColumnRenamed("source", "key").join(state, F.col("key").eqNullSafe(F.col("source")))
                 .groupBy("source", "target", "at", "low", "top", "full")
                 .agg(F.sum(words).alias("taken"), F.sum(F.when(rate < max_copies, words * F.col("size")).otherwise(0.0)).alias("slope")))
        off = F.log(F.col("target") / F.col("taken"))
        low, top = F.when(off > 0, F.col("at")).otherwise(F.col("low")), F.when(off < 0, F.col("at")).otherwise(F.col("top"))
        step = F.when(F.col("slope") > 0, F.col("at") + off * F.col("taken") / F.col("slope"))
        moved = taken.select("source", "target", "full", step.alias("step"), low.alias("low"), top.alias("top"), "at", off.alias("off"))
        state = saved(moved.select(
            "source", "target",
            F.when(F.abs("off") <= tolerance, F.col("at")).when(F.col("step").between(F.col("low"), F.col("top")), F.col("step"))
            .otherwise((F.col("low") + F.col("top")) / 2).alias("at"), F.abs("off").alias("off"), "low", "top", "full"), "multipliers")
        if not state.filter(F.col("off") > tolerance).filter(~F.col("full")).limit(1).count():
            break
    return state.select("source", F.when(F.col("full"), F.lit(math.inf)).otherwise(F.col("at")).alias("multiplier"))


def _round_source(sizes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of one source, longest first, carrying the rounding error to the next size.

    A source of w words has at most sqrt(2 w) different sizes, so its rows here stay few.
    """
    sizes = sizes.sort_values("size", ascending=False)
    carry, extra = 0.0, []
    for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"]):
        wanted = (rate - math.floor(rate)) * n * size + carry
        extra.append(min(max(round(wanted / size), 0), n if rate > math.floor(rate) else 0))
        carry = wanted - extra[-1] * size
    return sizes.assign(copies=sizes["rate"].astype("int64"), extra=extra)[["source", "size", "copies", "extra"]]


def mix_sources(docs: DataFrame, share: float = 1.5, max_copies: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """Adds size, source_size, target and copies (how often the mix takes the row) to every row of docs.

    Needs doc_id, text and source; these four columns replace any of the same name.  A null source is a source of
    its own, the last one.  Null and empty texts have size 0 and are taken once.  Rows of one source and size are
    told apart by a hash of doc_id, so reruns agree; rows that share a doc_id and a size share their fate.
    An empty table gives an empty table.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    docs = docs.select(F.struct(*docs.columns).alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id").alias("draw"))
    rows = saved(docs.drop("doc"), "sizes")
    sizes = saved(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                                   share, max_copies, weights), "targets")
    filled = sizes.filter("size > 0")
    multipliers = balance(filled, targets, max_copies).withColumnRenamed("source", "key")
    rate = F.least(F.exp(F.col("multiplier") * F.col("size")), F.lit(float(max_copies)))
    rounded = (filled.join(multipliers, F.col("source").eqNullSafe(F.col("key"))).select("source", "size", "n", rate.alias("rate"))
               .groupBy("source").applyInPandas(_round_source, "source string, size long, copies long, extra long"))
    plan = saved(_last_draws(rows, rounded), "copies")
    copies = F.col("plan_copies") + F.coalesce((F.col("draw") <= F.col("last_draw")).cast("long"), F.lit(0))
    return (docs.join(plan.select(*[F.col(c).alias(f"plan_{c}") for c in ("source", "size", "copies")], "last_draw"),
                      F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")), "left")
            .join(targets.withColumnRenamed("source", "key"), F.col("source").eqNullSafe(F.col("key")), "left")
            .select("doc.*", "size", "source_size", "target", F.coalesce(copies, F.lit(1)).alias("copies")))


def _last_draws(rows: DataFrame, rounded: DataFrame) -> DataFrame:
    """Turns "extra documents of this source and size" into the greatest hash that still gets a copy more.

    The hashes are counted in 512 ranges first; only the range that holds the wanted rank is sorted, so a size
    shared by very many documents is not sorted in one task.
    """
    part = F.shiftright("draw", 55)
    same = ["source", "size"]
    counts = rows.filter("size > 0").groupBy(*same, part.alias("part")).agg(F.count("*").alias("here"))
    upto = counts.withColumn("upto", F.sum("here").over(Window.partitionBy(*same).orderBy("part")))
    rounded = rounded.select(F.col("source").alias("s"), F.col("size").alias("z"), "copies", "extra")
    split = (upto.join(rounded, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
             .filter("extra > upto - here and extra <= upto")
             .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), (F.col("extra") - F.col("upto") + F.col("here")).alias("rank")))
    last = (rows.withColumn("part", part)
            .join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
            .withColumn("row", F.row_number().over(Window.partitionBy(*same, "part").orderBy("draw")))
            .filter("row = rank").select(F.col("source").alias("ls"), F.col("size").alias("lz"), F.col("draw").alias("last_draw")))
    return (rounded.join(last, F.col("s").eqNullSafe(F.col("ls")) & (F.col("z") == F.col("lz")), "left")
            .select(F.col("s").alias("source"), F.col("z").alias("size"), "copies", "last_draw"))
