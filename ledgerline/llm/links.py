"""Connected components of a table of links, and splitting large groups into blocks for pairwise work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it reaches, for every node in links (a, b: long, not null).

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones.  Each step keeps components whole and brings their nodes nearer to one star, so the
    number of rounds grows with the logarithm of a component's length.  It ends when only stars are left.  Minima are combined before each shuffle.
    """
    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        smallest = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(smallest, "a")
        edges = saved(near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", "least"))
                      .filter("a != b").distinct(), "links")
        ends = edges.select(F.col("b").alias("a")).distinct()
        longer = edges.join(ends, "a", "left_semi").select("a").union(edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a"))
        if longer.isEmpty():  # every node has one link, to a node that has none
            return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def stars(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from the first to every other node of each connected component of 0 to n - 1, so less than n.

    linked(i, others) tells which of the others i is linked with.  Nodes whose component is known are not asked for
    again, so a group of nodes that are all alike takes about n comparisons.
    """
    left, found = np.arange(n), []
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            hit = linked(reached.pop(), left)
            new, left = left[hit].tolist(), left[~hit]
            reached += new
            found += [(first, i) for i in new]
    return found


def in_blocks(rows: DataFrame, group: list[str], order: str, most: int, also: Column | None = None) -> DataFrame:
    """Adds block_a <= block_b so that groups by (group, block_a, block_b) hold any two rows of a group together.

    A group of up to most rows stays whole (blocks 0, 0).  A larger one is dealt into blocks by a hash of order, and
    every pair of blocks is a group of its own, of bounded size.  own_block is the row's own block.  also: an aggregate that may
    ask for more blocks.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.greatest(F.count("*") / most, F.lit(0.0) if also is None else also)).cast("int").alias("blocks"))
    own = rows.join(blocks, group).withColumn("own_block", F.pmod(F.xxhash64(order), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (own.withColumn("other", other).withColumn("block_a", F.least("own_block", "other"))
            .withColumn("block_b", F.greatest("own_block", "other")).drop("other", "blocks"))


def in_packs(rows: DataFrame, groups: list[str], n: int, per_pack: int = 8192) -> DataFrame:
    """Adds pack: small groups share one, so that a Python call serves many of them.  n: about how many rows there are."""
    return rows.withColumn("pack", F.pmod(F.xxhash64(*groups), F.lit(max(1, -(-n // per_pack)))))
