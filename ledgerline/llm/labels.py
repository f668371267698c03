"""Labelled texts to learn from, and which documents are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """text and label (0 or 1) of at most max_rows labelled documents, half of them of each class at most.

    labels may be larger than memory: the documents are chosen by a hash of their id before any text is read.
    Ids whose labels are null or contradict each other are left out.
    """
    known = labels.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most")).filter("label = most")
    order = F.xxhash64("doc_id")
    spread = known.withColumn("part", F.pmod(order, F.lit(64))).withColumn("row", F.row_number().over(Window.partitionBy("label", "part").orderBy(order)))
    chosen = spread.filter(F.col("row") <= max(1, max_rows // 128)).select("doc_id", F.col("label").cast("int").alias("label"))
    # at most max_rows short rows, so they can go to every task and the texts stay where they are
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
