"""The corpus pipeline: from raw documents to token ids for training, as stages that each work on what the last kept.

Toxic documents go, then poor ones, then all but one of each group of near-duplicates; the rest is mixed to the
sources' target weights and encoded.  Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of docs.  The folder holds the labels that the two classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import token_ids, tokenizer_file
from ledgerline.llm.labels import labelled_texts
from ledgerline.llm.minhash import near_duplicates, text_class
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.quality import quality_scorer, train_quality
from ledgerline.llm.tables import read, saved
from ledgerline.llm.toxicity import toxicity_scorer, train_toxicity

#: Texts vary in length, so batches sent to Python are bounded by bytes and not only by rows.
BATCH_BYTES = 8 * 2**20


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose most toxic passage scores below 0.7."""
    bound_batches(spark)
    score = toxicity_scorer(train_toxicity(labelled_texts(docs, read(spark, folder, "labels"), "toxic", 6_000)))
    return docs.filter(score("text") < 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are more likely good than poor."""
    bound_batches(spark)
    score = quality_scorer(train_quality(labelled_texts(docs, read(spark, folder, "labels"), "quality", 20_000)))
    return docs.filter(score("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80% of its five-word shingles.

    Rows that repeat an id and have the same shingles are one document.  Rows without an id are judged by their text alone.
    """
    bound_batches(spark)
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("class").alias("kept_class")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.col("class").eqNullSafe(F.col("kept_class"))
    wordless = F.when(F.col("class").isNull(), F.col("text"))
    return (docs.withColumn("class", text_class("text")).join(kept, same, "left_semi").withColumn("wordless", wordless)
            .dropDuplicates(["doc_id", "class", "wordless"]).drop("class", "wordless"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gives its share of the words."""
    bound_batches(spark)
    mixed = mix_sources(docs)
    return mixed.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the text."""
    bound_batches(spark)
    return docs.withColumn("ids", token_ids(tokenizer_file())("text")).drop("text")


STAGES = [("toxicity", drop_toxic), ("quality classifier", drop_poor), ("near-duplicates", drop_near_duplicates),
          ("mixing sources", mix_to_weights), ("byte-pair encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each result written and read again."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
