"""The corpus jobs over a folder of tables, each (spark, folder) -> DataFrame with one row per decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .bpe import round_trip_digests, tokenizer_file
from .labels import held_out, labelled_texts
from .minhash import near_duplicates
from .mixing import mix_sources
from .quality import quality_scorer, train_quality
from .quality_rules import BASE_RULES, TEXT_RULES, broken_rules, text_counts
from .ranked_search import ranked_documents
from .suffix_tree import score_texts
from .tables import read, saved
from .token_files import read_token_files, write_token_files
from .toxicity import toxicity_scorer, train_toxicity
from .vector_dedup import duplicate_vectors
from .vector_search import scaled, top_inner_products


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, sources weighted 3, 1, 2, ..."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that never saw a quarter of the labels, for judging it on those."""
    docs = read(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    score = quality_scorer(train_quality(labelled_texts(docs, read(spark, folder, "labels").filter(~out), "quality", 20_000)))
    return (docs.select("doc_id", out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw a third of the labels, for judging it on those."""
    docs = read(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    score = toxicity_scorer(train_toxicity(labelled_texts(docs, read(spark, folder, "labels").filter(~out), "toxic", 6_000)))
    return (docs.select("doc_id", out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: how many tokens, and digests of both."""
    digests = round_trip_digests(tokenizer_file())
    return read(spark, folder, "documents").select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written to the shared folder and read back."""
    to = scratch_path(spark, "tokens")
    files = write_token_files(read(spark, folder, "documents"), to, tokenizer_file(), end_id=2)
    return read_token_files(files, to).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85% or more; one document of each is kept."""
    return near_duplicates(read(spark, folder, "documents"), percent=85, span=3).drop("class")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more; one vector of each is kept."""
    return duplicate_vectors(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    vectors = saved(scaled(read(spark, folder, "embeddings")), "whole-vectors")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, by a model and by word frequencies that never saw a seventh of them."""
    out = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(read(spark, folder, "documents"), ~out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it keeps to all of them."""
    counts = F.col("counts")
    judged = (read(spark, folder, "documents").select("doc_id", text_counts(F.col("text")).alias("counts"))
              .select("doc_id", "counts", (F.size(broken_rules(counts, BASE_RULES)) > 0).alias("base_failed"),
                      broken_rules(counts, TEXT_RULES).alias("broken")))
    shown = [f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *shown, "base_failed", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, for judging how much of it the corpus holds."""
    return ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
