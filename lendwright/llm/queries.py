"""Jobs that run the operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.decontamination import find_leaks
from lendwright.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from lendwright.llm.language import identify_language, train_identifier
from lendwright.llm.language_model import score_texts
from lendwright.llm.line_dedup import remove_repeated_lines
from lendwright.llm.mixing import MixtureConfig, round_robin_weights, plan_mix
from lendwright.llm.toxicity import score_toxicity, train_classifier
from lendwright.llm.url_filter import classify_urls, build_url_rules
from lendwright.llm.vector_search import nearest_neighbours

TRAINING_MIXTURE = MixtureConfig(
    round_robin_weights([3, 1, 2]), budget=1.5, max_repeats=2
)

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_identifier(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(texts, model).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each `vec_id` divisible by 100.

    Embeddings are quantised in steps of 1 / 1024.
    """

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(1024 * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantise))
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mixture, including repeats."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def score_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, excluding a 1/7 `held_out` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", in_fold(2, 7).alias("held_out"), "text")
    return score_texts(texts, training=~F.col("held_out")).drop("text")


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("url")


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and report the items, coverage and positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    coverage = F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage")
    return annotated.select("doc_id", "contaminated", coverage, "leaks")


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).withColumn(
        "n_removed", F.size("removed_lines").cast("long")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of a 20% `held_out` split."""
    held_out = in_fold(0, 5)
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(docs, train_classifier(docs, labels)).drop("text")
