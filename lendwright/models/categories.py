"""Naive Bayes prediction of a book's category from its title, author and publisher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.text import tidy
from lendwright.operators.joins import join_skewed
from lendwright.operators.ordered import first_per_group
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library

# Pseudocount, in books, for smoothing a token's category distribution towards the overall prior,
# so that rare tokens have little influence.
PRIOR_BOOKS = 2.0


def suggest_categories(training: DataFrame, books: DataFrame) -> DataFrame:
    """Train on `training` and return the stored and `suggested_category` for each of `books`.

    The model is a table of token counts that is joined, never collected, so the vocabulary and
    categories need not fit on one machine. Books with no known tokens get the majority category.
    """
    training = training.dropna(subset="category")
    category_counts = write_scratch_table(
        training.groupBy("category").agg(F.count("*").alias("books"))
    )
    total_count, max_count, majority_category = category_counts.agg(
        F.sum("books"),
        F.max("books"),
        F.min_by("category", F.struct(-F.col("books"), "category")),
    ).first()
    prior = F.col("books") / (total_count or 1)

    # With this smoothing, a token contributes equally to every category it was never seen in,
    # so only observed (token, category) pairs need a row.
    token_weights = (
        training.select("category", _explode_tokens())
        .groupBy("token", "category")
        .count()
        .transform(join_skewed, category_counts, "category", like=training)
        .withColumn("weight", F.log1p(F.col("count") / (PRIOR_BOOKS * prior)))
    )
    candidates = (
        join_skewed(books.select("isbn", _explode_tokens()), token_weights, "token")
        .groupBy("isbn", F.col("category").alias("suggestion"), "books")
        .agg(
            F.round(
                F.sum("weight") + F.log(F.col("books") / (max_count or 1)), 9
            ).alias("lead")
        )
        .filter(F.col("lead") > 0)
    )
    top_candidates = first_per_group(
        candidates, ["isbn"], [F.desc("lead"), "suggestion"]
    )
    suggestion = F.coalesce("suggestion", F.lit(majority_category)).alias(
        "suggested_category"
    )
    return books.join(top_candidates, "isbn", "left").select(
        "isbn", "category", suggestion
    )


def _explode_tokens() -> Column:
    """Explode into one row per distinct title word, plus one each for the author and publisher."""
    # Uppercasing first also case-folds characters such as the German sharp s.
    words = F.regexp_extract_all(
        tidy(F.upper("book_title")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    names = (
        F.concat(F.lit(f"{name}:"), tidy(F.upper(name)))
        for name in ("author", "publisher")
    )
    tokens = F.concat(F.coalesce(words, F.array()), F.array_compact(F.array(*names)))
    return F.explode(F.array_distinct(tokens)).alias("token")


def run_suggest_categories(
    spark: SparkSession, data_dir: str, held_out_endings: str = "89"
) -> DataFrame:
    """Suggest categories for uncategorized books, and for a holdout set used for evaluation.

    Books whose ISBN ends in one of `held_out_endings` are excluded from training.
    """
    books = Library.open(spark, data_dir).books
    is_holdout = F.substring("isbn", -1, 1).isin(list(held_out_endings))
    return suggest_categories(
        books.filter(~is_holdout), books.filter(is_holdout | F.isnull("category"))
    )
