"""Prediction of which loans will not be returned within the grace period."""

from __future__ import annotations

from datetime import date, timedelta
from operator import mul

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import join_parent, with_first_return
from lendwright.policy import GRACE_DAYS
from lendwright.session import materialize, write_scratch_table
from lendwright.sources.library import Library

# Pseudocounts, in loans, for smoothing each group's late rate towards the overall rate.
PRIOR_LOANS = {"member_id": 5, "isbn": 30, "category": 100}

# Bin width for quantizing the log-scale features during training.
GRID_STEP = 0.05


def predict_late_returns(
    library: Library, first_day: date, last_day: date
) -> DataFrame:
    """Return `late_probability` and the `was_late` label for each loan issued in the date range.

    Fit a logistic regression on the rental price and the historical late rates per member, book
    and category. To prevent data leakage, train only on loans whose grace period ended before
    `first_day`.
    """
    is_training = F.col("issued_date") < first_day - timedelta(GRACE_DAYS)
    is_scoring = F.col("issued_date").between(first_day, last_day)
    is_on_time = F.datediff("return_date", "issued_date") <= GRACE_DAYS
    filtered_loans = library.loans.filter(is_training | is_scoring)
    books = library.books.select("isbn", "category", "rental_price")
    loans = materialize(
        with_first_return(filtered_loans, library.returns)
        .transform(join_parent, books, library.loans, "left")
        .select(
            "issued_id",
            *PRIOR_LOANS,
            "rental_price",
            is_training.alias("trains"),
            (~is_on_time.eqNullSafe(True)).alias("was_late"),
        )
    )
    training = loans.filter("trains")
    scoring = loans.filter(~F.col("trains"))
    total_count, late_count = training.agg(F.count("*"), F.count_if("was_late")).first()
    overall_rate = (late_count + 1) / (total_count + 2)
    probability = F.lit(overall_rate)
    if 0 < late_count < total_count:
        for group, group_counts in _late_counts_by_group(training).items():
            training = join_skewed(training, group_counts, group, "left", like=loans)
            scoring = join_skewed(scoring, group_counts, group, "left", like=loans)
        model = _fit(training, _build_features(overall_rate))
        terms = map(
            mul, _build_features(overall_rate), model.coefficients.toArray().tolist()
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return scoring.select(
        "issued_id", "was_late", F.round(probability, 6).alias("late_probability")
    )


def _late_counts_by_group(training: DataFrame) -> dict[str, DataFrame]:
    """Count total and late loans per member, per book and per category."""
    return {
        group: write_scratch_table(
            training.groupBy(group).agg(
                F.count("*").alias(f"{group}_loans"),
                F.count_if("was_late").alias(f"{group}_late"),
            )
        )
        for group in PRIOR_LOANS
    }


def _build_features(overall_rate: float) -> list[Column]:
    """Build the features. Training rows use leave-one-out late rates to avoid target leakage."""
    excluded_loans = F.col("trains").cast("int")
    excluded_late = (F.col("trains") & F.col("was_late")).cast("int")
    features = [
        F.log1p(F.greatest(F.col("rental_price").cast("double"), F.lit(0.0))),
        F.isnull("rental_price").cast("double"),
    ]
    for group, pseudocount in PRIOR_LOANS.items():
        smoothed_late = (
            F.col(f"{group}_late") - excluded_late + pseudocount * overall_rate
        )
        rate = F.coalesce(
            smoothed_late / (F.col(f"{group}_loans") - excluded_loans + pseudocount),
            F.lit(overall_rate),
        )
        features.append(F.log(rate / (1 - rate)))
    return features


def _fit(training: DataFrame, features: list[Column]) -> LogisticRegressionModel:
    """Fit the model on binned features weighted by loan count, to bound the optimizer's cost."""
    binned_features = [F.rint(feature / GRID_STEP) * GRID_STEP for feature in features]
    counts = training.groupBy(
        *binned_features, F.col("was_late").cast("double").alias("label")
    ).agg(
        array_to_vector(F.array(*binned_features)).alias("features"),
        F.count("*").alias("loans"),
    )
    examples = materialize(counts.select("features", "label", "loans"))
    return LogisticRegression(weightCol="loans", regParam=1e-3, tol=1e-4).fit(examples)


def run_predict_late_returns(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 1),
    last_day: date = date(2025, 7, 31),
) -> DataFrame:
    """Score the late-return risk of loans in a date range, so that reminders can be sent early."""
    return predict_late_returns(Library.open(spark, data_dir), first_day, last_day)
