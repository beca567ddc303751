"""Member segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import age_in_days, reporting_date
from lendwright.functions.money import coalesce_zero
from lendwright.operators.loans import with_price
from lendwright.operators.ordered import with_range_buckets
from lendwright.policy import CLOSING_DATE
from lendwright.schema import MEMBERS
from lendwright.session import materialize
from lendwright.sources.library import Library

# Maps each RFM metric column to its standardized feature column.
RFM_FEATURES = {
    "recency_days": "recency",
    "loans": "frequency",
    "rental_charges": "spending",
}

# Clustering has converged when at most this fraction of members would be reassigned.
CONVERGENCE_FRACTION = 0.02


def segment_members(
    library: Library, as_of: date | None = None, segments: int = 5
) -> DataFrame:
    """Return RFM metrics and a one-based `segment` for each member who had borrowed by `as_of`.

    Segments are k-means clusters of the log-transformed, standardized metrics.
    """
    loans = library.loans.filter(F.col("issued_date") <= reporting_date(as_of))
    members = materialize(
        with_price(loans, library, "left")
        .groupBy("member_id")
        .agg(
            age_in_days(F.max("issued_date"), as_of).alias("recency_days"),
            F.count("*").alias("loans"),
            coalesce_zero(F.sum("rental_price")).alias("rental_charges"),
        )
        .join(library.keys(MEMBERS.name), "member_id")
    )
    points = materialize(_standardize(members))
    segment = _cluster(points, segments) + 1
    return points.select(*members.columns, segment.cast("int").alias("segment"))


def _standardize(members: DataFrame) -> DataFrame:
    log_cols = {
        feature: F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))
        for metric, feature in RFM_FEATURES.items()
    }
    stats = members.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols.values())
    )
    return members.withColumns(
        {
            feature: (col - mean) / stddev if stddev else F.lit(0.0)
            for (feature, col), (mean, stddev) in zip(log_cols.items(), stats.first())
        }
    )


def _cluster(points: DataFrame, k: int) -> Column:
    """Assign zero-based cluster IDs using Lloyd's algorithm, with one aggregation per iteration.

    MLlib's k-means initializes randomly and may leave clusters empty. This version initializes from
    equal buckets of engagement and reseeds an empty cluster with the point farthest from its
    centroid.
    """
    mean = F.array(*(F.avg(feature) for feature in RFM_FEATURES.values())).alias("mean")
    engagement = F.col("frequency") + F.col("spending") - F.col("recency")
    buckets = (
        with_range_buckets(points, engagement, k, "band").groupBy("band").agg(mean)
    )
    centroids = [row["mean"] for row in sorted(buckets.collect())]
    assignment = F.lit(-1)
    while centroids:
        distances = _squared_distances(centroids)
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        clusters = points.withColumn("cluster", nearest).groupBy("cluster")
        reassigned = F.count_if(F.col("cluster") != assignment).alias("moved")
        stats = sorted(
            clusters.agg(mean, reassigned, F.count("*").alias("size")).collect()
        )
        num_reassigned, num_points = (
            sum(row[name] for row in stats) for name in ("moved", "size")
        )
        if num_reassigned <= CONVERGENCE_FRACTION * num_points:
            break
        centroids = [row["mean"] for row in stats]
        assignment = nearest
        if len(centroids) < k and (outlier := _farthest_point(clusters, distances)):
            centroids = [*centroids, outlier]
            assignment = F.lit(-1)
    return assignment


def _farthest_point(clusters: GroupedData, distances: Column) -> list[float] | None:
    """Return the point farthest from its centroid, among clusters with multiple distinct points."""
    point = F.array(*RFM_FEATURES.values())
    farthest = F.max(F.struct(F.array_min(distances), point)).alias("farthest")
    eligible = clusters.agg(
        farthest, (F.min(point) != F.max(point)).alias("mixed")
    ).filter("mixed")
    return max((row["farthest"] for row in eligible.collect()), default=(0, None))[1]


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(RFM_FEATURES.values(), centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def run_segment_members(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = CLOSING_DATE,
    segments: int = 5,
) -> DataFrame:
    """Segment members with loans by their borrowing habits."""
    return segment_members(Library.open(spark, data_dir), as_of, segments)
