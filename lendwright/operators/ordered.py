"""Running totals, rankings and row replication that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwright.operators.joins import is_hot_key, is_broadcastable, union_all
from lendwright.session import get_shuffle_partitions

Merge = Callable[[str], Column]


def with_range_buckets(
    rows: DataFrame, sort_key: Column, num_buckets: int, output_col: str
) -> DataFrame:
    """Bucket the non-null numeric `sort_key` into ranges of roughly equal row count.

    `output_col` holds the bucket ID, numbered from 0 in ascending `sort_key` order. There are at
    most `num_buckets` buckets.
    """
    if num_buckets == 1:
        return rows.withColumn(output_col, F.lit(0))
    value = sort_key.cast("double")
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = sorted(
        set(
            rows.select(value.alias(output_col)).approxQuantile(
                output_col, probabilities, 0.1 / num_buckets
            )
        )
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        next_bound = F.get(F.lit(bounds).cast("array<double>"), index + step - 1)
        return F.when(next_bound <= F.col(output_col), index + step).otherwise(index)

    step_sizes = [1 << bit for bit in reversed(range(num_buckets.bit_length()))]
    bucket_id = F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
    return rows.withColumn(output_col, value).withColumn(output_col, bucket_id)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    aggregations: Mapping[str, tuple[Merge, Column]],
    ties: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over each key's strictly preceding rows, or null if there are none.

    Rows are ordered by the numeric `sort_key` and then by `ties`, which together must be unique
    within a key. Each aggregation is `(F.sum, value)`, `(F.min, value)` or `(F.max, value)`.

    A plain window would sort a hot key in one task, so hot keys are split into as many range
    buckets as there are shuffle partitions. Each bucket is aggregated, the combined result of the
    preceding buckets is prepended to it as one carry-over row, and the window runs per bucket. All
    other keys use a single bucket. Hot key detection is skipped if `like`, which defaults to
    `rows`, is broadcastable.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregations.items()
        }

    input_cols = {
        "_order": sort_key,
        **{name: value for name, (_, value) in aggregations.items()},
    }
    is_hot = F.lit(True)
    if keys and (
        is_broadcastable(rows if like is None else like)
        or (is_hot := is_hot_key(rows, keys)) is None
    ):
        windowed = rows.withColumns(input_cols).withColumns(
            aggregate_preceding(keys, ["_order", *ties])
        )
        return windowed.drop("_order")

    num_buckets = get_shuffle_partitions(rows.sparkSession)
    bucketed = with_range_buckets(
        rows.filter(is_hot), sort_key, num_buckets, "_slice"
    ).withColumns(input_cols)
    carry_over = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
        .withColumns(aggregate_preceding(keys, ["_slice"]))
        .dropna(how="all", subset=list(aggregations))
    )
    return (
        union_all([bucketed, carry_over, rows.filter(~is_hot).withColumns(input_cols)])
        .withColumns(aggregate_preceding([*keys, "_slice"], ["_order", *ties]))
        .filter(F.col("_order").isNotNull())
        .drop("_slice", "_order")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based row number in `place`.

    Spark limits every group to `count` rows in each task before the shuffle, so a large group costs
    no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1).drop("place")


def repeat_rows(rows: DataFrame, times: Column, page: int = 4096) -> DataFrame:
    """Return `times` copies of each row, unordered, with a 0-based index in `copy`.

    Only rows that need more than one `page` of copies are shuffled, to distribute their pages
    across tasks.
    """
    pages = _explode_pages(rows.filter(times > page), times, page).repartition(
        *rows.columns, "copy"
    )
    return _explode_copies(
        _explode_pages(rows.filter(times <= page), times, page).union(pages),
        times,
        page,
    )


def repeat_in_order(
    rows: DataFrame, times: Column, order: Sequence[str], page: int = 4096
) -> DataFrame:
    """Return `times` copies of each row, sorted by `order`, with a 0-based index in `copy`.

    Pages are sorted first and then exploded, so a large repeat count is distributed across tasks.
    """
    return _explode_copies(
        _explode_pages(rows, times, page).orderBy(*order, "copy"), times, page
    )


def _explode_pages(rows: DataFrame, times: Column, page: int) -> DataFrame:
    page_offsets = F.sequence(F.lit(0), times - 1, F.lit(page))
    return rows.filter(times > 0).withColumn("copy", F.explode(page_offsets))


def _explode_copies(pages: DataFrame, times: Column, page: int) -> DataFrame:
    copy_indices = F.sequence("copy", F.least(F.col("copy") + page, times) - 1)
    return pages.withColumn("copy", F.explode(copy_indices))
