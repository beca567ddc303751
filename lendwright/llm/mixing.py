"""Upsample or downsample each source's documents to match target mixture weights.

A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies,
plus one more with probability equal to the fractional part. The random draw is derived from a hash
of the document, so sampling is deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwright.llm.frames import with_struct_fields, temp_column_name
from lendwright.llm.tokens import WORD_PATTERN
from lendwright.operators.joins import join_skewed
from lendwright.session import ScratchTables, materialize, write_scratch_table

# Takes a DataFrame with one row per `source` and adds a `weight` column.
WeightingFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating `budget` times the corpus size across sources by weight.

    Each target is capped at `max_repeats` times the source size, and the excess is redistributed to
    the other sources by weight. If every source is capped, the mixture stays under budget.
    """

    weigh: WeightingFn
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats < 0:
            raise ValueError("the budget and the limit on repeats cannot be negative")


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightingFn:
    """Return a function that assigns weights by source name. `None` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = [(name, float(weight)) for name, weight in weights.items()]
        lookup = sources.sparkSession.createDataFrame(
            lookup, "name string, weight double"
        )
        weighted = sources.join(
            lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return weighted.drop("name").fillna({"weight": float(others)})

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingFn:
    """Return a function that cycles `weights` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # There may be one source per website, so number rows per partition to avoid a global window.
        order = F.asc_nulls_last("source")
        ordered = materialize(
            sources.orderBy(order).withColumn("range", F.spark_partition_id())
        )
        counts = dict(ordered.groupBy("range").count().collect())
        sizes = [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0))
        ]
        partition_offset = F.lit([0, *accumulate(sizes)]).cast("array<long>")[
            F.col("range")
        ]
        row_number = F.row_number().over(Window.partitionBy("range").orderBy(order))
        weight_idx = ((partition_offset + row_number - 1) % len(weights)).cast("int")
        return ordered.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_idx]
        ).drop("range")

    return add_weights


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sampled copy of each document, with a zero-based `copy` index.

    Copy counts match `plan_mix`. Document text is not shuffled unless the source table is too
    large to broadcast.
    """
    targets = source_targets(docs.select("source", word_count().alias("size")), config)
    plan_col = temp_column_name()
    copy_col = temp_column_name()
    planned = _with_plan(docs, targets, _uniform_draw(config), plan_col)
    copies = F.posexplode(F.array_repeat(F.lit(True), F.col(plan_col)["copies"]))
    exploded = planned.select("*", copies.alias(copy_col, plan_col)).drop(
        plan_col, "copy"
    )
    return exploded.withColumnRenamed(copy_col, "copy")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, source `target` and `copies` per document.

    Sizes are word counts, with 0 for null or empty text. Null is treated as a regular source.
    A source with no words or no weight gets a target of 0, so none of its documents are sampled.
    The random draw depends on the ID and text, so duplicate rows get the same number of copies.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        _uniform_draw(config).alias("draw"),
    )
    doc_sizes = materialize(doc_sizes)
    planned = _with_plan(
        doc_sizes, source_targets(doc_sizes, config), F.col("draw"), "plan"
    )
    return with_struct_fields(planned, F.col("plan")).drop("draw", "plan")


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `source_size` and `target` per `source` from rows with a `size` column."""
    sources = doc_sizes.groupBy(F.col("source").cast("string")).agg(
        F.sum("size").alias("source_size")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(config.max_repeats)
    with ScratchTables(doc_sizes.sparkSession) as scratch:
        sources = scratch.write(config.weigh(scratch.write(sources)))
        # The allocation per unit of weight never decreases. Iterate until no more sources hit their cap.
        scale, prev_num_uncapped = 0.0, None
        while True:
            is_uncapped = scale * weight <= cap
            total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(~is_uncapped, cap).otherwise(0)),
                F.sum(F.when(is_uncapped, weight)),
                F.count_if(is_uncapped),
            ).first()
            if not uncapped_weight or num_uncapped == prev_num_uncapped:
                break
            scale = max(
                scale, (config.budget * total_size - capped_size) / uncapped_weight
            )
            prev_num_uncapped = num_uncapped
        target = F.least(scale * weight, cap).alias("target")
        return write_scratch_table(sources.select("source", "source_size", target))


def _uniform_draw(config: MixtureConfig) -> Column:
    """Return a deterministic uniform value in [0, 1) from 53 hash bits, the precision of a double."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11)
        / 2**53
    )


def _with_plan(
    df: DataFrame, targets: DataFrame, draw: Column, plan_col: str
) -> DataFrame:
    """Add a struct column `plan_col` with the fields `source_size`, `target` and `copies`."""
    join_key = temp_column_name()
    # Wrap the source in an array to make the join null-safe.
    source = F.array(F.col("source").cast("string"))
    targets = targets.select(
        source.alias(join_key), F.struct("source_size", "target").alias(plan_col)
    )
    size = F.col(plan_col)["source_size"]
    target = F.col(plan_col)["target"]
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
    joined = join_skewed(
        df.withColumn(join_key, source), targets, join_key, spread_by="doc_id"
    )
    return joined.withColumn(
        plan_col, F.col(plan_col).withField("copies", copies)
    ).drop(join_key)
