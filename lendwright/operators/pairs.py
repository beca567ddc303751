"""Similarity joins for near-duplicate strings and overlapping sets.

These joins use blocking to avoid all-pairs comparison within a group. Each item gets a few
signatures (blocking keys), chosen so that matching items always share one and frequent elements
generate none. Only items that share a signature are compared, and there are no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed, with_surrogate_key
from lendwright.operators.ordered import top_per_group
from lendwright.session import materialize, write_scratch_table

# Each signature's pairs are generated in tiles of about this many rows per side.
TILE_ROWS = 256

# Overlaps up to this size use three-element signatures; larger ones use single elements.
SMALL_OVERLAP = 16

# An element in more sets than this is cheaper to look up than to self-join on. Results are the same.
COMMON_ABOVE = 256

# Tasks stream the pairs they generate, but hold the pairs they aggregate in hash tables.
PAIRS_MADE_PER_TASK = 2_000_000
PAIRS_COUNTED_PER_TASK = 250_000

# An item's pairs compress best when co-located, so it gets only one salt per this many elements.
ELEMENTS_PER_SALT = 64


def pairs_by_signature(
    rows: DataFrame,
    signature: str,
    id_col: str,
    left_filter: Column | None = None,
    tile_rows: int = TILE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Self-join on `signature`, returning each pair once with other columns suffixed `_a` and `_b`.

    `id_col` must be unique within a signature. Side a is a row that satisfies `left_filter` (any
    row by default), or the one with the lower ID if both do. Large signature groups are split into
    blocks, and each pair of blocks is a separate join key, so no single task generates all pairs.

    Spark sizes the join's tasks by its input. Set `tasks` when the output is much larger.
    """
    flagged = rows.withColumn(
        "_leads", F.lit(True) if left_filter is None else left_filter
    )
    block_counts = (
        flagged.groupBy(signature)
        .agg(F.count_if("_leads").alias("a"), F.count("*").alias("b"))
        .filter((F.col("a") > 0) & (F.col("b") > 1))
        .select(signature, *(F.ceil(F.col(side) / tile_rows) for side in "ab"))
        .toDF(signature, "_blocks_a", "_blocks_b")
    )
    candidates = materialize(join_skewed(flagged, block_counts, signature))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            signature,
            F.pmod(F.xxhash64(id_col), f"_blocks_{side}").alias(f"_block_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"_blocks_{other_side}") - 1)).alias(
                f"_block_{other_side}"
            ),
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in flagged.columns
                if name != signature
            ),
        )

    join_keys = [signature, "_block_a", "_block_b"]
    side_a = assign_tiles(candidates.filter("_leads"), "a", "b")
    side_b = assign_tiles(candidates, "b", "a")
    if tasks is not None:
        side_a = side_a.repartition(tasks, *join_keys)
        side_b = side_b.repartition(tasks, *join_keys)
    # Force a sort-merge join: Spark's size estimate ignores replication and could cause a broadcast.
    return (
        side_a.join(side_b.hint("merge"), join_keys)
        .filter((F.col(f"{id_col}_a") < F.col(f"{id_col}_b")) | ~F.col("_leads_b"))
        .drop("_block_a", "_block_b", "_leads_a", "_leads_b")
    )


def pairs_within_one_edit(
    rows: DataFrame, group_col: str, id_col: str, text: str
) -> DataFrame:
    """Find item pairs in the same group whose non-empty strings are within edit distance 1.

    Such strings are equal, or become equal after deleting a code point from one or both, so a
    string's signatures are itself and its single-deletion variants. The output columns are
    `<id_col>_a`, `<id_col>_b` and `distance`.
    """
    value = F.col(text)
    variants = F.transform(
        F.sequence(F.lit(1), F.length(value) + 1),
        lambda pos: F.xxhash64(group_col, F.overlay(value, F.lit(""), pos, F.lit(1))),
    )
    signatures = rows.select(
        id_col, group_col, text, F.explode(F.array_distinct(variants)).alias("variant")
    )
    text_a = F.col(f"{text}_a")
    text_b = F.col(f"{text}_b")
    # Equal strings share every signature, so match them only on the full-string signature.
    is_candidate = (text_a != text_b) | (
        F.col("variant") == F.xxhash64(f"{group_col}_a", text_a)
    )
    return (
        pairs_by_signature(signatures, "variant", id_col)
        .filter((F.col(f"{group_col}_a") == F.col(f"{group_col}_b")) & is_candidate)
        .select(
            f"{id_col}_a",
            f"{id_col}_b",
            F.levenshtein(text_a, text_b, 1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def similar_sets(
    rows: DataFrame, id_col: str, elements_col: str, threshold: float
) -> DataFrame:
    """Find item pairs whose sets have a Jaccard `similarity` of at least `threshold`.

    `rows` must have one row per item, with a small array of distinct values in `elements_col`.
    """
    ratio = Fraction(threshold).limit_denominator()
    if not 0 < ratio <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = with_surrogate_key(
        rows.select(id_col, F.col(elements_col).alias("elements")), "item_no"
    )
    exploded = items.select("item_no", F.explode("elements").alias("element"))
    sorted_elements = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ]
    sets = (
        join_skewed(exploded, exploded.groupBy("element").count(), "element")
        .groupBy("item_no")
        .agg(sorted_elements.alias("elements"), F.count("*").alias("size"))
    )
    signatures = materialize(_build_set_signatures(sets, ratio))

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return (
            numerator.cast("long") * ratio.denominator
            >= denominator.cast("long") * ratio.numerator
        )

    intersection_size = F.size(F.array_intersect("elements_a", "elements_b"))
    union_size = F.size("elements_a") + F.size("elements_b") - intersection_size
    return (
        pairs_by_signature(signatures, "signature", "item_no", F.col("leads"))
        .filter(F.col("item_no_a") != F.col("item_no_b"))
        .filter(
            meets_threshold(F.least("size_a", "size_b"), F.greatest("size_a", "size_b"))
        )
        .select(*_canonical_pair("item_no"))
        .distinct()
        .transform(_join_item_columns, items, signatures)
        .filter(meets_threshold(intersection_size, union_size))
        .select(
            *_canonical_pair(id_col),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _build_set_signatures(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build prefix-filter signatures for sets whose `elements` are sorted by ascending frequency.

    If a set of n elements shares at least m with another, their k rarest shared elements are among
    its first n - m + k, so the k-subsets of that prefix are its signatures. The smaller set of a
    pair needs a higher overlap, which leaves fewer, rarer signatures; `leads` marks only those.
    """
    size = F.col("size")
    k = F.col("k")
    skipped = F.col("skipped")

    def get_min_overlap(fraction: Fraction) -> Column:
        return F.ceil(size * fraction.numerator / fraction.denominator)

    # A pair's k depends on its overlap, so generate signatures for every k a match could need.
    min_overlap = get_min_overlap(ratio)
    subset_sizes = F.array(
        F.when((min_overlap == 1) | (size > SMALL_OVERLAP), 1),
        F.when((min_overlap <= 2) & (size >= 2), 2),
        F.when((min_overlap <= SMALL_OVERLAP) & (size >= 3), 3),
    )
    signatures = sets.withColumn("k", F.explode(subset_sizes)).dropna(subset="k")
    signatures = signatures.withColumns({"skipped": F.lit(0), "signature": F.lit(0)})
    # Enumerate subsets by skipping zero or more elements before each selected element.
    for index in range(3):
        max_skipped = F.when(k > index, size - F.greatest(min_overlap, k)).otherwise(
            skipped
        )
        element = F.when(k > index, F.get("elements", skipped.cast("int") + index))
        signatures = signatures.withColumn(
            "skipped", F.explode(F.sequence(skipped, max_skipped))
        )
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", element)
        )
    in_short_prefix = skipped <= size - get_min_overlap(2 * ratio / (1 + ratio))
    return signatures.select(
        "item_no", "size", "signature", in_short_prefix.alias("leads")
    )


def overlapping_sets(
    rows: DataFrame,
    id_col: str,
    element_col: str,
    min_overlap: int,
    frequency_threshold: int = COMMON_ABOVE,
) -> DataFrame:
    """Find item pairs with at least `min_overlap` `shared` elements, and their Jaccard `similarity`.

    `rows` must be unique by (item, element); sets may be any size. Among elements more frequent
    than `frequency_threshold`, each item defers its top `min_overlap - 1` to the `held` column. A
    qualifying pair shares an element that neither item defers, so only non-deferred elements
    generate candidates, and an element found in most sets generates none. Deferred elements are
    then looked up per candidate, which makes the count exact.
    """
    rows = materialize(rows.select(id_col, element_col))
    elements = with_surrogate_key(
        rows.groupBy(element_col).count().filter(F.col("count") > 1), "element_no"
    )
    frequency_key = F.struct("count", "element_no")
    frequencies = join_skewed(rows, elements, element_col).select(
        id_col, frequency_key.alias("commonness")
    )
    frequent_elements = frequencies.filter(
        F.col("commonness.count") > frequency_threshold
    )
    deferred = (
        top_per_group(
            frequent_elements, [id_col], [F.desc("commonness")], min_overlap - 1
        )
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_list("commonness")).alias("held"))
    )
    sizes = (
        rows.groupBy(id_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_overlap)
    )
    items = with_surrogate_key(sizes.join(deferred, id_col, "left"), "item_no")
    memberships = materialize(
        join_skewed(frequencies, items, id_col, like=rows).select(
            "item_no",
            "commonness.element_no",
            F.coalesce(F.array_size("held"), F.lit(0)).alias("unseen"),
            F.ceil(F.col("size") / ELEMENTS_PER_SALT).alias("salts"),
            (F.col("commonness") >= F.get("held", 0)).eqNullSafe(True).alias("is_held"),
        )
    )

    non_deferred = memberships.filter(~F.col("is_held")).drop("is_held")
    pairs = (
        _count_shared(non_deferred)
        .filter(F.col("shared") + F.col("unseen") >= min_overlap)
        .transform(_join_item_columns, items, memberships)
    )

    # Every shared element not yet counted was deferred by the side with the lower frequency cutoff.
    a_defers_first = F.isnull("held_b") | (F.get("held_a", 0) <= F.get("held_b", 0))
    pairs = pairs.withColumns(
        {
            "held": F.when(a_defers_first, F.col("held_a")).otherwise(F.col("held_b"))[
                "element_no"
            ],
            "item_no": F.when(a_defers_first, F.col("item_no_b")).otherwise(
                F.col("item_no_a")
            ),
        }
    )
    pairs = candidates = write_scratch_table(pairs.drop("held_a", "held_b"))
    lookup = memberships.select("item_no", "element_no", F.lit(1).alias("found"))
    for index in range(min_overlap - 1):
        # The most frequent item combined with the most frequent element, or null, is a hot key.
        probe_cols = {"element_no": F.get("held", index)}
        join_keys = ["item_no", "element_no"]
        sample_source = candidates.withColumns(probe_cols)
        pairs = (
            join_skewed(
                pairs.withColumns(probe_cols),
                lookup,
                join_keys,
                "left",
                like=sample_source,
            )
            .withColumn("shared", F.col("shared") + F.coalesce("found", F.lit(0)))
            .drop("found")
        )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    matches = pairs.filter(F.col("shared") >= min_overlap)
    return matches.select(
        *_canonical_pair(id_col), "shared", similarity.alias("similarity")
    )


def _count_shared(memberships: DataFrame) -> DataFrame:
    """Count the `shared` elements per item pair, with an upper bound on uncounted ones in `unseen`.

    A pair's elements are rarely in the same task, so map-side aggregation would hold every pair in
    memory and combine very few. Pairs are instead repartitioned first, based on their total count.
    """
    num_items = F.col("count")
    element_counts = memberships.groupBy("element_no").count()
    num_pairs = (
        element_counts.agg(F.sum(num_items * (num_items - 1) / 2)).first()[0] or 0
    )
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism

    def get_num_tasks(pairs_per_task: int) -> int:
        return max(math.ceil(num_pairs / pairs_per_task), parallelism)

    salt = F.pmod(F.xxhash64("item_no_b"), "salts_a").alias("salt")
    return (
        pairs_by_signature(
            memberships,
            "element_no",
            "item_no",
            tasks=get_num_tasks(PAIRS_MADE_PER_TASK),
        )
        .select(
            "item_no_a",
            salt,
            "item_no_b",
            F.greatest("unseen_a", "unseen_b").alias("unseen"),
        )
        .repartition(get_num_tasks(PAIRS_COUNTED_PER_TASK), "item_no_a", "salt")
        .groupBy("item_no_a", "salt", "item_no_b", "unseen")
        .agg(F.count("*").alias("shared"))
        .drop("salt")
    )


def _join_item_columns(
    pairs: DataFrame, items: DataFrame, paired: DataFrame
) -> DataFrame:
    """Join both items' columns onto `pairs`, sampling their source rows, `paired`, for hot keys."""
    for side in "ab":
        suffixed_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        sample_source = paired.withColumnRenamed("item_no", f"item_no_{side}")
        pairs = join_skewed(
            pairs, suffixed_items, f"item_no_{side}", like=sample_source
        )
    return pairs


def _canonical_pair(id_col: str) -> tuple[Column, Column]:
    a, b = f"{id_col}_a", f"{id_col}_b"
    return F.least(a, b).alias(a), F.greatest(a, b).alias(b)
