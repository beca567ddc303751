"""Joins that handle data skew, where one member, book or employee has a large share of the rows.

Jobs aggregate before joining wherever possible, which leaves one row per key. When the rows cannot
be pre-aggregated, `join_skewed` salts the hot keys. Tables are never given a broadcast hint: Spark
chooses a broadcast join when one side is small enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.session import get_shuffle_partitions, write_scratch_table

# A key is hot if it alone would fill this fraction of a shuffle partition. The most frequent hot
# keys in a sample are salted; keys sampled only a few times are treated as sampling noise.
HOT_PARTITION_SHARE = 0.25
MAX_SALTED_KEYS = 128
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 5

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 16
MIN_ROWS_PER_SALT = 100

# Hot keys affect only the query plan, so they are safe to cache per table.
HOT_KEY_CACHE_SIZE = 1024
_hot_key_cache: dict[tuple, dict[int, int]] = {}

# A Bloom filter uses one 64-bit word for every few keys. Once it reaches its maximum size, more
# keys only raise the false positive rate.
KEYS_PER_WORD = 8
MAX_BLOOM_FILTER_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Inner or left join `rows`, which may be skewed, to a `lookup` with few rows per key.

    Unless one side is broadcastable, hot keys are salted: each gets salts in proportion to its row
    count, and its lookup rows are replicated for each salt. Hot keys are detected by sampling
    `like`, a table with about the same key distribution as `rows` that is cheaper to read. The keys
    detected never affect the result, and adaptive query execution can still handle milder skew.

    A row's salt is derived from the `spread_by` column (all columns by default) and its partition
    ID. This distributes duplicate rows too, and a retried task sends every row to the same
    partition. Null keys are salted like any other.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted")
    keys = [on] if isinstance(on, str) else on
    like = rows if like is None else like
    if is_broadcastable(like) or is_broadcastable(lookup):
        return rows.join(lookup, keys, how)
    (hot_keys,) = find_hot_keys(like, [keys])
    if not hot_keys:
        return rows.join(lookup, keys, how)

    key_hash = _key_hash(like, keys)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(
        1
    )
    salt = F.pmod(F.hash(spread_by or "*", F.spark_partition_id()), num_salts)
    # Force a sort-merge join: Spark's size estimate ignores replication and could cause a broadcast.
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[dict[int, int]]:
    """For each key (a list of columns), map the hashes of its hot values to their salt counts.

    All keys are sampled in one pass, and the results are cached for later calls on the same table.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cache_prefix = (spark.sparkContext.applicationId, num_partitions, df.semanticHash())
    hot_keys = [_hot_key_cache.get((*cache_prefix, *key)) for key in keys]
    if None not in hot_keys:
        return hot_keys

    hashes = F.array(*(_key_hash(df, key) for key in keys))
    sample_counts = (
        df.select(hashes.alias("hashes"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("key_no", "hash"))
        .groupingSets([["key_no", "hash"], ["key_no"]], "key_no", "hash")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("hash"))
        .take((MAX_SALTED_KEYS + 1) * len(keys))
    )
    hot_keys = [{} for _ in keys]
    for key_index, key_hash, count in sample_counts:
        partition_share = num_partitions * count / sample_counts[0]["count"]
        if (
            key_hash is not None
            and count >= MIN_SAMPLE_COUNT
            and partition_share >= HOT_PARTITION_SHARE
        ):
            max_salts = count / SAMPLE_FRACTION / MIN_ROWS_PER_SALT
            hot_keys[key_index][key_hash] = math.ceil(
                min(partition_share * SALTS_PER_PARTITION, max_salts)
            )
    if len(_hot_key_cache) > HOT_KEY_CACHE_SIZE:
        _hot_key_cache.clear()
    _hot_key_cache.update(
        {(*cache_prefix, *key): salt_counts for key, salt_counts in zip(keys, hot_keys)}
    )
    return hot_keys


def is_hot_key(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot value of `key`, or None if no value is hot."""
    (hot_keys,) = find_hot_keys(df, [key])
    return _key_hash(df, key).isin(list(hot_keys)) if hot_keys else None


def aggregate_by_near_unique_key(
    rows: DataFrame, key: str, *aggregations: Column, like: DataFrame | None = None
) -> DataFrame:
    """Compute `groupBy(key).agg(*aggregations)` for data where most keys have one or two rows.

    Partial aggregates of such keys are larger than the input rows, so the raw rows are shuffled.
    Only hot keys are partially aggregated first. They are detected in `like`, if provided.
    """
    like = rows if like is None else like
    is_hot = None if is_broadcastable(like) else is_hot_key(like, [key])
    if is_hot is None:
        return rows.repartition(key).groupBy(key).agg(*aggregations)
    splits = rows.filter(~is_hot).repartition(key), rows.filter(is_hot)
    return union_all(df.groupBy(key).agg(*aggregations) for df in splits)


def flag_known_keys(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the value of `column` is in `keys`.

    `keys` must be a single column of distinct values. If `column` may be skewed, pass `like` as
    for `join_skewed`.
    """
    known_keys = keys.toDF(column).withColumn(flag_col, F.lit(True))
    if like is None:
        flagged = rows.join(known_keys, column, "left")
    else:
        flagged = join_skewed(rows, known_keys, column, "left", like=like)
    return flagged.select(*rows.columns, F.isnotnull(flag_col).alias(flag_col))


def with_surrogate_key(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a unique numeric surrogate key, which is much faster than a string key in many joins.

    The IDs depend on row order, so they are written to a scratch table before they can be used.
    """
    return write_scratch_table(
        rows.withColumn(output_col, F.monotonically_increasing_id())
    )


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add a `<key>_hash` column to list before `key` in a join or window.

    Spark's fast prefix sort uses only a key's first eight bytes, which most ISBNs have in common.
    """
    return rows.withColumn(f"{key}_hash", F.xxhash64(key))


def semi_join_feed(df: DataFrame, feed: DataFrame, *key: str) -> DataFrame:
    """Return the rows of a large `df` whose key occurs in `feed`.

    An outer or anti join from a small feed would shuffle the whole table. This semi join lets
    Spark broadcast the feed's keys instead, when there are few enough.
    """
    return df.join(feed.select(*key).distinct(), list(key), "left_semi")


class BloomFilter:
    """A size-bounded Bloom filter on the keys of `feed`, with a few percent false positives.

    A key gives the same result in every table. It must have the same type as in `like`, which
    defaults to `feed`. The feed is counted unless `feed_rows` is provided, and is re-read by every
    job that uses the filter unless `saved` is true.
    """

    def __init__(
        self,
        feed: DataFrame,
        key: str,
        like: DataFrame | None = None,
        feed_rows: int | None = None,
        saved: bool = False,
    ):
        feed_rows = feed.count() if feed_rows is None else feed_rows
        num_words = min(feed_rows // KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
        self._hash = _key_hash(feed if like is None else like, [key])
        key_hash = F.col("_hash")
        one = F.lit(1).cast("long")
        word_index = F.shiftrightunsigned(
            F.shiftrightunsigned(key_hash, 24) * num_words, 40
        )
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in range(0, 24, 6)
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        bitset = (
            self._hashed(feed)
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )
        self._words = F.broadcast(write_scratch_table(bitset) if saved else bitset)
        self._is_word = word_index == F.col("_word")
        self._has_bits = F.bitwise_not("_bits").bitwiseAND(mask) == 0

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the feed."""
        return self._filter(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the feed."""
        return self._filter(df, "left_anti")

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether the row's key might be in the feed."""
        joined = self._hashed(df).join(self._words, self._is_word, "left")
        return joined.select(
            *df.columns, self._has_bits.eqNullSafe(True).alias(flag_col)
        )

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = self._is_word & self._has_bits
        return self._hashed(df).join(self._words, might_contain, how).drop("_hash")

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Precompute the hash; inside a join condition, Spark would recompute it for every bit.
        return df.withColumn("_hash", self._hash)


def apply_bloom_filter(
    df: DataFrame, feed: DataFrame, key: str, feed_rows: int | None = None
) -> DataFrame:
    """Filter a large `df` to the keys in `feed`, with a few percent false positives.

    When a feed has too many keys to broadcast, a join would shuffle the whole table, so a
    size-bounded Bloom filter is broadcast instead. The caller must still join the result. A small
    table is returned unfiltered. `feed` should be cheap to re-read; pass `feed_rows` if known.
    """
    return (
        df if is_broadcastable(df) else BloomFilter(feed, key, df, feed_rows).passed(df)
    )


def prefilter_for_join(
    df: DataFrame, saved: DataFrame, key: str, key_range: Sequence | None = None
) -> DataFrame:
    """Prune rows of a large `df` that cannot match `saved`, before any shuffle.

    `saved` must be a table on storage, so that its size is known. If its keys are broadcastable,
    they are applied with a semi join. Otherwise `df` is filtered to their min/max range, which is
    computed unless `key_range` is provided. The caller must still join the result.
    """
    keys = saved.select(key)
    if is_broadcastable(keys):
        return df.join(keys, key, "left_semi")
    min_key, max_key = key_range or keys.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in key))
