"""Exact order statistics for groups of any size.

Spark's exact percentile holds all of a group's values in one task, as does a window over the group.
This module uses successively finer histograms to locate the bucket containing a target rank and sorts only that bucket.
A small group's histogram is as large as the group itself, so it is cheaper to sort small groups directly.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.numbers import finite_or_null

# Buckets per factor of e. Each coarse bucket spans a million fine buckets, each covering up to 8.4 million distinct doubles.
LOG_BUCKETS = (1 << 10, 1 << 30)
# Offset that makes the logarithm of the smallest positive double positive.
LOG_OFFSET = 746
# Buckets per factor of e in the initial coarse histogram: few enough for effective map-side aggregation.
COARSE_BUCKETS = 1 << 4
# Maximum number of groups to broadcast, at a few numbers each. Any other group holds under 1/10,000 of the values.
MAX_LARGE_GROUPS = 10_000
# Row limit for a small group, whose values take only a few kilobytes.
SMALL_GROUP_ROWS = 1000


def get_values_at_ranks(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    buckets: Sequence[Column],
    ranks: Column,
) -> DataFrame:
    """Return each group's values at the given zero-based ascending ranks. Each input row represents ``count`` values.

    ``buckets`` are bounded integer expressions, ordered coarse to fine, that are non-decreasing in the value.
    ``ranks`` is an array that may reference the keys and ``group_size``. The result contains the keys, ``group_size``,
    ``slot`` (the index into ``ranks``) and the value; out-of-range ranks produce no row.
    """
    bucket_cols = [f"bucket_{depth}" for depth in range(len(buckets))]
    # Non-nullable buckets keep Spark from adding a null filter to one side of the join, so both sides reuse the same input.
    counts_df = counts_df.withColumns(
        {
            col_name: F.coalesce(bucket, F.lit(0))
            for col_name, bucket in zip(bucket_cols, buckets)
        }
    )
    total_count = F.sum("count").alias("count")

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    def filter_target_buckets(rows: DataFrame) -> DataFrame:
        relative_df = rows.withColumn("rank", F.col("rank") - F.col("before"))
        return relative_df.filter(
            (F.col("rank") >= 0) & (F.col("rank") < F.col("count"))
        ).drop("before", "count")

    targets_df = filter_target_buckets(
        counts_df.groupBy(*keys, bucket_cols[0])
        .agg(total_count)
        .withColumn("group_size", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("before", count_preceding(keys, bucket_cols[0]))
        .select("*", F.posexplode(ranks).alias("slot", "rank"))
    )
    for depth, finer_col in enumerate([*bucket_cols[1:], value_col], 1):
        join_keys = [*keys, *bucket_cols[:depth]]
        candidates_df = counts_df.join(targets_df, join_keys)
        if finer_col != value_col:
            candidates_df = candidates_df.groupBy(*targets_df.columns, finer_col).agg(
                total_count
            )
        targets_df = filter_target_buckets(
            candidates_df.withColumn(
                "before", count_preceding([*join_keys, "slot"], finer_col)
            )
        )
    return targets_df.select(*keys, "group_size", "slot", value_col)


def _log_bucket(value: Column | str, count: int) -> Column:
    return F.coalesce(
        F.floor(F.signum(value) * (F.log(F.abs(value)) + LOG_OFFSET) * count), F.lit(0)
    )


def _broadcast_join_largest_groups(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the largest groups in ``groups_df`` to ``rows``, broadcasting them to avoid a shuffle.

    The join key is ``group_hash``, which bounds the broadcast size regardless of key length.
    """
    largest_df = groups_df.orderBy(F.desc("group_size"), "group_hash").limit(
        MAX_LARGE_GROUPS
    )
    return rows.join(
        F.broadcast(largest_df), F.xxhash64(*keys) == F.col("group_hash"), "left"
    ).drop("group_hash")


def coarsen_for_percentile(
    rows: DataFrame, keys: Sequence[str], value_col: str, fraction: float
) -> DataFrame:
    """Return the keys and values with reduced value cardinality, preserving the exact percentile at ``fraction``.

    For a value outside the coarse buckets containing the percentile, it only matters whether it is below or above them.
    In the largest groups such values become the minimum or maximum double, so tasks can count them before the shuffle.
    """
    rows = rows.select(*keys, finite_or_null(F.col(value_col)).alias(value_col))
    bucket = _log_bucket(value_col, COARSE_BUCKETS)
    group_window = Window.partitionBy(*keys)
    position = (F.col("group_size") - 1) * fraction
    cumulative_count = F.col("so_far")
    bucket_ranges_df = (
        rows.groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count(value_col).alias("count"))
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn("so_far", F.sum("count").over(group_window.orderBy("bucket")))
        .filter(
            (cumulative_count > F.floor(position))
            & (cumulative_count - F.col("count") <= F.ceil(position))
        )
        # On a hash collision, the groups share one range that covers all of their target buckets.
        .groupBy(F.xxhash64(*keys).alias("group_hash"))
        .agg(
            F.max("group_size").alias("group_size"),
            F.min("bucket").alias("first"),
            F.max("bucket").alias("last"),
        )
    )
    coarsened_value = (
        F.when(F.col(value_col).isNull(), None)
        .when(bucket < F.col("first"), -sys.float_info.max)
        .when(bucket > F.col("last"), sys.float_info.max)
        .otherwise(F.col(value_col))
    )
    return _broadcast_join_largest_groups(rows, bucket_ranges_df, keys).select(
        *keys, coarsened_value.alias(value_col)
    )


def flag_large_groups(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Flag rows whose group has over ``SMALL_GROUP_ROWS`` rows and is among the ``MAX_LARGE_GROUPS`` largest."""
    sizes_df = rows.groupBy(*keys).count().filter(F.col("count") > SMALL_GROUP_ROWS)
    large_groups_df = sizes_df.groupBy(F.xxhash64(*keys).alias("group_hash")).agg(
        F.max("count").alias("group_size")
    )
    return (
        _broadcast_join_largest_groups(rows, large_groups_df, keys)
        .withColumn(name, F.col("group_size").isNotNull())
        .drop("group_size")
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (upper - lower) * (position - F.floor(position))


def sorted_percentile(value: Column, fraction: float) -> Column:
    """Return an aggregate equivalent to ``exact_percentile`` for finite values, for groups that fit in a single row."""
    sorted_values = F.sort_array(F.collect_list(value))
    position = (F.size(sorted_values) - 1) * fraction
    lower, upper = (
        F.get(sorted_values, rank.cast("int"))
        for rank in (F.floor(position), F.ceil(position))
    )
    return _interpolate(lower, upper, position)


def exact_percentile(
    rows: DataFrame, keys: Sequence[str], value_col: str, fraction: float, name: str
) -> DataFrame:
    """Compute the percentile of each group with finite values, interpolating linearly at ``fraction * (n - 1)``."""
    position = (F.col("group_size") - 1) * fraction
    buckets = [_log_bucket(value_col, count) for count in LOG_BUCKETS]
    bounding_ranks = F.array(F.floor(position), F.ceil(position))
    counts_df = (
        rows.withColumn(value_col, finite_or_null(F.col(value_col)))
        .groupBy(*keys, value_col)
        .agg(F.count(value_col).alias("count"))
    )
    bounds_df = get_values_at_ranks(counts_df, keys, value_col, buckets, bounding_ranks)
    interpolated = _interpolate(F.min(value_col), F.max(value_col), position)
    return (
        bounds_df.groupBy(*keys, "group_size")
        .agg(interpolated.alias(name))
        .drop("group_size")
    )
