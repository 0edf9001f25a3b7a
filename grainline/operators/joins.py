"""Skew-resistant joins and per-key row selection."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.numbers import all_not_null
from grainline.functions.vectors import array_sql, quoted, build_struct
from grainline.operators.partitioning import (
    checkpointed,
    collect_at_most,
    cores,
    range_partition,
    underutilizes_cluster,
)
from grainline.sources.tables import create_local_df

SALTS_PER_CORE = 8
# An autoscaling cluster may have few cores at planning time.
MIN_SALTS = 1024
# Row count at which a key is considered hot. Keys outside the top MAX_HOT_KEYS each have under 0.1% of the rows.
HOT_KEY_MIN_ROWS = 1000
MAX_HOT_KEYS = 1000
# There is one range per shuffle partition.
MAX_RANGES = 1_000_000
# Size of the broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using partial aggregation before the shuffle."""
    value_struct = build_struct(column for column in df.columns if column not in keys)
    top_df = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("winner")
    )
    return top_df.select(*keys, "winner.*").selectExpr(*map(quoted, df.columns))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows, without shuffling them, into definite non-matches and possible matches in ``keys_df``.

    The Bloom filter has a bounded size, so false positives increase as it fills. If the input is too small to
    justify a second scan, all rows are possible matches. Callers check those exactly, so only cost is affected.
    """
    if underutilizes_cluster(df):
        return df.limit(0), df
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    words_df = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(bitmask).alias("_filter_bits")
    )
    bloom_df = F.broadcast(checkpointed(words_df, "bloom-filter"))
    might_contain = (word_index == F.col("_filter_word")) & (
        F.col("_filter_bits").bitwiseAND(bitmask) != 0
    )
    return df.join(bloom_df, might_contain, "left_anti"), df.join(
        bloom_df, might_contain, "left_semi"
    )


def split_unique_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a definitely unique key and possible duplicates. Only the keys are shuffled."""
    return split_by_bloom_filter(
        df, df.groupBy(key).count().filter(F.col("count") > 1), key
    )


def numbered(df: DataFrame, output_col: str, start: int) -> DataFrame:
    """Add consecutive row numbers from ``start``, using checkpointed per-partition indices plus partition offsets."""
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    indexed_df = checkpointed(
        df.withColumns({"_task": F.spark_partition_id(), output_col: local_index}),
        "numbered",
    )
    counts = dict(
        collect_at_most(indexed_df.groupBy("_task").count(), MAX_RANGES, "tasks")
    )
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=start,
    )
    partition_offset = F.get(
        F.expr(array_sql(f"{offset}L" for offset in offsets)), "_task"
    )
    return indexed_df.withColumn(output_col, partition_offset + F.col(output_col)).drop(
        "_task"
    )


def filter_new_keys(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``history_df``. ``df`` is expected to be unique on ``key``.

    A plain anti join would always shuffle the history. Semi joining it to the incoming keys first lets Spark
    broadcast those keys when there are few, so a large history is only scanned.
    """
    return df.join(
        history_df.select(key).join(df.select(key), key, "left_semi"), key, "left_anti"
    )


def skew_aware_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: str, hot_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Anti join skewed rows that may be exact duplicates and therefore have no column to salt on.

    Hot keys are looked up in ``right_df`` first, and their rows are kept or dropped by a filter
    without being shuffled. All remaining rows go through the join.
    """
    hot_counts_df = (
        left_df.filter(all_not_null(key))
        .groupBy(key)
        .count()
        .filter(F.col("count") >= hot_rows)
    )
    hot_keys = [
        row[key]
        for row in hot_counts_df.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return left_df.join(right_df, key, "left_anti")
    is_hot = F.col(key).isin(hot_keys)
    matched_rows = collect_at_most(
        right_df.filter(is_hot).select(key).distinct(), len(hot_keys), "hot keys"
    )
    unmatched_hot_df = left_df.filter(
        is_hot & ~F.col(key).isin([row[key] for row in matched_rows])
    )
    return (
        left_df.filter(~is_hot.eqNullSafe(True))
        .join(right_df, key, "left_anti")
        .unionByName(unmatched_hot_df)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a ``lookup_df`` with one row per key.

    Rows are salted by a hash of ``salt_by``. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys need just one copy. Adaptive query execution doesn't cover this case: it
    splits skewed partitions only when neither side of the join is an aggregate.
    """
    num_salts = max(MIN_SALTS, SALTS_PER_CORE * cores(df))
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    *,
    key: str,
    row_id: str,
    row_time: str,
    version: str,
    version_time: str,
) -> DataFrame:
    """Add the latest ``version`` of each row's key at or before ``row_time``.

    Timestamp ties resolve to the greatest version. Instead of being joined, rows and versions are unioned into
    one timeline and the version is forward-filled. The timeline is range-partitioned, and each range is seeded
    with the last version before it, so no window spans all the rows of a hot key.
    """
    changes_df = (
        versions_df.select(key, F.unix_micros(version_time).alias("instant"), version)
        .dropna()
        .distinct()
    )
    timeline_df = df.withColumn("instant", F.unix_micros(row_time)).unionByName(
        changes_df, allowMissingColumns=True
    )
    # Version records have a null row ID, so they sort before input rows with the same timestamp.
    sort_cols = ("instant", row_id, version)
    timeline_df = range_partition(timeline_df, key, *sort_cols)

    is_change = F.col(version).isNotNull()
    last_changes_df = timeline_df.groupBy("range").agg(
        F.max(F.when(is_change, F.struct(*changes_df.columns)))
    )
    seed_rows, previous_change = [], None
    for range_id, last_change in sorted(
        collect_at_most(last_changes_df, MAX_RANGES, "ranges")
    ):
        seed_rows += [(*previous_change, range_id)] if previous_change else []
        previous_change = last_change or previous_change
    seeded_df = timeline_df.unionByName(
        create_local_df(
            df.sparkSession,
            seed_rows,
            timeline_df.select(*changes_df.columns, "range").schema,
        ),
        allowMissingColumns=True,
    )
    effective_version = F.last(version, ignorenulls=True).over(
        Window.partitionBy("range", key)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = seeded_df.withColumn("in_effect", effective_version).filter(~is_change)
    return filled_df.select(*df.columns, F.col("in_effect").alias(version))
