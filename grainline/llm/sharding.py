"""Split a corpus into shards of nearly equal byte size by sampling range boundaries. Uses built-in functions only."""

from bisect import bisect_right
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from grainline.llm.documents import (
    numeric_array_literal,
    deterministic_uniform,
    unique_column_name,
)
from grainline.operators.partitioning import checkpointed, collect_at_most

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 24
# A range that exceeds this multiple of the target size is subdivided.
MAX_SKEW_FACTOR = 2
MIN_LONG, MAX_LONG = -(1 << 63), (1 << 63) - 1

type Key = tuple[int, int]


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _sort_key(first: Column, second: Column) -> Column:
    return F.struct(first.alias("first"), second.alias("second"))


def _find_range_index(key: Column, boundaries: list[Key]) -> Column:
    """Binary search for the index of the last boundary at or below the key."""
    firsts, seconds = (numeric_array_literal(part, "long") for part in zip(*boundaries))
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length())))
    )

    def advance(index, stride):
        candidate = F.least(index + stride, F.lit(len(boundaries) - 1))
        return F.when(
            _sort_key(firsts[candidate], seconds[candidate]) <= key, candidate
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _sample_range_boundaries(
    records: DataFrame, total_bytes: int, range_bytes: float, seed: int
) -> list[Key]:
    """Return boundary keys roughly ``range_bytes`` apart, estimated from a size-weighted sample."""
    bytes_per_sample = range_bytes / SAMPLES_PER_RANGE
    key_sizes = records.groupBy("key").agg(F.sum("size").alias("size"))
    sampled = key_sizes.filter(
        deterministic_uniform("key", F.lit(seed)) * bytes_per_sample < F.col("size")
    )
    boundaries, current_bytes = [], 0
    for (first, second), size in sorted(
        collect_at_most(
            sampled, int(2 * total_bytes / bytes_per_sample) + 1000, "sampled keys"
        )
    ):
        if (current_bytes := current_bytes + max(size, bytes_per_sample)) > range_bytes:
            boundaries.append((first, second))
            current_bytes = max(size, bytes_per_sample)
        if size > range_bytes:
            boundaries.append(
                (first, second + 1)
                if second < MAX_LONG
                else (min(first + 1, MAX_LONG), MIN_LONG)
            )
            current_bytes = 0
    return boundaries


def _compute_balanced_ranges(
    records: DataFrame, min_ranges: int, max_range_bytes: int
) -> tuple[list[Key], list[Row]]:
    """Return range boundaries and per-range byte and row counts. Only single-key ranges can remain oversized."""
    boundaries = [(MIN_LONG, MIN_LONG)]
    for attempt in count():
        with_range = records.withColumn(
            "range", _find_range_index(F.col("key"), boundaries)
        )
        range_stats = with_range.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            (F.min(F.xxhash64("key")) < F.max(F.xxhash64("key"))).alias("divisible"),
        )
        ranges = sorted(collect_at_most(range_stats, len(boundaries), "ranges"))
        target_bytes = min(
            max_range_bytes, sum(row.bytes for row in ranges) / min_ranges
        )
        skewed = {
            row.range: row.bytes
            for row in ranges
            if row.divisible and row.bytes > MAX_SKEW_FACTOR * target_bytes
        }
        if not skewed:
            return [boundaries[row.range] for row in ranges] or boundaries, ranges
        splits = _sample_range_boundaries(
            with_range.filter(F.col("range").isin(*skewed)),
            sum(skewed.values()),
            target_bytes,
            attempt,
        )
        boundaries = sorted({*boundaries, *splits})


def _compute_shard_start_ranks(
    ranked: DataFrame, num_shards: int, total_bytes: int, total_rows: int
) -> list[int]:
    """Return each shard's start rank, given the records' ``text`` hash, ``size``, ``rank`` and ``middle`` byte offset.

    Records are assigned by their midpoint, as are groups of duplicate texts no larger than the largest record.
    """

    def shard_at(midpoint: Column) -> Column:
        return F.floor(midpoint * num_shards / max(total_bytes, 1)).alias("shard")

    shard_stats = ranked.groupBy(shard_at(F.col("middle"))).agg(
        F.min("rank").alias("rank"),
        F.min("text").alias("text"),
        F.max("size").alias("largest"),
    )
    shards = collect_at_most(shard_stats, num_shards, "shards")
    min_ranks = {row.shard: row.rank for row in shards}
    start_ranks = [
        *accumulate(
            (min_ranks.get(index, total_rows) for index in reversed(range(num_shards))),
            min,
        )
    ][::-1]

    at_boundaries = ranked.filter(
        F.col("text").isin([row.text for row in shards])
    ).groupBy("text")
    groups = at_boundaries.agg(
        F.min("rank"),
        F.max("rank"),
        shard_at(F.avg("middle")),
        F.sum("size").alias("bytes"),
    )
    small_groups = groups.filter(
        F.col("bytes") <= max((row.largest for row in shards), default=0)
    )
    for _, first, last, shard, _ in collect_at_most(
        small_groups, num_shards, "groups at boundaries"
    ):
        for index in range(
            bisect_right(start_ranks, first), bisect_right(start_ranks, last)
        ):
            start_ranks[index] = first if index <= shard else last + 1
    return start_ranks


def assign_shards(
    docs: DataFrame, num_shards: int, *, max_range_bytes: int = 1 << 30, seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard. Both are zero-based, and slots are consecutive.

    Rows are ordered by text hash, then by id. This mixes the sources, and duplicate texts share a shard
    unless their combined size exceeds the largest document's. The ordered rows are partitioned into ranges of about
    ``max_range_bytes`` or less, which tasks rank independently. A shard's byte size differs from the mean by at most
    the size of the largest document.

    A null text counts as one byte, and null ids sort first. Duplicate rows get distinct slots. With fewer
    documents than shards, or one very large document, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be positive")
    key = _sort_key(
        F.xxhash64("text", F.lit(seed)),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_LONG)),
    )
    record_col, range_col, position_col = (
        unique_column_name(docs, name) for name in ("record", "range", "place")
    )
    keyed = docs.withColumn(
        record_col, F.struct(key.alias("key"), record_size().alias("size"))
    )
    records = checkpointed(keyed.select(record_col), "shard-keys")
    boundaries, ranges = _compute_balanced_ranges(
        records.select(f"{record_col}.*"),
        RANGES_PER_SHARD * num_shards,
        max_range_bytes,
    )
    byte_offsets, row_offsets = (
        [0, *accumulate(row[name] for row in ranges)] for name in ("bytes", "rows")
    )

    def add_position(df: DataFrame) -> DataFrame:
        size = F.col(record_col)["size"]
        range_index = F.col(range_col)
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(record_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        midpoint = (
            numeric_array_literal(byte_offsets, "long")[range_index]
            + F.sum(size).over(running_window)
            - size / 2
        )
        rank = (
            numeric_array_literal(row_offsets, "long")[range_index]
            + F.row_number().over(running_window)
            - 1
        )
        with_range = df.withColumn(
            range_col, _find_range_index(F.col(record_col)["key"], boundaries)
        )
        return with_range.withColumn(
            position_col, F.struct(midpoint.alias("middle"), rank.alias("rank"))
        )

    ranked = add_position(records).select(
        F.col(f"{record_col}.key.first").alias("text"),
        f"{record_col}.size",
        f"{position_col}.*",
    )
    start_ranks = _compute_shard_start_ranks(
        ranked, num_shards, byte_offsets[-1], row_offsets[-1]
    )
    rank = F.col(position_col)["rank"]
    shard = _find_range_index(
        _sort_key(rank, F.lit(0).cast("long")), [(start, 0) for start in start_ranks]
    )
    slot = rank - numeric_array_literal(start_ranks, "long")[F.col("shard")]
    return (
        add_position(keyed)
        .withColumn("shard", shard)
        .withColumn("slot", slot)
        .drop(record_col, range_col, position_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Write a new Parquet table partitioned by shard. Texts are shuffled once, and each file is sorted by slot."""
    sharded = assign_shards(docs, num_shards, seed=seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
