"""Helpers for partitioning, checkpointing, caching and bounded collection to the driver."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grainline.sources.files import new_scratch_path

# Spark's default split size: an input with less than this per core can't keep every core busy.
BYTES_PER_CORE = 128 << 20
MAX_CONCURRENT_JOBS = 8
# Tables that are upserted by key are hash-bucketed. For large tables, use about one bucket per gigabyte.
DEFAULT_BUCKETS = 16
BUCKET_PREFIX = "bucket_of_"


def cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total source size from query plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def underutilizes_cluster(rows: DataFrame) -> bool:
    return estimate_input_bytes(rows) < cores(rows) * BYTES_PER_CORE


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large or already repartitioned inputs are returned unchanged.
    """
    pattern = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.REPARTITION_OPERATION()
    )
    if rows._jdf.queryExecution().analyzed().containsPattern(
        pattern
    ) or not underutilizes_cluster(rows):
        return rows
    return rows.repartition(cores(rows), *keys)


def cluster_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a step that increases the row count, using all cores.

    Downstream aggregations and joins that include the keys then need no additional shuffle.
    """
    return (
        rows.repartition(cores(rows), *keys)
        if underutilizes_cluster(rows)
        else rows.repartition(*keys)
    )


def repartition_for_write(rows: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Repartition to write few files per output partition, while still splitting large partitions across tasks."""
    if underutilizes_cluster(rows):
        return rows.repartitionByRange(cores(rows), partition_col, key)
    return rows.hint("rebalance", partition_col)


def key_bucket(key: str, num_buckets: int) -> tuple[str, Column]:
    """Return the name and expression of a partition column that buckets rows by a hash of ``key``.

    The name includes the bucket count, so an existing table can't accidentally be written with a different count.
    """
    bucket_id = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    return f"{BUCKET_PREFIX}{num_buckets}", F.concat(
        F.lit("b"), bucket_id.cast("string")
    )


def range_partition(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` into roughly equal partitions and add the partition ID as ``range``.

    A hot key can span multiple ranges, so running aggregates can be computed one range at a time.
    Spark picks the boundaries by sampling; the result is checkpointed to keep them stable.
    """
    count_args = [cores(rows)] if underutilizes_cluster(rows) else []
    return checkpointed(
        rows.repartitionByRange(*count_args, *order).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )


def checkpointed(rows: DataFrame, name: str) -> DataFrame:
    """Truncate the lineage by writing Parquet to the shared scratch directory, which survives executor loss."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool. Useful when each job alone would leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
