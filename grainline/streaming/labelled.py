"""Maintain a training table of each image's latest features and current label, merged from two streams.

The output folder contains the table ``current``, with one row per image, partitioned into buckets by a hash
of the image ID. Each micro-batch rewrites only the affected buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grainline.features import STORE_FEATURES
from grainline.functions.vectors import assemble_vector, expand_feature_vector
from grainline.operators.partitioning import DEFAULT_BUCKETS, key_bucket
from grainline.operators.records import feature_records, drop_null_keys
from grainline.sources.versioned import MicroBatch, VersionedTable
from grainline.streaming.batches import start, get_affected_partitions

_READING_COLUMNS = ("label_id", "labeled_at", "label")
_RECORD_COLUMNS = ("record_id", "event_ts", "features")


def _get_latest_reading_and_record(df: DataFrame) -> DataFrame:
    """Return the latest label reading and feature record per image. Input rows may contain either or both."""

    def get_latest_struct(id_col: str, time_col: str, value_col: str) -> Column:
        return F.max_by(
            F.struct(id_col, time_col, value_col),
            F.when(F.col(id_col).isNotNull(), F.struct(time_col, id_col)),
        )

    latest_df = df.groupBy("image_id").agg(
        get_latest_struct(*_READING_COLUMNS).alias("reading"),
        get_latest_struct(*_RECORD_COLUMNS).alias("record"),
    )
    return latest_df.select("image_id", "reading.*", "record.*")


def read_labelled(spark: SparkSession, output: str) -> DataFrame:
    """Read one row per image as of the last micro-batch, with a column per feature. Missing labels or features are null."""
    return VersionedTable(spark, f"{output}/current").read()


def label_continuously(
    source: DataFrame,
    readings: DataFrame,
    output: str,
    checkpoint: str,
    features: Sequence[str] = STORE_FEATURES,
    interval: str | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert feature records and label readings by image ID, in any arrival order. Older rows never overwrite newer ones."""
    labels_df = readings.filter(F.col("label").isNotNull()).select(
        "image_id", *_READING_COLUMNS
    )
    changes_df = drop_null_keys(feature_records(source, features)).unionByName(
        labels_df, allowMissingColumns=True
    )

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        bucket_col, bucket_expr = key_bucket("image_id", num_buckets)
        table = VersionedTable(
            df.sparkSession, f"{output}/current", partition_by=bucket_col
        )
        affected_buckets = get_affected_partitions(df, bucket_expr)
        if table.exists():
            df = df.union(
                table.read(affected_buckets)
                .withColumn("features", assemble_vector(features))
                .select(*df.columns)
            )
        merged_df = (
            _get_latest_reading_and_record(df)
            .withColumn(bucket_col, bucket_expr)
            .hint("rebalance", bucket_col)
        )
        table.replace_partitions(
            expand_feature_vector(merged_df, features), affected_buckets, batch
        )

    return start(changes_df, checkpoint, process_batch, interval)
