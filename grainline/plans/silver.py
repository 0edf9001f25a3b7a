"""Build the silver table: one row of 168 texture features per valid image.

A silver directory contains the ``features`` and ``quarantine`` tables and a ``metrics.json`` file.
"""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import SILVER_PROFILE, SILVER_FEATURES
from grainline.functions.times import utc_now
from grainline.functions.vectors import quoted, expand_feature_vector
from grainline.operators import deliveries
from grainline.operators.joins import top_row_per_key, skew_aware_anti_join
from grainline.operators.partitioning import (
    BUCKET_PREFIX,
    DEFAULT_BUCKETS,
    checkpointed,
    collect_at_most,
    key_bucket,
)
from grainline.operators.profiles import measured_files, get_rejected_files, usable
from grainline.sources import files
from grainline.sources.image_folders import open_image_files
from grainline.sources.versioned import VersionedTable, overwrite_table

logger = logging.getLogger(__name__)


class ExtractionResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame

    @property
    def feature_rows(self) -> DataFrame:
        """The accepted images with one named column per feature."""
        return expand_feature_vector(
            self.accepted.select("file_path", "image_id", "label", "features"),
            SILVER_FEATURES,
        )


def features_path(silver_dir: str) -> str:
    return f"{silver_dir}/features"


def quarantine_path(silver_dir: str) -> str:
    return f"{silver_dir}/quarantine"


@contextmanager
def extraction(images: DataFrame, *carried: str) -> Iterator[ExtractionResult]:
    """Extract features from labelled images once, for reuse by all writes in the ``with`` block."""
    input_df = images.select("file_path", "image_id", "label", *carried, "file_bytes")
    with measured_files(input_df, "file_path", SILVER_PROFILE) as features_df:
        yield ExtractionResult(usable(features_df), get_rejected_files(features_df))


def extract_features(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> dict:
    """Extract features from every labelled image in a directory tree or table, overwriting any previous output.

    Undecodable images and those with a height or width below 2 are quarantined. Returns the run's metrics.
    """
    start_time = time.perf_counter()
    with extraction(
        deliveries.scan_images(open_image_files(spark, source))
    ) as extracted:
        VersionedTable(spark, quarantine_path(output_dir)).replace(extracted.rejected)
        num_images = overwrite_table(
            extracted.feature_rows, features_path(output_dir)
        ).count()
    metrics = {
        "num_images": num_images,
        "num_features": len(SILVER_FEATURES),
        "extraction_time_seconds": time.perf_counter() - start_time,
    }
    files.write_json(spark, f"{output_dir}/metrics.json", metrics)
    logger.info("extraction finished: %s", metrics)
    return metrics


def upsert_features(
    spark: SparkSession,
    source: DataFrame | str,
    silver_dir: str,
    initial_df: DataFrame | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Extract features from newly delivered images and upsert them into the silver table by image ID.

    The latest valid file for each ID replaces all existing rows with that ID. Other rows keep all their columns.
    ``initial_df`` seeds the table if it does not exist yet. The first merge partitions the table by ID bucket, and
    later merges rewrite only the affected partitions. Returns the merged table, whose ``origin`` column indicates
    whether this merge inserted, updated or kept each row.
    """
    (bucket_column, bucket_expr), merge_id = (
        key_bucket("image_id", num_buckets),
        uuid.uuid4().hex,
    )
    table = VersionedTable(spark, features_path(silver_dir), partition_by=bucket_column)
    with extraction(
        deliveries.labelled_images(open_image_files(spark, source)), "modified_at"
    ) as extracted:
        VersionedTable(spark, quarantine_path(silver_dir)).replace(extracted.rejected)
        latest_df = top_row_per_key(
            extracted.accepted, ["image_id"], ["modified_at", "file_path"]
        )
        incoming_df = checkpointed(
            latest_df.drop("modified_at").withColumn("merge_id", F.lit(merge_id)),
            "new-rows",
        )

    affected_buckets = None
    if table.exists() and table.is_partitioned_so():
        affected_buckets = [
            row[0]
            for row in collect_at_most(
                incoming_df.select(bucket_expr).distinct(), num_buckets, "buckets"
            )
        ]
    existing_df = table.read_or(
        incoming_df.select("image_id").limit(0) if initial_df is None else initial_df,
        affected_buckets,
    )
    existing_df = existing_df.drop(
        *(name for name in existing_df.columns if name.startswith(BUCKET_PREFIX))
    )
    existing_ids_df = existing_df.select(
        "image_id", F.lit("updated").alias("origin")
    ).distinct()
    upserts_df = expand_feature_vector(
        incoming_df.join(existing_ids_df, "image_id", "left").fillna(
            "inserted", "origin"
        ),
        SILVER_FEATURES,
    )
    merged_df = upserts_df.unionByName(
        skew_aware_anti_join(existing_df, incoming_df, "image_id"),
        allowMissingColumns=True,
    )
    merged_df = merged_df.withColumn(bucket_column, bucket_expr).hint(
        "rebalance", bucket_column
    )
    if affected_buckets is None:
        table.replace(merged_df)
    else:
        table.replace_partitions(merged_df, affected_buckets)

    origin = F.when(F.col("merge_id") == merge_id, F.col("origin")).otherwise("kept")
    result_df = (
        table.read().withColumn("origin", origin).drop("merge_id", bucket_column)
    )
    ordered_columns = dict.fromkeys(
        ["image_id", "label", "origin", *SILVER_FEATURES, *result_df.columns]
    )
    return result_df.selectExpr(*map(quoted, ordered_columns))


def record_delivery_metrics(
    spark: SparkSession, source: DataFrame | str, metrics_table: str
) -> DataFrame:
    """Count found, rejected and accepted images per delivery, append the counts to a table and return them."""
    run_at = utc_now()
    start_time = time.perf_counter()
    counts_df = checkpointed(
        deliveries.delivery_counts(open_image_files(spark, source)), "delivery-counts"
    )
    timing_columns = {
        "run_at": F.lit(run_at),
        "seconds": F.lit(time.perf_counter() - start_time),
    }
    VersionedTable(spark, metrics_table).append(counts_df.withColumns(timing_columns))
    return counts_df
