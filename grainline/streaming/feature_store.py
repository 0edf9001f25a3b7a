"""Streaming materialization of feature records into the offline store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grainline.features import STORE_FEATURES
from grainline.operators.partitioning import repartition_for_write
from grainline.operators.records import RECORD_KEY, deduplicate_records
from grainline.plans.feature_store import (
    declare_image_source,
    quarantine_null_keys,
    to_store_rows,
    open_version_table,
)
from grainline.sources.versioned import MicroBatch
from grainline.streaming.batches import start, get_affected_partitions


def materialize_continuously(
    source_df: DataFrame,
    store: str,
    feature_set: str,
    version: str,
    checkpoint: str,
    features: Sequence[str] = STORE_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert streaming records into a feature set version in the offline store.

    New records are appended, however late. A daily partition is rewritten only when one of its records is corrected.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        quarantine_null_keys(
            batch_df,
            declare_image_source(batch_df, feature_set, version, features),
            store,
        )
        table = open_version_table(batch_df.sparkSession, store, feature_set, version)
        records_df = to_store_rows(batch_df, features)
        corrected_days = []
        if table.exists():
            existing_df = table.read(
                get_affected_partitions(records_df, "window_day")
            ).select(*RECORD_KEY, F.col("record_id").alias("held_id"))
            joined_df = deduplicate_records(records_df).join(
                existing_df, RECORD_KEY, "left"
            )
            corrected_days = get_affected_partitions(
                joined_df.filter("held_id < record_id"), "window_day"
            )
            upserts_df = joined_df.filter(
                "held_id IS NULL OR held_id < record_id"
            ).drop("held_id")
            records_df = upserts_df.unionByName(table.read(corrected_days))
        merged_df = repartition_for_write(
            deduplicate_records(records_df), "window_day", "record_id"
        )
        table.replace_partitions(merged_df, corrected_days, batch)

    return start(source_df, checkpoint, process_batch, interval)
