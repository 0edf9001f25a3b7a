"""Streaming ingestion and feature extraction for incoming image files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grainline.operators.deliveries import labelled_images
from grainline.plans import bronze, silver
from grainline.sources import files
from grainline.sources.image_folders import list_folder_tree, read_listed
from grainline.sources.versioned import MicroBatch, VersionedTable
from grainline.streaming.batches import start

type Apply = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class WatchedFolders:
    """Poll ``root`` for new files, using the same file discovery and naming as the batch jobs.

    Spark's file source skips empty files and names that begin with a dot or an underscore. Here the stream
    acts only as a timer, and each trigger lists the folder tree. Each path is processed once, as first seen, so
    upload files with a non-image extension and rename them once they are complete.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def catch_up(self, checkpoint: str, stream_id: str, process_batch: Apply) -> None:
        """Persist a batch assignment for each new file, then process all pending batches."""
        arrivals_table = VersionedTable(self.spark, f"{checkpoint}/arrivals")
        progress_path = f"{checkpoint}/batches_done.json"
        listing_df = list_folder_tree(self.spark, self.root)
        seen_df = arrivals_table.read_or(
            listing_df.limit(0).withColumn("batch_no", F.lit(0))
        )
        next_batch_id = seen_df.agg(F.max("batch_no") + 1).first()[0] or 0
        new_files_df = listing_df.join(seen_df, "path", "left_anti")
        if num_files := new_files_df.count():
            num_batches = math.ceil(num_files / (self.files_per_batch or num_files))
            arrivals_table.append(
                new_files_df.withColumn(
                    "batch_no",
                    next_batch_id + F.pmod(F.xxhash64("path"), F.lit(num_batches)),
                )
            )
            next_batch_id = arrivals_table.read().agg(F.max("batch_no") + 1).first()[0]
        num_completed = (
            files.read_json(self.spark, progress_path)
            if files.exists(self.spark, progress_path)
            else 0
        )
        for batch_id in range(num_completed, next_batch_id):
            process_batch(
                read_listed(
                    arrivals_table.read().filter(F.col("batch_no") == batch_id),
                    self.root,
                ),
                MicroBatch(stream_id, batch_id),
            )
            files.write_json(self.spark, progress_path, batch_id + 1)


def _start_polling_query(
    source: DataFrame | WatchedFolders,
    checkpoint: str,
    process_batch: Apply,
    interval: str | None,
) -> StreamingQuery:
    if isinstance(source, DataFrame):
        return start(source, checkpoint, process_batch, interval)
    timer_df = (
        source.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        timer_df,
        checkpoint,
        lambda _, batch: source.catch_up(checkpoint, batch.stream_id, process_batch),
        interval,
    )


def ingest_continuously(
    image_files: DataFrame | WatchedFolders,
    store: str,
    checkpoint: str,
    listing: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest incoming images into the bronze store. The first file with a given name is kept and never overwritten."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        bronze.upload_new(labelled_images(batch_df), store, listing, batch)

    return _start_polling_query(image_files, checkpoint, process_batch, interval)


def extract_continuously(
    image_files: DataFrame | WatchedFolders,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract features from incoming images, append them to a silver folder and quarantine rejected images."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with silver.extraction(labelled_images(batch_df)) as extracted:
            VersionedTable(
                batch_df.sparkSession, silver.quarantine_path(output)
            ).append(extracted.rejected, batch)
            VersionedTable(batch_df.sparkSession, silver.features_path(output)).append(
                extracted.feature_rows, batch
            )

    return _start_polling_query(image_files, checkpoint, process_batch, interval)
