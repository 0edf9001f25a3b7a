"""Shared streaming utilities: file stream sources and exactly-once micro-batch processing.

The jobs guarantee that late data is never dropped and duplicates are never counted twice. A watermark would
drop late data, and without one the state store would grow unbounded. The jobs therefore use the output
table as their state, partitioned so that a micro-batch reads only the partitions it can affect.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grainline.operators.joins import filter_new_keys
from grainline.operators.partitioning import collect_at_most
from grainline.sources import files
from grainline.sources.tables import STREAM_SCHEMAS
from grainline.sources.versioned import MicroBatch, VersionedTable

# Large enough for 10,000 years of daily partitions.
MAX_PARTITIONS = 4_000_000


def file_stream_options(files_per_batch: int | None) -> dict:
    """Build file stream options. Overrides ``maxFileAge``, whose default skips files a week older than the newest."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream, using the named table's schema."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table_name])
        .options(**file_stream_options(files_per_batch))
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, triggered every ``interval`` or by ``availableNow``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = files.read_json(batch_df.sparkSession, f"{checkpoint}/metadata")[
            "id"
        ]
        process_batch(batch_df, MicroBatch(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def get_affected_partitions(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct partition values in a micro-batch."""
    return [
        row[0]
        for row in collect_at_most(
            df.select(partition_col).distinct(), MAX_PARTITIONS, "partitions"
        )
    ]


def filter_new_rows(
    df: DataFrame, table: VersionedTable, key_col: str, time_col: str
) -> DataFrame:
    """Return the rows whose key is not in the table. Duplicates share a timestamp, so only that time range is scanned."""
    if not table.exists():
        return df
    min_micros, max_micros = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    in_time_range = F.col(time_col).between(
        *(
            F.timestamp_micros(F.lit(bound).cast("bigint"))
            for bound in (min_micros, max_micros)
        )
    )
    return filter_new_keys(
        df,
        table.read(get_affected_partitions(df, table.partition_by)).filter(
            in_time_range
        ),
        key_col,
    )
