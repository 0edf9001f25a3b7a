"""Streaming aggregation of the scoring call log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grainline.functions.times import utc_month
from grainline.operators.partitioning import cached
from grainline.operators.traffic import (
    deduplicate_calls,
    compute_hourly_metrics,
    merge_hourly_metrics,
)
from grainline.sources.versioned import MicroBatch, VersionedTable
from grainline.streaming.batches import start, get_affected_partitions, filter_new_rows


def summarise_hourly(
    log: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``hourly`` table of metrics per deployment and UTC hour, including late-arriving calls.

    The ``counted`` table tracks the calls already aggregated. It is written second: if the job fails
    between the two writes, the replayed batch finds the same new calls and the ``hourly`` write is a no-op.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        hourly_table = VersionedTable(
            batch_df.sparkSession, f"{output}/hourly", partition_by="month"
        )
        counted_table = VersionedTable(
            batch_df.sparkSession, f"{output}/counted", partition_by="month"
        )
        calls_df = deduplicate_calls(
            batch_df, "called_at", "deployment", "pred", "truth", "latency_ms"
        )
        calls_df = calls_df.withColumn("month", utc_month("called_at"))
        with cached(
            filter_new_rows(calls_df, counted_table, "call_id", "called_at")
        ) as new_calls_df:
            months = get_affected_partitions(new_calls_df, "month")
            new_metrics_df = compute_hourly_metrics(new_calls_df)
            existing_df = hourly_table.read_or(new_metrics_df.limit(0), months).select(
                *new_metrics_df.columns
            )
            merged_df = merge_hourly_metrics(
                new_metrics_df.union(existing_df)
            ).withColumn("month", utc_month("hour_start"))
            hourly_table.replace_partitions(merged_df, months, batch)
            counted_table.append(
                new_calls_df.select("call_id", "called_at", "month"), batch
            )

    return start(log, checkpoint, process_batch, interval)
