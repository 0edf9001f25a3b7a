"""Streaming scoring jobs. Each request gets exactly one response, even if it is duplicated or arrives late."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grainline.features import FeatureProfile
from grainline.functions.times import utc_month
from grainline.operators.scoring import (
    RESPONSE_FIELDS,
    ScoringService,
    responses,
    responses_over_time,
    model_version_as_of,
)
from grainline.plans.scoring import load_scoring_service
from grainline.sources.models import StoredModel, list_registered_models
from grainline.sources.versioned import MicroBatch, VersionedTable, open_table
from grainline.streaming.batches import start, get_affected_partitions, filter_new_rows


def _start_idempotent_scoring(
    requests: DataFrame,
    output_path: str,
    checkpoint_path: str,
    score_batch: Callable[[DataFrame], AbstractContextManager[DataFrame]],
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = VersionedTable(batch_df.sparkSession, output_path, partition_by="month")
        # Deduplicate after scoring to avoid shuffling request bodies; duplicates are rare.
        with score_batch(
            batch_df.select("request_id", "received_at", "raw_body")
        ) as scored_df:
            responses_df = scored_df.select(
                "request_id", "received_at", "model_version", *RESPONSE_FIELDS
            )
            responses_df = responses_df.dropDuplicates(["request_id"]).withColumn(
                "month", utc_month("received_at")
            )
            table.append(
                filter_new_rows(responses_df, table, "request_id", "received_at"), batch
            )

    return start(requests, checkpoint_path, process_batch, interval)


def score_continuously(
    requests: DataFrame,
    model: StoredModel | str,
    output_path: str,
    checkpoint_path: str,
    profile: FeatureProfile | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests with a model loaded once at startup and append the responses to a table."""
    service = load_scoring_service(requests.sparkSession, model, profile)
    return _start_idempotent_scoring(
        requests,
        output_path,
        checkpoint_path,
        lambda batch_df: responses(batch_df, "request_id", service),
        interval,
    )


def score_across_rollovers(
    requests: DataFrame,
    registry_path: str,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request with the latest model as of its receipt time and append the responses to a table.

    The model registry at ``registry_path`` is reloaded for every micro-batch, so new models need no restart.
    """
    service_cache: dict[int, ScoringService] = {}

    def score_batch(batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        nonlocal service_cache
        models = list_registered_models(
            open_table(requests.sparkSession, registry_path)
        )
        required_versions = get_affected_partitions(
            batch_df, model_version_as_of(models, "received_at")
        )
        service_cache = {
            m.version: service_cache.get(m.version) or ScoringService(m)
            for m in models
            if m.version in required_versions
        }
        return responses_over_time(batch_df, "request_id", list(service_cache.values()))

    return _start_idempotent_scoring(
        requests, output_path, checkpoint_path, score_batch, interval
    )
