"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import SILVER_PROFILE, SILVER_FEATURES, STORE_FEATURES
from grainline.functions.vectors import assemble_vector
from grainline.operators.scoring import RESPONSE_FIELDS
from grainline.operators.traffic import HOUR_KEY, HOURLY_COUNT_COLUMNS
from grainline.plans.feature_store import open_version_table
from grainline.plans.silver import features_path
from grainline.queries.feature_store import FEATURE_SET, SET_VERSION
from grainline.sources.files import new_scratch_path
from grainline.sources.tables import read_table, table_path
from grainline.sources.versioned import open_table
from grainline.streaming import feature_store, images, labelled, requests, traffic
from grainline.streaming.batches import read_parquet_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table_name), table_name)


def _make_stream_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, job_name)
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def stream_ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the image stream, deduplicating by name, and return the blobs added to the store."""
    store_path, checkpoint_path = _make_stream_paths(spark, "bronze")
    existing_blobs_df = read_table(spark, data_dir, "stored_blobs")
    images.ingest_continuously(
        _read_table_stream(spark, data_dir, "image_files"),
        store_path,
        checkpoint_path,
        existing_blobs_df,
    ).awaitTermination()
    blobs_df = open_table(spark, store_path).withColumnRenamed(
        "source_path", "file_path"
    )
    return blobs_df.select("blob_path", "label", "file_path", "content_md5")


def stream_extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract texture features from the image stream and add them to a silver table."""
    output_path, checkpoint_path = _make_stream_paths(spark, "silver")
    images.extract_continuously(
        _read_table_stream(spark, data_dir, "image_files"), output_path, checkpoint_path
    ).awaitTermination()
    return open_table(spark, features_path(output_path)).select(
        "file_path", "image_id", "label", assemble_vector(SILVER_FEATURES)
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request exactly once, using the latest model that has a feature list."""
    output_path, checkpoint_path = _make_stream_paths(spark, "responses")
    request_stream = _read_table_stream(spark, data_dir, "score_requests")
    versions_path = table_path(data_dir, "model_versions")
    requests.score_continuously(
        request_stream, versions_path, output_path, checkpoint_path, SILVER_PROFILE
    ).awaitTermination()
    return open_table(spark, output_path).select(
        "request_id", "model_version", *RESPONSE_FIELDS
    )


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with the model and feature profile that were active when it was received."""
    output_path, checkpoint_path = _make_stream_paths(spark, "responses")
    request_stream = _read_table_stream(spark, data_dir, "score_requests")
    versions_path = table_path(data_dir, "model_versions")
    requests.score_across_rollovers(
        request_stream, versions_path, output_path, checkpoint_path
    ).awaitTermination()
    return open_table(spark, output_path).select(
        "request_id", "model_version", *RESPONSE_FIELDS
    )


def stream_materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally materialize new, corrected and late-arriving records into an offline feature store."""
    store_path, checkpoint_path = _make_stream_paths(spark, "offline-store")
    feature_stream = _read_table_stream(spark, data_dir, "feature_source")
    feature_store.materialize_continuously(
        feature_stream, store_path, FEATURE_SET, SET_VERSION, checkpoint_path
    ).awaitTermination()
    materialized_df = open_version_table(
        spark, store_path, FEATURE_SET, SET_VERSION
    ).read()
    return materialized_df.select(
        "image_id",
        "event_ts",
        "window_day",
        "record_id",
        assemble_vector(STORE_FEATURES),
    )


def stream_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a training table of each image's latest features and current label from the feature and label streams."""
    output_path, checkpoint_path = _make_stream_paths(spark, "labelled-features")
    feature_stream = _read_table_stream(spark, data_dir, "feature_source")
    label_stream = _read_table_stream(spark, data_dir, "image_labels")
    labelled.label_continuously(
        feature_stream, label_stream, output_path, checkpoint_path
    ).awaitTermination()
    features_col = F.when(
        F.col("record_id").isNotNull(), assemble_vector(STORE_FEATURES)
    ).alias("features")
    labelled_df = labelled.read_labelled(spark, output_path)
    return labelled_df.select(
        "image_id", "label_id", "label", "record_id", "event_ts", features_col
    )


def stream_endpoint_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the endpoint log into hourly traffic, failure, accuracy and latency metrics per deployment."""
    output_path, checkpoint_path = _make_stream_paths(spark, "hourly-traffic")
    traffic.summarise_hourly(
        _read_table_stream(spark, data_dir, "endpoint_log"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return open_table(spark, f"{output_path}/hourly").select(
        *HOUR_KEY, *HOURLY_COUNT_COLUMNS, "avg_latency_ms", "max_latency_ms"
    )
