"""Feature store queries: backfill, source validation and feature retrieval."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import STORE_FEATURES
from grainline.functions.vectors import assemble_vector
from grainline.operators import declarations, records, statistics
from grainline.operators.declarations import FeatureSetDeclaration
from grainline.plans import feature_store
from grainline.plans.feature_store import TimeWindow
from grainline.sources.files import new_scratch_path
from grainline.sources.tables import read_table
from grainline.sources.versioned import overwrite_table

# The feature set that these queries populate, and the default run time of their backfill.
FEATURE_SET, SET_VERSION = "texture", "1"
RUN_TIME = datetime(2025, 3, 28, 12, tzinfo=UTC)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.feature_records(read_table(spark, data_dir, "feature_source"))


def extract_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract timestamped records of the 112 declared features from the delivered images, ready for a backfill."""
    images_df = read_table(spark, data_dir, "image_files")
    output_path = new_scratch_path(spark, "feature-records")
    records_df = feature_store.extract_records(spark, images_df, output_path)
    return records_df.select("image_id", "event_ts", assemble_vector(STORE_FEATURES))


def backfill_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the daily windows of each declared version, with their sizes and whether they are due for backfill."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feature_source", "backfill_ledger", "feature_specs")
    )
    return feature_store.plan_backfill(*tables, TimeWindow.settled_at(run_time))


def backfill_feature_set(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the missing and incomplete days into an empty offline store, and return its contents."""
    table = feature_store.backfill(
        spark,
        read_table(spark, data_dir, "feature_source"),
        new_scratch_path(spark, "offline-store"),
        FEATURE_SET,
        SET_VERSION,
        TimeWindow.settled_at(run_time),
        initial_ledger=read_table(spark, data_dir, "backfill_ledger"),
    )
    return table.read().select(
        "image_id",
        "event_ts",
        "window_day",
        "record_id",
        assemble_vector(STORE_FEATURES),
    )


def backfill_declared_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill three feature sets, each with its own source, entity keys and event time column.

    The last one is rejected because its event time column is not a timestamp.
    """
    specs = (
        (
            "calls",
            "endpoint_log",
            ["deployment", "image_name"],
            "called_at",
            ["latency_ms", "probability"],
        ),
        ("readings", "image_labels", ["image_id"], "labeled_at", ["label"]),
        ("untimed", "silver_features", ["image_id"], "image_id", ["orig_contrast_0"]),
    )
    feature_sets = [
        FeatureSetDeclaration(name, "1", read_table(spark, data_dir, table), *columns)
        for name, table, *columns in specs
    ]
    store_path = new_scratch_path(spark, "offline-store")

    def read_stored_records(feature_set: FeatureSetDeclaration) -> DataFrame:
        return (
            feature_store.open_version_table(
                spark, store_path, feature_set.name, feature_set.version
            )
            .read()
            .select(
                F.lit(feature_set.name).alias("feature_set"),
                F.col(feature_set.source.columns[0]).alias("source_id"),
                F.array(*feature_set.keys).alias("entity_key"),
                F.col(feature_set.time).alias("event_ts"),
                "window_day",
                assemble_vector(feature_set.features)
                .cast("array<double>")
                .alias("features"),
            )
        )

    valid_sets = feature_store.backfill_all(
        spark, feature_sets, store_path, TimeWindow.settled_at(run_time)
    )
    return reduce(DataFrame.union, map(read_stored_records, valid_sets))


def materialize_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all valid declared versions, and count records and missing values per version and day."""
    store_path = new_scratch_path(spark, "offline-store")
    source_df = read_table(spark, data_dir, "feature_source")
    specs_df = read_table(spark, data_dir, "feature_specs")
    return feature_store.stored_days(
        spark,
        store_path,
        feature_store.materialize_versions(spark, source_df, specs_df, store_path),
    )


def validate_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source against each declared version: missing, extra and mistyped columns, nulls and NaNs."""
    source_df = read_table(spark, data_dir, "feature_source")
    specs_df = read_table(spark, data_dir, "feature_specs")
    return declarations.compare_schemas(source_df, specs_df)


def validate_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records that have a null key or event time, are superseded, or are duplicated."""
    violations_df = records.key_violations(
        read_table(spark, data_dir, "feature_source")
    )
    return overwrite_table(violations_df, new_scratch_path(spark, "key-violations"))


def entity_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored features for every image in ``image_labels``."""
    latest_df = records.lookup_latest_records(
        read_table(spark, data_dir, "image_labels"), read_records(spark, data_dir)
    )
    return latest_df.select("image_id", "record_id", "event_ts", "features")


def point_in_time_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label record to its image's features as of ``labeled_at``."""
    labels_df = read_table(spark, data_dir, "image_labels")
    joined_df = records.join_features_point_in_time(
        labels_df, read_records(spark, data_dir)
    )
    return joined_df.select(
        "label_id",
        "image_id",
        "label",
        "labeled_at",
        "record_id",
        "event_ts",
        "features",
    )


def label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current feature records of labelled images to each image's latest label."""
    labelled_df = records.join_labels(
        read_records(spark, data_dir), read_table(spark, data_dir, "image_labels")
    )
    return labelled_df.select("image_id", "event_ts", "record_id", "label", "features")


def feature_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly missing-value count, mean and standard deviation.

    Drift in these statistics indicates that a model needs retraining.
    """
    return statistics.compute_monthly_statistics(
        records.deduplicate_records(read_records(spark, data_dir)), STORE_FEATURES
    )
