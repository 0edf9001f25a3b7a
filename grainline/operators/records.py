"""Deduplication and joins for timestamped feature records and label readings.

*Records* have ``record_id``, ``image_id``, ``event_ts`` and a ``features`` vector. A correction has
the same ``image_id`` and ``event_ts`` as the record it supersedes, and a higher ``record_id``.
*Readings* have ``label_id``, ``image_id``, ``label`` and ``labeled_at``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.features import STORE_FEATURES
from grainline.functions.numbers import all_not_null
from grainline.functions.vectors import assemble_vector
from grainline.operators.joins import as_of_join, top_row_per_key, salted_join
from grainline.sources.tables import require_columns

RECORD_KEY = ["image_id", "event_ts"]


def feature_records(
    source_df: DataFrame, feature_cols: Sequence[str] = STORE_FEATURES
) -> DataFrame:
    """Build feature records from a source with one column per feature."""
    require_columns(
        source_df, [*RECORD_KEY, "record_id", *feature_cols], "the feature source"
    )
    return source_df.select(*RECORD_KEY, "record_id", assemble_vector(feature_cols))


def key_validation_error() -> Column:
    """Return ``null_key`` or ``null_time`` for a record that can't be stored, or null if its key is valid."""
    return F.when(F.col("image_id").isNull(), "null_key").when(
        F.col("event_ts").isNull(), "null_time"
    )


def drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(all_not_null(*RECORD_KEY))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by image and event time, keeping the latest correction."""
    return top_row_per_key(drop_null_keys(records), RECORD_KEY, ["record_id"])


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each image by event time, breaking ties by highest ``record_id``."""
    return top_row_per_key(
        drop_null_keys(records), ["image_id"], ["event_ts", "record_id"]
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading with a non-null label for each image."""
    required_cols = ["image_id", "label_id", "label", "labeled_at"]
    require_columns(readings, required_cols, "the table of readings")
    labelled_df = readings.filter(F.col("label").isNotNull()).select(*required_cols)
    return top_row_per_key(labelled_df, ["image_id"], ["labeled_at", "label_id"])


def current_labels(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings).select("image_id", "label")


def lookup_latest_records(images: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the latest record for each distinct ``image_id`` in ``images``, with nulls for unmatched images."""
    return (
        images.select("image_id")
        .distinct()
        .join(get_latest_records(records), "image_id", "left")
    )


def join_labels(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join the deduplicated records with each image's current ``label``.

    Labels are first joined to the distinct ``RECORD_KEY`` values, since the wide records are shuffled on that key anyway.
    """
    record_keys_df = drop_null_keys(records).select(*RECORD_KEY).distinct()
    labelled_keys_df = salted_join(
        record_keys_df, current_labels(readings), ["image_id"], "event_ts", "inner"
    )
    return deduplicate_records(records).join(labelled_keys_df, RECORD_KEY)


def build_labelled_examples(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest record and current label for every image that has both."""
    return get_latest_records(records).join(current_labels(readings), "image_id")


def join_features_point_in_time(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Join each reading to the record in effect at its ``labeled_at`` time, to prevent data leakage.

    The as-of join uses only IDs and timestamps. The wide feature vectors are joined afterwards.
    """
    matched_df = as_of_join(
        readings,
        records,
        key="image_id",
        row_id="label_id",
        row_time="labeled_at",
        version="record_id",
        version_time="event_ts",
    )
    features_df = top_row_per_key(
        drop_null_keys(records).drop("image_id"), ["record_id"], ["event_ts"]
    )
    return salted_join(matched_df, features_df, ["record_id"], "label_id")


def key_violations(source_df: DataFrame) -> DataFrame:
    """Return records that have a null image ID or event time, are superseded by a correction, or are duplicated."""
    record_counts_df = source_df.groupBy("record_id", *RECORD_KEY).agg(
        F.count("*").alias("num_copies")
    )
    latest_ids_df = (
        drop_null_keys(source_df)
        .groupBy(*RECORD_KEY)
        .agg(F.max("record_id").alias("newest"))
    )
    is_superseded = F.col("newest") > F.col("record_id")
    violation = F.coalesce(
        key_validation_error(),
        F.when(is_superseded, "superseded").when(F.col("num_copies") > 1, "repeated"),
    )
    return (
        salted_join(record_counts_df, latest_ids_df, RECORD_KEY, "record_id")
        .select(
            "record_id",
            *RECORD_KEY,
            violation.alias("violation"),
            "num_copies",
            F.when(is_superseded, F.col("newest")).alias("superseded_by"),
        )
        .filter(F.col("violation").isNotNull())
    )
