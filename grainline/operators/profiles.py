"""Image feature extraction, shared by training and scoring to prevent training/serving skew."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.features import (
    ANGLES,
    GLCM_PROPERTIES,
    SERVING_PROFILE,
    SILVER_PROFILE,
    STORE_IMAGES,
    STORE_PROFILE,
    FeatureProfile,
)
from grainline.functions.vectors import array_sql, mean_and_std, feature_name_at
from grainline.kernels.texture import FilterBank, compute_feature_vectors, texture
from grainline.operators.partitioning import cached, checkpointed, repartition_if_small
from grainline.operators.rasters import has_min_side
from grainline.operators.stacks import map_image_stacks
from grainline.operators.tiles import extract_tiled_features
from grainline.sources.decoding import MAX_ROW_PIXELS, decode_first_strip, decode_strips

UNDECODABLE = "undecodable"
TOO_SMALL = "too_small"
# The file exceeds the binary column size limit, or its smallest decodable chunk doesn't fit in executor memory.
TOO_LARGE = "too_large"


def with_features(rasters: DataFrame, profile: FeatureProfile) -> DataFrame:
    """Replace ``samples`` with the profile's ``features`` and their extraction time, ``measure_ms``."""

    def extract_features(stack: np.ndarray) -> list[np.ndarray]:
        start_time = time.perf_counter()
        features = compute_feature_vectors(stack, profile)
        return [
            features,
            np.full(len(stack), (time.perf_counter() - start_time) * 1000 / len(stack)),
        ]

    return map_image_stacks(
        rasters,
        extract_features,
        "features array<double>, measure_ms double",
        profile.blend_alpha,
    )


def rejection_reason(min_side: int) -> Column:
    """Return the reason a decoded file is rejected for feature extraction, or null if it is valid."""
    decode_error = F.when(
        F.col("format").isNotNull() | F.col("file_bytes").isNull(), TOO_LARGE
    ).otherwise(UNDECODABLE)
    return F.when(F.col("height").isNull(), decode_error).when(
        ~has_min_side(min_side), TOO_SMALL
    )


def usable(features_df: DataFrame) -> DataFrame:
    """Return the files whose features were extracted successfully."""
    return features_df.filter(F.col("reason").isNull()).drop("reason", "elapsed_ms")


def get_rejected_files(features_df: DataFrame) -> DataFrame:
    """Return the files that have a rejection ``reason`` instead of features."""
    return features_df.filter(F.col("reason").isNotNull()).drop(
        "features", "elapsed_ms"
    )


@contextmanager
def measured_files(
    image_files: DataFrame,
    key: str,
    profile: FeatureProfile,
    max_pixels: int = MAX_ROW_PIXELS,
) -> Iterator[DataFrame]:
    """Decode ``file_bytes`` and extract features, caching the result for the duration of a ``with`` block.

    Every row keeps its other columns and gains ``elapsed_ms`` and either ``features`` or a rejection ``reason``.
    Images are processed in the task that reads them. Those larger than ``max_pixels`` are instead distributed
    across the cluster as tiles and joined back on ``key``, which must be unique except for duplicate rows.
    """
    passthrough_cols = [
        column for column in image_files.columns if column != "file_bytes"
    ]
    is_valid = F.col("reason").isNull()
    is_single_strip = F.col("strip_rows") == F.col("height")
    decoded_df = (
        decode_first_strip(
            repartition_if_small(image_files, key), max_pixels, packed=True
        )
        .withColumn("reason", rejection_reason(profile.min_side))
        .withColumn("samples", F.when(is_valid & is_single_strip, F.col("samples")))
        .withColumn(
            "file_bytes", F.when(is_valid & ~is_single_strip, F.col("file_bytes"))
        )
    )
    elapsed_ms = (F.col("decode_ms") + F.coalesce("measure_ms", F.lit(0.0))).alias(
        "elapsed_ms"
    )
    output_cols = [*passthrough_cols, "reason", "features", elapsed_ms]
    with cached(with_features(decoded_df, profile)) as features_df:
        oversized_df = features_df.filter(F.col("file_bytes").isNotNull())
        if oversized_df.count() == 0:
            yield features_df.select(*output_cols)
        else:
            tiled_features_df = _extract_oversized_features(
                oversized_df, key, profile, max_pixels
            )
            joined_df = oversized_df.drop("reason", "features", "file_bytes").join(
                tiled_features_df, key
            )
            yield features_df.filter(F.col("file_bytes").isNull()).select(
                *output_cols
            ).union(joined_df.select(*output_cols))


def _extract_oversized_features(
    image_files: DataFrame, key: str, profile: FeatureProfile, max_pixels: int
) -> DataFrame:
    unique_files_df = image_files.select(
        key, "file_bytes", "height", "strip_rows"
    ).dropDuplicates([key])
    strips_df = checkpointed(decode_strips(unique_files_df, key, max_pixels), "strips")
    any_strip_failed = F.bool_or(F.col("height").isNull())
    status_df = strips_df.groupBy(key).agg(
        F.when(any_strip_failed, UNDECODABLE).alias("reason")
    )
    valid_keys_df = strips_df.select(key, "top").join(
        status_df.filter(F.col("reason").isNull()), key, "left_semi"
    )
    features_df = extract_tiled_features(
        strips_df.join(valid_keys_df, [key, "top"], "left_semi"), key, profile
    )
    return checkpointed(status_df.join(features_df, key, "left"), "oversize-features")


def _property_and_angle(position: Column) -> tuple[Column, Column]:
    """Return the GLCM property and angle for a position in a texture vector."""
    property_index = (position / len(ANGLES)).cast("int") % len(GLCM_PROPERTIES)
    angle = F.get(F.lit(list(ANGLES)), position % len(ANGLES))
    return feature_name_at(GLCM_PROPERTIES, property_index).alias(
        "property"
    ), angle.alias("angle")


def explode_texture_features(features_df: DataFrame, key: str) -> DataFrame:
    """Explode silver feature vectors into one row per filter image, property and angle."""
    position = F.col("position")
    exploded_df = features_df.select(
        key, F.posexplode("features").alias("position", "feature_value")
    )
    filter_index = (position / (len(GLCM_PROPERTIES) * len(ANGLES))).cast("int")
    return exploded_df.select(
        key,
        feature_name_at(SILVER_PROFILE.texture_images, filter_index).alias(
            "filter_name"
        ),
        *_property_and_angle(position),
        "feature_value",
    )


def compute_filter_moments(
    rasters: DataFrame, key: str, filter_names: tuple[str, ...]
) -> DataFrame:
    """Compute each filter image's mean and standard deviation. Images with a side under 2 pixels get no Hessian row."""

    def compute_moments(stack: np.ndarray) -> list[np.ndarray]:
        supported_filters = tuple(
            name
            for name in filter_names
            if name != "hessian" or min(stack.shape[1:]) >= 2
        )
        moments = compute_feature_vectors(
            stack, FeatureProfile(moment_images=supported_filters)
        )
        return [
            np.tile(supported_filters, (len(stack), 1)),
            moments[:, 0::2],
            moments[:, 1::2],
        ]

    schema = (
        "filter_name array<string>, pixel_mean array<double>, pixel_std array<double>"
    )
    moments = F.arrays_zip("filter_name", "pixel_mean", "pixel_std")
    return map_image_stacks(rasters, compute_moments, schema).select(
        key, F.inline(moments)
    )


def _aggregate_over_angles(exprs: list[str]) -> Column:
    """Compute the mean and standard deviation of every four consecutive SQL expressions (one property's angles)."""
    angle_groups = [
        array_sql(exprs[start : start + len(ANGLES)])
        for start in range(0, len(exprs), len(ANGLES))
    ]
    return F.flatten(F.transform(F.expr(array_sql(angle_groups)), mean_and_std))


def angle_aggregated_features() -> Column:
    """Aggregate a silver row's 168 feature columns over angles into 84 means and standard deviations."""
    return _aggregate_over_angles(SILVER_PROFILE.names)


def to_store_features(features_df: DataFrame) -> DataFrame:
    """Convert the store profile's raw ``features`` to the 112 feature store values by aggregating over angles."""
    expr_by_name = {
        name: f"features[{position}]"
        for position, name in enumerate(STORE_PROFILE.names)
    }
    texture_exprs = [
        expr_by_name[name]
        for image in STORE_IMAGES
        for name in STORE_PROFILE.texture_names(image)
    ]
    stats_per_image = 2 * len(GLCM_PROPERTIES)
    slices = [
        feature_slice
        for i in range(len(STORE_IMAGES))
        for feature_slice in (
            F.slice("features", 2 * i + 1, 2),
            F.slice("textures", stats_per_image * i + 1, stats_per_image),
        )
    ]
    aggregated_df = features_df.withColumn(
        "textures", _aggregate_over_angles(texture_exprs)
    )
    return aggregated_df.withColumn("features", F.concat(*slices)).drop("textures")


def compute_serving_skew(rasters: DataFrame) -> DataFrame:
    """Compute the training/serving skew of the grayscale texture features per property and angle."""

    def compute_gray_textures(*stacks: np.ndarray) -> list[np.ndarray]:
        return [
            texture(FilterBank(gray, profile).levels(gray))
            for gray, profile in zip(stacks, (SILVER_PROFILE, SERVING_PROFILE))
        ]

    schema = "training array<double>, serving array<double>"
    textures_df = map_image_stacks(
        rasters,
        compute_gray_textures,
        schema,
        SILVER_PROFILE.blend_alpha,
        SERVING_PROFILE.blend_alpha,
    )
    abs_diff = F.abs(F.col("value.training") - F.col("value.serving"))
    stats_df = (
        textures_df.select(
            F.posexplode(F.arrays_zip("training", "serving")).alias("position", "value")
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("num_rasters"),
            F.avg("value.training").alias("training_mean"),
            F.avg("value.serving").alias("serving_mean"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )
    return stats_df.select(*_property_and_angle(F.col("position")), "*").drop(
        "position"
    )
