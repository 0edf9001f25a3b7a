"""Grayscale conversion and image filter queries on decoded rasters. Invalid rasters produce no rows."""

from pyspark.sql import DataFrame, SparkSession

from grainline.features import (
    SERVING_GABOR_FREQUENCY,
    SILVER_PROFILE,
    TRAINING_GABOR_FREQUENCY,
)
from grainline.operators import filters
from grainline.operators.partitioning import repartition_if_small
from grainline.operators.rasters import (
    gray_values,
    invalid_rasters,
    explode_pixels,
    filter_valid_rasters,
    with_gray_levels,
)
from grainline.sources.files import new_scratch_path
from grainline.sources.tables import read_table
from grainline.sources.versioned import VersionedTable

RASTER_KEY = "raster_id"


def read_valid_rasters(
    spark: SparkSession, data_dir: str, min_side: int = 1
) -> DataFrame:
    """Read the valid rasters, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        filter_valid_rasters(read_table(spark, data_dir, "rasters"), min_side),
        RASTER_KEY,
    )


def _compute_filtered_pixels(
    spark: SparkSession, data_dir: str, filter_name: str, min_side: int = 1
) -> DataFrame:
    return explode_pixels(
        filters.apply_filters(
            read_valid_rasters(spark, data_dir, min_side), [filter_name]
        ),
        RASTER_KEY,
        [filter_name],
    )


def gray_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's grayscale value in [0, 1], and write a report of invalid rasters with the rejection reason."""
    invalid_df = invalid_rasters(read_table(spark, data_dir, "rasters"), RASTER_KEY)
    VersionedTable(spark, new_scratch_path(spark, "invalid-rasters")).replace(
        invalid_df
    )
    return explode_pixels(
        read_valid_rasters(spark, data_dir).withColumn("gray", gray_values()),
        RASTER_KEY,
        ["gray"],
    )


def quantize_8bit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's gray level (0-255) after min-max scaling its image."""
    pixels_df = explode_pixels(
        with_gray_levels(read_valid_rasters(spark, data_dir)), RASTER_KEY, ["levels"]
    )
    return pixels_df.withColumnRenamed("levels", "gray_level")


def filter_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local entropy of the min-max scaled gray levels within a radius of 3 around each pixel."""
    return _compute_filtered_pixels(spark, data_dir, "entropy")


def filter_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's value after Gaussian smoothing with sigma 1."""
    return _compute_filtered_pixels(spark, data_dir, "gaussian")


def filter_sobel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sobel edge magnitude at each pixel."""
    return _compute_filtered_pixels(spark, data_dir, "sobel")


def filter_prewitt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Prewitt edge magnitude at each pixel."""
    return _compute_filtered_pixels(spark, data_dir, "prewitt")


def filter_hessian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the larger Hessian eigenvalue at each pixel, for images of at least 2x2 pixels."""
    return _compute_filtered_pixels(spark, data_dir, "hessian", min_side=2)


def filter_gabor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gabor response (real, imaginary and magnitude) at the training and serving frequencies."""
    frequencies = {"06": TRAINING_GABOR_FREQUENCY, "02": SERVING_GABOR_FREQUENCY}
    output_columns = [
        f"{part}_{suffix}" for suffix in frequencies for part in filters.GABOR_PARTS
    ]
    return explode_pixels(
        filters.apply_gabor_filters(read_valid_rasters(spark, data_dir), frequencies),
        RASTER_KEY,
        output_columns,
    )


def filter_custom_stencil(
    spark: SparkSession,
    data_dir: str,
    across: tuple[float, ...] = (0.1, 0.15, 0.2, 0.25, 0.3),
    down: tuple[float, ...] = (0.5, 0.3, 0.2),
) -> DataFrame:
    """Apply a separable kernel (horizontal weights ``across``, vertical ``down``) in each of the three border modes."""
    border_modes = {
        "replicated": "replicate",
        "mirrored": "mirror",
        "zero_padded": "zero",
    }
    return explode_pixels(
        filters.apply_stencil(
            read_valid_rasters(spark, data_dir), across, down, border_modes
        ),
        RASTER_KEY,
        list(border_modes),
    )


def filter_bank_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven 8-bit images used to compute the silver features, one row per raster and filter."""
    filter_names = list(SILVER_PROFILE.texture_images)
    filtered_df = filters.apply_quantized_filters(
        read_valid_rasters(spark, data_dir, SILVER_PROFILE.min_side), filter_names
    )
    unpivoted_df = filtered_df.unpivot(
        [RASTER_KEY, "height", "width"], filter_names, "filter_name", "gray_levels"
    )
    return unpivoted_df.select(
        RASTER_KEY, "filter_name", "height", "width", "gray_levels"
    )
