"""Gray-level co-occurrence matrix (GLCM) texture and feature profile queries on decoded rasters."""

from pyspark.sql import DataFrame, SparkSession

from grainline.features import (
    SERVING_PROFILE,
    SERVING_FEATURES,
    SILVER_PROFILE,
    STORE_PROFILE,
)
from grainline.functions.vectors import expand_feature_vector
from grainline.operators import cooccurrence, profiles
from grainline.queries.pixels import RASTER_KEY, read_valid_rasters
from grainline.sources.tables import read_table


def glcm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero cells of each image's symmetric GLCM at four angles."""
    return cooccurrence.build_symmetric_matrices(
        cooccurrence.compute_glcm_cells(
            read_valid_rasters(spark, data_dir), [RASTER_KEY]
        ),
        [RASTER_KEY],
    )


def glcm_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six GLCM texture properties of each image at four angles."""
    return cooccurrence.compute_image_texture(
        read_valid_rasters(spark, data_dir), [RASTER_KEY]
    )


def texture_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 168 silver features of each image in long format, one row per feature."""
    features_df = profiles.with_features(
        read_valid_rasters(spark, data_dir, SILVER_PROFILE.min_side), SILVER_PROFILE
    )
    return profiles.explode_texture_features(features_df, RASTER_KEY)


def filter_image_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each image and its six filtered versions."""
    filter_names = (
        "raw",
        "entropy",
        "gaussian",
        "sobel",
        "prewitt",
        "gabor",
        "hessian",
    )
    return profiles.compute_filter_moments(
        read_valid_rasters(spark, data_dir), RASTER_KEY, filter_names
    )


def serving_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 34 serving profile features as named columns."""
    features_df = profiles.with_features(
        read_valid_rasters(spark, data_dir), SERVING_PROFILE
    )
    return expand_feature_vector(
        features_df.select(RASTER_KEY, "features"), SERVING_FEATURES
    )


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 112 features declared by the feature store, in its column order."""
    rasters_df = read_valid_rasters(spark, data_dir, STORE_PROFILE.min_side)
    return profiles.to_store_features(
        profiles.with_features(rasters_df, STORE_PROFILE).select(RASTER_KEY, "features")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the grayscale texture features, which serving computes without min-max scaling."""
    return profiles.compute_serving_skew(read_valid_rasters(spark, data_dir))


def angle_averaged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate existing silver features over angles to match the feature store format, without reading any images."""
    silver_df = read_table(spark, data_dir, "silver_features")
    return silver_df.select(
        "image_id", "label", profiles.angle_aggregated_features().alias("features")
    )
