"""Raster validation, grayscale conversion, 8-bit quantization and pixel explosion using native Spark expressions.

A raster is a row with ``height``, ``width``, ``channels`` and ``samples``. Samples are stored in row-major
order from the top left, with interleaved channels. ``max_sample`` is the value of full brightness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.features import FLAT_RANGE_TOLERANCE, LUMINANCE_WEIGHTS, MAX_GRAY_LEVEL
from grainline.functions.numbers import pooled_moments

# Maps each rejection reason to the SQL condition a valid raster must satisfy.
_VALIDATION_RULES = {
    "bad_size": "height >= 1 AND width >= 1",
    "bad_channels": "channels IN (1, 3, 4)",
    "wrong_sample_count": "size(samples) = double(height) * width * channels",
    # For a value not in the array, array_contains returns null if and only if the array contains a null.
    "null_sample": "array_contains(samples, -1) IS NOT NULL",
    "sample_out_of_range": "array_min(samples) >= 0 AND array_max(samples) <= max_sample",
}


def _with_default_max_sample(rasters: DataFrame) -> DataFrame:
    return (
        rasters
        if "max_sample" in rasters.columns
        else rasters.withColumn("max_sample", F.lit(MAX_GRAY_LEVEL))
    )


def _validation_error() -> Column:
    """Return the reason for the first validation rule a raster fails, or null if it is valid."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def has_min_side(min_side: int) -> Column:
    return (F.col("height") >= min_side) & (F.col("width") >= min_side)


def filter_valid_rasters(rasters: DataFrame, min_side: int = 1) -> DataFrame:
    """Return valid rasters with both sides at least ``min_side``, assuming 8-bit samples if ``max_sample`` is absent."""
    return _with_default_max_sample(rasters).filter(
        has_min_side(min_side) & _validation_error().isNull()
    )


def invalid_rasters(rasters: DataFrame, key: str) -> DataFrame:
    """Return the key and rejection ``reason`` of each malformed raster."""
    return (
        _with_default_max_sample(rasters)
        .select(key, _validation_error().alias("reason"))
        .dropna(subset="reason")
    )


def gray_values(blend_alpha: bool = True) -> Column:
    """Convert a valid raster to grayscale values in [0, 1]. Alpha is blended onto white if ``blend_alpha``, else ignored."""
    rgb_exprs = [f"samples[i + {channel}] / max_sample" for channel in range(3)]
    alpha = "(samples[i + 3] / max_sample)"
    blended_exprs = [f"{expr} * {alpha} + 1 - {alpha}" for expr in rgb_exprs]

    def luminance_sql(channel_exprs: list[str]) -> str:
        weighted_sum = " + ".join(
            f"{weight}D * ({expr})"
            for weight, expr in zip(LUMINANCE_WEIGHTS, channel_exprs)
        )
        return (
            f"transform(sequence(0, size(samples) - 1, channels), i -> {weighted_sum})"
        )

    return F.expr(f"""
        CASE channels
            WHEN 1 THEN transform(samples, stored -> stored / max_sample)
            WHEN 3 THEN {luminance_sql(rgb_exprs)}
            ELSE {luminance_sql(blended_exprs if blend_alpha else rgb_exprs)}
        END""")


def with_gray_levels(
    rasters: DataFrame, stretch: bool = True, blend_alpha: bool = True
) -> DataFrame:
    """Add ``levels``: grayscale values quantized to 0..255, after optional per-image contrast stretching."""
    # Round to six decimals first so floating-point error doesn't affect how halfway values are rounded.
    quantize_sql = f"int(rint(rint({{}} * {MAX_GRAY_LEVEL} * 1E6) / 1E6))".format
    levels_sql = f"""
        IF(high - low < {FLAT_RANGE_TOLERANCE},
           array_repeat({quantize_sql("low")}, size(gray)),
           transform(gray, value -> {quantize_sql("(value - low) / (high - low)")}))"""
    low, high = (
        (F.array_min("gray"), F.array_max("gray"))
        if stretch
        else (F.lit(0.0), F.lit(1.0))
    )
    return (
        rasters.withColumn("gray", gray_values(blend_alpha))
        .withColumns({"low": low, "high": high})
        .withColumn("levels", F.expr(levels_sql))
        .drop("gray", "low", "high")
    )


def explode_pixels(images_df: DataFrame, key: str, image_cols: list[str]) -> DataFrame:
    """Return one row per pixel, with ``y``, ``x`` and its value from each array column in ``image_cols``."""
    value_cols = [F.col("value")[col_name].alias(col_name) for col_name in image_cols]
    pixels_df = images_df.select(
        key, "width", F.posexplode(F.arrays_zip(*image_cols)).alias("position", "value")
    )
    y = F.call_function("div", F.col("position"), F.col("width")).cast("int")
    return pixels_df.select(
        key, y.alias("y"), (F.col("position") % F.col("width")).alias("x"), *value_cols
    )


def summarise_gray_strips(strips: DataFrame, *keys: str) -> DataFrame:
    """Compute the size, range, mean, standard deviation and position-weighted mean of images stored as ``gray`` strips.

    The weighted mean depends on pixel order, so it detects flipped or transposed images. An image is
    ``decoded`` only if all of its strips are; otherwise its statistics are null.
    """

    def sum_sql(term: str) -> str:
        return f"aggregate(transform(gray, (value, i) -> {term}), 0D, (so_far, term) -> so_far + term)"

    strip_stats_df = strips.withColumn(
        "mean", F.expr(f"{sum_sql('value')} / size(gray)")
    ).withColumns(
        {
            "squares": F.expr(sum_sql("(value - mean) * (value - mean)")),
            "weighted": F.expr(sum_sql("value * (double(top) * width + i + 1)")),
        }
    )
    num_pixels = F.sum(F.size("gray")).cast("double")
    mean, variance = pooled_moments(
        F.size("gray"), F.col("mean"), F.col("squares") / F.size("gray")
    )
    aggregations = {
        "height": F.max("height"),
        "width": F.max("width"),
        "gray_min": F.min(F.array_min("gray")),
        "gray_max": F.max(F.array_max("gray")),
        "gray_mean": mean,
        "gray_std": F.sqrt(variance),
        "gray_weighted_mean": F.try_divide(
            F.sum("weighted"), num_pixels * (num_pixels + 1) / 2
        ),
    }
    all_decoded = F.bool_and(F.col("gray").isNotNull())
    return strip_stats_df.groupBy(*keys).agg(
        all_decoded.alias("decoded"),
        *(
            F.when(all_decoded, agg_expr).alias(name)
            for name, agg_expr in aggregations.items()
        ),
    )
