"""Gray-level co-occurrence matrices (GLCMs) as sparse tables, and their texture properties.

The matrices are symmetric, so a *cells* table stores only the upper triangle: per image and
``angle``, the number of neighbouring pixel ``pairs`` with lower level ``low`` and higher level ``high``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.features import ANGLE_OFFSETS, ANGLES, GLCM_PROPERTIES
from grainline.functions.numbers import safe_divide
from grainline.kernels.filters import quantize_gray_levels
from grainline.kernels.texture import count_cooccurrences, texture
from grainline.operators.stacks import map_image_stacks


def compute_glcm_cells(rasters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each contrast-stretched image's GLCM cells and per-angle ``total_pairs``, without a shuffle."""

    def compute(stack: np.ndarray) -> list[np.ndarray]:
        levels = quantize_gray_levels(stack, None)
        by_angle = [
            count_cooccurrences(levels, dy, dx) for dy, dx in ANGLE_OFFSETS.values()
        ]
        image_index, *columns = map(np.concatenate, zip(*by_angle))
        angle_index = np.repeat(
            np.arange(len(by_angle)), [len(cells.pairs) for cells in by_angle]
        )
        cell_indices = np.split(
            np.argsort(image_index, kind="stable"),
            np.bincount(image_index, minlength=len(stack)).cumsum()[:-1],
        )
        return [
            np.fromiter(map(column.take, cell_indices), object)
            for column in (angle_index, *columns)
        ]

    cell_arrays = map_image_stacks(
        rasters,
        compute,
        "angle_no array<int>, low array<int>, high array<int>, pairs array<bigint>",
    )
    totals = [
        (F.col("height") - dy).cast("bigint") * (F.col("width") - abs(dx))
        for dy, dx in ANGLE_OFFSETS.values()
    ]
    cells = cell_arrays.select(
        *keys,
        "height",
        "width",
        F.inline(F.arrays_zip("angle_no", "low", "high", "pairs")),
    )
    angle = F.get(F.lit(list(ANGLES)), "angle_no")
    total = F.get(F.array(*totals), "angle_no")
    return cells.select(
        *keys, angle.alias("angle"), total.alias("total_pairs"), "low", "high", "pairs"
    )


def compute_image_texture(rasters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the six GLCM properties, one row per contrast-stretched image and angle, without a shuffle."""

    def compute(stack: np.ndarray) -> np.ndarray:
        return (
            texture(quantize_gray_levels(stack, None))
            .reshape(len(stack), len(GLCM_PROPERTIES), len(ANGLES))
            .swapaxes(0, 1)
        )

    property_arrays = map_image_stacks(
        rasters, compute, ", ".join(f"{name} array<double>" for name in GLCM_PROPERTIES)
    )
    return property_arrays.select(
        *keys,
        F.inline(F.arrays_zip(F.lit(list(ANGLES)).alias("angle"), *GLCM_PROPERTIES)),
    )


def build_symmetric_matrices(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand cells into full symmetric matrices, with counts and with normalised frequencies that sum to 1."""
    distinct_levels = F.array_distinct(F.array("low", "high"))
    count = F.when(F.col("low") == F.col("high"), 2 * F.col("pairs")).otherwise(
        F.col("pairs")
    )
    return (
        cells.filter(F.col("pairs") > 0)
        .withColumn("level_i", F.explode(distinct_levels))
        .select(
            *keys,
            "angle",
            "level_i",
            (F.col("low") + F.col("high") - F.col("level_i")).alias("level_j"),
            count.alias("pair_count"),
            (count / (2 * F.col("total_pairs"))).alias("share"),
        )
    )


def aggregate_texture_properties(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate cells into the six GLCM properties, one row per image and angle.

    Correlation is 1 if the pairs contain a single gray level. If there are no pairs, the other five are 0.
    """
    pairs = F.col("pairs")
    level_diff = F.col("high") - F.col("low")
    level_sum = F.col("high") + F.col("low")
    sums = cells.groupBy(*keys, "angle").agg(
        F.sum(pairs).alias("n"),
        F.sum(pairs * level_diff).alias("gaps"),
        F.sum(pairs * level_diff * level_diff).alias("gap_squares"),
        F.sum(pairs / (1 + level_diff * level_diff)).alias("closeness"),
        # Off-diagonal pairs are split between two symmetric cells.
        F.sum(F.when(level_diff == 0, 1.0).otherwise(0.5) * pairs * pairs).alias(
            "cell_squares"
        ),
        F.sum(pairs * level_sum).alias("sums"),
        F.sum(pairs * level_sum * level_sum).alias("sum_squares"),
    )
    # The variance is a small difference of large products, so use exact decimals to avoid catastrophic cancellation.
    n = F.col("n").cast("decimal(17, 0)")
    total = F.col("sums").cast("decimal(18, 0)")
    scaled_variance = n * (F.col("sum_squares") + F.col("gap_squares")) - total * total
    asm = safe_divide("cell_squares", F.pow("n", 2))
    properties = {
        "contrast": safe_divide("gap_squares", "n"),
        "dissimilarity": safe_divide("gaps", "n"),
        "homogeneity": safe_divide("closeness", "n"),
        "asm": asm,
        "energy": F.sqrt(asm),
        "correlation": 1
        - safe_divide(
            2.0 * F.col("n") * F.col("gap_squares"), scaled_variance.cast("double")
        ),
    }
    return sums.select(
        *keys, "angle", *(properties[name].alias(name) for name in GLCM_PROPERTIES)
    )
