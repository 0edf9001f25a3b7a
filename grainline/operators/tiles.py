"""Tiled feature extraction for images too large for a single row or task.

These images arrive as *strips*: rasters holding a range of pixel rows starting at row ``top``, with the
``height`` and ``width`` of the full image. Strips are split into overlapping tiles of bounded size.
Each tile is filtered independently, and image-level statistics (value ranges, moments, co-occurrence
counts) are aggregated across tiles. The result matches processing the image without tiling.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainline.features import ANGLE_OFFSETS, GLCM_PROPERTIES, FeatureProfile
from grainline.functions.numbers import all_not_null, pooled_moments
from grainline.functions.vectors import string_array_literal
from grainline.kernels import filters
from grainline.kernels.texture import (
    GlcmCells,
    GlcmAccumulator,
    FilterBank,
    count_cooccurrences,
)
from grainline.operators.cooccurrence import aggregate_texture_properties
from grainline.operators.partitioning import cluster_by

TILE_SIDE = 256
# A tile's co-occurrence counts are larger than its pixel data, so adjacent tiles are pre-aggregated in one bucket.
TILES_PER_BUCKET = 16
# Maximum number of buckets (the ``lane`` column) per image. The image's value ranges are replicated to each bucket.
MAX_TILE_BUCKETS = 1 << 16
# Spark's tinyint is signed, so subtract this offset to fit an unsigned 8-bit sample.
TINYINT_OFFSET = 128


def _halo_width(profile: FeatureProfile) -> int:
    """Return the largest filter radius (the Hessian differentiates a Gaussian twice) plus one for the GLCM neighbour."""
    return (
        max(filters.GAUSSIAN_RADIUS + 2, filters.gabor_radius(profile.gabor_frequency))
        + 1
    )


def _downcast_samples(fragment: Column) -> Column:
    """Move samples that fit in 8 bits to the tinyint field ``narrow_samples``, cutting their shuffle size to a quarter."""
    samples = fragment["samples"]
    fits_8_bits = (F.array_min(samples) >= 0) & (
        F.array_max(samples) < 2 * TINYINT_OFFSET
    )
    downcast = F.when(
        fits_8_bits,
        F.transform(samples, lambda sample: (sample - TINYINT_OFFSET).cast("tinyint")),
    )
    return fragment.withField("narrow_samples", downcast).withField(
        "samples", F.when(fits_8_bits, None).otherwise(samples)
    )


def _get_fragment_samples(fragment: pa.StructScalar) -> np.ndarray:
    if fragment["narrow_samples"].is_valid:
        return (
            fragment["narrow_samples"].values.to_numpy().astype(np.int32)
            + TINYINT_OFFSET
        )
    return fragment["samples"].values.to_numpy()


def _split_into_tiles(strips: DataFrame, tile_side: int, halo: int) -> DataFrame:
    """Return one row per tile, holding the strip fragments that cover the tile and its halo."""
    height, width, top, channels = map(F.col, ("height", "width", "top", "channels"))
    # Use taller tiles for narrow images to keep the pixel count per tile roughly constant.
    tile_height = F.floor(tile_side * tile_side / F.least(width, F.lit(tile_side)))
    bottom = top + F.floor(F.size("samples") / (width * channels))

    def build_fragment(row: Column, column: Column) -> Column:
        start_y = F.greatest(top, row * tile_height - halo)
        end_y = F.least(bottom, (row + 1) * tile_height + halo)
        left = F.greatest(column * tile_side - halo, F.lit(0))
        right = F.least((column + 1) * tile_side + halo, width)

        def slice_scanline(y: Column) -> Column:
            start = ((y - top) * width + left) * channels + 1
            return F.slice(
                "samples", start.cast("int"), ((right - left) * channels).cast("int")
            )

        samples = F.flatten(
            F.transform(F.sequence(start_y, end_y - 1), slice_scanline)
        ).alias("samples")
        fragment = F.struct(
            start_y.alias("top"),
            (end_y - start_y).alias("rows"),
            channels,
            "max_sample",
            samples,
        )
        return F.struct(
            row.alias("row"), column.alias("column"), fragment.alias("fragment")
        )

    tile_rows = F.sequence(
        F.floor(F.greatest(top - halo, F.lit(0)) / tile_height),
        F.floor((F.least(bottom + halo, height) - 1) / tile_height),
    )
    num_columns = F.ceil(width / tile_side)
    tile_columns = F.sequence(F.lit(0), num_columns - 1)
    tile_index = F.col("row") * F.col("num_columns") + F.col("column")
    fragments = strips.select(
        "picture",
        tile_height.alias("tile_height"),
        num_columns.alias("num_columns"),
        F.least(
            F.ceil(F.ceil(height / tile_height) * num_columns / TILES_PER_BUCKET),
            F.lit(MAX_TILE_BUCKETS),
        ).alias("lanes"),
        F.inline(
            F.flatten(
                F.transform(
                    tile_rows,
                    lambda r: F.transform(tile_columns, lambda c: build_fragment(r, c)),
                )
            )
        ),
    ).withColumn("lane", F.floor(tile_index / TILES_PER_BUCKET) % F.col("lanes"))
    fragments = fragments.withColumn("fragment", _downcast_samples(F.col("fragment")))
    core_bounds = F.array(
        F.least(F.col("row") * F.col("tile_height"), F.lit(halo)),
        F.least(F.col("column") * tile_side, F.lit(halo)),
        "tile_height",
        F.lit(tile_side),
    )
    return (
        cluster_by(fragments.where(all_not_null("picture", "lane")), "picture", "lane")
        .groupBy("picture", "lane", "lanes", "row", "column", "tile_height")
        .agg(F.collect_list("fragment").alias("fragments"))
        .select("picture", "lane", "lanes", core_bounds.alias("core"), "fragments")
    )


class _Tile:
    """A tile and its halo. Every image pixel belongs to the core (non-halo region) of exactly one tile."""

    def __init__(self, row: pa.StructScalar, profile: FeatureProfile):
        self.ranges = {
            name: tuple(bounds) for name, bounds in row["ranges"].as_py() or ()
        }
        gray_fragments = []
        for fragment in sorted(
            row["fragments"].values, key=lambda fragment: fragment["top"].as_py()
        ):
            pixels = _get_fragment_samples(fragment).reshape(
                fragment["rows"].as_py(), -1, fragment["channels"].as_py()
            )
            gray_fragments.append(
                filters.to_gray(
                    pixels, fragment["max_sample"].as_py(), profile.blend_alpha
                )
            )
        self.bank = FilterBank(
            np.vstack(gray_fragments)[None], profile, self.ranges.get("gray")
        )
        self.top, self.left, height, width = row["core"].as_py()
        self.bottom, self.right = self.top + height, self.left + width

    def summaries(self, image_names: tuple[str, ...]) -> Iterator[tuple]:
        for name in image_names:
            core = self.bank.image(name)[
                0, self.top : self.bottom, self.left : self.right
            ]
            yield name, core.size, core.min(), core.max(), core.mean(), core.var()

    def cells(
        self, image_names: tuple[str, ...]
    ) -> Iterator[tuple[str, int, GlcmCells]]:
        """Yield co-occurrence counts for pixel pairs that start in the core; the neighbour may be in the halo."""
        for name in image_names:
            levels = self.bank.levels(self.bank.image(name), self.ranges[name])
            for angle, (dy, dx) in ANGLE_OFFSETS.items():
                column_slice = slice(
                    max(self.left + min(dx, 0), 0), self.right + max(dx, 0)
                )
                yield name, angle, count_cooccurrences(
                    levels[:, self.top : self.bottom + dy, column_slice], dy, dx
                )


def _with_value_ranges(tiles: DataFrame, filter_stats: DataFrame | None) -> DataFrame:
    """Join the image-level value ranges to each tile, or add null ``ranges`` if no statistics are given."""
    if filter_stats is None:
        return tiles.withColumn(
            "ranges", F.lit(None).cast("map<string, array<double>>")
        )
    entries = F.collect_list(F.struct("image", F.array("low", "high")))
    ranges = filter_stats.groupBy("picture", "lanes").agg(
        F.map_from_entries(entries).alias("ranges")
    )
    bucket = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    return tiles.join(
        ranges.select("picture", bucket, "ranges").hint("shuffle_hash"),
        ["picture", "lane"],
    )


def _map_tiles(
    tiles: DataFrame,
    profile: FeatureProfile,
    compute: Callable[[Iterator[_Tile]], Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each group of consecutive tiles from the same image within a partition."""
    schema = StructType(
        [*tiles.select("picture", "lanes").schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for group_key, group_rows in groupby(
            rows, lambda row: (row["picture"].as_py(), row["lanes"].as_py())
        ):
            results = compute(_Tile(row, profile) for row in group_rows)
            yield pa.RecordBatch.from_pylist(
                [
                    dict(zip(arrow_schema.names, group_key + result))
                    for result in results
                ],
                arrow_schema,
            )

    return tiles.mapInArrow(process_batches, schema)


def _compute_filter_statistics(
    tiles: DataFrame,
    prior_stats: DataFrame | None,
    profile: FeatureProfile,
    image_names: tuple[str, ...],
) -> DataFrame:
    """Compute the range, mean and standard deviation of each filtered image across all of its tiles."""

    def summarise_tiles(tile_group: Iterator[_Tile]) -> Iterator[tuple]:
        for tile in tile_group:
            yield from tile.summaries(image_names)

    result_ddl = "image string, pixels bigint, low double, high double, mean double, variance double"
    tile_stats = _map_tiles(
        _with_value_ranges(tiles, prior_stats), profile, summarise_tiles, result_ddl
    )
    mean, variance = pooled_moments(F.col("pixels"), F.col("mean"), F.col("variance"))
    return tile_stats.groupBy("picture", "lanes", "image").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        mean.alias("mean"),
        F.sqrt(variance).alias("std"),
    )


def _count_cooccurrences(
    tiles: DataFrame, filter_stats: DataFrame, profile: FeatureProfile
) -> DataFrame:
    """Compute the co-occurrence matrix cells of each filtered image across all of its tiles.

    Each task pre-aggregates its tiles of an image and emits one row per matrix, avoiding repeated keys per cell.
    The task that merges a matrix therefore receives at most one row per upstream task, regardless of image size.
    """
    keys = ["picture", "image", "angle"]
    array_columns = ["low", "high", "pairs"]

    def accumulate_tiles(tile_group: Iterator[_Tile]) -> Iterator[tuple]:
        matrices = defaultdict(GlcmAccumulator)
        for tile in tile_group:
            for name, angle, cells in tile.cells(profile.texture_images):
                matrices[name, angle].add(cells.low, cells.high, cells.pairs)
        return (key + matrix.cells() for key, matrix in matrices.items())

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = GlcmAccumulator()
        for batch in batches:
            for partial_row in batch.to_struct_array():
                matrix.add(
                    *(partial_row[name].values.to_numpy() for name in array_columns)
                )
        merged_row = {name: partial_row[name].as_py() for name in keys} | dict(
            zip(array_columns, matrix.cells())
        )
        yield pa.RecordBatch.from_pylist([merged_row], batch.schema)

    result_ddl = (
        "image string, angle int, low array<int>, high array<int>, pairs array<bigint>"
    )
    partial_counts = _map_tiles(
        _with_value_ranges(tiles, filter_stats).sortWithinPartitions("picture"),
        profile,
        accumulate_tiles,
        result_ddl,
    )
    totals = (
        partial_counts.drop("lanes")
        .groupBy(*keys)
        .applyInArrow(merge_partial_counts, partial_counts.drop("lanes").schema)
    )
    return totals.select(*keys, F.inline_outer(F.arrays_zip(*array_columns)))


def compute_tiled_measurements(
    strips: DataFrame, key: str, profile: FeatureProfile, tile_side: int = TILE_SIDE
) -> tuple[DataFrame, DataFrame]:
    """Compute the profile's moments and textures from image strips, as two long-format DataFrames.

    Moments have columns ``key``, ``image``, ``mean`` and ``std``. Textures have ``key``, ``image``, ``angle``,
    ``property`` and ``value``. Pixels are shuffled once, and all three passes over the tiles reuse that shuffle.
    """
    tiles = _split_into_tiles(
        strips.withColumn("picture", F.col(key)), tile_side, _halo_width(profile)
    )
    # Entropy is computed on the contrast-stretched grayscale image, so the grayscale range is needed first.
    gray_stats = _compute_filter_statistics(tiles, None, profile, ("gray",))
    image_names = tuple(
        dict.fromkeys(("gray", *profile.moment_images, *profile.texture_images))
    )
    filter_stats = _compute_filter_statistics(tiles, gray_stats, profile, image_names)
    cells = _count_cooccurrences(tiles, filter_stats, profile)
    textures = aggregate_texture_properties(cells, ["picture", "image"]).unpivot(
        ["picture", "image", "angle"], list(GLCM_PROPERTIES), "property", "value"
    )
    moments = filter_stats.where(F.col("image").isin(*profile.moment_images))
    return (
        moments.select(F.col("picture").alias(key), "image", "mean", "std"),
        textures.withColumnRenamed("picture", key),
    )


def extract_tiled_features(
    strips: DataFrame, key: str, profile: FeatureProfile, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Extract the profile's ``features`` vector from image strips, returning one row per ``key``."""
    moments, textures = compute_tiled_measurements(strips, key, profile, tile_side)

    def position_in(names: tuple[str, ...], column: str) -> Column:
        return F.array_position(string_array_literal(names), F.col(column))

    moment_order = F.array(F.lit(0), position_in(profile.moment_images, "image"))
    texture_order = F.array(
        F.lit(1),
        position_in(profile.texture_images, "image"),
        position_in(GLCM_PROPERTIES, "property"),
        "angle",
    )
    segments = moments.select(
        key, moment_order.alias("order"), F.array("mean", "std").alias("values")
    ).union(textures.select(key, texture_order, F.array("value")))
    sorted_segments = F.sort_array(F.collect_list(F.struct("order", "values")))
    return segments.groupBy(key).agg(
        F.flatten(sorted_segments["values"]).alias("features")
    )
