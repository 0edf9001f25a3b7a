"""Grayscale rasters of image files, for visualization and analysis outside the feature profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.operators.partitioning import repartition_if_small
from grainline.operators.rasters import gray_values
from grainline.sources.decoding import (
    MAX_ROW_PIXELS,
    PAGE_COLUMN,
    decode_first_strip,
    decode_strips,
)
from grainline.sources.versioned import VersionedTable


def write_gray_rasters(
    image_files: DataFrame, output_path: str, max_pixels: int = MAX_ROW_PIXELS
) -> DataFrame:
    """Decode image files into a table of grayscale values from 0 to 1, and return that table.

    The output has all input columns except ``file_bytes``, plus ``format``, ``height``, ``width``, ``top``,
    ``strip_rows`` and ``gray``. An image larger than ``max_pixels`` is split into one row per strip, where ``top``
    is the strip's first pixel row. Undecodable files get a null ``gray`` and never fail the job.
    """
    passthrough_columns = [
        column for column in image_files.columns if column != "file_bytes"
    ]
    output_columns = [
        *passthrough_columns,
        "format",
        "height",
        "width",
        "top",
        "strip_rows",
        gray_values().alias("gray"),
    ]
    table = VersionedTable(image_files.sparkSession, output_path)
    first_strips_df = decode_first_strip(
        repartition_if_small(image_files, "file_path"), max_pixels
    ).withColumn("top", F.lit(0))
    table.replace(first_strips_df.select(*output_columns))

    join_keys = [
        column for column in ("file_path", PAGE_COLUMN) if column in passthrough_columns
    ]
    multi_strip_df = (
        table.read()
        .filter(F.col("strip_rows") < F.col("height"))
        .select(*join_keys, "height", "strip_rows")
    )
    if multi_strip_df.count():
        strips_df = decode_strips(
            image_files.join(multi_strip_df, join_keys), "file_path", max_pixels
        )
        table.append(strips_df.filter(F.col("top") > 0).select(*output_columns))
    return table.read()
