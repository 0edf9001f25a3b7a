"""Apply vectorized numpy operations to the images in each Arrow batch.

Spark has no operator for 2D neighbourhoods. Joins or windows over pixel rows would shuffle many
times the input size, and Spark's array functions are interpreted element by element. The filters
therefore run in numpy, on stacks of same-sized images, within the task that holds the rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainline.kernels.arrays import to_arrow_column
from grainline.kernels.filters import to_gray

# Large enough to amortize numpy's per-call overhead, small enough to roughly fit in the CPU cache.
MAX_STACK_PIXELS = 1 << 15


def _samples_to_numpy(samples: pa.Scalar, max_sample: int) -> np.ndarray:
    """Convert samples to numpy from an integer list or a buffer with one or two bytes per sample."""
    if isinstance(samples, pa.ListScalar):
        return samples.values.to_numpy()
    return np.frombuffer(samples.as_buffer(), "u1" if max_sample <= 255 else ">u2")


def _iter_gray_stacks(
    batch: pa.RecordBatch, blend_alpha: bool
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield row indices and grayscale pixels for the batch, in bounded stacks of same-sized images."""
    samples = batch["samples"]
    layouts = zip(
        *(
            batch[name].to_pylist()
            for name in ("height", "width", "channels", "max_sample")
        )
    )
    images_by_size = defaultdict(list)
    for row_index, (height, width, channels, max_sample) in enumerate(layouts):
        if samples[row_index].is_valid:
            pixels = _samples_to_numpy(samples[row_index], max_sample).reshape(
                height, width, channels
            )
            images_by_size[height, width].append((row_index, pixels, max_sample))
    for (height, width), images in images_by_size.items():
        stack_size = max(1, MAX_STACK_PIXELS // (height * width))
        for start in range(0, len(images), stack_size):
            chunk = images[start : start + stack_size]
            gray_images = [
                to_gray(pixels, max_sample, blend_alpha)
                for _, pixels, max_sample in chunk
            ]
            yield [row_index for row_index, _, _ in chunk], np.stack(gray_images)


def map_image_stacks(
    rasters: DataFrame,
    compute: Callable[..., Sequence[np.ndarray]],
    result_ddl: str,
    *blend_alpha: bool,
) -> DataFrame:
    """Replace ``samples`` with the columns declared in ``result_ddl``.

    ``compute`` takes a stack of grayscale images and returns one array per result column, with images
    along the first axis. Rasters must be valid or have null samples; null samples produce null results.
    Alpha is blended by default. Given several ``blend_alpha`` values, ``compute`` receives one stack per value.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_fields = to_arrow_schema(result_schema)

    def append_results(
        batch: pa.RecordBatch, columns: Sequence[pa.Array]
    ) -> pa.RecordBatch:
        for field, column in zip(result_fields, columns, strict=True):
            batch = batch.append_column(field, column.cast(field.type))
        return batch

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("samples")
            for variants in zip(
                *(_iter_gray_stacks(batch, blend) for blend in blend_alpha or [True])
            ):
                (row_indices, *_), stacks = zip(*variants)
                yield append_results(
                    passthrough.take(row_indices),
                    [to_arrow_column(values) for values in compute(*stacks)],
                )
            if null_rows := passthrough.filter(batch["samples"].is_null()):
                yield append_results(
                    null_rows, [pa.nulls(len(null_rows))] * len(result_fields)
                )

    return rasters.mapInArrow(
        process_batches, StructType([*rasters.drop("samples").schema, *result_schema])
    )
