"""Image filters for valid rasters. Each operator replaces ``samples`` with arrays of pixel values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from grainline.features import SILVER_PROFILE
from grainline.kernels import filters
from grainline.kernels.texture import FilterBank
from grainline.operators.stacks import map_image_stacks

GABOR_PARTS = ("real", "imag", "magnitude")


def _array_fields_ddl(names: Sequence[str], element_type: str = "double") -> str:
    return ", ".join(f"{name} array<{element_type}>" for name in names)


def apply_filters(rasters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a column for each named standard filter. ``hessian`` requires images of at least 2x2 pixels."""

    def compute(stack):
        return list(map(FilterBank(stack, SILVER_PROFILE).image, names))

    return map_image_stacks(rasters, compute, _array_fields_ddl(names))


def apply_quantized_filters(rasters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Like ``apply_filters``, but min-max scale each filtered image to 256 levels."""

    def compute(stack):
        bank = FilterBank(stack, SILVER_PROFILE)
        return [bank.levels(bank.image(name)) for name in names]

    return map_image_stacks(rasters, compute, _array_fields_ddl(names, "int"))


def apply_gabor_filters(
    rasters: DataFrame, frequencies: Mapping[str, float]
) -> DataFrame:
    """Add ``real_{tag}``, ``imag_{tag}`` and ``magnitude_{tag}`` columns for each tagged frequency."""

    def compute(stack):
        return [
            part
            for frequency in frequencies.values()
            for part in filters.gabor(stack, frequency)
        ]

    names = [f"{part}_{tag}" for tag in frequencies for part in GABOR_PARTS]
    return map_image_stacks(rasters, compute, _array_fields_ddl(names))


def apply_stencil(
    rasters: DataFrame,
    x_weights: Sequence[float],
    y_weights: Sequence[float],
    border_modes: Mapping[str, str],
) -> DataFrame:
    """Apply a separable filter centred on each pixel, with weights listed left to right and top to bottom.

    ``border_modes`` maps each output column to a padding mode: ``replicate`` (the nearest
    pixel), ``mirror`` (the image reflected, including the edge pixel) or ``zero``.
    """
    if len(x_weights) % 2 == 0 or len(y_weights) % 2 == 0:
        raise ValueError("a stencil needs an odd number of weights in both directions")
    if unknown_modes := set(border_modes.values()) - set(filters.BORDER_PAD_MODES):
        raise ValueError(f"unknown border rules: {sorted(unknown_modes)}")

    def compute(stack):
        return [
            filters.apply_separable_filter(stack, x_weights, y_weights, mode)
            for mode in border_modes.values()
        ]

    return map_image_stacks(rasters, compute, _array_fields_ddl(list(border_modes)))
