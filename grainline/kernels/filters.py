"""Spatial filters for stacks of same-sized grayscale images with shape (image, y, x)."""

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np

from grainline.features import FLAT_RANGE_TOLERANCE, LUMINANCE_WEIGHTS, MAX_GRAY_LEVEL

Y, X = 1, 2
# Maps each border mode to the equivalent ``np.pad`` mode.
BORDER_PAD_MODES = {"replicate": "edge", "mirror": "symmetric", "zero": "constant"}
SOBEL_SMOOTHING = (1 / 4, 1 / 2, 1 / 4)
PREWITT_SMOOTHING = (1 / 3, 1 / 3, 1 / 3)
GAUSSIAN_RADIUS = 4
ENTROPY_RADIUS = 3
# Pixels per block, sized so that their neighbourhoods fit in the CPU cache.
_ENTROPY_BLOCK_SIZE = 1 << 15


def to_gray(
    samples: np.ndarray, max_sample: int, blend_alpha: bool = True
) -> np.ndarray:
    """Convert channels-last gray, RGB or RGBA samples to grayscale values in [0, 1]."""
    channels = np.ascontiguousarray(np.moveaxis(samples, -1, 0)) / max_sample
    if len(channels) == 1:
        return channels[0]
    rgb = (
        channels[:3] * channels[3] + 1 - channels[3]
        if len(channels) == 4 and blend_alpha
        else channels[:3]
    )
    return sum(weight * channel for weight, channel in zip(LUMINANCE_WEIGHTS, rgb))


def quantize_gray_levels(
    stack: np.ndarray, value_range: tuple[float, float] | None = None
) -> np.ndarray:
    """Rescale ``value_range`` (default: each image's min and max) and quantize to 256 gray levels."""
    low, high = value_range or (
        stack.min((Y, X), keepdims=True),
        stack.max((Y, X), keepdims=True),
    )
    is_flat = high - low < FLAT_RANGE_TOLERANCE
    normalized = (stack - low) / np.where(is_flat, np.inf, high - low) + np.where(
        is_flat, np.clip(low, 0, 1), 0
    )
    # Round to six decimals first so that floating-point noise doesn't affect tie-breaking at .5.
    return np.rint(np.round(MAX_GRAY_LEVEL * normalized, 6)).astype(np.uint8)


def correlate_1d(
    stack: np.ndarray, weights: Sequence[float], axis: int, border: str
) -> np.ndarray:
    """Cross-correlate along one axis with a kernel centred on each pixel."""
    pad_width = [
        (len(weights) // 2,) * 2 if dim == axis else (0, 0) for dim in range(3)
    ]
    padded = np.pad(stack, pad_width, BORDER_PAD_MODES[border]).swapaxes(0, axis)
    total = weights[0] * padded[: stack.shape[axis]]
    for start, weight in enumerate(weights[1:], 1):
        if weight:
            total += weight * padded[start : start + stack.shape[axis]]
    return total.swapaxes(0, axis)


def apply_separable_filter(
    stack: np.ndarray, kernel_x: Sequence[float], kernel_y: Sequence[float], border: str
) -> np.ndarray:
    return correlate_1d(correlate_1d(stack, kernel_y, Y, border), kernel_x, X, border)


def gaussian(stack: np.ndarray, border: str = "replicate") -> np.ndarray:
    """Apply a Gaussian blur with sigma 1."""
    kernel = np.exp(-(np.arange(-GAUSSIAN_RADIUS, GAUSSIAN_RADIUS + 1) ** 2) / 2)
    return apply_separable_filter(
        stack, kernel / kernel.sum(), kernel / kernel.sum(), border
    )


def edge_magnitude(stack: np.ndarray, smoothing: Sequence[float]) -> np.ndarray:
    """Return the root mean square of the horizontal and vertical gradients."""
    grad_x = apply_separable_filter(stack, (-1, 0, 1), smoothing, "replicate")
    grad_y = apply_separable_filter(stack, smoothing, (-1, 0, 1), "replicate")
    return np.sqrt((grad_x * grad_x + grad_y * grad_y) / 2)


def _gabor_sigma(frequency: float) -> float:
    """Return the sigma of the Gaussian envelope for a bandwidth of one octave."""
    return 3 * math.sqrt(math.log(2) / 2) / (math.pi * frequency)


def gabor_radius(frequency: float) -> int:
    return math.ceil(3 * _gabor_sigma(frequency))


def gabor(
    stack: np.ndarray, frequency: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convolve with a horizontal Gabor kernel and return the real part, imaginary part and magnitude."""
    sigma = _gabor_sigma(frequency)
    radius = gabor_radius(frequency)
    offsets = np.arange(-radius, radius + 1)
    envelope = np.exp(-(offsets**2) / (2 * sigma**2))
    kernel = envelope * np.exp(-2j * np.pi * frequency * offsets)
    smoothed = correlate_1d(stack, envelope / (2 * np.pi * sigma**2), Y, "mirror")
    real = correlate_1d(smoothed, kernel.real, X, "mirror")
    imaginary = correlate_1d(smoothed, kernel.imag, X, "mirror")
    return real, imaginary, np.sqrt(real * real + imaginary * imaginary)


def hessian(stack: np.ndarray) -> np.ndarray:
    """Return the larger eigenvalue of the Hessian at sigma 1. Height and width must both be at least 2."""
    grad_y, grad_x = np.gradient(gaussian(stack, "zero"), axis=(Y, X))
    yy, yx = np.gradient(grad_y, axis=(Y, X))
    xx = np.gradient(grad_x, axis=X)
    return (yy + xx + np.sqrt(4 * yx * yx + (yy - xx) ** 2)) / 2


def entropy(levels: np.ndarray) -> np.ndarray:
    """Compute the local entropy in bits over a disk around each pixel, clipped at the image border."""
    radius, (_, height, width) = ENTROPY_RADIUS, levels.shape
    # Flatten with -1 padding between rows and images, so the disk has the same 1-D offsets for every pixel.
    padded = np.pad(
        levels.astype(np.int16), [(0, 0), (0, radius), (0, radius)], constant_values=-1
    )
    deltas = range(-radius, radius + 1)
    stride = width + radius
    offsets = [
        (radius + dy) * stride + dx
        for dy in deltas
        for dx in deltas
        if dy * dy + dx * dx <= radius * radius
    ]
    pixels = np.pad(padded.ravel(), radius * stride, constant_values=-1)
    blocks = [
        pixels[start : start + _ENTROPY_BLOCK_SIZE + offsets[-1]]
        for start in range(0, padded.size, _ENTROPY_BLOCK_SIZE)
    ]
    return np.concatenate([_disk_entropy(block, offsets) for block in blocks]).reshape(
        padded.shape
    )[:, :height, :width]


def _disk_entropy(pixels: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Compute each disk's entropy as log2(n) - log2(prod c(k)) / n, where c(k) of its n pixels equal the k-th."""
    length = len(pixels) - offsets[-1]
    is_valid = pixels >= 0
    matches_at_lag = cache(
        lambda lag: (
            (pixels[: len(pixels) - lag] == pixels[lag:]) & is_valid[lag:]
        ).view(np.uint8)
    )
    counts = list(np.ones((len(offsets), length), np.uint8))
    for (first_offset, first_count), (second_offset, second_count) in combinations(
        zip(sorted(offsets), counts), 2
    ):
        matches = matches_at_lag(second_offset - first_offset)[
            first_offset : first_offset + length
        ]
        first_count += matches
        second_count += matches
    num_valid = np.maximum(
        sum(is_valid[offset : offset + length].view(np.uint8) for offset in offsets), 1
    ).astype(float)
    return np.maximum(
        np.log2(num_valid) - np.log2(np.prod(counts, axis=0, dtype=float)) / num_valid,
        0,
    )
