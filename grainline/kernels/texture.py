"""Gray-level co-occurrence matrix (GLCM) texture features and moments for stacks of filtered images."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from grainline.features import (
    ANGLE_OFFSETS,
    MAX_GRAY_LEVEL,
    GLCM_PROPERTIES,
    FeatureProfile,
)
from grainline.kernels import filters

GRAY_IMAGES = ("orig", "raw", "gray")
# At or above this many pixel pairs per image, filling a dense matrix is cheaper than sorting the pairs.
_DENSE_PAIRS_THRESHOLD = 1 << 14


class GlcmCells(NamedTuple):
    """The non-zero cells in the upper triangle of each image's GLCM, ordered by image."""

    picture: np.ndarray
    low: np.ndarray
    high: np.ndarray
    pairs: np.ndarray


class GlcmAccumulator:
    """Accumulates the upper triangle of an image's GLCM from partial counts."""

    def __init__(self):
        self.pairs = np.zeros((MAX_GRAY_LEVEL + 1, MAX_GRAY_LEVEL + 1), np.int64)

    def add(self, low: np.ndarray, high: np.ndarray, pairs: np.ndarray) -> None:
        """Add partial counts. Each (low, high) cell must appear at most once per call."""
        self.pairs[low, high] += pairs

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``low``, ``high`` and ``pairs`` for the non-zero cells."""
        low, high = self.pairs.nonzero()
        return low, high, self.pairs[low, high]


class FilterBank:
    """Computes filtered versions of an image stack. Pass ``gray_range`` when the stack is a tile of a larger image."""

    def __init__(
        self,
        gray: np.ndarray,
        profile: FeatureProfile,
        gray_range: tuple[float, float] | None = None,
    ):
        self.gray = gray
        self.profile = profile
        self.gray_range = gray_range

    def levels(
        self, image: np.ndarray, value_range: tuple[float, float] | None = None
    ) -> np.ndarray:
        return filters.quantize_gray_levels(
            image, value_range if self.profile.stretch else (0.0, 1.0)
        )

    @cached_property
    def _gabor(self) -> dict[str, np.ndarray]:
        responses = filters.gabor(self.gray, self.profile.gabor_frequency)
        return dict(zip(("gabor_real", "gabor_imag", "gabor"), responses))

    def image(self, name: str) -> np.ndarray:
        match name:
            case "entropy":
                return filters.entropy(self.levels(self.gray, self.gray_range))
            case "gaussian":
                return filters.gaussian(self.gray)
            case "sobel":
                return filters.edge_magnitude(self.gray, filters.SOBEL_SMOOTHING)
            case "prewitt":
                return filters.edge_magnitude(self.gray, filters.PREWITT_SMOOTHING)
            case "hessian":
                return filters.hessian(self.gray)
        return self.gray if name in GRAY_IMAGES else self._gabor[name]


def count_cooccurrences(levels: np.ndarray, dy: int, dx: int) -> GlcmCells:
    """Count pixel pairs at offset (dy, dx), grouped by image and unordered pair of gray levels."""
    num_images, height, width = levels.shape
    reference = levels[:, : height - dy, max(-dx, 0) : width - max(dx, 0)].reshape(
        num_images, -1
    )
    neighbour = levels[:, dy:, max(dx, 0) : width - max(-dx, 0)].reshape(num_images, -1)
    image_indices = np.arange(
        num_images, dtype=np.int32 if num_images <= 1 << 15 else np.int64
    )[:, None]
    keys = (
        image_indices << 16
        | np.minimum(reference, neighbour).astype(np.uint16) << 8
        | np.maximum(reference, neighbour)
    )
    if keys.shape[1] < _DENSE_PAIRS_THRESHOLD:
        cell_keys, pair_counts = _run_length_encode(np.sort(keys, axis=1).ravel())
    else:
        dense_counts = np.bincount(keys.ravel())
        cell_keys = np.flatnonzero(dense_counts > 0)
        pair_counts = dense_counts[cell_keys]
    return GlcmCells(
        cell_keys >> 16, cell_keys >> 8 & 255, cell_keys & 255, pair_counts
    )


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def _compute_glcm_properties(cells: GlcmCells, num_images: int) -> np.ndarray:
    """Compute the properties of each image's symmetric GLCM. All images must have the same number of pairs."""
    if len(cells.pairs) == 0:
        return np.tile(
            [float(name == "correlation") for name in GLCM_PROPERTIES], (num_images, 1)
        )
    image_starts = cells.picture.searchsorted(
        np.arange(num_images, dtype=cells.picture.dtype)
    )
    pair_counts = cells.pairs.astype(float)
    pairs_per_image = cells.pairs.sum() // num_images

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * pair_counts, image_starts) / pairs_per_image

    level_diff = (cells.high - cells.low).astype(float)
    level_sum = (cells.high + cells.low).astype(float)
    squared_diff = level_diff * level_diff
    contrast = weighted_mean(squared_diff)
    # Off-diagonal counts are split between two symmetric cells.
    asm = weighted_mean(cells.pairs << (level_diff == 0)) / (2 * pairs_per_image)
    # The gray-level variance equals (contrast + variance of the pair sums) / 4.
    level_sum -= weighted_mean(level_sum).repeat(
        np.diff(image_starts, append=len(pair_counts))
    )
    scaled_variance = weighted_mean(level_sum * level_sum) + contrast
    correlation = 1 - 2 * contrast / np.where(scaled_variance > 0, scaled_variance, 1)
    return np.array(
        [
            contrast,
            weighted_mean(level_diff),
            weighted_mean(1 / (1 + squared_diff)),
            asm,
            np.sqrt(asm),
            correlation,
        ]
    ).T


def texture(levels: np.ndarray) -> np.ndarray:
    """Compute every GLCM property at every angle. The result has shape (num_images, 24)."""
    by_angle = [
        _compute_glcm_properties(count_cooccurrences(levels, dy, dx), len(levels))
        for dy, dx in ANGLE_OFFSETS.values()
    ]
    return np.stack(by_angle, axis=2).reshape(len(levels), -1)


def compute_feature_vectors(gray: np.ndarray, profile: FeatureProfile) -> np.ndarray:
    """Compute the profile's feature vector for each image, applying one filter at a time to limit memory use."""
    filter_bank = FilterBank(gray, profile)
    moments = dict.fromkeys(profile.moment_images)
    textures = dict.fromkeys(profile.texture_images)
    for name in moments | textures:
        image = filter_bank.image(name)
        if name in moments:
            pixels = np.ascontiguousarray(image).reshape(len(gray), -1)
            moments[name] = np.stack([pixels.mean(axis=1), pixels.std(axis=1)], axis=1)
        if name in textures:
            textures[name] = texture(filter_bank.levels(image))
    return np.hstack([np.empty((len(gray), 0)), *moments.values(), *textures.values()])
