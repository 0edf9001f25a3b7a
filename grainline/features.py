"""Feature profiles, which define the features extracted from an image and their column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

# Haralick gray-level co-occurrence matrix (GLCM) properties, in feature column order.
GLCM_PROPERTIES = (
    "contrast",
    "dissimilarity",
    "homogeneity",
    "asm",
    "energy",
    "correlation",
)
# The (dy, dx) offset to the neighbouring pixel at each angle; y increases downwards.
ANGLE_OFFSETS = {0: (0, 1), 45: (1, 1), 90: (1, 0), 135: (1, -1)}
ANGLES = tuple(ANGLE_OFFSETS)
MOMENTS = ("mean", "std")

# Luminance weights of red, green and blue.
LUMINANCE_WEIGHTS = (0.2125, 0.7154, 0.0721)
# Images with a value range below this are treated as constant and are not contrast-stretched.
FLAT_RANGE_TOLERANCE = 1e-9
MAX_GRAY_LEVEL = 255

# Gabor frequencies, in cycles per pixel.
TRAINING_GABOR_FREQUENCY = 0.6
SERVING_GABOR_FREQUENCY = 0.2


@dataclass(frozen=True)
class FeatureProfile:
    """Specification of the features to extract from filtered versions of an image.

    A feature vector holds the mean and standard deviation of each of ``moment_images``, followed by
    every GLCM property at every angle for each of ``texture_images``. The names ``orig``, ``raw``
    and ``gray`` all refer to the unfiltered image.
    """

    moment_images: tuple[str, ...] = ()
    texture_images: tuple[str, ...] = ()
    texture_prefix: str = "{image}"
    min_side: int = 2
    stretch: bool = True
    blend_alpha: bool = True
    gabor_frequency: float = TRAINING_GABOR_FREQUENCY

    def moment_names(self, image: str) -> list[str]:
        return [f"{image}_{moment}" for moment in MOMENTS]

    def texture_names(self, image: str) -> list[str]:
        prefix = self.texture_prefix.format(image=image)
        return [
            f"{prefix}_{prop}_{angle}" for prop in GLCM_PROPERTIES for angle in ANGLES
        ]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        groups = [
            *map(self.moment_names, self.moment_images),
            *map(self.texture_names, self.texture_images),
        ]
        return [name for group in groups for name in group]

    def narrowed_to(self, names: Iterable[str]) -> FeatureProfile:
        """Return a copy of this profile with only the filtered images needed to compute ``names``."""
        required_names = set(names)
        return replace(
            self,
            moment_images=tuple(
                i
                for i in self.moment_images
                if required_names & set(self.moment_names(i))
            ),
            texture_images=tuple(
                i
                for i in self.texture_images
                if required_names & set(self.texture_names(i))
            ),
        )


SILVER_PROFILE = FeatureProfile(
    texture_images=(
        "orig",
        "entropy",
        "gaussian",
        "sobel",
        "gabor",
        "hessian",
        "prewitt",
    )
)

SERVING_PROFILE = FeatureProfile(
    moment_images=("entropy", "gaussian", "sobel", "prewitt", "gabor"),
    texture_images=("gray",),
    texture_prefix="{image}_glcm",
    min_side=1,
    stretch=False,
    blend_alpha=False,
    gabor_frequency=SERVING_GABOR_FREQUENCY,
)

STORE_IMAGES = (
    "raw",
    "entropy",
    "gaussian",
    "sobel",
    "prewitt",
    "gabor_real",
    "gabor_imag",
    "hessian",
)
# The feature store holds these features averaged over the angles.
STORE_PROFILE = FeatureProfile(moment_images=STORE_IMAGES, texture_images=STORE_IMAGES)

SILVER_FEATURES = SILVER_PROFILE.names
SERVING_FEATURES = SERVING_PROFILE.names
STORE_FEATURES = [
    f"{image}{property_suffix}_{moment}"
    for image in STORE_IMAGES
    for property_suffix in ("", *(f"_glcm_{prop}" for prop in GLCM_PROPERTIES))
    for moment in MOMENTS
]
