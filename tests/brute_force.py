"""Brute-force reference features and predictions, using full stencils, dense matrices and simple tree traversal."""

import base64
import json
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np

from tests.picture_files import read_samples

ANGLE_OFFSETS = {0: (0, 1), 45: (1, 1), 90: (1, 0), 135: (1, -1)}
RESPONSE_LABELS = dict.fromkeys(["1", "yes", "True"], "tumor") | dict.fromkeys(
    ["0", "no", "False"], "no_tumor"
)


def to_grayscale(
    samples: np.ndarray, blend: bool = True, full: int = 255
) -> np.ndarray:
    values = samples / full
    if values.shape[2] == 1:
        return values[:, :, 0]
    alpha = values[:, :, 3:] if values.shape[2] == 4 and blend else 1
    return (values[:, :, :3] * alpha + 1 - alpha) @ [0.2125, 0.7154, 0.0721]


def quantize_levels(image: np.ndarray, stretch: bool = True) -> np.ndarray:
    if stretch:
        is_constant = np.ptp(image) < 1e-9
        image = (
            np.full(image.shape, np.clip(image.min(), 0, 1))
            if is_constant
            else (image - image.min()) / np.ptp(image)
        )
    return np.rint(np.round(255 * image, 6)).astype(int)


def apply_stencil(image: np.ndarray, radius: int, kernel, pad_mode: str) -> np.ndarray:
    padded, (height, width) = np.pad(image, radius, pad_mode), image.shape
    offsets = product(range(-radius, radius + 1), repeat=2)
    return sum(
        kernel(dy, dx) * padded[radius + dy :, radius + dx :][:height, :width]
        for dy, dx in offsets
    )


def entropy(levels: np.ndarray) -> np.ndarray:
    disk = [
        (dy, dx) for dy, dx in product(range(-3, 4), repeat=2) if dy * dy + dx * dx <= 9
    ]
    level_at = dict(np.ndenumerate(levels.astype(object)))
    result = np.zeros(levels.shape)
    for y, x in level_at:
        counts = Counter(
            level_at[y + dy, x + dx] for dy, dx in disk if (y + dy, x + dx) in level_at
        )
        total = counts.total()
        result[y, x] = -sum(
            count / total * math.log2(count / total) for count in counts.values()
        )
    return result


def compute_filter_images(
    gray: np.ndarray, frequency: float = 0.6, stretch: bool = True
) -> dict[str, np.ndarray]:
    def gaussian_kernel(dy, dx):
        return (
            math.exp(-(dy * dy + dx * dx) / 2)
            / sum(math.exp(-k * k / 2) for k in range(-4, 5)) ** 2
        )

    def gradient_magnitude(smoothing):
        grad_x = apply_stencil(gray, 1, lambda dy, dx: dx * smoothing[dy + 1], "edge")
        grad_y = apply_stencil(gray, 1, lambda dy, dx: dy * smoothing[dx + 1], "edge")
        return np.sqrt((grad_x**2 + grad_y**2) / 2)

    def gabor_kernel(dy, dx):
        variance = (3 * math.sqrt(math.log(2) / 2) / (math.pi * frequency)) ** 2
        return np.exp(
            -(dy * dy + dx * dx) / (2 * variance) - 2j * math.pi * frequency * dx
        ) / (2 * math.pi * variance)

    gabor = apply_stencil(gray, {0.6: 3, 0.2: 9}[frequency], gabor_kernel, "symmetric")
    images = dict.fromkeys(["orig", "raw"], gray) | {
        "entropy": entropy(quantize_levels(gray, stretch)),
        "gaussian": apply_stencil(gray, 4, gaussian_kernel, "edge"),
        "sobel": gradient_magnitude([1 / 4, 1 / 2, 1 / 4]),
        "prewitt": gradient_magnitude([1 / 3] * 3),
        "gabor": abs(gabor),
        "gabor_real": gabor.real,
        "gabor_imag": gabor.imag,
    }
    if min(gray.shape) >= 2:
        grad_y, grad_x = np.gradient(
            apply_stencil(gray, 4, gaussian_kernel, "constant")
        )
        (yy, yx), xx = np.gradient(grad_y), np.gradient(grad_x)[1]
        images["hessian"] = np.linalg.eigvalsh(
            np.moveaxis([[yy, yx], [yx, xx]], (0, 1), (2, 3))
        )[:, :, 1]
    return images


def texture(levels: np.ndarray, prefix: str) -> dict[str, float]:
    (height, width), features = levels.shape, {}
    for angle, (dy, dx) in ANGLE_OFFSETS.items():
        y, x = np.indices(levels.shape).reshape(2, -1)
        in_bounds = (y + dy < height) & (x + dx >= 0) & (x + dx < width)
        reference = levels[y[in_bounds], x[in_bounds]]
        neighbour = levels[y[in_bounds] + dy, x[in_bounds] + dx]
        glcm = np.zeros((256, 256), int)
        np.add.at(
            glcm, (np.append(reference, neighbour), np.append(neighbour, reference)), 1
        )
        i, j = np.divmod(np.flatnonzero(glcm > 0), 256)
        p = glcm[i, j] / glcm.sum()
        mean = p @ i
        properties = {
            "contrast": p @ (i - j) ** 2,
            "dissimilarity": p @ abs(i - j),
            "homogeneity": p @ (1 / (1 + (i - j) ** 2)),
            "asm": p @ p,
            "energy": math.sqrt(p @ p),
            "correlation": (
                p @ ((i - mean) * (j - mean)) / (p @ (i - mean) ** 2)
                if len(set(i)) > 1
                else 1
            ),
        }
        features |= {
            f"{prefix}_{name}_{angle}": value for name, value in properties.items()
        }
    return features


def silver_features(samples: np.ndarray) -> dict[str, float]:
    images = compute_filter_images(to_grayscale(samples))
    names = ("orig", "entropy", "gaussian", "sobel", "gabor", "hessian", "prewitt")
    return {
        key: value
        for name in names
        for key, value in texture(quantize_levels(images[name]), name).items()
    }


def serving_features(samples: np.ndarray) -> dict[str, float]:
    gray = to_grayscale(samples, blend=False)
    images = compute_filter_images(gray, 0.2, stretch=False)
    features = texture(quantize_levels(gray, stretch=False), "gray_glcm")
    for name in ("entropy", "gaussian", "sobel", "prewitt", "gabor"):
        features |= {
            f"{name}_mean": images[name].mean(),
            f"{name}_std": images[name].std(),
        }
    return features


@cache
def file_features(content: bytes, serving: bool = False) -> dict[str, float] | str:
    """Return the features of an image file, or an error code if they cannot be extracted."""
    samples = read_samples(content)
    if samples is None:
        return "undecodable"
    if serving:
        return serving_features(samples)
    return silver_features(samples) if min(samples.shape[:2]) >= 2 else "too_small"


def predict_row(model: dict, inputs: list[float]) -> tuple[int, float]:
    if "trees" not in model:
        model["trees"] = defaultdict(dict)
        for node in model["nodes"]:
            model["trees"][node["tree_no"]][node["node_no"]] = node
    tree_probs = []
    for tree in model["trees"].values():
        node = tree[0]
        while node["leaf_share"] is None:
            node = tree[
                node[
                    (
                        "low_node"
                        if inputs[node["feature_no"]] <= node["threshold"]
                        else "high_node"
                    )
                ]
            ]
        tree_probs.append(node["leaf_share"])
    positive_prob = sum(tree_probs) / len(tree_probs)
    return (1, positive_prob) if positive_prob > 0.5 else (0, 1 - positive_prob)


def decode_request_body(body: str | None) -> bytes | str:
    """Return the image bytes in a request body, or an error code if the request is invalid."""
    try:
        request = json.loads(body or "")
    except ValueError:
        return "bad_json"
    if not isinstance(request, dict):
        return "bad_json"
    if not request.keys() & {"image_base64", "image_bytes"}:
        return "missing_key"
    value = request.get("image_base64", request.get("image_bytes"))
    encoded = re.sub("[^A-Za-z0-9+/=]", "", value) if isinstance(value, str) else "?"
    return (
        base64.b64decode(encoded)
        if len(encoded) % 4 == 0 and re.fullmatch("[^=]*={0,2}", encoded)
        else "bad_base64"
    )


def respond(
    content: bytes | str, model: dict, serving: bool
) -> tuple[str | None, float | None, str | None]:
    """Return the prediction, probability and error for the output of ``decode_request_body``."""
    features = content if isinstance(content, str) else file_features(content, serving)
    if isinstance(features, str):
        return None, None, features
    feature_names = (
        sorted(features)
        if model["selected_features"] is None
        else model["selected_features"]
    )
    if not set(feature_names) <= features.keys():
        return None, None, "missing_feature"
    class_index, probability = predict_row(
        model, [features[name] for name in feature_names]
    )
    class_name = model["class_names"][class_index]
    return RESPONSE_LABELS.get(class_name, class_name), probability, None
