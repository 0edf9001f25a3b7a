"""Gaussian naive Bayes evaluation on a batch of rows, vectorized over feature subsets."""

import math
from collections.abc import Mapping, Sequence

import numpy as np


def count_correct(
    values: np.ndarray,
    labels: np.ndarray,
    model: Mapping[int, np.ndarray],
    masks: Sequence[Sequence[int]],
) -> np.ndarray:
    """Count the correct predictions for each feature mask. Ties resolve to the smaller label.

    ``model`` maps each label to the row count, mean and variance of every feature. A feature is
    skipped where its value is not finite or its mean is missing for any label.
    """
    if not model:
        return np.zeros(len(masks))
    mask_matrix = np.zeros((values.shape[1], len(masks)))
    for mask_index, mask in enumerate(masks):
        mask_matrix[list(mask), mask_index] = 1
    classes = np.array(sorted(model))
    is_valid = np.isfinite(values) & np.all(
        [~np.isnan(mean) for _, mean, _ in model.values()], axis=0
    )
    total_count = sum(count[0] for count, _, _ in model.values())
    scores = []
    for count, mean, variance in map(model.get, classes):
        with np.errstate(over="ignore", invalid="ignore"):
            terms = np.where(
                is_valid, np.log(variance) + (values - mean) ** 2 / variance, 0
            )
        # Clip overflowed terms so they don't produce NaN scores for masks that exclude the feature.
        scores.append(
            math.log(count[0] / total_count) - np.fmin(terms, 1e300) @ mask_matrix / 2
        )
    return (classes[np.argmax(scores, axis=0)] == labels[:, None]).sum(axis=0)
