"""Split a feature table into train and test sets."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from grainline.operators.partitioning import cached
from grainline.operators.splits import FINGERPRINT, SEED, Split, stratified_split
from grainline.sources.feature_files import read_features
from grainline.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def _require_two_rows_per_label(split: Split) -> None:
    if rare_labels := [
        label
        for label, num_train in split.kept_counts.items()
        if num_train + split.held_counts[label] < 2
    ]:
        raise ValueError(
            f"a stratified split needs two rows of each label, but has one of {rare_labels}"
        )


def write_split(
    spark: SparkSession,
    features: DataFrame | str,
    train_path: str,
    test_path: str,
    seed: int = SEED,
) -> dict:
    """Write an exact stratified 80/20 split with all input columns. Returns row counts and elapsed seconds."""
    start_time = time.perf_counter()
    split = stratified_split(read_features(spark, features), seed=seed)
    _require_two_rows_per_label(split)
    with cached(split.rows):
        VersionedTable(spark, train_path).replace(split.kept.drop(FINGERPRINT))
        VersionedTable(spark, test_path).replace(split.held.drop(FINGERPRINT))
    report = {
        "num_rows_total": split.num_kept + split.num_held,
        "num_rows_train": split.num_kept,
        "num_rows_test": split.num_held,
        "labels": [
            {
                "label": label,
                "num_rows": split.kept_counts[label] + num_test,
                "num_rows_test": num_test,
            }
            for label, num_test in split.held_counts.items()
        ],
        "split_time_seconds": time.perf_counter() - start_time,
    }
    logger.info("split finished: %s", report)
    return report
