"""Batch evaluation of cross-validated accuracy for a population of feature subsets."""

import io
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from grainline.functions.numbers import finite_or_null
from grainline.functions.vectors import array_sql
from grainline.kernels.arrays import to_numpy_matrix
from grainline.kernels.bayes import count_correct
from grainline.kernels.trees import assign_bins, grow_forest, quantile_edges
from grainline.kernels.votes import majority_votes
from grainline.operators.forests import (
    CROSS_VALIDATION_TREES,
    MAX_DEPTH,
    MAX_FIT_ROWS,
    NUM_BINS,
    sample_training_rows,
    fill_missing_features,
)
from grainline.operators.masks import Mask
from grainline.operators.partitioning import checkpointed, collect_at_most, cores
from grainline.operators.splits import (
    DRAW,
    MAX_LABELS,
    NUM_FOLDS,
    SEED,
    stratified_folds,
)
from grainline.sources.tables import create_local_df

# Maximum size of the serialized forests loaded by one task. Larger generations are scored in multiple groups.
MAX_GROUP_BYTES = 64 << 20
# Target size of the binned validation data loaded by one task. Larger folds are split into multiple blocks.
BLOCK_BYTES = 32 << 20
VARIANCE_FLOOR = 1e-9

_FOLD_COUNTS_SCHEMA = "mask_no bigint, fold bigint, num_rows bigint, num_correct bigint"


class FitnessEvaluator(Protocol):
    def fold_hits(self, masks: Sequence[Mask]) -> DataFrame:
        """Return partial ``num_rows`` and ``num_correct`` counts by ``mask_no`` (index in ``masks``) and ``fold``."""


def _to_fold_counts_batch(
    fold_counts: Sequence[tuple[int, int, int, int]],
) -> pa.RecordBatch:
    columns = np.array(fold_counts, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        list(columns), names=["mask_no", "fold", "num_rows", "num_correct"]
    )


class BayesFitness:
    """Gaussian naive Bayes evaluator that assigns folds by hashing ``image_id``.

    Class statistics are independent of the feature subset, so they are aggregated once. A subset's score
    is a sum of per-feature terms, so one matrix multiplication per batch scores all subsets.
    """

    def __init__(self, examples_df: DataFrame, num_features: int):
        fold = (
            F.conv(F.substring(F.md5("image_id"), 1, 8), 16, 10).cast("bigint")
            % NUM_FOLDS
        )
        self.rows = examples_df.select(
            "label", fold.alias("fold"), F.col("features").cast("array<double>")
        )
        validation_folds = F.array_remove(
            F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
        )
        value = finite_or_null(F.col("value"))
        stats_df = (
            self.rows.select(
                "label", "features", F.explode(validation_folds).alias("fold")
            )
            .select(
                "fold", "label", F.posexplode("features").alias("position", "value")
            )
            .groupBy("fold", "label", "position")
            .agg(F.count("*"), F.avg(value), F.var_pop(value) + VARIANCE_FLOOR)
        )
        # Training row count, mean and variance of each feature, keyed by validation fold and label.
        self.models: dict[int, dict[int, np.ndarray]] = {
            fold: {} for fold in range(NUM_FOLDS)
        }
        for row in collect_at_most(
            stats_df, NUM_FOLDS * MAX_LABELS * num_features, "class statistics"
        ):
            self.models[row.fold].setdefault(row.label, np.empty((3, num_features)))[
                :, row.position
            ] = row[3:]

    def fold_hits(self, masks: Sequence[Mask]) -> DataFrame:
        models = self.models

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = to_numpy_matrix(batch["features"], len(batch["features"][0]))
                labels = batch["label"].to_numpy()
                folds = batch["fold"].to_numpy()
                for fold in np.unique(folds):
                    in_fold = folds == fold
                    correct = count_correct(
                        values[in_fold], labels[in_fold], models[fold], masks
                    )
                    yield _to_fold_counts_batch(
                        [
                            (i, fold, in_fold.sum(), count)
                            for i, count in enumerate(correct)
                        ]
                    )

        return self.rows.mapInArrow(score_batches, _FOLD_COUNTS_SCHEMA)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.savez(stream, *arrays)
    return stream.getvalue()


def _deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(payload)).values())


def _build_binned_blocks(
    df: DataFrame, edges: Mapping[int, np.ndarray], num_blocks: int
) -> DataFrame:
    """Bin rows using their ``fold``'s edges, serialize each batch into ``packed`` and assign it to a ``block``."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = to_numpy_matrix(batch["features"], len(batch["features"][0]))
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                in_fold = folds == fold
                payload = _serialize_arrays(
                    assign_bins(values[in_fold], edges[fold]), labels[in_fold]
                )
                yield pa.record_batch(
                    {"fold": pa.array([fold], pa.int32()), "packed": [payload]}
                )

    block_id = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(num_blocks))
    return df.mapInArrow(bin_batches, "fold int, packed binary").withColumn(
        "block", block_id
    )


def _replicate_rows(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
    """Replicate each row ``num_copies`` times, with the zero-based copy index in ``index_col``."""
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


class ForestFitness:
    """Random forest evaluator on stratified folds, with the same training rules and sampling as ``fit_forest``.

    A search trains about a thousand forests, and MLlib needs dozens of stages for each. Instead, each fold's
    training sample (at most ``max_fit_rows`` rows) is binned and checkpointed once, and a single job trains all
    forests of a generation from those samples. The validation rows are also binned and checkpointed once. Scoring
    cogroups validation blocks with the checkpointed forests of their fold and returns only the counts.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        num_features: int,
        num_trees: int = CROSS_VALIDATION_TREES,
        seed: int = SEED,
        max_fit_rows: int = MAX_FIT_ROWS,
    ):
        self.spark = examples_df.sparkSession
        self.num_trees = num_trees
        self.seed = seed
        folds = stratified_folds(examples_df, seed=seed)
        self.num_rows = sum(folds.sizes)
        self.rows = checkpointed(
            folds.rows.select(
                "label", "fold", fill_missing_features().alias("features")
            ),
            "folds",
        )
        counts = [Counter(label_counts) for label_counts in folds.counts]

        def build_training_sample(fold: int) -> DataFrame:
            train_df = self.rows.filter(F.col("fold") != fold)
            train_counts = sum(counts, Counter()) - counts[fold]
            return sample_training_rows(
                train_df, train_counts, max_fit_rows, seed
            ).withColumn("fold", F.lit(fold))

        def bin_sample(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([(DRAW, "ascending"), ("label", "ascending")])
            values = to_numpy_matrix(sample["features"].combine_chunks(), num_features)
            edges = quantile_edges(values, NUM_BINS)
            payload = _serialize_arrays(
                assign_bins(values, edges), sample["label"].to_numpy()
            )
            return pa.table(
                {
                    "fold": sample["fold"][:1],
                    "sample": [payload],
                    "edges": [_serialize_arrays(edges)],
                }
            )

        sample_dfs = [
            build_training_sample(fold)
            for fold, size in enumerate(folds.sizes)
            if 0 < size < self.num_rows
        ]
        self.samples = None
        if sample_dfs:
            by_fold = reduce(DataFrame.union, sample_dfs).groupBy("fold")
            binned_df = checkpointed(
                by_fold.applyInArrow(
                    bin_sample, "fold int, sample binary, edges binary"
                ),
                "fit-samples",
            )
            edge_rows = collect_at_most(
                binned_df.select("fold", "edges"), NUM_FOLDS, "sets of bin edges"
            )
            edges = {row.fold: _deserialize_arrays(row.edges)[0] for row in edge_rows}
            self.samples = binned_df.drop("edges")
            # A binned row takes one byte per feature plus up to eight bytes for the label.
            self.num_blocks = math.ceil(
                max(folds.sizes) * (num_features + 8) / BLOCK_BYTES
            )
            self.blocks = checkpointed(
                _build_binned_blocks(self.rows, edges, self.num_blocks),
                "held-out-blocks",
            )

    def fold_hits(self, masks: Sequence[Mask]) -> DataFrame:
        if not masks or self.samples is None:
            return create_local_df(self.spark, [], _FOLD_COUNTS_SCHEMA)
        return self._score(self._grow(masks), len(masks))

    def _grow(self, masks: Sequence[Mask]) -> DataFrame:
        """Train and checkpoint a ``forest`` per ``mask_no`` and ``fold``. Nodes index the full feature vector."""
        num_trees, seed = self.num_trees, self.seed

        def train_forests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trial in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                fold, sample, mask_no = (
                    trial[name][0].as_py() for name in ("fold", "sample", "mask_no")
                )
                (bins, labels), mask = _deserialize_arrays(sample), np.array(
                    masks[mask_no], np.int32
                )
                rng = np.random.default_rng([seed, fold])
                roots, feature, *rest = grow_forest(
                    bins[:, mask], labels, num_trees, MAX_DEPTH, rng
                )
                forest = _serialize_arrays(
                    roots, np.where(feature < 0, feature, mask[feature]), *rest
                )
                yield trial.drop_columns("sample").append_column(
                    "forest", pa.array([forest])
                )

        trials_df = _replicate_rows(self.samples, "mask_no", len(masks))
        trial_no = F.col("mask_no") * NUM_FOLDS + F.col("fold")
        partitioned_df = trials_df.repartitionById(
            min(NUM_FOLDS * len(masks), cores(trials_df)), trial_no
        )
        return checkpointed(
            partitioned_df.mapInArrow(
                train_forests, "fold int, mask_no int, forest binary"
            ),
            "forests",
        )

    def _score(self, forests_df: DataFrame, num_masks: int) -> DataFrame:
        """Count the rows and correct predictions for each forest on each validation block of its fold."""

        def score_block(block: pa.Table, group: pa.Table) -> pa.Table:
            fold_counts = []
            if len(block):
                bins, labels = map(
                    np.concatenate,
                    zip(
                        *(_deserialize_arrays(blob.as_py()) for blob in block["packed"])
                    ),
                )
                votes = majority_votes(
                    bins,
                    [_deserialize_arrays(blob.as_py()) for blob in group["forest"]],
                )
                for mask_no, fold, predicted in zip(
                    group["mask_no"].to_pylist(), group["fold"].to_pylist(), votes
                ):
                    fold_counts.append(
                        (mask_no, fold, len(labels), np.sum(predicted == labels))
                    )
            return pa.Table.from_batches([_to_fold_counts_batch(fold_counts)])

        max_forest_bytes = forests_df.agg(F.max(F.octet_length("forest"))).first()[0]
        min_groups = math.ceil(num_masks / max(1, MAX_GROUP_BYTES // max_forest_bytes))
        total_blocks = NUM_FOLDS * self.num_blocks
        # Add groups when there are too few blocks to use all cores.
        num_groups = min(num_masks, max(min_groups, cores(forests_df) // total_blocks))

        def group_by_task(df: DataFrame) -> GroupedData:
            # Assign partition IDs explicitly: hash partitioning would distribute so few keys unevenly.
            task_id = (
                F.col("group") * self.num_blocks + F.col("block")
            ) * NUM_FOLDS + F.col("fold")
            return (
                df.withColumn("task", task_id)
                .repartitionById(num_groups * total_blocks, "task")
                .groupBy("task")
            )

        blocks_df = _replicate_rows(self.blocks, "group", num_groups)
        groups_df = _replicate_rows(
            forests_df.withColumn("group", F.col("mask_no") % num_groups),
            "block",
            self.num_blocks,
        )
        return (
            group_by_task(blocks_df)
            .cogroup(group_by_task(groups_df))
            .applyInArrow(score_block, _FOLD_COUNTS_SCHEMA)
        )


def score_masks(evaluator: FitnessEvaluator, masks: Sequence[Mask]) -> DataFrame:
    """Return ``num_correct`` and ``fitness`` (mean accuracy over non-empty folds) for each ``mask_no``."""
    accuracies_sql = array_sql(
        f"sum(num_correct) FILTER (WHERE fold = {fold}) / sum(num_rows) FILTER (WHERE fold = {fold})"
        for fold in range(NUM_FOLDS)
    )
    totals_df = (
        evaluator.fold_hits(masks)
        .groupBy("mask_no")
        .agg(
            F.sum("num_correct").alias("num_correct"),
            F.array_compact(F.expr(accuracies_sql)).alias("accuracies"),
        )
    )
    # Sum in a fixed order so that floating-point rounding, and therefore ties, are reproducible across runs.
    mean_sql = "aggregate(accuracies, 0D, (total, accuracy) -> total + accuracy) / size(accuracies)"
    return totals_df.selectExpr("mask_no", "num_correct", f"{mean_sql} AS fitness")


def score_population(
    evaluator: FitnessEvaluator, population: Mapping[int, Mask]
) -> DataFrame:
    """Return ``num_features``, ``num_correct`` and ``fitness`` for each ``mask_id``. An empty mask scores 0."""
    distinct_masks = sorted(set(population.values()) - {()})
    index_by_mask = {mask: mask_no for mask_no, mask in enumerate(distinct_masks)}
    scores_df = score_masks(evaluator, distinct_masks)
    population_df = create_local_df(
        scores_df.sparkSession,
        (
            (mask_id, index_by_mask.get(mask), len(mask))
            for mask_id, mask in population.items()
        ),
        "mask_id bigint, mask_no bigint, num_features int",
    )
    return population_df.join(scores_df, "mask_no", "left").drop("mask_no").fillna(0)
