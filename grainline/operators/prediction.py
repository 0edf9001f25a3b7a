"""Apply stored forests to feature rows. The model is broadcast, so the input is never shuffled."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions.numbers import safe_divide
from grainline.functions.vectors import assemble_vector
from grainline.kernels.arrays import to_numpy_matrix
from grainline.kernels.trees import sum_leaf_shares
from grainline.operators.forests import with_prediction
from grainline.operators.partitioning import checkpointed, collect_at_most
from grainline.sources.models import StoredModel

# Maximum nodes per broadcast (about 150 MiB). Larger forests are applied in multiple passes.
MAX_BROADCAST_NODES = 4_000_000
MAX_TREES = 100_000


def _broadcast_forest(nodes_df: DataFrame) -> tuple[Broadcast, int]:
    """Broadcast complete trees as flat arrays for traversal. Return the broadcast variable and the tree count."""
    table = nodes_df.toArrow().sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )
    columns = {
        name: table[name].fill_null(-1).to_numpy() for name in table.column_names
    }
    is_internal = table["leaf_share"].is_null().to_numpy()
    tree_prefix = columns["tree_no"].astype(np.int64) << 32
    node_ids = tree_prefix + columns["node_no"]
    child_ids = np.stack(
        [tree_prefix + columns["low_node"], tree_prefix + columns["high_node"]], axis=1
    )
    roots = np.flatnonzero(columns["node_no"] == 0)
    splits_valid = (
        np.isin(child_ids[is_internal], node_ids).all()
        and (columns["feature_no"][is_internal] >= 0).all()
    )
    if not (splits_valid and 0 < len(roots) == len(np.unique(tree_prefix))):
        raise ValueError("the model has no trees, or nodes of its trees are missing")
    feature = np.where(is_internal, columns["feature_no"], -1)
    children = np.searchsorted(node_ids, child_ids)
    arrays = roots, feature, columns["threshold"], children, columns["leaf_share"]
    return nodes_df.sparkSession.sparkContext.broadcast(arrays), len(roots)


def _make_leaf_probability_sum_udf(
    trees: Broadcast, num_inputs: int
) -> Callable[[Column], Column]:
    @F.arrow_udf("double")
    def sum_leaf_probabilities(vectors: pa.Array) -> pa.Array:
        is_complete = vectors.is_valid().to_numpy(zero_copy_only=False)
        inputs = to_numpy_matrix(vectors.drop_null(), num_inputs)
        is_complete[is_complete] = is_finite = np.isfinite(inputs).all(axis=1)
        sums = np.zeros(len(vectors))
        sums[is_complete] = sum_leaf_shares(inputs[is_finite], *trees.value)
        return pa.array(sums, mask=~is_complete)

    return sum_leaf_probabilities


class Predictor:
    """Applies a stored model. Instances can be reused across DataFrames and micro-batches."""

    def __init__(
        self, model: StoredModel, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ):
        self.model = model
        self.max_broadcast_nodes = max_broadcast_nodes

    def predict(self, df: DataFrame, features: Column | None = None) -> DataFrame:
        """Add ``prediction`` and ``probability``; both are null unless every feature is finite.

        ``features`` is a vector in the model's input order. By default it is assembled from the model's input columns.
        """
        if self.model.num_inputs > len(self.model.inputs):
            raise ValueError("the model's trees ask for more inputs than it lists")
        vector = (
            assemble_vector(self.model.inputs) if features is None else features
        ).cast("array<double>")
        if self.model.num_nodes <= self.max_broadcast_nodes:
            trees, num_trees = self._whole_forest
            votes_df = df.withColumn(
                "votes",
                _make_leaf_probability_sum_udf(trees, len(self.model.inputs))(vector),
            )
        else:
            votes_df, num_trees = self._vote_in_passes(df, vector)
        return with_prediction(votes_df, F.col("votes") / num_trees).drop("votes")

    @cached_property
    def _whole_forest(self) -> tuple[Broadcast, int]:
        return _broadcast_forest(self.model.nodes)

    def _vote_in_passes(self, df: DataFrame, vector: Column) -> tuple[DataFrame, int]:
        """Accumulate votes over batches of trees, checkpointing the result before broadcasting the next batch."""
        tree_sizes = dict(
            collect_at_most(
                self.model.nodes.groupBy("tree_no").count(), MAX_TREES, "trees"
            )
        )
        trees_per_pass = self.max_broadcast_nodes // max(tree_sizes.values())
        if trees_per_pass == 0:
            raise ValueError(
                f"a single tree has more than {self.max_broadcast_nodes} nodes"
            )
        votes_df = df.withColumn("votes", F.lit(0.0))
        for tree_ids in batched(sorted(tree_sizes), trees_per_pass):
            trees, _ = _broadcast_forest(
                self.model.nodes.filter(F.col("tree_no").isin(*tree_ids))
            )
            votes = F.col("votes") + _make_leaf_probability_sum_udf(
                trees, len(self.model.inputs)
            )(vector)
            votes_df = checkpointed(votes_df.withColumn("votes", votes), "votes")
            trees.unpersist()
        return votes_df, len(tree_sizes)


def compare_models(df: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Compare the predictions of each (older, newer) pair of models on the rows that both can score.

    All models predict in one pass. Rows are then aggregated to the few distinct combinations of
    label and predictions, and the pairwise metrics are computed from those counts.
    """
    prediction_cols = [f"prediction_{i}" for i in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols):
        df = (
            Predictor(model).predict(df).withColumnRenamed("prediction", prediction_col)
        )
    counts_df = df.groupBy("label", *prediction_cols).count()

    def build_pair_metrics(old_index: int, new_index: int) -> Column:
        old = F.col(prediction_cols[old_index])
        new = F.col(prediction_cols[new_index])
        label = F.col("label")

        def count_where(condition: Column) -> Column:
            return F.coalesce(
                F.sum(
                    F.when(
                        old.isNotNull() & new.isNotNull() & condition, F.col("count")
                    )
                ),
                F.lit(0),
            )

        num_scored = count_where(F.lit(True))
        return F.struct(
            models[old_index].version_column(),
            models[new_index].version_column(),
            num_scored,
            count_where(old == new),
            count_where((new == label) & (old != label)),
            count_where((old == label) & (new != label)),
            safe_divide(count_where(old == label), num_scored),
            safe_divide(count_where(new == label), num_scored),
        )

    metrics_schema = (
        "old_version: bigint, new_version: bigint, num_rows: bigint, num_agree: bigint, num_fixed: bigint, "
        "num_broken: bigint, old_accuracy: double, new_accuracy: double"
    )
    pair_metrics = F.array(
        *(build_pair_metrics(*pair) for pair in combinations(range(len(models)), 2))
    )
    return counts_df.agg(
        pair_metrics.cast(f"array<struct<{metrics_schema}>>").alias("pairs")
    ).select(F.inline("pairs"))
