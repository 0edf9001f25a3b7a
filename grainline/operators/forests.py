"""Distributed random forest training with MLlib.

*Examples* have a binary ``label`` (0 or 1) and a ``features`` vector. Missing values are replaced with a
sentinel below every real value. No rows are dropped, trees can split on missingness, and there are no
fitted imputation statistics that could leak between folds.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.numbers import finite_or_null
from grainline.operators.partitioning import cached, run_concurrently
from grainline.operators.splits import (
    DRAW,
    FINGERPRINT,
    SEED,
    count_labels,
    stratified_sample,
)
from grainline.sources.files import new_scratch_path

FINAL_TREES = 200
CROSS_VALIDATION_TREES = 120
# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
NUM_BINS = 32
# Maximum size of the stratified training sample. This is the only bound on a forest's size and training cost.
MAX_FIT_ROWS = 10_000
MISSING_VALUE_SENTINEL = -1e300

NUM_SUBFORESTS = 4
ROWS_PER_PARTITION = 5000


def fill_missing_features() -> Column:
    return F.transform(
        "features",
        lambda value: F.coalesce(
            finite_or_null(value.cast("double")), F.lit(MISSING_VALUE_SENTINEL)
        ),
    )


def with_prediction(df: DataFrame, positive_prob: Column) -> DataFrame:
    """Add the more probable class as ``prediction`` (0 on a tie) and its ``probability``."""
    return df.withColumns(
        {
            "prediction": (positive_prob > 0.5).cast("int"),
            "probability": F.greatest(positive_prob, 1 - positive_prob),
        }
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest composed of subforests (``groves``), with all trees weighted equally."""

    groves: list[RandomForestClassificationModel]
    num_examples: int
    num_fit_rows: int

    def classify(self, examples_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability`` to every example, including those with missing features."""
        votes_df = examples_df.withColumns(
            {"inputs": array_to_vector(fill_missing_features()), "votes": F.lit(0.0)}
        )
        for subforest in self.groves:
            votes = F.col("votes") + vector_to_array(F.col("grove_votes"))[1]
            votes_df = (
                subforest.transform(votes_df)
                .withColumn("votes", votes)
                .drop("grove_votes")
            )
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return with_prediction(votes_df, F.col("votes") / num_trees).drop(
            "inputs", "votes"
        )

    def importances(self) -> list[float]:
        """Return each feature's normalized decrease in Gini impurity, averaged over all trees."""
        weights = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        )
        return (weights / (weights.sum() or 1)).tolist()

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Export the forest as a node table, the format used to store and serve models."""
        tree_offsets = accumulate(
            (subforest.getNumTrees for subforest in self.groves), initial=0
        )
        export_jobs = [
            partial(_extract_subforest_nodes, spark, *args)
            for args in zip(self.groves, tree_offsets)
        ]
        return reduce(DataFrame.union, run_concurrently(spark, export_jobs))


def _extract_subforest_nodes(
    spark: SparkSession, grove: RandomForestClassificationModel, first_tree: int
) -> DataFrame:
    path = new_scratch_path(spark, "grove")
    grove.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID", "nodeData.*", "nodeData.leftChild < 0 AS leaf"
    )
    return nodes_df.selectExpr(
        f"treeID + {first_tree} AS tree_no",
        "id AS node_no",
        "if(leaf, NULL, split.featureIndex) AS feature_no",
        "if(leaf, NULL, split.leftCategoriesOrThreshold[0]) AS threshold",
        "if(leaf, NULL, leftChild) AS low_node",
        "if(leaf, NULL, rightChild) AS high_node",
        # As in MLlib, a tree with an empty bootstrap sample contributes no vote.
        "if(leaf, coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D), NULL) AS leaf_share",
    )


def sample_training_rows(
    examples_df: DataFrame,
    label_counts: Mapping[int, int],
    max_fit_rows: int,
    seed: int,
) -> DataFrame:
    """Return a stratified training sample with ``label``, imputed ``features`` and a ``DRAW`` sort key."""
    if invalid_labels := set(label_counts) - {0, 1}:
        raise ValueError(f"labels must be 0 or 1, not {sorted(invalid_labels)}")
    if not label_counts or max_fit_rows < 1:
        raise ValueError("there are no rows to train on")
    fingerprint = F.struct(*(F.xxhash64(F.lit(salt), "features") for salt in (1, 2)))
    df = examples_df.select(
        "label", fill_missing_features().alias("features")
    ).withColumn(FINGERPRINT, fingerprint)
    return stratified_sample(df, label_counts, max_fit_rows, seed).drop(FINGERPRINT)


def fit_forest(
    examples_df: DataFrame,
    num_trees: int,
    seed: int = SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> Forest:
    """Fit unpruned Gini trees on bootstrap samples, considering sqrt(num_features) features at each split.

    Training uses a seeded, stratified sample of at most ``max_fit_rows`` examples. The result depends only on
    the data and the arguments, not on the storage layout or task retries.
    """
    label_counts = count_labels(examples_df)
    # MLlib samples by row position, so partition and sort by content to make training deterministic.
    # Each partition builds histograms for all active nodes, so more partitions mean more work in total.
    # Keep partitions large and get parallelism by fitting several subforests concurrently.
    sorted_df = (
        sample_training_rows(examples_df, label_counts, max_fit_rows, seed)
        .repartition(math.ceil(max_fit_rows / ROWS_PER_PARTITION), DRAW)
        .sortWithinPartitions(DRAW, "label")
        .select(
            F.col("label").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
            ),
            array_to_vector(F.col("features")).alias("inputs"),
        )
    )
    num_subforests = min(NUM_SUBFORESTS, num_trees)

    def fit_subforest(df: DataFrame, index: int) -> RandomForestClassificationModel:
        return RandomForestClassifier(
            featuresCol="inputs",
            rawPredictionCol="grove_votes",
            probabilityCol="",
            predictionCol="",
            numTrees=len(range(index, num_trees, num_subforests)),
            maxDepth=MAX_DEPTH,
            maxBins=NUM_BINS,
            minInstancesPerNode=1,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed + (index << 32),
        ).fit(df)

    with cached(sorted_df) as train_df:
        num_fit_rows = train_df.count()
        subforests = run_concurrently(
            examples_df.sparkSession,
            [partial(fit_subforest, train_df, i) for i in range(num_subforests)],
        )
    return Forest(subforests, sum(label_counts.values()), num_fit_rows)
