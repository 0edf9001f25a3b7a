"""Feature selection: a genetic search compared against a variance-threshold baseline."""

import hashlib
import json
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.numbers import safe_divide
from grainline.functions.vectors import slice_vector
from grainline.operators.fitness import BayesFitness, FitnessEvaluator, ForestFitness
from grainline.operators.forests import MAX_FIT_ROWS, fit_forest
from grainline.operators.genetic import (
    GeneticConfig,
    Generation,
    evolve,
    init_population,
)
from grainline.operators.masks import Mask, selected_names
from grainline.operators.partitioning import checkpointed, run_concurrently
from grainline.operators.splits import SEED, Split, stratified_split
from grainline.operators.statistics import select_by_variance
from grainline.plans.stages import compute_content_digest
from grainline.sources import files
from grainline.sources.feature_files import (
    to_examples,
    get_feature_columns,
    read_features,
)

BASELINE_NUM_TREES = 100
GENETIC_NUM_TREES = 150
FOREST, BAYES = "forest", "bayes"


@dataclass(frozen=True)
class Search:
    """Feature selection settings. The ``bayes`` fitness function is far cheaper than ``forest``.

    ``max_fit_rows`` caps the training rows of every forest in a job that uses this config.
    """

    fitness: str = FOREST
    breeding: GeneticConfig = GeneticConfig()
    max_fit_rows: int = MAX_FIT_ROWS

    def __post_init__(self):
        if self.fitness not in (FOREST, BAYES):
            raise ValueError(
                f"the fitness is '{FOREST}' or '{BAYES}', not '{self.fitness}'"
            )

    def fitness_on(self, examples_df: DataFrame, num_features: int) -> FitnessEvaluator:
        if self.fitness == BAYES:
            return BayesFitness(examples_df, num_features)
        return ForestFitness(
            examples_df,
            num_features,
            seed=self.breeding.seed,
            max_fit_rows=self.max_fit_rows,
        )


@dataclass(frozen=True)
class ValidationResult:
    """A feature subset, with the validation predictions and accuracy of a forest trained on it."""

    features: list[str]
    predictions: DataFrame
    accuracy: float


def make_validation_split(train_df: DataFrame, seed: int = SEED) -> Split:
    """Hold out 20% of the training examples for validation."""
    return stratified_split(train_df, "validation", seed=seed).checkpointed()


def _validate_features(
    split: Split,
    names: Sequence[str],
    selected_features: list[str],
    num_trees: int,
    config: Search,
) -> ValidationResult:
    projected_split = replace(
        split,
        rows=split.rows.withColumn(
            "features", slice_vector(map(names.index, selected_features))
        ),
    )
    forest = fit_forest(
        projected_split.kept, num_trees, config.breeding.seed, config.max_fit_rows
    )
    predictions_df = checkpointed(
        forest.classify(projected_split.held).drop("features"), "validation"
    )
    accuracy = safe_divide(
        F.count_if(F.col("prediction") == F.col("label")), F.count("*")
    )
    return ValidationResult(
        selected_features, predictions_df, predictions_df.agg(accuracy).first()[0]
    )


def run_baseline_selection(
    split: Split, names: Sequence[str], metrics_path: str, config: Search = Search()
) -> ValidationResult:
    """Select features that are not constant in the training rows, validate a forest on them, and write its metrics."""
    if not (selected_features := select_by_variance(split.kept, names)):
        raise ValueError("every feature is constant")
    baseline = _validate_features(
        split, names, selected_features, BASELINE_NUM_TREES, config
    )
    metrics = {
        "baseline_accuracy": baseline.accuracy,
        "baseline_num_features": len(selected_features),
    }
    files.write_json(split.rows.sparkSession, metrics_path, metrics)
    return baseline


def run_genetic_search(
    examples_df: DataFrame,
    num_features: int,
    population: Sequence[Mask],
    config: Search,
    checkpoint_dir: str,
) -> list[Generation]:
    """Run a genetic search and return all generations, checkpointing each one as it completes.

    An interrupted search resumes from its last checkpoint if the examples, population and config are unchanged.
    """
    spark = examples_df.sparkSession
    search_key = json.dumps(
        [compute_content_digest(examples_df), population, asdict(config)]
    )
    search_dir = (
        f"{checkpoint_dir}/{hashlib.sha256(search_key.encode()).hexdigest()[:16]}"
    )
    checkpoints = [
        files.read_json(spark, f"{search_dir}/{n}")
        for n in files.list_names(spark, search_dir)
        if n.endswith(".json")
    ]
    history = [
        Generation(state["number"], list(map(tuple, state["masks"])), state["fitness"])
        for state in checkpoints
    ]
    evaluator = config.fitness_on(examples_df, num_features)
    for generation in evolve(
        evaluator, population, num_features, config.breeding, tuple(history)
    ):
        files.write_json(
            spark, f"{search_dir}/{generation.number:05d}.json", asdict(generation)
        )
        history.append(generation)
    return history


def run_genetic_selection(
    split: Split, names: Sequence[str], metrics_path: str, config: Search
) -> ValidationResult:
    """Search feature subsets on the training rows, validate a forest on the best one, and write its metrics."""
    start_time = time.perf_counter()
    population = init_population(len(names), config.breeding)
    checkpoint_dir = f"{metrics_path.removesuffix('.json')}_generations"
    history = run_genetic_search(
        split.kept, len(names), population, config, checkpoint_dir
    )
    elapsed_seconds = time.perf_counter() - start_time
    best = _validate_features(
        split,
        names,
        selected_names(history[-1].masks[0], names),
        GENETIC_NUM_TREES,
        config,
    )
    metrics = {
        "ga_accuracy": best.accuracy,
        "ga_num_features": len(best.features),
        "ga_runtime_seconds": elapsed_seconds,
    }
    files.write_json(split.rows.sparkSession, metrics_path, metrics)
    return best


def select_features(
    spark: SparkSession,
    train: DataFrame | str,
    selected_features_path: str,
    baseline_metrics_path: str,
    ga_metrics_path: str,
    config: Search = Search(),
) -> dict:
    """Run baseline and genetic selection on 80% of the training rows, and validate both on the rest.

    Writes the feature lists and metrics of both methods as JSON, and returns a summary.
    """
    train_df = read_features(spark, train)
    names = get_feature_columns(train_df)
    seed = config.breeding.seed
    split = make_validation_split(to_examples(train_df, names), seed)
    selection_jobs = (
        lambda: run_baseline_selection(split, names, baseline_metrics_path, config),
        lambda: run_genetic_selection(split, names, ga_metrics_path, config),
    )
    baseline, genetic = run_concurrently(spark, selection_jobs)
    feature_lists = {
        "selected_features": genetic.features,
        "baseline_selected_features": baseline.features,
    }
    files.write_json(spark, selected_features_path, feature_lists)
    return feature_lists | {
        "fit_rows": split.num_kept,
        "validation_rows": split.num_held,
        "baseline_accuracy": baseline.accuracy,
        "ga_accuracy": genetic.accuracy,
    }
