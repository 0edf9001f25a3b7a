"""Gold pipeline: train/test split, feature selection, training and evaluation as one restartable job."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from grainline.plans.selection import Search, select_features
from grainline.plans.split import write_split
from grainline.plans.stages import StageRunner, compute_content_digest
from grainline.plans.training import DEFAULT_SET_VERSION, train_selected
from grainline.sources.feature_files import read_features


class GoldPaths:
    """Output paths of the gold pipeline."""

    def __init__(self, root: str):
        self.train = f"{root}/data/train"
        self.test = f"{root}/data/test"
        self.selected_features = f"{root}/selected_features.json"
        self.baseline_metrics = f"{root}/metrics/baseline_metrics.json"
        self.ga_metrics = f"{root}/metrics/ga_metrics.json"
        self.metrics = f"{root}/metrics/metrics.json"
        self.model = f"{root}/model_output"


def run_gold(
    spark: SparkSession,
    silver: DataFrame | str,
    root: str,
    set_version: str = DEFAULT_SET_VERSION,
    search_config: Search = Search(),
) -> dict:
    """Train and evaluate a model on the silver features. The test set is held out for the final evaluation.

    A stage failure stops the pipeline, and the next run reuses any stages that completed on the same
    input. Returns the results of the ``split``, ``selection`` and ``training`` stages.
    """
    features_df = read_features(spark, silver)
    paths = GoldPaths(root)
    runner = StageRunner(spark, root)
    seed = search_config.breeding.seed

    def run_split() -> dict:
        return write_split(spark, features_df, paths.train, paths.test, seed)

    def run_selection() -> dict:
        output_paths = paths.selected_features, paths.baseline_metrics, paths.ga_metrics
        return select_features(spark, paths.train, *output_paths, search_config)

    def run_training() -> dict:
        input_paths = paths.train, paths.test, paths.selected_features
        return train_selected(
            spark,
            *input_paths,
            paths.model,
            paths.metrics,
            set_version,
            seed,
            search_config.max_fit_rows,
        ).metrics

    return {
        "split": runner.run(
            "split",
            [compute_content_digest(features_df), features_df.columns, seed],
            run_split,
        ),
        "selection": runner.run("selection", asdict(search_config), run_selection),
        "training": runner.run("training", set_version, run_training),
    }
