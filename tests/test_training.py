from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grainline.operators import forests
from grainline.operators.evaluation import evaluate
from grainline.operators.genetic import GeneticConfig
from grainline.operators.prediction import Predictor
from grainline.plans.gold import GoldPaths, run_gold
from grainline.plans.selection import Search
from grainline.plans.stages import StageRunner
from grainline.sources import files
from grainline.sources.feature_files import to_examples
from grainline.sources.models import load_model_folder, save_model
from grainline.sources.tables import create_local_df
from tests import made_up
from tests.comparison import assert_same_rows

NOISE_FEATURES = ["noise_0", "gappy", "constant"]


def test_saved_forest_matches_mllib_predictions_regardless_of_partitioning(
    spark, folder
):
    train_df, test_df = (
        to_examples(made_up.make_separable_df(spark, seed=seed), NOISE_FEATURES)
        for seed in (0, 1)
    )
    forest = forests.fit_forest(train_df, 9)
    repartitioned_forest = forests.fit_forest(
        train_df.repartition(7).sortWithinPartitions(F.desc("image_id")), 9
    )
    save_model(folder, repartitioned_forest.nodes(spark), NOISE_FEATURES, "1")
    predictions_df = Predictor(load_model_folder(spark, folder)).predict(
        test_df, forests.fill_missing_features()
    )
    columns = ("image_id", "prediction", "probability")
    assert_same_rows(
        predictions_df.select(*columns), forest.classify(test_df).select(*columns)
    )


def test_forest_learns_rare_class_when_max_fit_rows_exceeds_row_count(spark):
    rare_class_interaction_expr = "array(double(id < 12 OR id % 2 = 0), double(id < 12 OR id % 2 = 1)) AS features"
    examples_df = spark.range(120_000).selectExpr(
        "int(id < 12) AS label", rare_class_interaction_expr
    )
    forest = forests.fit_forest(examples_df, 1, max_fit_rows=130_000)
    assert forest.num_fit_rows == 120_000
    assert forest.classify(examples_df).filter("prediction <> label").count() == 0


def test_training_sample_is_capped_stratified_and_unbiased_for_duplicates(spark):
    examples_df = spark.range(9000).selectExpr(
        "int(id >= 6000) AS label", "array(double(greatest(id, 3000))) AS features"
    )
    sample = forests.sample_training_rows(
        examples_df, {0: 6000, 1: 3000}, 300, seed=1
    ).collect()
    assert [sum(row.label == label for row in sample) for label in (0, 1)] == [200, 100]
    assert 70 < sum(row.features == [3000] for row in sample) < 130
    assert sorted(
        forests.sample_training_rows(
            examples_df.repartition(3), {0: 6000, 1: 3000}, 300, 1
        ).collect()
    ) == sorted(sample)


def test_metrics_include_classes_only_in_labels_or_only_in_predictions(spark):
    label_prediction_pairs = [(0, 0), (0, 2), (0, 0), (1, 0), (1, None)]
    evaluation = evaluate(
        create_local_df(spark, label_prediction_pairs, "label int, prediction int")
    )
    assert (evaluation.num_samples, evaluation.num_unscored, evaluation.accuracy) == (
        4,
        1,
        0.5,
    )
    assert evaluation.confusion_matrix == [[2, 0, 1], [1, 0, 0], [0, 0, 0]]
    assert evaluation.classification_report["2"] == {
        "precision": 0,
        "recall": 0,
        "f1-score": 0,
        "support": 0,
    }
    assert (evaluation.f1("macro avg"), evaluation.f1("weighted avg")) == pytest.approx(
        (2 / 9, 1 / 2)
    )

    empty_evaluation = evaluate(create_local_df(spark, [], "label int, prediction int"))
    assert (
        empty_evaluation.confusion_matrix,
        empty_evaluation.accuracy,
        empty_evaluation.f1("macro avg"),
    ) == ([], 0, 0)


def test_stage_reruns_only_after_input_change_or_failure(spark, folder):
    executed_stages = []

    def run_stages(
        first_input,
        second_input,
        second_stage_fn=lambda: executed_stages.append("second"),
    ):
        runner = StageRunner(spark, folder)
        runner.run("first", first_input, lambda: executed_stages.append("first"))
        runner.run("second", second_input, second_stage_fn)

    for inputs in ((1, 1), (1, 1), (1, 2), (2, 2)):
        run_stages(*inputs)
    assert executed_stages == ["first", "second", "second", "first", "second"]
    with pytest.raises(ZeroDivisionError):
        run_stages(2, 3, lambda: 1 / 0)
    run_stages(2, 2)
    assert executed_stages[5:] == ["second"]


def test_gold_pipeline_resumes_after_interruption_and_results_match_artifacts(
    spark, folder, stop_before
):
    features_df = made_up.make_separable_df(spark)
    gold_paths = GoldPaths(folder)
    search_config = Search(
        breeding=GeneticConfig(population=6, generations=2), max_fit_rows=50
    )
    with stop_before("ga_metrics.json"):
        run_gold(spark, features_df, folder, "7", search_config)
    assert not Path(gold_paths.model).exists()

    results = run_gold(spark, features_df, folder, "7", search_config)
    assert len(list(Path(gold_paths.train).glob("_commits/*.json"))) == 1
    assert run_gold(spark, features_df, folder, "7", search_config) == results
    selection = files.read_json(spark, gold_paths.selected_features)
    metrics = files.read_json(spark, gold_paths.metrics)
    assert metrics == results["training"] and metrics["accuracy"] > 0.9
    assert (
        metrics["num_train_samples"],
        metrics["num_fit_samples"],
        metrics["max_fit_rows"],
    ) == (72, 50, 50)
    assert [sum(row) for row in metrics["confusion_matrix"]] == [6, 12]
    assert (
        "signal" in selection["selected_features"]
        and "constant" not in selection["baseline_selected_features"]
    )
    assert files.read_json(spark, gold_paths.baseline_metrics).keys() == {
        "baseline_accuracy",
        "baseline_num_features",
    }
    assert (
        files.read_json(spark, gold_paths.ga_metrics)["ga_num_features"]
        == metrics["num_features"]
    )
    model = load_model_folder(spark, gold_paths.model)
    assert (model.selected_features, model.set_version) == (
        selection["selected_features"],
        "7",
    )
