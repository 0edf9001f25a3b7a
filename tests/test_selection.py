import pytest
from pyspark.sql import functions as F

from grainline.operators.fitness import ForestFitness, score_population
from grainline.operators.genetic import (
    GeneticConfig,
    Generation,
    breed_next_population,
    init_population,
)
from grainline.operators.statistics import select_by_variance
from grainline.plans import selection
from grainline.plans.selection import BAYES, Search
from grainline.sources.feature_files import to_examples, get_feature_columns
from tests import made_up
from tests.comparison import assert_same_rows

FEATURE_NAMES = ["noise_0", "noise_1", "noise_2", "signal", "constant", "gappy"]
POPULATION = {1: (3, 5), 2: (0, 1), 3: (), 4: (3, 5)}


@pytest.fixture(scope="module")
def examples(spark):
    df = made_up.make_separable_df(spark)
    assert get_feature_columns(df) == FEATURE_NAMES
    return to_examples(df, FEATURE_NAMES)


def test_variance_threshold_drops_constant_and_low_variance_features(examples):
    assert select_by_variance(examples, FEATURE_NAMES) == [
        name for name in FEATURE_NAMES if name != "constant"
    ]
    assert select_by_variance(examples, FEATURE_NAMES, threshold=1.0) == ["signal"]


def test_baseline_raises_if_all_features_are_constant(examples, folder):
    split = selection.make_validation_split(
        examples.withColumn("features", F.array(F.lit(1.0)))
    )
    with pytest.raises(ValueError, match="every feature is constant"):
        selection.run_baseline_selection(split, ["constant"], f"{folder}/metrics.json")


@pytest.mark.parametrize("max_fit_rows", [10_000, 20])
def test_forest_fitness_separates_signal_from_noise_on_all_rows_for_any_sample_size(
    examples, max_fit_rows
):
    fitness = ForestFitness(
        examples, len(FEATURE_NAMES), num_trees=15, max_fit_rows=max_fit_rows
    )
    scores = {
        row.mask_id: row for row in score_population(fitness, POPULATION).collect()
    }
    assert (
        scores[1].fitness == scores[4].fitness > 0.9
        and 0.3 < scores[2].fitness < 0.8
        and scores[3].fitness == 0
    )
    assert all(
        row.num_correct == pytest.approx(90 * row.fitness) for row in scores.values()
    )
    assert max_fit_rows < 60 or scores[1].fitness > 0.95


def test_forest_fitness_is_independent_of_partitioning_and_pass_count(
    examples, monkeypatch
):
    expected_df = score_population(
        ForestFitness(examples, len(FEATURE_NAMES)), POPULATION
    )
    monkeypatch.setattr("grainline.operators.fitness.MAX_GROUP_BYTES", 1)
    monkeypatch.setattr("grainline.operators.fitness.BLOCK_BYTES", 100)
    shuffled_df = examples.repartition(5).sortWithinPartitions(F.desc("image_id"))
    assert_same_rows(
        score_population(ForestFitness(shuffled_df, len(FEATURE_NAMES)), POPULATION),
        expected_df,
        tolerance=0,
    )


def test_scores_all_rows_without_collecting_or_broadcasting_forests(
    spark, examples, monkeypatch
):
    fitness = ForestFitness(examples, len(FEATURE_NAMES), num_trees=15)
    collected_dtypes = []
    original_collect = type(examples).collect
    monkeypatch.setattr(
        type(examples),
        "collect",
        lambda df: collected_dtypes.extend(df.dtypes) or original_collect(df),
    )
    monkeypatch.setattr(
        type(spark.sparkContext),
        "broadcast",
        lambda *_: pytest.fail("a value was broadcast"),
    )
    counts_df = fitness.fold_hits([(3, 5), (0, 1)]).groupBy("mask_no").sum("num_rows")
    assert sorted(counts_df.collect()) == [(0, 90), (1, 90)]
    assert {dtype for _, dtype in collected_dtypes} <= {"int", "bigint"}


def test_each_holdout_block_is_scored_in_separate_partition(examples):
    hits_df = ForestFitness(examples, len(FEATURE_NAMES), num_trees=3).fold_hits(
        [(3, 5)]
    )
    partition_ids = [
        partition_id
        for (partition_id,) in hits_df.select(F.spark_partition_id()).collect()
    ]
    assert len(set(partition_ids)) == len(partition_ids) == 3


def test_forest_training_is_balanced_across_tasks(examples, monkeypatch):
    monkeypatch.setattr("grainline.operators.fitness.cores", lambda _: 12)
    fitness = ForestFitness(examples, len(FEATURE_NAMES), num_trees=1)
    # Simulate full-size samples, which are each read by a separate task.
    fitness.samples = fitness.samples.repartitionById(3, "fold")
    task_counts_df = (
        fitness._grow([(3,)] * 16).groupBy(F.col("_metadata.file_name")).count()
    )
    assert [row["count"] for row in task_counts_df.collect()] == [4] * 12


def test_breeding_preserves_elite_and_produces_no_empty_masks():
    config = GeneticConfig(population=9, mutation=1.0, flip=0.5)
    parents = Generation(0, init_population(2, config), [1.0] * 9)
    children = breed_next_population(parents, 2, config)
    assert len(children) == 9 and children[0] == parents.masks[0] and all(children)
    assert children == breed_next_population(parents, 2, config)


def test_crossover_without_mutation_uses_only_parent_genes():
    parents = Generation(0, [(0, 1, 2, 3), (3, 4, 5, 6)] * 10, [1.0] * 20)
    children = breed_next_population(
        parents, 20, GeneticConfig(crossover=1.0, mutation=0.0)
    )
    assert all(3 in child and max(child) <= 6 for child in children)
    assert set(children) - set(parents.masks)


def test_interrupted_search_resumes_from_checkpoint_with_same_result(
    examples, tmp_path, stop_before
):
    config = Search(
        BAYES, GeneticConfig(population=6, generations=4, mutation=0.9, flip=0.3)
    )

    def run_search(name, df=examples):
        return selection.run_genetic_search(
            df,
            len(FEATURE_NAMES),
            [(0,), (1,), (2, 5)] * 2,
            config,
            str(tmp_path / name),
        )

    with stop_before("00002.json"):
        run_search("stopped")
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("stopped/*/*.json")
    }
    history = run_search("stopped")
    assert len(checkpoint_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    assert history == run_search("undisturbed")
    assert 3 in history[-1].masks[0]
    assert run_search("stopped", examples.filter("label = 1")) != history
