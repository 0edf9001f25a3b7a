from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainline.operators import splits
from grainline.plans.split import write_split
from grainline.sources.tables import create_local_df
from grainline.sources.versioned import open_table
from tests import made_up
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({0: 5, 1: 5}, {0: 1, 1: 1}),
        ({0: 7, 1: 3}, {0: 1, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 1, 1: 9}, {0: 0, 1: 2}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({0: 4, 1: 4, 7: 3}, {0: 1, 1: 1, 7: 1}),
        ({}, {}),
    ],
)
def test_allocates_holdout_quotas_by_largest_remainder(counts, quotas):
    assert splits.allocate_holdout_quotas(counts) == quotas


def test_written_split_contains_each_edge_case_row_exactly_once(spark, folder):
    df = made_up.make_dataframe(
        spark, "silver_features", made_up.make_edge_case_tables()["silver_features"]
    )
    report = write_split(spark, df, f"{folder}/train", f"{folder}/test")
    train_df = open_table(spark, f"{folder}/train")
    test_df = open_table(spark, f"{folder}/test")
    assert_same_rows(train_df.union(test_df), df, tolerance=0)
    assert splits.count_labels(test_df) == {0: 7, 1: 5}
    assert (
        report["num_rows_total"],
        report["num_rows_train"],
        report["num_rows_test"],
    ) == (57, 45, 12)


def test_input_columns_do_not_collide_with_internal_columns(spark, folder):
    df = spark.range(10).selectExpr(
        "id % 2 AS label",
        "7 AS fingerprint",
        "id AS draw",
        "id AS part",
        "id AS copies",
    )
    write_split(spark, df, f"{folder}/train", f"{folder}/test")
    assert_same_rows(
        open_table(spark, f"{folder}/train").union(open_table(spark, f"{folder}/test")),
        df,
    )


def test_rejects_label_with_single_row(spark, folder):
    df = create_local_df(
        spark, [("a", 0), ("b", 1), ("c", 1)], "image_id string, label int"
    )
    with pytest.raises(ValueError, match=r"one of \[0\]"):
        write_split(spark, df, f"{folder}/train", f"{folder}/test")


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    df = create_local_df(
        spark, [(0, 1.0, None), (0, None, 1.0)] * 3, "label int, x double, y double"
    )
    assert_same_rows(splits.stratified_split(df).rows.select(df.columns), df)


def test_split_depends_on_seed_not_partitioning_or_order(spark):
    df = spark.range(1000).withColumn("label", F.col("id") % 2)

    def get_holdout_ids(df, seed=42):
        return {row.id for row in splits.stratified_split(df, seed=seed).held.collect()}

    holdout_ids = get_holdout_ids(df)
    assert holdout_ids == get_holdout_ids(
        df.select("label", "id").repartition(3).sortWithinPartitions(F.desc("id"))
    )
    assert (
        len(holdout_ids) == 200 and len(holdout_ids & get_holdout_ids(df, seed=1)) < 80
    )
    assert all(
        20 < count < 60
        for count in Counter(row_id // 200 for row_id in holdout_ids).values()
    )


def test_folds_stay_balanced_with_heavily_duplicated_row(spark):
    df = spark.range(75_001).selectExpr(
        "greatest(id, 25000) AS value", "int(id > 60000) AS label"
    )
    folds = splits.stratified_folds(df)
    counts = (
        folds.rows.groupBy("fold", "label")
        .agg(F.count("*"), F.count_if(F.col("value") == 25_000))
        .collect()
    )
    assert {(fold, label): count for fold, label, count, _ in counts} == {
        (fold, label): (20_000, 5_000)[label] + (fold == label == 0)
        for fold in range(3)
        for label in range(2)
    }
    duplicate_counts = [
        num_duplicates for _, label, _, num_duplicates in counts if label == 0
    ]
    assert sum(duplicate_counts) == 25_001 and all(
        7_900 < count < 8_800 for count in duplicate_counts
    )
