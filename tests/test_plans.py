"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from collections import Counter

import pytest

from grainline.features import ANGLES, SERVING_PROFILE, SILVER_PROFILE
from grainline.operators import partitioning
from grainline.operators.requests import deduplicate_requests, count_outcomes_by_caller
from grainline.operators.splits import stratified_split
from grainline.operators.tiles import compute_tiled_measurements
from grainline.operators.traffic import summarise_daily_calls, summarise_calls
from grainline.queries import feature_store, pixels, textures, traffic
from grainline.sources.tables import read_table, create_local_df
from tests import made_up
from tests.picture_files import noise
from tests.test_rasters_and_tiles import STRIP_SCHEMA, split_into_strips


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Return a session that treats every input as large, with AQE and automatic broadcast joins disabled."""
    monkeypatch.setattr(partitioning, "BYTES_PER_CORE", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_at_scale(at_scale, small_tables, capsys):
    def explain_query(query) -> str:
        query(at_scale, small_tables).explain()
        return capsys.readouterr().out

    return explain_query


def sum_shuffle_metric(column: str, executed_df, metric: str) -> int:
    """Sum a metric over an executed DataFrame's Exchange nodes whose schema contains the column."""

    def sum_subtree(node) -> int:
        children_total = sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().simpleString()
        )
        return children_total + (
            node.metrics().apply(metric).value() if shuffles_column else 0
        )

    return sum_subtree(executed_df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(column: str, executed_df) -> int:
    return sum_shuffle_metric(column, executed_df, "shuffleRecordsWritten")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange", plan))


@pytest.mark.parametrize(
    "query",
    [
        pixels.quantize_8bit,
        pixels.filter_gabor,
        textures.texture_features_long,
        textures.store_profile,
    ],
)
def test_per_image_queries_do_not_shuffle(plan_at_scale, query):
    assert count_shuffles(plan_at_scale(query)) == 0


@pytest.mark.parametrize("query", [textures.glcm_counts, textures.glcm_properties])
def test_glcm_queries_do_not_shuffle(plan_at_scale, query):
    assert count_shuffles(plan_at_scale(query)) == 0


def test_tiled_glcm_counts_shuffle_one_row_per_matrix_and_lane(at_scale):
    strips_df = create_local_df(
        at_scale, split_into_strips({"two lanes": noise(64, 32)}), STRIP_SCHEMA
    )
    _, measurements_df = compute_tiled_measurements(
        strips_df, "name", SILVER_PROFILE, tile_side=8
    )
    assert len(measurements_df.collect()) == len(SILVER_PROFILE.names)
    # Each matrix shuffles one row from each of the two lanes, plus one row with its sums.
    assert (
        0
        < count_shuffled_rows("angle", measurements_df)
        <= 3 * len(SILVER_PROFILE.texture_images) * len(ANGLES)
    )


def test_tiling_shuffles_about_one_byte_per_8bit_sample(at_scale):
    image = noise(200, 200)
    moments_df, _ = compute_tiled_measurements(
        create_local_df(at_scale, split_into_strips({"noise": image}), STRIP_SCHEMA),
        "name",
        SERVING_PROFILE,
    )
    assert len(moments_df.collect()) == len(SERVING_PROFILE.moment_images)
    assert (
        0
        < sum_shuffle_metric("samples", moments_df, "shuffleBytesWritten")
        < 1.3 * image.size
    )


def test_train_serve_skew_computes_both_profiles_in_one_scan(plan_at_scale):
    plan = plan_at_scale(textures.train_serve_skew)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_request_deduplication_shuffles_full_rows_only_for_duplicates(
    at_scale, medium_tables
):
    counts = Counter(
        row["request_id"] for row in made_up.read(medium_tables, "score_requests")
    )
    deduplicated_df = deduplicate_requests(
        read_table(at_scale, medium_tables, "score_requests")
    )
    assert sorted(row.request_id for row in deduplicated_df.collect()) == sorted(counts)
    assert (
        0
        < count_shuffled_rows("first", deduplicated_df)
        <= sum(count for count in counts.values() if count > 1)
    )
    outcomes_df = count_outcomes_by_caller(
        read_table(at_scale, medium_tables, "score_requests")
    )
    assert sum(row.num_requests for row in outcomes_df.collect()) == len(counts)
    assert (
        count_shuffled_rows("raw_body", outcomes_df)
        == count_shuffled_rows("file_bytes", outcomes_df)
        == 0
    )


def test_stratified_split_shuffles_full_rows_only_for_duplicates_and_is_scale_independent(
    at_scale, monkeypatch
):
    df = at_scale.range(500).selectExpr(
        "greatest(id, 9) AS wide", "int(id > 300) AS label"
    )
    split_df = stratified_split(df).rows
    rows_at_scale = sorted(split_df.collect())
    assert 0 < count_shuffled_rows("wide", split_df) <= 20
    monkeypatch.undo()
    assert sorted(stratified_split(df).rows.collect()) == rows_at_scale


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (feature_store.backfill_plan, "raw_mean"),
    ],
)
def test_unused_wide_columns_are_pruned(plan_at_scale, query, unread):
    assert unread not in plan_at_scale(query)


@pytest.mark.parametrize(
    "query",
    [
        traffic.endpoint_run_summary,
        traffic.deployment_daily_summary,
        traffic.confusion_matrix,
    ],
)
def test_call_log_is_scanned_once(plan_at_scale, query):
    assert plan_at_scale(query).count("FileScan") == 1


def test_daily_summaries_aggregate_most_latencies_before_shuffle(at_scale):
    log_df = at_scale.range(40_000).selectExpr(
        "id AS call_id",
        "timestamp_seconds(4 * id) AS called_at",
        "'blue' AS deployment",
        "'yes' AS pred",
        "'tumor' AS truth",
        "exp(id / 10000) AS latency_ms",
    )
    summaries_df = summarise_daily_calls(log_df)
    assert sorted(row.num_calls for row in summaries_df.collect()) == [
        18_400,
        21_600,
        40_000,
    ]
    assert 0 < count_shuffled_rows("period", summaries_df) < 10_000


def test_small_runs_do_not_shuffle_one_row_per_latency(at_scale):
    calls_df = at_scale.range(20_000, numPartitions=4).selectExpr(
        "id % 100 AS run_id",
        "'tumor' AS pred",
        "'tumor' AS truth",
        "exp(id / 5000) AS latency_ms",
    )
    summaries_df = summarise_calls(calls_df, ["run_id"])
    assert [row.num_calls for row in summaries_df.collect()] == [200] * 100
    assert 0 < count_shuffled_rows("run_id", summaries_df) < 2000


@pytest.mark.parametrize(
    "query",
    [
        feature_store.point_in_time_retrieval,
        feature_store.label_merge,
        feature_store.backfill_plan,
        feature_store.validate_feature_schema,
        traffic.classification_report,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_single_partition(
    plan_at_scale, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", plan_at_scale(query)
    )
