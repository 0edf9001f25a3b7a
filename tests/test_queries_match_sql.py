"""Check every query that has a SQL equivalent against DuckDB, on both the sample and edge-case tables."""

import pytest

from grainline.queries import (
    feature_store,
    feature_store_sql,
    pixels,
    pixels_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    textures,
    textures_sql,
    traffic,
    traffic_sql,
)
from tests import made_up
from tests.comparison import assert_same_rows, run_sql

SQL_BY_TRANSFORM = {
    pixels.gray_conversion: pixels_sql.GRAY_PIXELS,
    pixels.quantize_8bit: pixels_sql.LEVEL_PIXELS,
    pixels.filter_entropy: pixels_sql.ENTROPY_PIXELS,
    pixels.filter_gaussian: pixels_sql.GAUSSIAN_PIXELS,
    pixels.filter_sobel: pixels_sql.SOBEL_PIXELS,
    pixels.filter_prewitt: pixels_sql.PREWITT_PIXELS,
    pixels.filter_hessian: pixels_sql.HESSIAN_PIXELS,
    pixels.filter_gabor: pixels_sql.GABOR_PIXELS,
    pixels.filter_custom_stencil: pixels_sql.STENCIL_PIXELS,
    pixels.filter_bank_images: pixels_sql.FILTER_BANK,
    textures.glcm_counts: textures_sql.COOCCURRENCE_CELLS,
    textures.glcm_properties: textures_sql.COOCCURRENCE_PROPERTIES,
    textures.texture_features_long: textures_sql.LONG_TEXTURES,
    textures.filter_image_stats: textures_sql.FILTER_MOMENTS,
    textures.serving_profile: textures_sql.SERVING_VECTORS,
    textures.store_profile: textures_sql.STORE_VECTORS,
    textures.train_serve_skew: textures_sql.SERVING_SKEW,
    textures.angle_averaged_features: textures_sql.ANGLE_AVERAGES,
    feature_store.backfill_plan: feature_store_sql.BACKFILL_WINDOWS,
    feature_store.backfill_feature_set: feature_store_sql.BACKFILLED_RECORDS,
    feature_store.backfill_declared_sources: feature_store_sql.DECLARED_SET_RECORDS,
    feature_store.materialize_feature_versions: feature_store_sql.MATERIALIZED_DAYS,
    feature_store.validate_feature_schema: feature_store_sql.SCHEMA_FINDINGS,
    feature_store.validate_entity_keys: feature_store_sql.KEY_VIOLATIONS,
    feature_store.entity_feature_lookup: feature_store_sql.LATEST_FEATURES,
    feature_store.point_in_time_retrieval: feature_store_sql.FEATURES_AT_READING_TIME,
    feature_store.label_merge: feature_store_sql.LABELLED_RECORDS,
    feature_store.feature_window_statistics: feature_store_sql.MONTHLY_STATISTICS,
    scoring.parse_score_requests: scoring_sql.PARSED_REQUESTS,
    scoring.predict_silver_rows: scoring_sql.SILVER_PREDICTIONS,
    scoring.score_feature_store: scoring_sql.STORE_PREDICTIONS,
    scoring.compare_model_versions: scoring_sql.MODEL_COMPARISONS,
    scoring.stored_model_metrics: scoring_sql.MODEL_METRICS,
    scoring.model_feature_contract: scoring_sql.PROFILE_COMPATIBILITY,
    traffic.prediction_label_text: traffic_sql.RESPONSE_LABELS,
    traffic.endpoint_run_summary: traffic_sql.RUN_SUMMARIES,
    traffic.deployment_daily_summary: traffic_sql.DAILY_SUMMARIES,
    traffic.confusion_matrix: traffic_sql.CONFUSION_MATRICES,
    traffic.classification_report: traffic_sql.CLASS_REPORTS,
    traffic.accuracy_against_current_labels: traffic_sql.ACCURACY_BY_CURRENT_LABELS,
    streams.stream_labelled_features: streams_sql.LATEST_FEATURES_AND_LABELS,
    streams.stream_endpoint_hourly: streams_sql.HOURLY_TRAFFIC,
    streams.stream_materialize_features: feature_store_sql.CURRENT_RECORDS,
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd tables")
    for name, rows in made_up.make_edge_case_tables().items():
        made_up.write(tables_dir, name, rows)
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(spark, request, pool, small_tables, odd_tables):
    """Submit the Spark and DuckDB queries for all selected tests up front and return one future per test."""
    table_dirs = {"sample": small_tables, "odd": odd_tables}

    def run_query_and_sql(query, tables):
        return query(spark, table_dirs[tables]).toArrow(), run_sql(
            SQL_BY_TRANSFORM[query], table_dirs[tables]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    return {
        item: pool.submit(run_query_and_sql, **item.callspec.params)
        for item in selected_tests
    }


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_query_matches_sql(request, results, query, tables):
    actual, expected = results[request.node].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
