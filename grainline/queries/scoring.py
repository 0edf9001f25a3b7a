"""Queries that apply registered models to scoring requests, test folders and feature tables."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainline.features import (
    SERVING_FEATURES,
    SILVER_PROFILE,
    SILVER_FEATURES,
    STORE_FEATURES,
)
from grainline.functions.vectors import string_array_literal
from grainline.operators.prediction import Predictor, compare_models
from grainline.operators.records import feature_records, get_latest_records
from grainline.operators.requests import count_outcomes_by_caller
from grainline.operators.scoring import check_profile_compatibility
from grainline.plans import scoring
from grainline.plans.registry import DEFAULT_DEPLOYMENT, DEFAULT_NAME, ModelRegistry
from grainline.sources.feature_files import get_feature_columns
from grainline.sources.files import new_scratch_path
from grainline.sources.models import (
    find_latest_compatible_model,
    list_registered_models,
    save_model,
)
from grainline.sources.tables import read_table, create_local_df, table_path
from grainline.sources.versioned import open_table, overwrite_table

_RESPONSE_SCHEMA = "request_id bigint, model_version bigint, prediction string, probability double, error string"
_PREDICTION_SCHEMA = "model_version bigint, prediction int, probability double"


def _read_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requests and decode their payloads; return each request's status, payload size and MD5 digest."""
    requests_df = read_table(spark, data_dir, "score_requests")
    parsed_df = scoring.unpack_requests(
        spark, requests_df, new_scratch_path(spark, "requests")
    )
    size = F.octet_length("file_bytes").cast("bigint")
    digest = F.md5("file_bytes")
    return parsed_df.select(
        "request_id",
        "status",
        "used_key",
        size.alias("num_bytes"),
        digest.alias("content_md5"),
    )


def score_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that cannot be scored, by caller and failure reason."""
    return count_outcomes_by_caller(read_table(spark, data_dir, "score_requests"))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request on its silver features, using the latest model that has a feature list."""
    requests_df = read_table(spark, data_dir, "score_requests")
    versions_path = table_path(data_dir, "model_versions")
    return scoring.score_requests(
        spark,
        requests_df,
        versions_path,
        new_scratch_path(spark, "responses"),
        SILVER_PROFILE,
    )


def score_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request on all serving features, using the oldest model without a feature list."""
    model = next(
        (
            m
            for m in list_registered_models(_read_model_versions(spark, data_dir))
            if m.selected_features is None
        ),
        None,
    )
    if model is None:
        return create_local_df(spark, [], _RESPONSE_SCHEMA)
    requests_df = read_table(spark, data_dir, "score_requests")
    return scoring.score_requests(
        spark, requests_df, model, new_scratch_path(spark, "responses")
    )


def endpoint_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every file in the label folders and report accuracy per data drop."""
    images_df = read_table(spark, data_dir, "image_files")
    versions_path = table_path(data_dir, "model_versions")
    summary_df = scoring.run_endpoint_test(
        spark,
        images_df,
        versions_path,
        new_scratch_path(spark, "endpoint-test"),
        SILVER_PROFILE,
    )
    return summary_df.select(
        "drop_name", "num_samples", "num_unknown", "num_correct", "accuracy"
    )


def predict_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest silver model's prediction for each silver row."""
    model = find_latest_compatible_model(
        _read_model_versions(spark, data_dir), SILVER_FEATURES
    )
    if model is None:
        return create_local_df(
            spark, [], f"image_id string, label int, {_PREDICTION_SCHEMA}"
        )
    scored_df = Predictor(model).predict(read_table(spark, data_dir, "silver_features"))
    predictions_df = scored_df.select(
        "image_id", "label", model.version_column(), "prediction", "probability"
    )
    return overwrite_table(predictions_df, new_scratch_path(spark, "predictions"))


def score_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest feature store model's prediction for each image's latest record."""
    model = find_latest_compatible_model(
        _read_model_versions(spark, data_dir), STORE_FEATURES
    )
    if model is None:
        return create_local_df(
            spark, [], f"image_id string, record_id bigint, {_PREDICTION_SCHEMA}"
        )
    latest_df = get_latest_records(
        feature_records(read_table(spark, data_dir, "feature_source"), model.inputs)
    )
    scored_df = Predictor(model).predict(latest_df, F.col("features"))
    predictions_df = scored_df.select(
        "image_id", "record_id", model.version_column(), "prediction", "probability"
    )
    return overwrite_table(predictions_df, new_scratch_path(spark, "predictions"))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the silver models pairwise on the same rows, as a check before promoting a new version."""
    models = [
        model
        for model in list_registered_models(_read_model_versions(spark, data_dir))
        if model.lists_only(SILVER_FEATURES)
    ]
    return compare_models(read_table(spark, data_dir, "silver_features"), models)


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest silver model on the full silver table and write its metrics as JSON."""
    schema = StructType.fromDDL(
        "model_version bigint, feature_set_version string, selected_features array<string>, num_features int, "
        "num_samples bigint, num_unscored bigint, confusion_matrix array<array<bigint>>, accuracy double, "
        "macro_f1 double, weighted_f1 double"
    )
    model = find_latest_compatible_model(
        _read_model_versions(spark, data_dir), SILVER_FEATURES
    )
    if model is None:
        return create_local_df(spark, [], schema)
    metrics_path = f"{new_scratch_path(spark, 'model-metrics')}/metrics.json"
    metrics = scoring.write_model_metrics(
        read_table(spark, data_dir, "silver_features"), model, metrics_path
    )
    return create_local_df(spark, [[metrics[name] for name in schema.names]], schema)


def model_feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature profile's compatibility with each registered model and list any missing features."""
    profiles = {
        "silver": get_feature_columns(read_table(spark, data_dir, "silver_features")),
        "store": get_feature_columns(
            read_table(spark, data_dir, "feature_source").drop("record_id")
        ),
        "serving": SERVING_FEATURES,
    }
    return check_profile_compatibility(_read_model_versions(spark, data_dir), profiles)


def register_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-register and deploy the latest silver model in a copy of the registry, then score with the new version.

    Returns the updated registry. The new version's prediction counts show that the model reloaded unchanged.
    """
    versions_df = _read_model_versions(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "registry")
    model = find_latest_compatible_model(versions_df, SILVER_FEATURES)
    if model is None:
        raise LookupError("no registered model can be fed from the silver features")
    save_model(
        f"{scratch_dir}/model_output",
        model.nodes,
        model.inputs,
        model.set_version,
        class_names=model.class_names,
    )
    registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    registry.adopt(versions_df)
    registry.deploy(
        registry.register(f"{scratch_dir}/model_output"), DEFAULT_DEPLOYMENT
    )

    deployed_model = registry.deployed_model(DEFAULT_DEPLOYMENT)
    counts_df = (
        Predictor(deployed_model)
        .predict(read_table(spark, data_dir, "silver_features"))
        .agg(
            F.count("prediction").alias("rows_scored"),
            F.count_if(F.col("prediction") == 1).alias("rows_positive"),
        )
    )
    is_new_version = F.col("model_version") == deployed_model.version
    return registry.overview().withColumns(
        {
            name: F.when(is_new_version, count).cast("bigint")
            for name, count in counts_df.first().asDict().items()
        }
    )


def register_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the silver models under one name and all others under another, then reload and list each version."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    summary_dfs = []
    for model in list_registered_models(_read_model_versions(spark, data_dir)):
        is_silver = model.lists_only(SILVER_FEATURES)
        name, description = (
            (DEFAULT_NAME, "Forest on silver features")
            if is_silver
            else ("earlier_model", None)
        )
        registered_at = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=model.registered_micros
        )
        reloaded_model = registry.model(
            registry.register(
                model, name, description, {"source": "gold_flow"}, registered_at
            ),
            name,
        )
        features_col = (
            F.lit(None)
            if reloaded_model.selected_features is None
            else string_array_literal(reloaded_model.selected_features)
        )
        summary_cols = features_col.cast("array<string>").alias(
            "selected_features"
        ), F.count("*").alias("num_nodes")
        summary_dfs.append(
            reloaded_model.nodes.agg(
                F.lit(name).alias("model_name"),
                reloaded_model.version_column(),
                *summary_cols,
            )
        )
    if not summary_dfs:
        schema = (
            "model_name string, version bigint, description string, tag_source string, "
        )
        schema += "tag_registered_at_utc string, is_latest boolean, selected_features array<string>, num_nodes bigint"
        return create_local_df(spark, [], schema)
    versions_df = registry.versions.read().drop("selected_features", "num_nodes")
    return versions_df.join(
        reduce(DataFrame.union, summary_dfs), ["model_name", "model_version"]
    ).select(
        "model_name",
        F.col("model_version").alias("version"),
        "description",
        *(
            F.col("tags")[tag].alias(f"tag_{tag}")
            for tag in ("source", "registered_at_utc")
        ),
        (
            F.col("model_version")
            == F.max("model_version").over(Window.partitionBy("model_name"))
        ).alias("is_latest"),
        "selected_features",
        "num_nodes",
    )


def check_named_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a blue-green deployment: the previous silver model serves as ``blue``, the latest is ``green`` with no traffic."""
    schema_prefix = "deployment string, file_path string, model_version bigint, traffic_percent int, truth string, "
    results_df = create_local_df(
        spark, [], schema_prefix + "pred string, probability double, accuracy double"
    )
    versions_df = _read_model_versions(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "deployments")
    latest_versions = [
        model.version
        for model in list_registered_models(versions_df)
        if model.lists_only(SILVER_FEATURES)
    ][-2:]
    if len(latest_versions) < 2:
        return results_df
    registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    registry.adopt(versions_df.filter(F.col("model_version").isin(latest_versions)))
    registry.deploy(latest_versions[0], DEFAULT_DEPLOYMENT)
    registry.deploy(latest_versions[1], "green", take_traffic=False)
    for deployment in (DEFAULT_DEPLOYMENT, "green"):
        summary_df = scoring.check_deployment(
            spark,
            read_table(spark, data_dir, "image_files"),
            registry.root,
            scratch_dir,
            deployment,
        )
        (accuracy,) = summary_df.agg(
            F.try_divide(F.sum("num_correct"), F.sum("num_samples"))
        ).first()
        metadata = (
            registry.deployments.read()
            .filter(F.col("deployment") == deployment)
            .drop("updated_at")
            .first()
            .asDict()
        )
        responses_df = open_table(
            spark, f"{scoring.deployment_folder(scratch_dir, deployment)}/responses"
        )
        enriched_df = responses_df.withColumns(
            {
                key: F.lit(value)
                for key, value in (metadata | {"accuracy": accuracy}).items()
            }
        )
        results_df = results_df.union(enriched_df.select(results_df.columns))
    return results_df
