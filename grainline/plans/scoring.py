"""Scoring jobs: batch scoring of requests and end-to-end model testing."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import FeatureProfile
from grainline.functions import paths
from grainline.functions.labels import UNKNOWN, to_response_label
from grainline.functions.times import utc_now
from grainline.operators.evaluation import MACRO, WEIGHTED, evaluate
from grainline.operators.partitioning import cached, repartition_if_small
from grainline.operators.prediction import Predictor
from grainline.operators.requests import (
    OK,
    deduplicate_requests,
    parse_request_bodies,
    encode_request_body,
)
from grainline.operators.scoring import RESPONSE_FIELDS, ScoringService, responses
from grainline.operators.traffic import summarise_calls
from grainline.plans.registry import DEFAULT_DEPLOYMENT, ModelRegistry, load_model
from grainline.sources import files
from grainline.sources.image_folders import open_image_files
from grainline.sources.models import StoredModel
from grainline.sources.versioned import VersionedTable, open_table, overwrite_table


def load_scoring_service(
    spark: SparkSession, model: StoredModel | str, profile: FeatureProfile | None = None
) -> ScoringService:
    """Create a scoring service from a model or a model path. Raises if no model is found."""
    return ScoringService(
        load_model(spark, model) if isinstance(model, str) else model, profile
    )


def unpack_requests(
    spark: SparkSession, requests: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write valid requests' bytes to ``images`` and invalid requests' statuses to ``quarantine``; return the union."""
    deduplicated_df = repartition_if_small(
        deduplicate_requests(open_table(spark, requests)), "request_id"
    )
    with cached(parse_request_bodies(deduplicated_df)) as parsed_df:
        valid_df = overwrite_table(
            parsed_df.filter(F.col("status") == OK), f"{output_dir}/images"
        )
        invalid_df = overwrite_table(
            parsed_df.filter(F.col("status") != OK).drop("file_bytes"),
            f"{output_dir}/quarantine",
        )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def score_requests(
    spark: SparkSession,
    requests: DataFrame | str,
    model: StoredModel | str,
    output_path: str,
    profile: FeatureProfile | None = None,
) -> DataFrame:
    """Score requests and return one response per request ID, overwriting any previous output.

    The output is JSON Lines, where ``response`` holds either the prediction and probability or only the error.
    """
    service = load_scoring_service(spark, model, profile)
    table = VersionedTable(spark, output_path, file_format="json")
    with responses(
        open_table(spark, requests).select("request_id", "raw_body"),
        "request_id",
        service,
    ) as responses_df:
        deduplicated_df = responses_df.dropDuplicates(["request_id"])
        table.replace(
            deduplicated_df.select(
                "request_id",
                "model_version",
                F.struct(*RESPONSE_FIELDS).alias("response"),
            )
        )
    return read_responses(spark, output_path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return (
        VersionedTable(spark, path)
        .read()
        .select("request_id", "model_version", "response.*")
    )


def run_endpoint_test(
    spark: SparkSession,
    source: DataFrame | str,
    model: StoredModel | str,
    output_dir: str,
    profile: FeatureProfile | None = None,
) -> DataFrame:
    """Score every file in a label folder as a request, and summarise the results per delivery.

    Writes the ``responses`` and ``summary`` tables and returns the latter. Failed requests count as
    incorrect. Latency is the time a task spent decoding the image and extracting its features.
    """
    service = load_scoring_service(spark, model, profile)
    image_files_df = open_image_files(spark, source)
    label_folder = paths.extract_label_folder("file_path")
    requests_df = image_files_df.filter(label_folder.isNotNull()).select(
        "file_path", "drop_name", encode_request_body("file_bytes").alias("raw_body")
    )
    with responses(requests_df, "file_path", service) as responses_df:
        calls_df = responses_df.select(
            "drop_name",
            "file_path",
            paths.file_name("file_path").alias("name"),
            F.coalesce("prediction", F.lit(UNKNOWN)).alias("pred"),
            "probability",
            to_response_label(label_folder).alias("truth"),
            F.col("elapsed_ms").alias("latency_ms"),
        )
        call_log_df = overwrite_table(calls_df, f"{output_dir}/responses")
    metrics_df = summarise_calls(call_log_df, ["drop_name"]).drop("num_labelled")
    summary_df = (
        image_files_df.select("drop_name")
        .distinct()
        .join(metrics_df, "drop_name", "left")
        .fillna(0, ["num_calls", "num_failed", "num_correct", "accuracy"])
        .withColumnsRenamed({"num_calls": "num_samples", "num_failed": "num_unknown"})
    )
    return overwrite_table(summary_df, f"{output_dir}/summary")


def check_deployment(
    spark: SparkSession,
    source: DataFrame | str,
    registry_path: str,
    output_dir: str,
    deployment: str = DEFAULT_DEPLOYMENT,
) -> DataFrame:
    """Run the endpoint test on a deployment, regardless of its traffic, and write to that deployment's folder."""
    model = ModelRegistry(spark, registry_path).deployed_model(deployment)
    return run_endpoint_test(
        spark, source, model, deployment_folder(output_dir, deployment)
    )


def deployment_folder(output_dir: str, deployment: str) -> str:
    return f"{output_dir}/deployment={quote(deployment, safe='')}"


def write_model_metrics(
    features_df: DataFrame, model: StoredModel, output_path: str
) -> dict:
    """Evaluate a stored model on labelled feature rows, write the metrics as JSON and return them."""
    evaluation = evaluate(Predictor(model).predict(features_df))
    metrics = {
        "model_version": model.version,
        "feature_set_version": model.set_version,
        "selected_features": model.inputs,
        "num_features": len(model.inputs),
        "num_samples": evaluation.num_samples,
        "num_unscored": evaluation.num_unscored,
        "confusion_matrix": evaluation.confusion_matrix,
        "accuracy": evaluation.accuracy,
        "macro_f1": evaluation.f1(MACRO),
        "weighted_f1": evaluation.f1(WEIGHTED),
        "classification_report": evaluation.classification_report,
        "evaluated_at_utc": utc_now().isoformat(),
    }
    files.write_json(features_df.sparkSession, output_path, metrics)
    return metrics
