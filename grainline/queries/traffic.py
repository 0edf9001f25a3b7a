"""Accuracy, latency and volume metrics for logged scoring calls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions.labels import to_response_label
from grainline.operators import evaluation, traffic
from grainline.sources.tables import read_table


def _read_endpoint_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoint_log")


def _count_deployment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    calls_df = traffic.deduplicate_calls(
        _read_endpoint_log(spark, data_dir), "deployment", "truth", "pred"
    )
    return evaluation.count_outcomes(calls_df, ["deployment"])


def prediction_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each call's raw class name to a response label and flag whether it matches the ground truth."""
    label = to_response_label(F.col("pred"))
    calls_df = traffic.deduplicate_calls(
        _read_endpoint_log(spark, data_dir), "pred", "truth"
    )
    return calls_df.select(
        "call_id", label.alias("prediction"), (label == F.col("truth")).alias("correct")
    )


def endpoint_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample counts, accuracy, mean latency and exact p95 latency for each test run."""
    calls_df = traffic.deduplicate_calls(
        _read_endpoint_log(spark, data_dir), "run_id", "pred", "truth", "latency_ms"
    )
    runs_df = traffic.summarise_calls(calls_df, ["run_id"]).withColumnRenamed(
        "num_calls", "num_samples"
    )
    return runs_df.select(
        "run_id",
        "num_samples",
        "num_labelled",
        "accuracy",
        "avg_latency_ms",
        "p95_latency_ms",
    )


def deployment_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's call volume, failures, accuracy and exact latency, per UTC day and overall."""
    columns = (
        "deployment",
        "period",
        "num_calls",
        "num_failed",
        "accuracy",
        "avg_latency_ms",
        "p95_latency_ms",
    )
    return traffic.summarise_daily_calls(_read_endpoint_log(spark, data_dir)).select(
        *columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a square confusion matrix for each deployment, including cells with a zero count."""
    cells_df = evaluation.build_confusion_matrices(
        _count_deployment_outcomes(spark, data_dir), ["deployment"]
    )
    return cells_df.select(
        "deployment",
        "truth",
        "pred",
        "truth_no",
        "pred_no",
        F.col("count").alias("num_calls"),
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per deployment and class, with averages and accuracy."""
    # The average rows cover all of a deployment's calls, so the window maxima are the deployment totals.
    deployment_window = Window.partitionBy("deployment")
    accuracy = F.max("correct").over(deployment_window) / F.max("support").over(
        deployment_window
    )
    report_df = evaluation.build_classification_reports(
        _count_deployment_outcomes(spark, data_dir), ["deployment"]
    )
    return report_df.withColumn("accuracy", accuracy).drop("correct")


def accuracy_against_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's accuracy against current image labels, including calls logged without ground truth."""
    return traffic.compute_accuracy_by_current_labels(
        _read_endpoint_log(spark, data_dir), read_table(spark, data_dir, "image_labels")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per deployment, by month and overall."""
    return traffic.estimate_latency_percentiles(_read_endpoint_log(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images scored per deployment, by month and overall."""
    return traffic.estimate_distinct_images(_read_endpoint_log(spark, data_dir))
