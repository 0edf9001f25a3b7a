"""Restartable end-to-end pipeline, from image ingestion to batch scoring."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grainline.plans import bronze, silver
from grainline.plans.gold import GoldPaths, run_gold
from grainline.plans.scoring import read_responses, score_requests
from grainline.plans.selection import Search
from grainline.plans.stages import StageRunner, compute_content_digest
from grainline.plans.training import DEFAULT_SET_VERSION
from grainline.sources.image_folders import open_image_files
from grainline.sources.versioned import open_table


class PipelineResult(NamedTuple):
    responses: DataFrame
    num_images: int
    test_accuracy: float


def run_end_to_end(
    spark: SparkSession,
    images: DataFrame | str,
    requests: DataFrame | str,
    root: str,
    set_version: str = DEFAULT_SET_VERSION,
    search_config: Search = Search(),
) -> PipelineResult:
    """Ingest images, extract and select features, train a model, and score the requests with the saved model.

    Writes ``bronze``, ``silver``, ``gold`` and ``responses`` under ``root``. A rerun executes only the
    stages that didn't finish or whose input changed, so new requests alone don't trigger retraining.
    """
    image_files, requests = open_image_files(spark, images), open_table(spark, requests)
    bronze_path, silver_path, gold_path, responses_path = (
        f"{root}/{name}" for name in ("bronze", "silver", "gold", "responses")
    )

    def ingest() -> None:
        bronze.ingest(spark, image_files, bronze_path)

    def extract() -> dict:
        return silver.extract_features(spark, bronze_path, silver_path)

    def train() -> float:
        return run_gold(
            spark,
            silver.features_path(silver_path),
            gold_path,
            set_version,
            search_config,
        )["training"]["accuracy"]

    def score() -> None:
        score_requests(spark, requests, GoldPaths(gold_path).model, responses_path)

    runner = StageRunner(spark, root)
    runner.run(
        "bronze", compute_content_digest(image_files.select("file_path")), ingest
    )
    extraction_metrics = runner.run("silver", None, extract)
    accuracy = runner.run("gold", [set_version, asdict(search_config)], train)
    runner.run(
        "responses", compute_content_digest(requests.select("request_id")), score
    )
    return PipelineResult(
        read_responses(spark, responses_path),
        extraction_metrics["num_images"],
        accuracy,
    )
