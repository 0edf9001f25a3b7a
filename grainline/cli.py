"""Run jobs from the command line or through spark-submit.

Each subcommand is a function in this module. Its parameters become options, required unless they have a default.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from grainline.features import STORE_FEATURES
from grainline.functions.times import utc_now
from grainline.operators.declarations import collect_feature_sets
from grainline.operators.deliveries import scan_images
from grainline.operators.forests import MAX_FIT_ROWS
from grainline.operators.partitioning import DEFAULT_BUCKETS
from grainline.plans import (
    bronze,
    end_to_end,
    feature_store,
    importing,
    scoring,
    selection,
    silver,
    training,
)
from grainline.plans.gold import run_gold
from grainline.plans.registry import DEFAULT_DEPLOYMENT, DEFAULT_NAME, ModelRegistry
from grainline.plans.selection import FOREST, Search
from grainline.plans.split import write_split
from grainline.plans.training import DEFAULT_SET_VERSION
from grainline.sources.image_folders import open_image_files
from grainline.sources.versioned import open_table, overwrite_table
from grainline.streaming.batches import read_parquet_stream
from grainline.streaming.feature_store import materialize_continuously
from grainline.streaming.images import (
    WatchedFolders,
    extract_continuously,
    ingest_continuously,
)
from grainline.streaming.labelled import label_continuously
from grainline.streaming.requests import score_across_rollovers, score_continuously
from grainline.streaming.traffic import summarise_hourly


def _open_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return open_table(spark, path) if path else None


def _parse_time_window(start: str | None, end: str | None) -> feature_store.TimeWindow:
    default = feature_store.TimeWindow.settled_at(utc_now())
    return feature_store.TimeWindow(
        datetime.fromisoformat(start) if start else default.start,
        datetime.fromisoformat(end) if end else default.end,
    )


def scan(spark, images, missing_folder="skip"):
    """Count labelled images in a directory tree or file table. Set --missing-folder to skip or fail."""
    strict = {"skip": False, "fail": True}[missing_folder]
    return (
        scan_images(open_image_files(spark, images), require_both_folders=strict)
        .groupBy("label", "suffix")
        .count()
    )


def ingest(spark, images, store, listing=None):
    """Copy labelled images into the bronze store. --listing is a table of externally stored blob paths."""
    return (
        bronze.ingest(spark, images, store, _open_optional_table(spark, listing))
        .groupBy("action")
        .count()
    )


def extract(spark, images, output):
    """Extract the 168 silver features from a directory tree, file table or bronze store."""
    return silver.extract_features(spark, images, output)


def upsert(spark, images, output, initial=None, buckets=DEFAULT_BUCKETS):
    """Upsert features of new images into a silver table by image id. --initial seeds a new table."""
    merged_df = silver.upsert_features(
        spark, images, output, _open_optional_table(spark, initial), buckets
    )
    return merged_df.groupBy("origin").count()


def extract_records(spark, images, output):
    """Write timestamped records of the 112 feature store features, for use as a backfill source."""
    return {"num_records": feature_store.extract_records(spark, images, output).count()}


def backfill(
    spark,
    source,
    store,
    feature_set,
    version,
    start=None,
    end=None,
    statuses="None,Incomplete",
    specs=None,
):
    """Backfill a feature set's pending days. Times are ISO 8601; --specs is a table that declares its features."""
    window = _parse_time_window(start, end)
    features = STORE_FEATURES
    if specs:
        specs_by_key = {
            (spec.name, spec.version): spec
            for spec in collect_feature_sets(open_table(spark, specs))
        }
        features = specs_by_key[feature_set, version].features
    table = feature_store.backfill(
        spark,
        source,
        store,
        feature_set,
        version,
        window,
        statuses.split(","),
        features,
    )
    return {"stored_days": len(table.partitions())}


def backfill_declared(spark, declarations, store, start=None, end=None):
    """Backfill feature sets from comma-separated JSON files, each with name, version, source, keys, time, features."""
    valid_specs = feature_store.backfill_all(
        spark, declarations.split(","), store, _parse_time_window(start, end)
    )
    return [f"{spec.name} {spec.version}" for spec in valid_specs]


def materialize(spark, source, specs, store):
    """Materialize every valid declared feature set version to the offline store."""
    return [
        f"{spec.name} {spec.version}"
        for spec in feature_store.materialize_versions(spark, source, specs, store)
    ]


def split(spark, features, train_output, test_output):
    """Write an exact stratified 80/20 train/test split."""
    return write_split(spark, features, train_output, test_output)


def select(
    spark,
    train_input,
    selected_output,
    baseline_metrics_output,
    ga_metrics_output,
    fitness=FOREST,
    max_fit_rows=MAX_FIT_ROWS,
):
    """Run baseline and genetic algorithm feature selection. Set --fitness to forest or bayes."""
    outputs = selected_output, baseline_metrics_output, ga_metrics_output
    return selection.select_features(
        spark, train_input, *outputs, Search(fitness, max_fit_rows=max_fit_rows)
    )


def train(
    spark,
    train_input,
    test_input,
    selected_input,
    model_output,
    metrics_output,
    set_version=DEFAULT_SET_VERSION,
    max_fit_rows=MAX_FIT_ROWS,
):
    """Train the final random forest on the selected features, then evaluate and save it."""
    paths = train_input, test_input, selected_input, model_output, metrics_output
    return training.train_selected(
        spark, *paths, set_version, max_fit_rows=max_fit_rows
    ).metrics


def gold(
    spark,
    features,
    root,
    set_version=DEFAULT_SET_VERSION,
    fitness=FOREST,
    max_fit_rows=MAX_FIT_ROWS,
):
    """Run the train/test split, feature selection, training and evaluation as one restartable job."""
    return run_gold(
        spark, features, root, set_version, Search(fitness, max_fit_rows=max_fit_rows)
    )


def import_outputs(spark, features, models, output, rename_asm=False):
    """Import an existing feature table and its models, optionally renaming the ASM property to asm."""
    return importing.import_outputs(
        spark, features, models, output, rename_asm=rename_asm
    )


def register(spark, model, registry, name=DEFAULT_NAME, description=None, tags="{}"):
    """Register a model directory as the next version of the named model. --tags is a JSON object of strings."""
    return {
        "model_version": ModelRegistry(spark, registry).register(
            model, name, description, json.loads(tags)
        )
    }


def deploy(
    spark,
    registry,
    model=None,
    version=0,
    name=DEFAULT_NAME,
    deployment=DEFAULT_DEPLOYMENT,
    no_traffic=False,
):
    """Deploy a model directory or registered version (default: latest). Route all traffic to it unless --no-traffic."""
    model_registry = ModelRegistry(spark, registry)
    version = (
        model_registry.register(model, name)
        if model
        else version or model_registry.latest_version(name)
    )
    model_registry.deploy(version, deployment, name, take_traffic=not no_traffic)
    return {"deployment": deployment, "model_version": version}


def score(spark, requests, model, output):
    """Score a table of requests using a model directory or a registry's deployed model."""
    return (
        scoring.score_requests(spark, requests, model, output)
        .groupBy("prediction", "error")
        .count()
    )


def check_endpoint(spark, images, model, output, deployment=None):
    """Score labelled test folders, optionally against a registry deployment that receives no traffic yet."""
    if deployment:
        return scoring.check_deployment(spark, images, model, output, deployment)
    return scoring.run_endpoint_test(spark, images, model, output)


def run_all(
    spark,
    images,
    requests,
    root,
    set_version=DEFAULT_SET_VERSION,
    fitness=FOREST,
    max_fit_rows=MAX_FIT_ROWS,
):
    """Run the end-to-end pipeline, from delivered images to scored requests, as one restartable job."""
    search_config = Search(fitness, max_fit_rows=max_fit_rows)
    result = end_to_end.run_end_to_end(
        spark, images, requests, root, set_version, search_config
    )
    return {"num_images": result.num_images, "test_accuracy": result.test_accuracy}


def query(spark, name, data_dir, output=None):
    """Run a built-in query such as traffic.confusion_matrix on a directory of tables, and show or write the result."""
    module_name, _, function_name = name.partition(".")
    result_df = getattr(
        import_module(f"grainline.queries.{module_name}"), function_name
    )(spark, data_dir)
    return overwrite_table(result_df, output) if output else result_df


def stream_ingest(spark, images, store, checkpoint, interval=None, files_per_batch=0):
    """Ingest images as they arrive in a landing directory."""
    watcher = WatchedFolders(spark, images, files_per_batch)
    ingest_continuously(
        watcher, store, checkpoint, interval=interval
    ).awaitTermination()


def stream_extract(spark, images, output, checkpoint, interval=None, files_per_batch=0):
    """Extract features into a silver table as images arrive in a landing directory."""
    watcher = WatchedFolders(spark, images, files_per_batch)
    extract_continuously(watcher, output, checkpoint, interval).awaitTermination()


def stream_score(
    spark, requests, model, output, checkpoint, interval=None, files_per_batch=0
):
    """Score a stream of requests with a single model, with exactly-once semantics."""
    request_stream = read_parquet_stream(
        spark, requests, "score_requests", files_per_batch
    )
    score_continuously(
        request_stream, model, output, checkpoint, interval=interval
    ).awaitTermination()


def stream_rollover(
    spark, requests, versions, output, checkpoint, interval=None, files_per_batch=0
):
    """Score a stream of requests, using the latest registered model version as of each request's timestamp."""
    request_stream = read_parquet_stream(
        spark, requests, "score_requests", files_per_batch
    )
    score_across_rollovers(
        request_stream, versions, output, checkpoint, interval
    ).awaitTermination()


def stream_materialize(
    spark,
    source,
    store,
    feature_set,
    version,
    checkpoint,
    interval=None,
    files_per_batch=0,
):
    """Incrementally materialize a feature set version to the offline store as records arrive."""
    record_stream = read_parquet_stream(
        spark, source, "feature_source", files_per_batch
    )
    materialize_continuously(
        record_stream, store, feature_set, version, checkpoint, interval=interval
    ).awaitTermination()


def stream_labels(
    spark,
    source,
    readings,
    output,
    checkpoint,
    interval=None,
    files_per_batch=0,
    buckets=DEFAULT_BUCKETS,
):
    """Maintain a table of each image's latest features and current label."""
    tables = (source, "feature_source"), (readings, "image_labels")
    streams = (read_parquet_stream(spark, *table, files_per_batch) for table in tables)
    label_continuously(
        *streams, output, checkpoint, interval=interval, num_buckets=buckets
    ).awaitTermination()


def stream_traffic(spark, log, output, checkpoint, interval=None, files_per_batch=0):
    """Aggregate the endpoint log into hourly metrics per deployment."""
    log_stream = read_parquet_stream(spark, log, "endpoint_log", files_per_batch)
    summarise_hourly(log_stream, output, checkpoint, interval).awaitTermination()


COMMANDS = (
    scan,
    ingest,
    extract,
    upsert,
    extract_records,
    backfill,
    backfill_declared,
    materialize,
    split,
    select,
    train,
    gold,
    import_outputs,
    register,
    deploy,
    score,
    check_endpoint,
    run_all,
    query,
    stream_ingest,
    stream_extract,
    stream_score,
    stream_rollover,
    stream_materialize,
    stream_labels,
    stream_traffic,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grainline",
        description="Image texture features, training and scoring on Spark.",
        epilog="Streams stop when they have caught up, unless they get an --interval such as '1 minute'.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = int if isinstance(default, int) else str
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    required=default is parameter.empty,
                    default=default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("grainline").setLevel(logging.INFO)
    result = command(
        SparkSession.builder.appName(f"grainline {command.__name__}").getOrCreate(),
        **options,
    )
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))
