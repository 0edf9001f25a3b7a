"""Persistence for forest models: model folders and the model registry table.

A forest is stored as a table of nodes. At an internal node, a row goes to ``low_node`` of the same tree
if the feature at index ``feature_no`` is at most ``threshold``, otherwise to ``high_node``. Node 0 is the
root, and each leaf stores its class 1 proportion in ``leaf_share``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import SERVING_FEATURES
from grainline.operators.partitioning import collect_at_most
from grainline.sources import files
from grainline.sources.versioned import VersionedTable

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature_no",
    "threshold",
    "low_node",
    "high_node",
    "leaf_share",
)
METADATA_FILE = "model_metadata.json"
MAX_VERSIONS = 100_000


@dataclass(frozen=True, eq=False)
class StoredModel:
    """A stored forest and its metadata. ``nodes`` remains a lazy DataFrame until prediction time."""

    nodes: DataFrame
    num_nodes: int
    num_inputs: int
    class_names: list[str]
    selected_features: list[str] | None
    set_version: str | None = None
    version: int | None = None
    registered_micros: int | None = None

    @property
    def inputs(self) -> list[str]:
        """Feature names in model input order. Defaults to all serving features, sorted by name."""
        return (
            sorted(SERVING_FEATURES)
            if self.selected_features is None
            else self.selected_features
        )

    def lists_only(self, names: Iterable[str]) -> bool:
        """Return whether ``selected_features`` is a non-empty subset of ``names``."""
        return bool(self.selected_features) and set(self.selected_features) <= set(
            names
        )

    def version_column(self) -> Column:
        return F.lit(self.version).cast("bigint").alias("model_version")


def list_registered_models(registry_df: DataFrame) -> list[StoredModel]:
    """Return the models in a registry table in ascending version order."""
    metadata_df = registry_df.select(
        F.size("nodes").alias("num_nodes"),
        F.coalesce(F.array_max("nodes.feature_no") + 1, F.lit(0)).alias("num_inputs"),
        "class_names",
        "selected_features",
        "set_version",
        F.col("model_version").alias("version"),
        F.unix_micros("registered_at").alias("registered_micros"),
    )
    rows = sorted(
        collect_at_most(metadata_df, MAX_VERSIONS, "model versions"),
        key=lambda row: row.version,
    )
    nodes_df = registry_df.select("model_version", F.inline("nodes"))
    return [
        StoredModel(
            nodes_df.filter(f"model_version = {row.version}").drop("model_version"),
            **row.asDict(),
        )
        for row in rows
    ]


def find_latest_compatible_model(
    registry_df: DataFrame, names: Sequence[str]
) -> StoredModel | None:
    """Return the latest registered model whose selected features are all in ``names``, or None."""
    return next(
        (
            model
            for model in reversed(list_registered_models(registry_df))
            if model.lists_only(names)
        ),
        None,
    )


def save_model(
    model_dir: str,
    nodes_df: DataFrame,
    selected_features: Sequence[str] | None,
    set_version: str | None,
    trained_at: str | None = None,
    class_names: Sequence[str] = ("0", "1"),
) -> None:
    """Write a model folder. The metadata and forest share a write ID so partial overwrites can be detected."""
    spark = nodes_df.sparkSession
    write_id = uuid.uuid4().hex
    metadata = {
        "selected_features": selected_features,
        "feature_set_version": set_version,
        "training_timestamp_utc": trained_at,
        "stamp": write_id,
    }
    files.write_json(spark, f"{model_dir}/{METADATA_FILE}", metadata)
    forest_df = nodes_df.select(
        *NODE_COLUMNS,
        F.lit(list(class_names)).alias("class_names"),
        F.lit(write_id).alias("stamp"),
    )
    VersionedTable(spark, f"{model_dir}/forest").replace(forest_df)


def is_model_folder(spark: SparkSession, path: str) -> bool:
    return any(
        files.exists(spark, f"{path}/{name}") for name in ("forest", METADATA_FILE)
    )


def load_model_folder(spark: SparkSession, model_dir: str) -> StoredModel:
    """Load a model folder. The forest is required; if the metadata is missing, ``selected_features`` is None."""
    table = VersionedTable(spark, f"{model_dir}/forest")
    metadata_path = f"{model_dir}/{METADATA_FILE}"
    if not table.exists():
        raise FileNotFoundError(f"no model at {model_dir}")
    metadata = (
        files.read_json(spark, metadata_path)
        if files.exists(spark, metadata_path)
        else {}
    )
    forest_df = table.read()
    num_nodes, max_feature_index, class_names, write_id = forest_df.agg(
        F.count("*"),
        F.coalesce(F.max("feature_no"), F.lit(-1)),
        F.first("class_names"),
        F.first("stamp"),
    ).first()
    if metadata.get("stamp", write_id) != write_id:
        raise ValueError(
            f"the model at {model_dir} is half written: its metadata belongs to another forest"
        )
    return StoredModel(
        forest_df.select(*NODE_COLUMNS),
        num_nodes,
        max_feature_index + 1,
        class_names,
        metadata.get("selected_features"),
        metadata.get("feature_set_version"),
    )
