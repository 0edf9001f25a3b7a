"""Model registry: a directory with the ``versions`` and ``deployments`` tables and a ``forests`` subdirectory.

Each model name has its own version history, and each version references its own copy of the forest's nodes.
The nodes are written before the version entry, and the entry is committed before a deployment can reference it,
so an interrupted job never leaves an entry or traffic pointing to a partially written model.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.times import as_utc, utc_now
from grainline.sources import files
from grainline.sources.models import (
    NODE_COLUMNS,
    StoredModel,
    is_model_folder,
    load_model_folder,
    list_registered_models,
)
from grainline.sources.tables import create_local_df
from grainline.sources.versioned import VersionedTable, open_table

DEFAULT_DEPLOYMENT = "blue"
DEFAULT_NAME = "tumor_ga_model"
DEPLOYMENT_SCHEMA = "deployment string, model_name string, model_version bigint, traffic_percent int, updated_at timestamp"
_MODEL_METADATA_SCHEMA = (
    "model_version bigint, registered_at timestamp, set_version string, selected_features array<string>, "
    "class_names array<string>"
)


def _matches_model_version(name: str, version: int) -> Column:
    return (F.col("model_name") == name) & (F.col("model_version") == version)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.versions = VersionedTable(spark, f"{root}/versions")
        self.deployments = VersionedTable(spark, f"{root}/deployments")

    def latest_version(self, name: str = DEFAULT_NAME) -> int:
        """Return the highest version number registered under ``name``, or 0 if there is none."""
        if not self.versions.exists():
            return 0
        return (
            self.versions.read()
            .filter(F.col("model_name") == name)
            .agg(F.max("model_version"))
            .first()[0]
            or 0
        )

    def register(
        self,
        model: StoredModel | str,
        name: str = DEFAULT_NAME,
        description: str | None = None,
        tags: Mapping[str, str] | None = None,
        registered_at: datetime | None = None,
    ) -> int:
        """Register a model or model folder as the next version of ``name``, and return the version number.

        In addition to ``tags``, the version gets a ``registered_at_utc`` tag formatted as ``yyyyMMddHHmmss``.
        """
        model = (
            load_model_folder(self.spark, model) if isinstance(model, str) else model
        )
        version = self.latest_version(name) + 1
        timestamp = as_utc(registered_at or utc_now())
        entry = (
            version,
            timestamp,
            model.set_version,
            model.selected_features,
            model.class_names,
        )
        nodes_df = model.nodes.withColumn(
            "model_version", F.lit(version).cast("bigint")
        )
        tags = {
            "registered_at_utc": f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}",
            **(tags or {}),
        }
        self._add(
            create_local_df(self.spark, [entry], _MODEL_METADATA_SCHEMA),
            nodes_df,
            name,
            description,
            tags,
        )
        return version

    def adopt(self, versions_df: DataFrame, name: str = DEFAULT_NAME) -> None:
        """Initialize the history of ``name`` from a versions table with ``nodes``, preserving version numbers."""
        if self.latest_version(name):
            raise ValueError(f"{name} has versions already")
        entries_df = versions_df.select(
            create_local_df(self.spark, [], _MODEL_METADATA_SCHEMA).columns
        )
        self._add(
            entries_df,
            versions_df.select("model_version", F.inline("nodes")),
            name,
            None,
            {},
        )

    def _add(
        self,
        entries_df: DataFrame,
        nodes_df: DataFrame,
        name: str,
        description: str | None,
        tags: Mapping,
    ) -> None:
        forest_dir = f"forests/{uuid.uuid4().hex}"
        nodes_df.write.parquet(f"{self.root}/{forest_dir}")
        sizes_df = nodes_df.groupBy("model_version").agg(
            F.count("*").alias("num_nodes"),
            F.count_distinct("tree_no").cast("int").alias("num_trees"),
            (F.max("feature_no") + 1).alias("num_inputs"),
        )
        metadata_columns = {
            "model_name": F.lit(name),
            "description": F.lit(description).cast("string"),
            "tags": F.create_map(
                *(F.lit(text) for tag in tags.items() for text in tag)
            ).cast("map<string, string>"),
            "forest": F.lit(forest_dir),
        }
        self.versions.append(
            entries_df.join(sizes_df, "model_version", "left")
            .fillna(0)
            .withColumns(metadata_columns)
        )

    def model(self, version: int, name: str = DEFAULT_NAME) -> StoredModel:
        entry = None
        if self.versions.exists():
            entries_df = self.versions.read().filter(
                _matches_model_version(name, version)
            )
            entry = entries_df.withColumn(
                "registered_at", F.unix_micros("registered_at")
            ).first()
        if entry is None:
            raise LookupError(f"version {version} of {name} is not registered")
        nodes_df = self.spark.read.parquet(f"{self.root}/{entry.forest}").filter(
            F.col("model_version") == version
        )
        metadata = (
            entry.num_nodes,
            entry.num_inputs,
            entry.class_names,
            entry.selected_features,
            entry.set_version,
        )
        return StoredModel(
            nodes_df.select(*NODE_COLUMNS), *metadata, version, entry.registered_at
        )

    def deploy(
        self,
        version: int,
        deployment: str = DEFAULT_DEPLOYMENT,
        name: str = DEFAULT_NAME,
        *,
        take_traffic: bool = True,
    ) -> None:
        """Create or update a deployment to serve a model version.

        With ``take_traffic``, all traffic is routed to it. Otherwise the traffic allocation is unchanged.
        """
        self.model(version, name)
        deployments_df = self.deployments.read_or(
            create_local_df(self.spark, [], DEPLOYMENT_SCHEMA)
        )
        others_df = deployments_df.filter(F.col("deployment") != deployment)
        if take_traffic:
            traffic_percent = 100
            others_df = others_df.withColumn("traffic_percent", F.lit(0))
        else:
            existing_record = deployments_df.filter(
                F.col("deployment") == deployment
            ).first()
            traffic_percent = existing_record.traffic_percent if existing_record else 0
        record_df = create_local_df(
            self.spark,
            [(deployment, name, version, traffic_percent, utc_now())],
            DEPLOYMENT_SCHEMA,
        )
        self.deployments.replace(record_df.unionByName(others_df))

    def deployed_model(self, deployment: str | None = None) -> StoredModel:
        """Return the model served by ``deployment``, defaulting to the deployment that receives all traffic."""
        condition = (
            F.col("traffic_percent") == 100
            if deployment is None
            else F.col("deployment") == deployment
        )
        record = self.deployments.read().filter(condition).first()
        if record is None:
            raise LookupError(f"there is no deployment {deployment or 'with traffic'}")
        return self.model(record.model_version, record.model_name)

    def overview(self, name: str = DEFAULT_NAME) -> DataFrame:
        """Return every version of ``name`` with its traffic percentage, feature count and tree count."""
        deployments_df = self.deployments.read().filter(F.col("model_name") == name)
        traffic_df = deployments_df.groupBy("model_version").agg(
            F.max("traffic_percent").alias("traffic_percent")
        )
        versions_df = (
            self.versions.read()
            .filter(F.col("model_name") == name)
            .join(traffic_df, "model_version", "left")
        )
        num_features = F.array_size("selected_features").alias("num_features")
        return versions_df.fillna(0, "traffic_percent").select(
            "model_version", "traffic_percent", num_features, "num_trees"
        )


def load_model(spark: SparkSession, path: str) -> StoredModel:
    """Load the model to use for scoring.

    ``path`` may be a model folder, a registry (loads the deployed model), or a standalone versions
    table (loads the latest version that has a feature list).
    """
    if not files.is_file(spark, path):
        if is_model_folder(spark, path):
            return load_model_folder(spark, path)
        if (registry := ModelRegistry(spark, path)).versions.exists():
            return registry.deployed_model()
    candidates = [
        m
        for m in list_registered_models(open_table(spark, path))
        if m.selected_features is not None
    ]
    if not candidates:
        raise LookupError(f"{path} holds no model that lists its features")
    return candidates[-1]
