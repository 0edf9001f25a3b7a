"""Input table readers and schemas, and helpers for building small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainline.features import STORE_FEATURES

# Explicit schemas for tables that are also read as streams, where schema inference is unavailable.
STREAM_SCHEMAS = {
    "image_files": (
        "file_path string, drop_name string, modified_at timestamp, size_bytes bigint, file_bytes binary"
    ),
    "feature_source": (
        "record_id bigint, image_id string, event_ts timestamp, arrived_at timestamp, "
        + ", ".join(f"{name} float" for name in STORE_FEATURES)
    ),
    "image_labels": "label_id bigint, image_id string, label int, labeled_at timestamp",
    "score_requests": "request_id bigint, received_at timestamp, caller string, raw_body string",
    "endpoint_log": (
        "call_id bigint, called_at timestamp, run_id bigint, deployment string, image_name string, "
        "pred string, truth string, probability double, latency_ms double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no tasks and has known size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if any of the named columns is missing. The check is case-sensitive."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing_cols)}")
