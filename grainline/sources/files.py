"""Small-file utilities for any Hadoop-compatible file system that Spark is configured to use."""

import json
import tempfile
import uuid
from collections.abc import Iterable
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matches_any_glob(spark: SparkSession, folder: str, patterns: Iterable[str]) -> bool:
    """Return whether any of the glob patterns matches an entry in the folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    matches = (
        fs.globStatus(_get_filesystem_and_path(spark, f"{folder}/{pattern}")[1])
        for pattern in patterns
    )
    return fs.isDirectory(hadoop_path) and any(matches)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_get_filesystem_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = True
) -> None:
    """Write a file atomically by renaming a temporary file into place.

    With ``replace=False`` the write fails if the file exists. A folder is never overwritten.
    """
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    if not replace:
        raise FileExistsError(path)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, rename_options
    )


def write_json(
    spark: SparkSession, path: str, document: Any, *, replace: bool = True
) -> None:
    write_bytes(
        spark, path, json.dumps(document, indent=2).encode() + b"\n", replace=replace
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="grainline-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir()
    return f"{shared_dir.rstrip('/')}/grainline/{sc.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"
