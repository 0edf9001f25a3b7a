"""Resume a multi-stage job from its last completed stage."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.sources import files

logger = logging.getLogger(__name__)


def compute_content_digest(df: DataFrame) -> str:
    """Return a short digest of the DataFrame's contents that is independent of row order."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


class StageRunner:
    """Run stages in order, writing a completion marker for each under ``root/_stages``.

    A stage's result is reused only if its inputs and the previous stage's run ID are unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.previous_run: str | None = None

    def run(self, name: str, inputs: Any, stage_fn: Callable[[], Any]) -> Any:
        """Run the stage or return its cached result. The result and ``inputs`` must be JSON-serializable."""
        marker_path = f"{self.root}/_stages/{name}.json"
        cache_key = json.dumps([self.previous_run, inputs], sort_keys=True)
        marker = (
            files.read_json(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else {}
        )
        if marker.get("origin") == cache_key:
            logger.info("stage %s is finished already", name)
        else:
            # Invalidate the old marker first, since the stage may overwrite the outputs it describes.
            files.write_json(self.spark, marker_path, {})
            marker = {
                "origin": cache_key,
                "run": uuid.uuid4().hex,
                "result": stage_fn(),
            }
            files.write_json(self.spark, marker_path, marker)
        self.previous_run = marker["run"]
        return marker["result"]
