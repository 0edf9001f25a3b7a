"""Read labelled feature tables for dataset splitting, feature selection and training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from grainline.functions.vectors import assemble_vector
from grainline.operators.splits import FINGERPRINT, with_fingerprint
from grainline.sources.tables import require_columns
from grainline.sources.versioned import open_table


def read_features(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a feature table, file or folder and validate that it has a ``label`` column."""
    df = open_table(spark, source)
    require_columns(df, ["label"], "the feature input")
    return df


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ``image_id`` and ``label``."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in ("image_id", "label")]


def to_examples(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``image_id``, ``label``, the row fingerprint and a ``features`` vector of the named columns."""
    require_columns(df, ["image_id", "label", *names], "the feature input")
    return with_fingerprint(df).select(
        "image_id", "label", FINGERPRINT, assemble_vector(names)
    )


def read_feature_vectors(
    spark: SparkSession, source: DataFrame | str, names: Sequence[str]
) -> DataFrame:
    """Read ``image_id``, ``label`` and a vector of the named features, filling missing columns with null."""
    df = read_features(spark, source)
    missing_cols = dict.fromkeys(
        set(names) - set(df.columns), F.lit(None).cast("double")
    )
    return df.withColumns(missing_cols).select(
        "image_id", "label", assemble_vector(names)
    )
