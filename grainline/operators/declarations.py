"""Feature set declarations, and schema validation of sources against them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions.vectors import array_sql, feature_name_at, quoted
from grainline.operators.partitioning import collect_at_most
from grainline.sources.tables import create_local_df

ENTITY_KEY = "image_id"
FEATURE_SET_KEY = ["feature_set", "set_version"]
MAX_DECLARED_FIELDS = 1_000_000


def _is_nan_sql(name: str, dtype: str) -> str:
    return f"isnan({quoted(name)})" if dtype in ("float", "double") else "false"


@dataclass(frozen=True)
class FeatureSet:
    """One version of a feature set. ``fields`` maps names to Spark types, in column order."""

    name: str
    version: str
    fields: dict[str, str]

    @property
    def features(self) -> list[str]:
        return [field for field in self.fields if field != ENTITY_KEY]

    def gap_count(self) -> Column:
        """Count the null or NaN features in each row."""
        missing_checks = (
            f"{quoted(name)} IS NULL OR {_is_nan_sql(name, self.fields[name])}"
            for name in self.features
        )
        return F.size(
            F.array_remove(
                F.expr(array_sql(missing_checks)).cast("array<boolean>"), False
            )
        )

    def problems(self, source: DataFrame) -> list[str]:
        """Return the source's schema mismatches against this version, or an empty list if it is compatible."""
        actual_types = dict(source.dtypes)
        return [
            (
                f"{field} is {actual_types[field]}, not {declared_type}"
                if field in actual_types
                else f"{field} is missing"
            )
            for field, declared_type in self.fields.items()
            if actual_types.get(field) != declared_type
        ]


@dataclass(frozen=True)
class FeatureSetDeclaration:
    """The source of one feature set version, with its key, timestamp and feature columns.

    Rows with the same keys and timestamp are deduplicated by keeping the greatest ``record_id``, which
    defaults to the source's first column.
    """

    name: str
    version: str
    source: DataFrame | str
    keys: Sequence[str]
    time: str
    features: Sequence[str]
    record_id: str | None = None

    def problems(self, source: DataFrame) -> list[str]:
        """Return the validation errors that prevent storing the source as declared, or an empty list if none."""
        types = dict(source.dtypes)
        required_columns = dict.fromkeys(
            filter(None, [*self.keys, self.time, self.record_id, *self.features])
        )
        errors = [
            f"{column} is missing" for column in required_columns if column not in types
        ]
        if types.get(self.time, "timestamp") != "timestamp":
            errors.append(f"{self.time} is {types[self.time]}, not timestamp")
        return errors if self.keys else [*errors, "there is no key"]


def collect_feature_sets(specs: DataFrame) -> list[FeatureSet]:
    """Collect the feature set versions from a table with one row per version and field."""
    fields = specs.select(*FEATURE_SET_KEY, "column_no", "field_name", "field_type")
    rows = sorted(collect_at_most(fields, MAX_DECLARED_FIELDS, "declared fields"))
    return [
        FeatureSet(name, version, {row.field_name: row.field_type for row in group})
        for (name, version), group in groupby(rows, key=lambda row: row[:2])
    ]


def explode_feature_sets(sets: Sequence[FeatureSet]) -> Column:
    """Return a generator column that repeats each row for every ``feature_set`` and ``set_version``."""
    keys = F.array(
        *(
            F.struct(F.lit(feature_set.name), F.lit(feature_set.version))
            for feature_set in sets
        )
    )
    return F.inline(
        keys.cast("array<struct<feature_set: string, set_version: string>>")
    )


def count_missing_values(source: DataFrame) -> DataFrame:
    """Return each column's name, type, null count and NaN count, computed in a single pass."""
    names, types = zip(*source.dtypes)
    # Emit a code only for missing values: 2 * column index for a null, and 2 * column index + 1 for a NaN.
    codes = [
        f"CASE WHEN {quoted(name)} IS NULL THEN {2 * i} WHEN {_is_nan_sql(name, dtype)} THEN {2 * i + 1} ELSE -1 END"
        for i, (name, dtype) in enumerate(source.dtypes)
    ]
    code_counts = (
        source.selectExpr(f"explode(array_remove({array_sql(codes)}, -1)) AS code")
        .groupBy("code")
        .count()
    )
    zero_counts = create_local_df(
        source.sparkSession, ((2 * i, 0) for i in range(len(names))), code_counts.schema
    )
    is_nan = F.col("code") % 2
    counts = (
        code_counts.union(zero_counts)
        .groupBy(F.shiftright("code", 1).alias("position"))
        .agg(
            F.sum((1 - is_nan) * F.col("count")).alias("num_null"),
            F.sum(is_nan * F.col("count")).alias("num_nan"),
        )
    )
    return counts.select(
        feature_name_at(names, "position").alias("field_name"),
        feature_name_at(types, "position").alias("actual_type"),
        "num_null",
        "num_nan",
    )


def compare_schemas(source: DataFrame, specs: DataFrame) -> DataFrame:
    """Compare the source with each declared version, marking every field as missing, extra, wrong_type or ok."""
    actual = count_missing_values(source).select(
        "*", explode_feature_sets(collect_feature_sets(specs))
    )
    declared = specs.select(
        *FEATURE_SET_KEY, "field_name", F.col("field_type").alias("declared_type")
    )
    finding = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "extra")
        .when(F.col("actual_type") != F.col("declared_type"), "wrong_type")
        .otherwise("ok")
    )
    return declared.join(actual, [*FEATURE_SET_KEY, "field_name"], "full").select(
        *FEATURE_SET_KEY,
        "field_name",
        "declared_type",
        "actual_type",
        finding.alias("finding"),
        "num_null",
        "num_nan",
    )
