"""Column expressions for feature vectors.

Tables store one named column per feature, while operators use a single array column, which keeps query
plans small and eligible for whole-stage code generation. Expressions over all features are built as SQL
strings, which takes one JVM call instead of several hundred.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions.numbers import is_finite


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def build_struct(names: Iterable[str]) -> Column:
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def string_array_literal(strings: Sequence[str]) -> Column:
    """Build a string array literal, hex-encoding the elements to avoid escaping."""
    return F.expr(array_sql(f"X'{text.encode().hex()}'" for text in strings)).cast(
        "array<string>"
    )


def assemble_vector(names: Sequence[str]) -> Column:
    """Assemble the named columns into the ``features`` array column."""
    return F.expr(array_sql(map(quoted, names))).alias("features")


def slice_vector(indices: Iterable[int]) -> Column:
    """Select the elements of ``features`` at the given indices, in that order."""
    return F.expr(array_sql(f"features[{index}]" for index in indices)).alias(
        "features"
    )


def expand_feature_vector(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array column with one column per feature name."""
    other_columns = [quoted(column) for column in df.columns if column != "features"]
    return df.selectExpr(
        *other_columns,
        *(f"features[{i}] AS {quoted(name)}" for i, name in enumerate(names)),
    )


def feature_name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up the feature name at a vector index."""
    return F.get(string_array_literal(names), index)


def mean_and_std(values: Column) -> Column:
    """Return ``[mean, population standard deviation]`` of an array's finite values, or nulls if it has none."""

    def compute_stats(finite_values: Column) -> Column:
        # Shift by the first value so that a constant array has a standard deviation of exactly 0.
        offset = F.get(finite_values, 0)
        count = F.size(finite_values)
        shifted_mean = F.try_divide(
            F.aggregate(finite_values, F.lit(0.0), lambda acc, x: acc + (x - offset)),
            count,
        )
        sum_squares = F.aggregate(
            finite_values, F.lit(0.0), lambda acc, x: acc + (x - offset) * (x - offset)
        )
        return F.array(
            offset + shifted_mean,
            F.sqrt(F.try_divide(sum_squares, count) - F.pow(shifted_mean, 2)),
        )

    return F.transform(F.array(F.filter(values, is_finite)), compute_stats)[0]
