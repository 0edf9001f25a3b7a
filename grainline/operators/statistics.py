"""Per-feature summary statistics. Null and non-finite values are treated as missing.

Features are unpivoted and partially aggregated within each task, so each task shuffles one partial
result per feature and group, regardless of the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.numbers import finite_or_null
from grainline.functions.times import utc_month
from grainline.functions.vectors import feature_name_at
from grainline.operators.partitioning import collect_at_most

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _aggregate_per_feature(
    df: DataFrame, names: Sequence[str], keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Explode ``features`` into ``value`` and aggregate the finite values by ``feature_name`` and ``keys``."""
    return (
        df.select(*keys, F.posexplode("features").alias("position", "value"))
        .withColumn("value", finite_or_null(F.col("value").cast("double")))
        .groupBy("position", *keys)
        .agg(
            F.count("value").alias("num_values"),
            *(column.alias(name) for name, column in aggregates.items())
        )
        .select(
            feature_name_at(names, "position").alias("feature_name"),
            *keys,
            "num_values",
            *aggregates
        )
    )


def compute_feature_statistics(
    df: DataFrame, names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute value and missing counts, mean, population standard deviation, min and max per feature and group."""
    return _aggregate_per_feature(
        df,
        names,
        keys,
        num_gaps=F.count_if(F.col("value").isNull()),
        feature_mean=F.avg("value"),
        feature_std=F.stddev_pop("value"),
        feature_min=F.min("value"),
        feature_max=F.max("value"),
    )


def compute_monthly_statistics(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute statistics per UTC month of ``event_ts``, including the month-over-month change in the mean."""
    monthly_stats = compute_feature_statistics(
        records.withColumn("month_start", utc_month("event_ts")), names, ["month_start"]
    )
    month_window = Window.partitionBy("feature_name").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    mean_change = F.when(
        is_consecutive, F.col("feature_mean") - F.lag("feature_mean").over(month_window)
    )
    return monthly_stats.drop("feature_min", "feature_max").withColumn(
        "mean_change", mean_change
    )


def estimate_feature_quantiles(
    df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate feature quantiles with mergeable sketches, returning one column per named quantile."""
    approx_quantiles = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = _aggregate_per_feature(df, names, keys, estimates=approx_quantiles)
    return estimates.withColumns(
        {name: F.get("estimates", i) for i, name in enumerate(quantiles)}
    ).drop("estimates")


def compute_feature_variances(
    df: DataFrame, names: Sequence[str], threshold: float = 0.0
) -> DataFrame:
    """Compute each feature's population variance, range and a ``keep`` flag for passing the threshold.

    A threshold of 0 is checked against the range, since floating-point error makes comparing variance to 0 unreliable.
    """
    is_non_constant = F.max("value") > F.min("value")
    variance = F.when(~is_non_constant, 0.0).otherwise(F.var_pop("value"))
    keep = is_non_constant if threshold == 0 else variance > threshold
    return _aggregate_per_feature(
        df,
        names,
        [],
        variance=variance,
        value_range=F.max("value") - F.min("value"),
        keep=keep.eqNullSafe(True),
    )


def select_by_variance(
    df: DataFrame, names: Sequence[str], threshold: float = 0.0
) -> list[str]:
    """Return the names of the features that pass the variance threshold, preserving input order."""
    selected_df = (
        compute_feature_variances(df, names, threshold)
        .filter("keep")
        .select("feature_name")
    )
    selected_names = {
        row.feature_name for row in collect_at_most(selected_df, len(names), "features")
    }
    return [name for name in names if name in selected_names]
