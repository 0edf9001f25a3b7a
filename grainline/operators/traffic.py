"""Traffic, latency and accuracy metrics computed from the scoring call log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.functions.labels import UNKNOWN, to_response_label
from grainline.functions.numbers import finite_or_null, all_not_null, safe_divide
from grainline.functions.paths import stem
from grainline.functions.times import utc_day, utc_hour
from grainline.operators.ranks import (
    coarsen_for_percentile,
    exact_percentile,
    flag_large_groups,
    sorted_percentile,
)
from grainline.operators.records import current_labels

ALL_TIME = "all"
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 2000
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
HOUR_KEY = ["deployment", "hour_start"]
HOURLY_COUNT_COLUMNS = ("num_calls", "num_failed", "num_labelled", "num_correct")


def deduplicate_calls(call_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns once per call. Rows sharing a ``call_id`` are assumed to be exact duplicates."""
    return call_log.select("call_id", *columns).distinct()


def _with_outcomes(calls: DataFrame) -> DataFrame:
    """Add ``failed`` and ``correct`` (null without ground truth) flags so the string columns can be pruned."""
    pred, truth = F.col("pred"), F.col("truth")
    return calls.withColumns(
        {
            "failed": pred == UNKNOWN,
            "correct": F.when(truth.isNotNull(), pred.eqNullSafe(truth)),
        }
    )


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_calls"),
        F.count_if("failed").alias("num_failed"),
        F.count("correct").alias("num_labelled"),
        F.count_if("correct").alias("num_correct"),
    ]


def summarise_calls(
    calls: DataFrame, keys: Sequence[str], *, few_groups: bool = False
) -> DataFrame:
    """Compute call counts, accuracy over labelled calls, and mean and exact p95 latency per group.

    Small groups compute their percentile in the same aggregation as their totals; only large groups use histograms.
    Set ``few_groups`` when more traffic increases group size rather than group count. It only affects performance.
    """
    # The joins below imply this filter on some branches only. Applying it up front lets all branches share one scan.
    calls = _with_outcomes(calls.filter(all_not_null(*keys)))
    latency = finite_or_null(F.col("latency_ms"))
    if few_groups:
        percentile_input = coarsen_for_percentile(calls, keys, "latency_ms", 0.95)
        small_group_p95 = F.lit(None)
    else:
        calls = flag_large_groups(calls, keys, "large")
        percentile_input = calls.filter("large")
        small_group_p95 = sorted_percentile(F.when(~F.col("large"), latency), 0.95)
    totals = calls.groupBy(*keys).agg(
        *_count_aggregates(),
        F.avg(latency).alias("avg_latency_ms"),
        small_group_p95.alias("small_tail"),
    )
    p95_latencies = exact_percentile(
        percentile_input, keys, "latency_ms", 0.95, "p95_latency_ms"
    )
    summaries = totals.withColumn(
        "accuracy", safe_divide("num_correct", "num_labelled")
    ).join(p95_latencies, list(keys), "left")
    return summaries.withColumn(
        "p95_latency_ms", F.coalesce("p95_latency_ms", "small_tail")
    ).drop("small_tail")


def _explode_with_all_time(period: Column | str) -> Column:
    return F.explode(F.array(period, F.lit(ALL_TIME)))


def _utc_month() -> Column:
    return F.substring(utc_day("called_at").cast("string"), 1, len("YYYY-MM"))


def summarise_daily_calls(call_log: DataFrame) -> DataFrame:
    """Run ``summarise_calls`` per deployment, by UTC day and for all time, after mapping class names to labels."""
    day = utc_day("called_at").alias("day")
    calls = deduplicate_calls(
        call_log, "deployment", day, "pred", "truth", "latency_ms"
    )
    normalized_calls = calls.withColumn("pred", to_response_label(F.col("pred")))
    calls_by_period = normalized_calls.withColumn(
        "period", _explode_with_all_time(F.col("day").cast("string"))
    )
    return summarise_calls(calls_by_period, ["deployment", "period"], few_groups=True)


def estimate_latency_percentiles(call_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per deployment, by UTC month and for all time, without deduplicating the log."""
    latency = finite_or_null(F.col("latency_ms"))
    approx_percentiles = F.percentile_approx(
        latency, list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return (
        call_log.withColumn("period", _explode_with_all_time(_utc_month()))
        .groupBy("deployment", "period")
        .agg(
            F.count(latency).alias("num_values"),
            *(
                F.get(approx_percentiles, i).alias(name)
                for i, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def estimate_distinct_images(call_log: DataFrame) -> DataFrame:
    """Estimate distinct images per deployment and UTC month, merging the HLL sketches for the all-time count."""
    monthly_sketches = call_log.groupBy("deployment", _utc_month().alias("month")).agg(
        F.count("*").alias("num_rows"),
        F.hll_sketch_agg(F.xxhash64("image_name"), SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn("period", _explode_with_all_time("month"))
        .groupBy("deployment", "period")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_images"),
        )
    )


def compute_accuracy_by_current_labels(
    call_log: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute each deployment's accuracy against the readers' current labels instead of the logged ground truth.

    Calls are pre-aggregated per image before the join, so frequently scored images don't cause skew.
    """
    image_counts = (
        deduplicate_calls(call_log, "deployment", "image_name", "pred")
        .groupBy("deployment", "image_name", "pred")
        .count()
        .withColumn("image_id", stem("image_name"))
        .join(current_labels(readings), "image_id", "left")
    )

    def count_calls_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_correct = F.col("label").isin(0, 1) & (
        to_response_label(F.col("pred")) == to_response_label(F.col("label"))
    )
    return (
        image_counts.groupBy("deployment")
        .agg(
            F.sum("count").alias("num_calls"),
            count_calls_if(F.col("label").isNotNull()).alias("num_labelled"),
            count_calls_if(is_correct).alias("num_correct"),
        )
        .withColumn("accuracy", safe_divide("num_correct", "num_labelled"))
    )


def compute_hourly_metrics(calls: DataFrame) -> DataFrame:
    """Compute partial aggregates per deployment and UTC hour that ``merge_hourly_metrics`` can combine."""
    latency = finite_or_null(F.col("latency_ms"))
    return (
        _with_outcomes(calls)
        .groupBy("deployment", utc_hour("called_at").alias("hour_start"))
        .agg(
            *_count_aggregates(),
            F.count(latency).alias("num_timed"),
            F.sum(latency).alias("total_latency_ms"),
            F.max(latency).alias("max_latency_ms"),
        )
    )


def merge_hourly_metrics(hourly_metrics: DataFrame) -> DataFrame:
    """Merge partial aggregates by deployment and hour, and derive the mean latency."""
    sums = [
        F.sum(name).alias(name)
        for name in (*HOURLY_COUNT_COLUMNS, "num_timed", "total_latency_ms")
    ]
    merged = hourly_metrics.groupBy(*HOUR_KEY).agg(
        *sums, F.max("max_latency_ms").alias("max_latency_ms")
    )
    return merged.withColumn(
        "avg_latency_ms", F.try_divide("total_latency_ms", "num_timed")
    )
