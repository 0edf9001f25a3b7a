import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from grainline.operators.joins import as_of_join, salted_join, skew_aware_anti_join
from grainline.operators.ranks import exact_percentile
from grainline.queries import traffic
from grainline.sources.tables import create_local_df
from tests import made_up
from tests.comparison import assert_same_rows


def finite_sorted(values) -> list[float]:
    return sorted(
        value for value in values if value is not None and math.isfinite(value)
    )


def assert_within_rank_error(estimates, quantiles, values, error):
    assert list(estimates) == sorted(estimates) if values else set(estimates) == {None}
    for estimate, quantile in zip(estimates, quantiles) if values else ():
        min_rank = math.floor((quantile - error) * len(values))
        max_rank = math.ceil((quantile + error) * len(values)) + 1
        assert (
            values[max(min_rank, 1) - 1]
            <= estimate
            <= values[min(max_rank, len(values)) - 1]
        )


@pytest.mark.parametrize("fraction", [0.0, 0.95, 1.0])
def test_exact_percentile_matches_numpy(spark, fraction):
    rng = np.random.default_rng(0)
    groups = {
        "three": [1.0, 2.0, 10.0],
        "single": [4.0, None, math.nan, math.inf],
        "long tail": rng.lognormal(5, 2, 3000).tolist(),
        "one bucket": (100 + rng.random(500) / 1000).tolist(),
        "one fine bucket": (100 + rng.random(500) / 1e9).tolist(),
        "next to zero": [0.0, 5e-324, -5e-324, *(rng.random(98) * 1e-300).tolist()],
        "ties": [0.0] * 95 + [-0.0] + [7.0] * 5,
        "both signs": [*rng.normal(0, 1e-3, 99).tolist(), -1e300, 1e300],
    }
    rows = [
        (name, value)
        for name, values in (groups | {"none": [None, math.nan]}).items()
        for value in values
    ]
    actual_df = exact_percentile(
        create_local_df(spark, rows, "name string, value double"),
        ["name"],
        "value",
        fraction,
        "p",
    )
    expected = {
        name: np.quantile(finite_sorted(values), fraction)
        for name, values in groups.items()
    }
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=1e-12, abs=0)


def test_as_of_join_forward_fills_versions_across_hot_key_partitions(spark):
    rng = np.random.default_rng(0)
    keys = ["hot"] * 6 + ["a", "z", "without versions", None]
    rows = [
        (row_id, keys[row_id % 10], made_up.at(int(rng.choice([1, 5, 5, 5, 9, 30]))))
        for row_id in range(600)
    ]
    versions = [
        (1, "hot", 5),
        (3, "hot", 5),
        (3, "hot", 5),
        (2, "hot", 10),
        (4, "a", 0),
        (5, "z", 9),
        (6, None, 0),
    ]
    versions = [(version, key, made_up.at(hours)) for version, key, hours in versions]
    joined_df = as_of_join(
        create_local_df(
            spark, [*rows, (600, "hot", None)], "id int, key string, seen timestamp"
        ),
        create_local_df(
            spark,
            [*versions, (7, "hot", None)],
            "version int, key string, since timestamp",
        ),
        key="key",
        row_id="id",
        row_time="seen",
        version="version",
        version_time="since",
    )
    expected = []
    for row_id, key, row_time in rows:
        candidates = [
            (version_time, version)
            for version, version_key, version_time in versions
            if key and version_key == key and version_time <= row_time
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    assert sorted(joined_df.select("id", "version").collect()) == [
        *expected,
        (600, None),
    ]


def test_salted_join_distributes_hot_key_and_matches_left_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = session.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000 / 4
    )


def test_skew_aware_anti_join_matches_left_anti_join(spark):
    keys = ["hot and kept", "hot and dropped", None] * 5 + ["kept", "dropped"]
    left_df = create_local_df(
        spark, [(key, 1) for key in keys], "key string, value int"
    )
    right_df = create_local_df(
        spark, [("hot and dropped",), ("dropped",), ("other",), (None,)], "key string"
    )
    assert_same_rows(
        skew_aware_anti_join(left_df, right_df, "key", hot_rows=3),
        left_df.join(right_df, "key", "left_anti"),
    )


def test_traffic_estimates_are_within_error_bounds(spark, large_tables):
    calls_by_group = defaultdict(list)
    for call in made_up.read(large_tables, "endpoint_log"):
        for period in (call["called_at"].strftime("%Y-%m"), "all"):
            calls_by_group[call["deployment"], period].append(call)
    latency_rows = traffic.approx_latency_percentiles(spark, large_tables).collect()
    image_count_rows = traffic.approx_distinct_images(spark, large_tables).collect()
    assert (
        sorted(row[:2] for row in latency_rows)
        == sorted(row[:2] for row in image_count_rows)
        == sorted(calls_by_group)
    )
    for row in latency_rows:
        values = finite_sorted(call["latency_ms"] for call in calls_by_group[row[:2]])
        assert row.num_values == len(values)
        assert_within_rank_error(row[3:], (0.5, 0.95, 0.99), values, 0.005)
    for row in image_count_rows:
        assert row.num_rows == len(calls_by_group[row[:2]])
        assert row.approx_images == pytest.approx(
            len({call["image_name"] for call in calls_by_group[row[:2]]}),
            rel=0.05,
            abs=2,
        )
