"""Tests for call log summaries on edge-case rows. All call data is synthetic."""

import math
from collections import defaultdict

import numpy as np
import pytest

from grainline.operators import ranks, traffic
from grainline.sources.tables import create_local_df
from tests import made_up
from tests.test_ranks_and_joins import finite_sorted

CALL_SCHEMA = "call_id bigint, called_at timestamp, deployment string, pred string, truth string, latency_ms double"
EDGE_CASE_CALLS = [
    *[(1, made_up.at(0), "a", "yes", "tumor", 1.0)] * 3,
    # A row with the same call_id but different values is not a duplicate.
    (1, made_up.at(0), "a", "tumor", "tumor", 2.0),
    (None, made_up.at(0), "a", None, "tumor", 10.0),
    (2, made_up.at(0), "a", "unknown", None, math.inf),
    (3, None, "a", "no", "no_tumor", 3.0),
    (4, made_up.at(0), None, "no", "no_tumor", 4.0),
    (5, made_up.at(0), "", "unknown", None, None),
    (6, made_up.at(0), "", None, None, math.nan),
]


def make_latencies_by_group() -> dict[tuple, list]:
    rng = np.random.default_rng(0)
    return {
        ("long", "tail"): [
            *rng.lognormal(5, 2, 3000).tolist(),
            None,
            math.nan,
            -math.inf,
        ],
        ("far", "neighbours"): [-3.0] * 19 + [None, 1e9],
        ("one", "bucket"): (100 + rng.random(500) / 1e9).tolist(),
        ("many", "ties"): [0.0] * 95 + [-0.0] + [7.0] * 5,
        ("one", "value"): [4.0, math.inf],
        ("no", "value"): [None, math.nan],
        # Spark skips nulls when hashing, so these two group keys have the same hash.
        ("twin", None): rng.lognormal(0, 1, 700).tolist(),
        (None, "twin"): rng.normal(0, 1e4, 40).tolist(),
    }


def make_latency_df(spark):
    rows = [
        (*key, value)
        for key, values in make_latencies_by_group().items()
        for value in values
    ]
    return create_local_df(spark, rows, "a string, b string, latency_ms double")


@pytest.mark.parametrize(
    ("fraction", "max_groups"), [(0.0, 100), (0.95, 100), (0.95, 2), (1.0, 100)]
)
def test_coarsening_preserves_percentile(spark, monkeypatch, fraction, max_groups):
    monkeypatch.setattr(ranks, "MAX_LARGE_GROUPS", max_groups)
    coarsened = defaultdict(list)
    for a, b, value in ranks.coarsen_for_percentile(
        make_latency_df(spark), ["a", "b"], "latency_ms", fraction
    ).collect():
        coarsened[a, b].append(value)
    for key, values in make_latencies_by_group().items():
        before = finite_sorted(values)
        after = finite_sorted(coarsened[key])
        position = fraction * (len(before) - 1)
        adjacent_ranks = slice(math.floor(position), math.ceil(position) + 1)
        assert (len(after), after[adjacent_ranks]) == (
            len(before),
            before[adjacent_ranks],
        ), key
    assert len(set(coarsened["long", "tail"])) < 100


@pytest.mark.parametrize(
    ("small_rows", "max_groups", "num_large"),
    [(10_000, 100, 0), (100, 100, 3), (0, 2, 2)],
)
def test_percentile_is_independent_of_large_group_thresholds(
    spark, monkeypatch, small_rows, max_groups, num_large
):
    monkeypatch.setattr(ranks, "SMALL_GROUP_ROWS", small_rows)
    monkeypatch.setattr(ranks, "MAX_LARGE_GROUPS", max_groups)
    keys = ["a", "b"]
    calls_df = (
        make_latency_df(spark)
        .dropna(subset=keys)
        .selectExpr("*", "'tumor' AS pred", "'tumor' AS truth")
    )
    large_groups = (
        ranks.flag_large_groups(calls_df, keys, "large")
        .filter("large")
        .select(*keys)
        .distinct()
        .collect()
    )
    assert set(large_groups) == set(
        [("long", "tail"), ("one", "bucket"), ("many", "ties")][:num_large]
    )
    actual = (
        traffic.summarise_calls(calls_df, keys)
        .select(*keys, "p95_latency_ms")
        .collect()
    )
    expected = ranks.exact_percentile(
        calls_df, keys, "latency_ms", 0.95, "p95_latency_ms"
    ).collect()
    assert sorted(actual) == sorted([*expected, ("no", "value", None)])


def test_summarise_calls_handles_edge_cases(spark):
    calls_df = traffic.deduplicate_calls(
        create_local_df(spark, EDGE_CASE_CALLS, CALL_SCHEMA),
        "deployment",
        "pred",
        "truth",
        "latency_ms",
    )
    assert {
        row[0]: row[1:]
        for row in traffic.summarise_calls(calls_df, ["deployment"]).collect()
    } == {
        "a": pytest.approx((5, 1, 4, 1, 4.0, 0.25, 8.95)),
        "": (2, 1, 0, 0, None, 0.0, None),
    }
    assert traffic.summarise_calls(calls_df.limit(0), ["deployment"]).collect() == []


def test_summarise_daily_calls_handles_edge_cases(spark):
    log_df = create_local_df(spark, EDGE_CASE_CALLS, CALL_SCHEMA)
    day = made_up.at(0).date().isoformat()
    assert {
        row[:2]: row[2:] for row in traffic.summarise_daily_calls(log_df).collect()
    } == {
        ("a", day): pytest.approx((4, 1, 3, 2, 13 / 3, 2 / 3, 9.2)),
        ("a", "all"): pytest.approx((5, 1, 4, 3, 4.0, 0.75, 8.95)),
        ("", day): (2, 1, 0, 0, None, 0.0, None),
        ("", "all"): (2, 1, 0, 0, None, 0.0, None),
    }
    assert traffic.summarise_daily_calls(log_df.limit(0)).collect() == []
