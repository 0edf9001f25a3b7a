"""Tests for corpus joins where the per-document results are too large to broadcast."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainline.llm import documents as shared
from grainline.llm import jaccard_join
from grainline.llm.line_dedup import dedup_lines
from grainline.operators import partitioning
from grainline.operators.partitioning import checkpointed
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    has_native_plan,
    generate_random_text,
    create_docs_df,
)
from tests.test_plans import count_shuffled_rows


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every input as large enough to use all cores and stored tables as too large to broadcast."""
    monkeypatch.setattr(partitioning, "BYTES_PER_CORE", 0)
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def corpus(session, rows):
    return checkpointed(
        create_docs_df(session, rows).withColumn("filtered_id", F.lit("kept")), "corpus"
    )


def generate_unrelated_texts(count):
    rng = random.Random(count)
    return [generate_random_text(rng, 60) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_shuffles_only_matching_documents(large, how):
    docs_df = corpus(
        large,
        [
            *enumerate(generate_unrelated_texts(300)),
            (7, None),
            (7, None),
            (None, "no id"),
        ],
    )
    docs_df = docs_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    notes_df = create_local_df(
        large, [(7, "a"), (9, "b"), (900, "c"), (None, "d")], "doc_id long, note string"
    )
    joined_df = shared.join_documents(
        docs_df, checkpointed(notes_df, "notes"), "doc_id", how
    )
    assert Counter(joined_df.collect()) == Counter(
        docs_df.join(notes_df, "doc_id", how).collect()
    )
    assert 4 <= count_shuffled_rows("text", joined_df) <= 5


def test_line_dedup_shuffles_only_modified_texts(large):
    texts = [*generate_unrelated_texts(200), *EDGE_CASE_TEXTS]
    duplicates = [
        (500, f"{texts[3]}\nshort"),
        (501, f"{texts[4]}!"),
        (501, f"{texts[4]}!"),
    ]
    result_df = dedup_lines(
        corpus(
            large,
            [*enumerate(texts), *duplicates, (None, "without an id\nwithout an id")],
        )
    )
    expected = [
        *enumerate(texts),
        (500, "short"),
        (501, ""),
        (501, ""),
        (None, "without an id"),
    ]
    assert Counter(row[:3] for row in result_df.collect()) == Counter(
        (*pair, "kept") for pair in expected
    )
    assert has_native_plan(result_df) and count_shuffled_rows("text", result_df) == 4


def test_near_duplicate_removal_shuffles_only_dropped_texts(large):
    texts = [*generate_unrelated_texts(200), *EDGE_CASE_TEXTS]
    duplicates = [(500, texts[3]), (501, f"{texts[4]} more"), (502, f"{texts[4]} more")]
    deduped_df = jaccard_join.drop_near_duplicates(
        corpus(large, [*enumerate(texts), *duplicates, (None, texts[3])])
    )
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [*enumerate(texts), (None, texts[3])]
    )
    assert count_shuffled_rows("text", deduped_df) == len(duplicates)


def test_exclusive_shingles_count_duplicates_once_without_shuffling_text(large):
    docs_df = corpus(large, enumerate(["a b c d"] * 50 + ["d e f"] * 2 + ["a", None]))
    exclusive_counts_df = jaccard_join._count_exclusive_shingles(
        docs_df, total=207, width=1, percent=50
    )
    assert sorted(row.own for row in exclusive_counts_df.collect()) == [2, 2]
    assert count_shuffled_rows("text", exclusive_counts_df) == 0


def test_distinct_sets_with_colliding_hash_sums_are_not_pruned(spark):
    schema = (
        "doc_id long, version int, size long, digest struct<sum: long, mixed_sum: long>"
    )
    representatives_df = spark.createDataFrame(
        [(1, 0, 10, (5, 1)), (2, 0, 10, (5, 2)), (3, 0, 10, (6, 3))], schema
    )
    exclusive_counts_df = create_local_df(
        spark, [(5, 11), (6, 3)], "owner long, own long"
    )
    assert sorted(
        row.doc_id
        for row in jaccard_join._filter_candidate_sets(
            representatives_df, exclusive_counts_df, 80
        ).collect()
    ) == [1, 2]
