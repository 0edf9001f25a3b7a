"""Tests for toxicity classification. All insults in this file are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.kernels.label_model import fit_label_model
from grainline.llm.toxicity import fit_toxicity, score_toxicity
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.85, 0.9, 0.65])
    votes = true_labels[:, None] == (rng.random((len(true_labels), 6)) < accuracies)
    votes = np.column_stack([votes, *[votes[:, 5]] * 5])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_estimates = (vote_patterns[:, :5].mean(axis=1) > 0.5).astype(float)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), initial_estimates
    )
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.02)
    assert (model.parents[6:] >= 5).all()
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > 0.96
        > 0.8
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels)
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(large_tables, "labels")
    }
    rows = queries.document_toxicity(spark, large_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == y
            ]
        )
        for y in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.88


def test_learns_lexicons_despite_invalid_and_conflicting_labels(spark):
    rng = random.Random(0)

    def generate_toxic_text(num_words):
        return " ".join(
            f"zorgl{generate_random_text(rng, 1)}" for _ in range(num_words)
        )

    texts = [
        f"{generate_random_text(rng, 60)} {generate_toxic_text(4) if i % 5 == 0 else ''}"
        for i in range(200)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 5 == 0)) for i in range(100)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
        (200, 1),
        (201, 0),
    ]
    model = fit_toxicity(
        documents(spark, texts).withColumn("toxic", F.lit("x")),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )

    unseen_texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 50),
        f"{generate_random_text(rng, 50)} {generate_toxic_text(3).upper()}",
    ]
    unseen_texts.append(
        f"{generate_random_text(rng, 200_000)} {generate_toxic_text(9000)}"
    )
    rows = collect_sorted_by_id(
        score_toxicity(
            documents(spark, unseen_texts).withColumn("score", F.lit("x")), model
        )
    )
    assert [row.predicted for row in rows] == [0] * (len(EDGE_CASE_TEXTS) + 1) + [1, 1]
    assert rows[0].score == rows[1].score


def test_builtin_lexicons_detect_toxicity_without_labels(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_random_text(rng, 60)} {'dumb ugly fool' * (i % 5 == 0)}"
        for i in range(100)
    ]
    docs = documents(spark, texts)
    empty_labels_df = create_local_df(spark, [], LABELS_SCHEMA)
    assert [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(docs, fit_toxicity(docs, empty_labels_df))
        )
    ] == [1, 0, 0, 0, 0] * 20


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, ["some text"]), model).first().predicted == 0
    assert score_toxicity(documents(spark, []), model).count() == 0
