import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.kernels import gru
from grainline.llm.kernels.words import PAD_BYTE
from grainline.llm.language_id import (
    fit_language_id,
    identify_languages,
    predict_mean_probabilities,
)
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_random_text,
    read_table_rows,
)

SCHEMA = "doc_id long, text string, lang string"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(weights.astype(float) for weights in gru.init_network(3, 3, rng))
    )
    windows = rng.integers(0, 4, (6, 5)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = PAD_BYTE

    def compute_loss():
        probabilities = gru.predict_position_probabilities(network, windows)[
            :, labels, np.arange(5)
        ]
        return -np.log(probabilities[windows != PAD_BYTE]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradient(network, windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_batched_predictions_match_individual_predictions():
    network = gru.init_network(4, 3, np.random.default_rng(1))
    texts = ["short", "", generate_random_text(random.Random(1), 300), None, "x" * 64]
    individual_probs = np.vstack(
        [
            predict_mean_probabilities(network, pa.array([text], pa.string()))
            for text in texts
        ]
    )
    assert predict_mean_probabilities(network, pa.array(texts)) == pytest.approx(
        individual_probs, abs=1e-6
    )


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    expected_langs = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_tables, "documents")
    }
    result_df = queries.document_languages(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(expected_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcde", "zz": "vwxyzé"}
    examples = [
        (n, generate_random_text(rng, 30, alphabets[lang]), lang)
        for n, lang in enumerate(["aa", "zz"] * 5)
    ]
    examples += [
        (20, None, "aa"),
        (21, "", "qq"),
        (22, "abc", None),
        (None, "abc", "aa"),
        examples[0],
    ]
    model = fit_language_id(create_local_df(spark, examples, SCHEMA), steps=40)
    assert model.languages == ["aa", "zz"]

    mixed_language_text = generate_random_text(
        rng, 60_000, "abcde"
    ) + generate_random_text(rng, 140_000, "vwxyz")
    docs_df = documents(
        spark, [None, "", "12 ...", "é", mixed_language_text]
    ).withColumns({"Score": F.lit("x"), "a.b": F.lit(1)})
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    rows = collect_sorted_by_id(result_df)
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "zz", "zz"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[
        4
    ].score == pytest.approx(0.7, abs=0.05)


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_id(create_local_df(spark, [], SCHEMA))
    assert (
        identify_languages(documents(spark, ["abc"]), model).first().lang_pred == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0
