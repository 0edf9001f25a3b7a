import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grainline.llm import queries, queries_sql
from grainline.llm.lm_scoring import context_tree_scores, unigram_scores
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    ascii_lowercase,
    generate_random_text,
    create_docs_df,
    read_table_rows,
    split_words,
)


def get_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of a text.

    The prefix is the earlier bits of the same byte; the context is the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + ascii_lowercase(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Compute the context-tree weighting probability of ``(context, bit)`` pairs in exact arithmetic."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children = (
        [(c[1:], bit) for c, bit in events if c[0] == byte]
        for byte in {c[0] for c, _ in events}
    )
    return (kt_estimate + math.prod(map(weighted_probability, children))) / 2


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(2, 1000), (4, 3)])
def test_context_tree_scores_match_reference_implementation(
    spark, depth, max_broadcast_keys
):
    train_texts = ["abAbabab", "abcabc é", "", "abAbabab"]
    held_out_texts = [None, "abcab", "zé\x00"]
    train_events = [
        event for text in train_texts for event in get_bit_contexts(text, depth)
    ]

    def log_probability(prefix, context, bit):
        events = [(c, b) for p, c, b in train_events if p == prefix]
        return math.log10(
            weighted_probability([*events, (context, bit)])
            / weighted_probability(events)
        )

    docs_df = documents(spark, train_texts + held_out_texts)
    scored_df = context_tree_scores(
        docs_df, F.col("doc_id") < 4, depth=depth, max_broadcast_keys=max_broadcast_keys
    )
    expected = [
        sum(log_probability(*event) for event in get_bit_contexts(text, depth))
        for text in train_texts + held_out_texts
    ]
    assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        expected
    )


def test_unigram_scores_handle_edge_cases_when_vocabulary_exceeds_broadcast_limit(
    spark,
):
    long_words = [
        "x" * 40 + "a",
        "x" * 40 + "b",
        "a" + "x" * 40,
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_words),
        long_words[0],
        "The the THE",
        generate_random_text(random.Random(0), 200_000, "abc"),
    ]
    input_rows = [(None, "the end"), *enumerate(texts)]
    docs_df = create_docs_df(spark, [*input_rows, input_rows[11]]).withColumns(
        {"key": F.lit(1), "version": F.lit("x"), "learn": F.lit(0)}
    )
    train_texts = [
        text
        for doc_id, text in [*input_rows, input_rows[11]]
        if doc_id is not None and doc_id % 3
    ]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lowercase(text)), " "]
    )
    total = counts.total()

    rows = collect_sorted_by_id(
        unigram_scores(docs_df, F.col("doc_id") % 3 != 0, max_broadcast_keys=20)
    )
    for row, (_, text) in zip(rows, input_rows, strict=True):
        token_counts = np.array(
            [counts[token] for token in [*split_words(ascii_lowercase(text)), " "]]
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            (token_counts > 0).sum(),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))).sum()
        )


def test_empty_training_set(spark):
    assert (
        context_tree_scores(documents(spark, ["abc" * 400_000]), F.lit(False))
        .first()
        .bits_per_byte
        == 8
    )
    assert context_tree_scores(documents(spark, []), F.lit(True)).count() == 0
    assert unigram_scores(documents(spark, []), F.lit(True)).count() == 0


def test_query_matches_sql_and_compresses_held_out_prose(spark, medium_tables):
    result = queries.document_likelihoods(spark, medium_tables).toArrow()
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.register(
            "documents", pq.read_table(f"{medium_tables}/documents.parquet")
        )
        expected = connection.sql(queries_sql.UNIGRAM_LIKELIHOODS_SQL).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)

    text_by_id = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert np.median([row["bits_per_byte"] for row in held_out]) < 2.6
    bpb_with_secrets = [
        row["bits_per_byte"]
        for row in held_out
        if "token = " in text_by_id[row["doc_id"]]
    ]
    assert np.mean(bpb_with_secrets) > np.median(
        [row["bits_per_byte"] for row in held_out]
    )
