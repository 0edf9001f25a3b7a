import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from grainline.llm import quality, queries
from grainline.llm.quality import fit_log_ratios, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_native_plan,
    get_physical_plan,
    generate_random_text,
    read_table_rows,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def get_row_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_base_rules_handle_edge_cases(spark):
    rng = random.Random(0)
    repeated_phrase = generate_random_text(rng, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r\n<#>",
        generate_random_text(rng, 49),
        generate_random_text(rng, 50),
    ]
    texts += [
        f"{repeated_phrase} {repeated_phrase} {generate_random_text(rng, num_words)}"
        for num_words in (25, 26)
    ]
    texts += ["".join(rng.choices("ab \n\t|", k=300)) for _ in range(20)] + [
        generate_random_text(rng, 150_000, "ab")
    ] * 2
    docs = documents(spark, texts).withColumns(
        {"words": F.lit("mine"), "kept": F.lit("x"), "n_words": F.lit("x")}
    )
    rows = collect_sorted_by_id(
        score_quality(docs, fit_log_ratios(documents(spark, []), docs))
    )
    assert [get_row_metrics(row) for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert all(
        row.words == "mine" and row.log_ratio == 0 and row.kept != row.base_failed
        for row in rows
    )


def test_log_ratio_is_averaged_over_full_text(spark):
    rng = random.Random(1)
    good_texts, bad_texts = (
        [" ".join(rng.choices(vocab, k=100)) for _ in range(20)]
        for vocab in ("abcdefghij", "QRSTUVWXYZ")
    )
    log_ratios = fit_log_ratios(
        documents(spark, good_texts[1:]), documents(spark, good_texts + bad_texts)
    )
    rows = collect_sorted_by_id(
        score_quality(
            documents(
                spark, [good_texts[0], bad_texts[0], f"{good_texts[0]} {bad_texts[0]}"]
            ),
            log_ratios,
        )
    )
    assert [row.kept for row in rows] == [True, False, False]
    assert abs(rows[2].log_ratio - (rows[0].log_ratio + rows[1].log_ratio) / 2) < 0.01


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, medium_tables
):
    result_df = queries.document_quality(spark, medium_tables)
    assert has_native_plan(result_df) and "Exchange" not in get_physical_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_table_rows(medium_tables, "documents"):
        assert get_row_metrics(rows_by_id[doc["doc_id"]]) == compute_expected_metrics(
            doc["text"]
        )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_tables, "labels")
    }
    keep_rates = {
        label: np.mean(
            [
                row.kept
                for row in rows_by_id.values()
                if not row.base_failed and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1, None)
    }
    assert keep_rates[0] < 0.15 and keep_rates[1] > 0.99 and keep_rates[None] > 0.8


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).count() == 0


def test_filter_on_kept_column_does_not_retokenize_text(spark, medium_tables):
    scored_df = score_quality(
        spark.read.parquet(f"{medium_tables}/documents.parquet"), [0.0]
    )
    assert get_physical_plan(scored_df.filter("kept")).count("array_remove(") == 1


def test_counting_and_scoring_use_same_hash_buckets(spark):
    docs = documents(spark, ["one two three", None, ""])
    counts = quality._count_hash_buckets(docs, 1 << 14)
    assert sorted(filter(None, counts)) == [1] * 6
    assert [
        row.log_ratio for row in collect_sorted_by_id(score_quality(docs, counts))
    ] == [1, 0, 0]
