import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.decontamination import remove_overlaps, find_overlaps
from grainline.llm.kernels.fm_index import FMIndex
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    ascii_lowercase,
    get_physical_plan,
    generate_random_text,
    create_docs_df,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text)))


def overlaps(texts, items, width):
    """Yield each text's word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(1, 6), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(sequence, pattern):
    index = FMIndex(np.array(sequence, int))
    encoded_pattern = np.array([symbol * (symbol in sequence) for symbol in pattern])
    (row,), (count,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (200, 60)]
)
def test_overlaps_match_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(0)

    def generate_small_vocab_text(num_tokens):
        return "".join(
            rng.choice([*"aBé7", "ab"]) + rng.choice([*" \n_", ", "])
            for _ in range(num_tokens)
        )

    items = [
        *((n, generate_small_vocab_text(n % 7 + 2)) for n in range(8, 16)),
        (1, None),
        (2, "?!"),
        (3, "X"),
        (3, "X"),
        (None, "end"),
    ]
    items += [(4, items[0][1]), (4, "across two texts")]
    texts = [
        *EDGE_CASE_TEXTS,
        "across",
        "two texts",
        *(generate_small_vocab_text(rng.randint(1, 80)) for _ in range(40)),
    ]
    texts += [generate_random_text(rng, 200_000) + " " + items[4][1], "x " * 5000]
    docs_df = documents(spark, texts, 1)
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    rows = collect_sorted_by_id(
        find_overlaps(
            docs_df,
            benchmark_df,
            width=4,
            shard_bytes=shard_bytes,
            block_bytes=block_bytes,
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        overlaps(texts, items, 4)
    )
    for row in rows:
        words = words_of(row.text)
        assert all(
            words_of(row.text[s.start : s.end]) == words[s.first_word : s.end_word]
            for s in row.spans
        )


def test_overlapping_spans_are_merged_and_removed(spark):
    text = "🙂 Keep. One two, THREE four! Keep é; one two three"
    docs_df = create_docs_df(
        spark, [(None, text), (None, text), (1, None), (2, "one two")]
    ).withColumn("spans", F.lit("x"))
    overlaps_df = find_overlaps(
        docs_df,
        create_local_df(spark, [(1, "one two three four")], ITEMS_SCHEMA),
        width=3,
    )
    assert [row.text for row in collect_sorted_by_id(remove_overlaps(overlaps_df))] == [
        "🙂 Keep. ! Keep é; "
    ] * 2 + [None, "one two"]


def test_empty_tables(spark):
    result_df = find_overlaps(
        documents(spark, ["a b", None], 2), create_local_df(spark, [], ITEMS_SCHEMA)
    )
    assert [(row.n_words, row.n_hit) for row in collect_sorted_by_id(result_df)] == [
        (2, 0),
        (0, 0),
    ]
    assert (
        find_overlaps(
            documents(spark, []), create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, medium_tables):
    docs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(medium_tables, "documents")
    )
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(medium_tables, "benchmark")
    ]
    result_df = queries.benchmark_overlaps(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in overlaps([text for _, text in docs], items, 10)
    ]
    assert [
        tuple(row[1:6]) for row in collect_sorted_by_id(result_df)
    ] == expected and any(row[-1] for row in expected)
