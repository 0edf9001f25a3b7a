import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainline.llm import queries, queries_sql
from grainline.llm.components import connected_components
from grainline.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from grainline.llm.kernels import signature_tree
from grainline.sources.tables import create_local_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    ascii_lowercase,
    generate_random_text,
    create_docs_df,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lowercase(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(sets, percent):
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["common"], [generate_random_text(rng, 1)]]
        )
    return " ".join(words)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=30),
    st.integers(30, 100),
    st.booleans(),
)
def test_tree_traversal_finds_components_despite_signature_collisions(
    sets, percent, use_short_signatures
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            signature_tree, "BITS_PER_TOKEN", 1 if use_short_signatures else 16
        )
        arrays = [np.array(sorted(tokens)) for tokens in sets]
        labels = dict(
            signature_tree.spanning_links(
                arrays, range(len(sets)), [False] * len(sets), percent
            )
        )
    assert [
        labels.get(member, member) for member in range(len(sets))
    ] == find_connected_components(sets, percent)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    calls = []
    original_may_link = signature_tree.may_link
    monkeypatch.setattr(
        signature_tree,
        "may_link",
        lambda *nodes: calls.append(1) or original_may_link(*nodes),
    )
    sets = [
        np.append(np.delete(np.arange(100), i % 100), 1000 + i) for i in range(2000)
    ]
    assert (
        len(signature_tree.spanning_links(sets, range(2000), [False] * 2000, 85))
        == 1999
    )
    assert len(calls) < 30 * len(sets)


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(5, 80, 500_000), (2, 70, 1500)]
)
def test_components_match_brute_force(spark, width, percent, block_shingles):
    rng = random.Random(width)
    passage = generate_random_text(rng, 40)
    long_text = generate_random_text(rng, 160_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one  TWO",
        "two one",
        long_text,
        long_text[:-9000],
        passage,
    ]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(1, 25))}" for _ in range(30)
    ]
    for num_words in (12, 30, 60, 60):
        variants = [generate_random_text(rng, num_words)]
        for _ in range(35):
            variants.append(edited(rng, rng.choice(variants[-4:]), rng.randint(0, 4)))
        texts += variants
    rng.shuffle(texts)
    sets = [shingles(text, width) for text in texts]
    components_df = similarity_components(
        documents(spark, texts),
        width=width,
        percent=percent,
        block_shingles=block_shingles,
    )
    assert list(map(tuple, collect_sorted_by_id(components_df))) == list(
        zip(range(len(texts)), map(len, sets), find_connected_components(sets, percent))
    )


def test_similarity_join_matches_brute_force_over_distinct_sets(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for original in (generate_random_text(rng, 40), generate_random_text(rng, 90)):
        texts += [edited(rng, original, rng.randint(0, 4)) for _ in range(40)]
    rng.shuffle(texts)
    sets = [shingles(text, 2) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs = combinations(sorted(set(class_ids)), 2)
    candidate_edges = [
        (b, a, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    expected = [
        (*edge, edge[2] / edge[3])
        for edge in candidate_edges
        if edge[2] and 100 * edge[2] >= 80 * edge[3]
    ]
    members_df, edges_df = similarity_join(
        documents(spark, texts), width=2, block_shingles=1500
    )
    assert [row.class_id for row in collect_sorted_by_id(members_df)] == class_ids
    assert len(expected) > 100 and sorted(map(tuple, edges_df.collect())) == sorted(
        expected
    )


def test_query_matches_sql(spark, medium_tables):
    expected = run_sql(queries_sql.SIMILARITY_COMPONENTS_SQL, medium_tables)
    assert_same_rows(queries.similar_documents(spark, medium_tables), expected)


def test_similarity_at_threshold_drops_later_document(spark):
    input_rows = [
        (-5, "a b c d"),
        (-5, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (3, "a b c"),
        (None, "a b c d"),
    ]
    docs_df = create_docs_df(spark, input_rows).withColumns(
        {name: F.lit(name) for name in ("version", "size", "component_id")}
    )
    deduped_df = drop_near_duplicates(docs_df, width=1)
    assert deduped_df.columns == docs_df.columns
    assert [(row.doc_id, row.size) for row in collect_sorted_by_id(deduped_df)] == [
        (None, "size"),
        (-5, "size"),
        (-5, "size"),
        (3, "size"),
    ]


def test_empty_input(spark):
    assert similarity_components(documents(spark, []), width=4, percent=85).count() == 0
    assert [df.count() for df in similarity_join(documents(spark, []))] == [0, 0]


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]
