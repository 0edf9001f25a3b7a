import random

import pytest
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_native_plan,
    get_physical_plan,
    generate_random_text,
    create_docs_df,
    read_table_rows,
    split_words,
)


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def brute_force_deduplicate(texts, max_edits, min_chars):
    """Yield each deduplicated text and the indices of its removed lines, comparing all pairs of lines."""
    seen, fuzzy_candidates = set(), set()
    for text in texts:
        kept_lines, removed_indices = [], []
        for index, line in enumerate([] if text is None else text.split("\n")):
            is_fuzzy_eligible = len(line) >= min_chars and split_words(line)
            if line in seen or (
                is_fuzzy_eligible
                and any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in fuzzy_candidates
                )
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            if split_words(line):
                seen.add(line)
            if is_fuzzy_eligible:
                fuzzy_candidates.add(line)
        yield text and "\n".join(kept_lines), removed_indices


def edited(rng, line):
    pos = rng.choice(
        [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
    )
    return (
        line[:pos] + rng.choice(["", "a", "b", "🙂"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(1, 1), (0, 10), (1, 10)])
def test_removed_lines_match_brute_force(spark, max_edits, min_chars):
    rng = random.Random(0)
    lines = (
        ["a hot line of boilerplate"] * 300
        + ["", " " * 20] * 5
        + ["swapped ab letters", "swapped ba letters"]
    )
    for length in [*range(1, 34), 63, 64, 65, 200, 511, 512]:
        variants = ["".join(rng.choices("abé ", k=length))]
        for _ in range(25):
            variant = edited(rng, rng.choice(variants))
            variants.append(edited(rng, variant) if rng.random() < 0.4 else variant)
        lines += variants
    long_line = generate_random_text(rng, 40_000)
    lines += [long_line, long_line[:-70_000] + long_line[-69_999:], long_line[2:]]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, texts), max_edits=max_edits, min_chars=min_chars)
    )
    assert [(row.text, row.removed_lines) for row in rows] == list(
        brute_force_deduplicate(texts, max_edits, min_chars)
    )


@pytest.mark.parametrize("max_edits", [0, 1])
def test_short_lines_are_removed_only_on_exact_match(spark, max_edits):
    texts = ["Share\n\nPage 1\nx", "Share\n\nPage 2\nPage 2", "x\n \nShare!\n \nShare"]
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, texts), max_edits=max_edits)
    )
    expected = [(texts[0], []), ("\nPage 2", [0, 3]), (" \nShare!\n ", [0, 4])]
    assert [(row.text, row.removed_lines) for row in rows] == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = "the first line\nthe second line\nshort\nthe second line!"
    docs_df = create_docs_df(
        spark, [(1, text), (1, text), (None, "the first lime\nshort"), (2, None)]
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit(name)
            for name in ("document", "numbers", "line", "place", "n_lines")
        }
    )
    rows = collect_sorted_by_id(dedup_lines(docs_df))
    deduped_row = ("the second line", 4)
    assert [(row.text, row.n_lines) for row in rows] == [
        ("the first lime\nshort", 2),
        deduped_row,
        deduped_row,
        (None, 0),
    ]
    assert all(
        row[name] == name
        for row in rows
        for name in ("document", "numbers", "line", "place")
    )


def test_query_matches_brute_force(spark, small_tables):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    result_df = queries.deduplicated_lines(spark, small_tables)
    assert has_native_plan(result_df) and "hashpartitioning" not in get_physical_plan(
        result_df
    )
    assert [
        (row.text, row.removed_lines) for row in collect_sorted_by_id(result_df)
    ] == list(brute_force_deduplicate(texts, 1, 10))


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
