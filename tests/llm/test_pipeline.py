import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from grainline.llm import documents as shared
from grainline.llm.queries import load_default_piece_model
from grainline.operators.partitioning import checkpointed
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_random_text,
    create_docs_df,
)

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "others",
    "spans",
    "n_hit",
    "removed_lines",
    "version",
    "toxic",
    "votes",
    "a.b",
)


@pytest.fixture
def write_tables(spark, folder):
    def write(doc_rows, label_rows, benchmark_rows):
        docs = create_docs_df(spark, doc_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs.withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        ).write.parquet(f"{folder}/documents.parquet")
        create_local_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
            f"{folder}/labels.parquet"
        )
        create_local_df(
            spark, benchmark_rows, "item_id long, text string"
        ).write.parquet(f"{folder}/benchmark.parquet")
        return folder

    return write


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, write_tables):
    rng = random.Random(0)
    first_body, second_body, footer, benchmark_text = (
        generate_random_text(rng, count) for count in (200, 80, 8, 30)
    )
    # The insults are synthetic test data.
    texts = [
        f"{first_body}\n{footer}",
        f"{second_body}\n{footer}!",
        f"{generate_random_text(rng, 30)} you stupid idiot, worthless moron",
        f"{first_body}\n{footer}",
        f"{first_body} two more",
        f"{generate_random_text(rng, 60)} {benchmark_text} {generate_random_text(rng, 60)}",
        None,
        "",
    ]
    clean_rows = [(100 + i, generate_random_text(rng, 40)) for i in range(20)]
    toxic_rows = [
        (200 + i, f"{generate_random_text(rng, 40)} pathetic loser trash")
        for i in range(5)
    ]
    labels = [(100, 0), (101, 0), (200, 1), (201, 1)]
    data_dir = write_tables(
        [*enumerate(texts), (1, texts[1]), *clean_rows, *toxic_rows],
        labels,
        [(1, benchmark_text)],
    )

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    decode = load_default_piece_model(spark).processor.decode
    expected = [
        (0, texts[0]),
        (1, second_body),
        (1, second_body),
        (6, ""),
        (7, ""),
        *clean_rows,
    ]
    assert [(row.doc_id, decode(row.piece_ids)) for row in rows] == expected
    assert [row.n_chars or 0 for row in rows] == [len(text) for _, text in expected]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_duplicate_document_with_short_line_is_fully_removed(spark, folder):
    rng = random.Random(0)
    text = (
        f"{generate_random_text(rng, 40)}\nThe end.\n\n{generate_random_text(rng, 40)}"
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, [text, text]), folder
    )
    assert deduplicated_df.collect() == [(0, text)]


def test_empty_tables(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).count() == 0


def test_interrupted_run_resumes_and_changed_input_reruns_all_stages(
    spark, write_tables, folder, monkeypatch, stop_before
):
    stage_calls = []

    def make_filter_stage(doc_id):
        return lambda spark, docs, data_dir: stage_calls.append(doc_id) or docs.filter(
            F.col("doc_id") != doc_id
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(1)), ("second", make_filter_stage(2))],
    )
    data_dir = write_tables([(1, "a"), (2, "b"), (3, None)], [], [])
    output_dir = f"{folder}/corpus"
    with stop_before("second/_commits"):
        corpus_pipeline.run_restartable(spark, data_dir, output_dir)
    assert corpus_pipeline.run_restartable(spark, data_dir, output_dir) == {
        "first": 2,
        "second": 1,
    }
    assert stage_calls == [1, 2, 2]

    create_local_df(spark, [(3, 0)], "doc_id long, toxic int").write.mode(
        "append"
    ).parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run_restartable(spark, data_dir, output_dir)
    assert stage_calls == [1, 2, 2, 1, 2]
    assert [
        row.doc_id for row in spark.read.parquet(f"{output_dir}/second").collect()
    ] == [3]


def test_checkpointed_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    docs = documents(spark, ["a", "b", "c"])
    ids_df = checkpointed(spark.range(2).toDF("doc_id"), "ids")
    assert "BroadcastHashJoin" in get_physical_plan(
        shared.join_checkpointed(docs, ids_df, "doc_id")
    )
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 1)
    joined_df = shared.join_checkpointed(docs, ids_df, "doc_id")
    assert (
        "broadcast" not in joined_df._jdf.queryExecution().analyzed().toString()
        and joined_df.count() == 2
    )
