import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grainline.llm import queries
from grainline.llm.kernels.viterbi import ViterbiSegmenter
from grainline.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from grainline.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_random_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" \r\n▁.;)=-aeinthé漢🙂", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_sentencepiece(model, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [model.processor.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(-9, -1)),
    st.sets(st.text("abc", min_size=1, max_size=7)),
)
def test_viterbi_finds_highest_scoring_segmentation(scores, words):
    scores = {"a": -5, "b": -5, "c": -5} | scores
    vocab, words = list(scores), sorted(words)

    def compute_best_score(word):
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in scores
                if word.startswith(piece)
            ),
            default=0,
        )

    ids, offsets = ViterbiSegmenter(
        {piece: (piece_id, scores[piece]) for piece_id, piece in enumerate(vocab)},
        False,
        [],
        -1,
    ).segment(words)
    for word, start, end in zip(words, offsets, offsets[1:]):
        pieces = [vocab[piece_id] for piece_id in ids[start:end]]
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == compute_best_score(word)


def test_consecutive_unknown_characters_yield_one_id_without_byte_fallback():
    assert list(
        ViterbiSegmenter({"a": (5, -1.0)}, False, [], 0).segment(["a??a!"])[0]
    ) == [5, 0, 5, 0]


def test_edge_case_texts_round_trip(spark, model):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        generate_random_text(rng, 20_000, "abc"),
        "".join(rng.choices("漢字ab", k=50_000)),
    ]
    encoded_df = encode_pieces(
        documents(spark, texts).withColumn("piece_ids", F.lit("x")), model
    )
    rows = collect_sorted_by_id(decode_pieces(encoded_df.drop("text"), model))
    assert [row.text for row in rows] == [text or "" for text in texts] and all(
        row.round_trip for row in rows
    )
    assert [row.piece_ids for row in rows] == [
        model.processor.encode(text or "") for text in texts
    ]
    assert encode_pieces(documents(spark, []), model).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.processor.encode("Hello")
    id_lists = [None, [], [1, *hello_ids, 2], [*hello_ids, 258], [None, -1, 10**6]]
    rows = collect_sorted_by_id(
        decode_pieces(
            create_local_df(
                spark, enumerate(id_lists), "doc_id long, piece_ids array<int>"
            ),
            model,
        )
    )
    assert [row.text for row in rows] == [
        "",
        "",
        "Hello",
        "Hello�",
        model.processor.decode([0, 0, 0]),
    ]


def test_query_matches_sentencepiece(spark, model, medium_tables):
    texts_by_id = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(medium_tables, "documents")
    }
    result_df = queries.document_pieces(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = {
        doc_id: (ids := model.processor.encode(text), len(ids), True)
        for doc_id, text in texts_by_id.items()
    }
    assert {row.doc_id: tuple(row[1:]) for row in result_df.collect()} == expected
