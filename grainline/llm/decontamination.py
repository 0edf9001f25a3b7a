"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

Each task indexes its documents a few megabytes at a time and searches each index for all benchmark n-grams.
Documents are never shuffled. Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased,
and are compared exactly rather than by hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.llm.documents import add_computed_columns
from grainline.llm.kernels.fm_index import FMIndex
from grainline.llm.kernels.words import ALPHANUMERIC_BYTES, TokenizedTexts, ranges
from grainline.operators.partitioning import checkpointed

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
# End-of-document symbol in the FM-index, which no n-gram can match. Word symbols start at the next value.
BOUNDARY_TOKEN = 1


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Return the items' dictionary-encoded words, and the start, length and item of each n-gram."""
    words = TokenizedTexts(
        pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC_BYTES
    )
    encoded = words.strings().dictionary_encode()
    ngram_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "starts": ranges(words.first[:-1], ngram_counts).astype(np.int32),
        "lengths": np.repeat(np.minimum(words.counts, width), ngram_counts).astype(
            np.int32
        ),
        "items": np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts),
        "item_ids": items["item_id"].to_numpy(),
    }


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items, hash-partitioned into blocks of about ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block_id in range(num_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()


def _find_ngram_matches(
    words: TokenizedTexts, ngrams: dict
) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Return the start and end word offsets of every n-gram match in a shard, and the matching (text, item) pairs."""
    encoded = words.strings().dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + BOUNDARY_TOKEN + 1,
            words.first[1:],
            BOUNDARY_TOKEN,
        )
    )
    symbols = (
        pc.add(
            pc.index_in(ngrams["vocabulary"], encoded.dictionary), BOUNDARY_TOKEN + 1
        )
        .fill_null(0)
        .to_numpy()
    )
    rows, counts = index.search(
        symbols[ngrams["words"]], ngrams["starts"], ngrams["lengths"]
    )

    matched_idx = np.flatnonzero(counts)
    matches = np.stack(
        [rows[matched_idx], counts[matched_idx], ngrams["lengths"][matched_idx]]
    )
    (rows, counts, lengths), ngram_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrase_ids = np.repeat(np.arange(len(rows)), counts)
    positions = index.locate(ranges(rows, counts))
    text_indices = (
        np.searchsorted(
            words.first + np.arange(len(words.first)), positions, side="right"
        )
        - 1
    )

    phrase_texts = pd.DataFrame(
        {"phrase": phrase_ids, "text": text_indices}
    ).drop_duplicates()
    phrase_items = pd.DataFrame(
        {"phrase": ngram_to_phrase.ravel(), "item": ngrams["items"][matched_idx]}
    ).drop_duplicates()
    pairs = phrase_texts.merge(phrase_items, on="phrase")[
        ["text", "item"]
    ].drop_duplicates()
    return (
        positions - text_indices,
        positions - text_indices + lengths[phrase_ids],
        pairs,
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[list[tuple]]:
    """Merge each text's overlapping matches into spans, with offsets in both words and code points."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    span_boundaries = np.flatnonzero(starts >= np.append(0, max_ends)[:-1])
    starts, ends = starts[span_boundaries], np.maximum.reduceat(
        max_ends, span_boundaries
    )
    text_indices = np.searchsorted(words.first, starts, side="right") - 1
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts, char_starts, char_ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            words.text_offsets[text_indices],
            words.starts[starts],
            (words.starts + words.lengths)[ends - 1],
        )
    )
    spans = [[] for _ in words.counts]
    span_offsets = np.stack(
        [
            starts - words.first[text_indices],
            ends - words.first[text_indices],
            char_starts - text_starts,
            char_ends - text_starts,
        ]
    )
    for text_idx, span in zip(text_indices, span_offsets.T.tolist()):
        spans[text_idx].append(tuple(span))
    return spans


def _add_block_overlaps(
    docs: DataFrame, block: pa.Table, width: int, shard_bytes: int
) -> DataFrame:
    """Merge the matches from one benchmark block into the documents' ``spans`` and ``item_ids``."""
    ngrams = docs.sparkSession.sparkContext.broadcast(_build_ngram_index(block, width))

    def search_shard(shard):
        words = TokenizedTexts(pc.ascii_lower(shard["text"]), ALPHANUMERIC_BYTES)
        starts, ends, pairs = _find_ngram_matches(words, ngrams.value)
        existing_spans = shard["spans"].flatten()
        word_offsets = np.repeat(
            words.first[:-1], shard["spans"].value_lengths().to_numpy()
        )
        starts = np.append(
            starts, word_offsets + existing_spans.field("first_word").to_numpy()
        )
        ends = np.append(
            ends, word_offsets + existing_spans.field("end_word").to_numpy()
        )
        item_ids = shard["item_ids"].to_pylist()
        for text_idx, item_id in zip(
            pairs["text"], ngrams.value["item_ids"][pairs["item"]]
        ):
            item_ids[text_idx].append(item_id)
        return (
            words.counts,
            _merge_spans(words, starts, ends),
            [sorted(set(ids) - {None}) for ids in item_ids],
        )

    fields = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    return add_computed_columns(
        docs,
        fields,
        search_shard,
        reads=("text", "spans", "item_ids"),
        chunk_bytes=shard_bytes,
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with ``n_words``, the ``spans`` matching benchmark n-grams, their ``item_ids``, and ``n_hit``.

    An n-gram is ``width`` consecutive words of an item (``item_id``, ``text``), or all words of a shorter item.
    Overlapping matches are merged into spans, with end-exclusive offsets in words and in code points;
    ``n_hit`` is the number of words they cover. Item ids are distinct, sorted strings. An item with a null id still
    matches but is not listed. Null or wordless texts and items never match, and duplicate items count once.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block requires one pass over the documents.
    """
    if width < 1:
        raise ValueError("width must be positive")
    annotated_docs = docs.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        annotated_docs = _add_block_overlaps(
            checkpointed(annotated_docs, "overlaps") if block_idx else annotated_docs,
            block,
            width,
            shard_bytes,
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return annotated_docs.withColumn("n_hit", n_hit)


def remove_overlaps(annotated_docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_overlaps`` from each text, preserving all other content and null texts."""
    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.length("text").cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr("text", start + 1, end - start)
    )
    return annotated_docs.withColumn(
        "text",
        F.when(F.size("spans") > 0, F.array_join(segments, "")).otherwise(
            F.col("text")
        ),
    )
