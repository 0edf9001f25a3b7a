"""Text likelihood under two language models trained on the corpus: context-tree weighting and a unigram model.

Both train on every document for which ``learn_from`` is true, and neither is pruned: their tables grow with
the corpus and stay distributed. ASCII letters are lowercased. Both return one row per distinct ``doc_id``
(which may be null) and text ``version``; duplicate rows count once per occurrence in training.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.kernels.context_tree import (
    ContextTreeLevel,
    NodeTotals,
    code_lengths,
    iter_subtrees,
)
from grainline.llm.kernels.words import (
    LOW_BYTE_MASKS,
    PAD_BYTE,
    NON_WHITESPACE_BYTES,
    TokenizedTexts,
    sliding_uint64,
    ranges,
    to_utf8_buffer,
)
from grainline.llm.key_counts import MAX_BROADCAST_KEYS, count_keys, sum_per_document
from grainline.operators.partitioning import checkpointed, cores

MIN_DEPTH, MAX_DEPTH = 2, 6
NGRAMS_PER_TASK = 100_000
END_TOKEN = 0


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with ``depth`` bytes of context for each byte and end-of-text marker, plus per-text offsets."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    text_indices = np.arange(len(offsets))
    padded = np.insert(data, np.repeat(offsets, depth), PAD_BYTE)
    ngrams = sliding_uint64(padded)[: len(padded) - depth] & LOW_BYTE_MASKS[depth + 1]
    padding_indices = ranges(
        (offsets + depth * text_indices)[1:] - depth + 1, np.full(len(texts), depth - 1)
    )
    return np.delete(ngrams, padding_indices).view(np.int64), offsets + text_indices


def _add_ngram_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Add the code length of each counted n-gram as ``bits``.

    Subtrees below two-byte contexts are weighted on the executors. Only the top two levels, which have at most
    257 x 255 nodes, are assembled on the driver.
    """
    num_groups = max(
        4 * cores(ngram_counts), math.ceil(ngram_counts.count() / NGRAMS_PER_TASK)
    )
    two_byte_context = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    with_group = ngram_counts.withColumn(
        "group", F.pmod(F.xxhash64(two_byte_context), F.lit(num_groups))
    )
    groups = with_group.repartition(
        max(cores(ngram_counts), num_groups // 2), "group"
    ).groupBy("group")

    def aggregate_subtree_roots(table: pa.Table) -> pa.Table:
        subtrees = iter_subtrees(
            table["key"].to_numpy(), table["learned"].to_numpy(), depth, depth - 1
        )
        return pa.concat_tables(
            pa.table(levels[-1].by_parent()._asdict()) for _, _, levels in subtrees
        )

    partial_totals = groups.applyInArrow(
        aggregate_subtree_roots,
        "key long, zeros double, ones double, log_children double",
    )
    totals = (
        partial_totals.groupBy("key")
        .sum(*NodeTotals._fields[1:])
        .toArrow()
        .sort_by("key")
    )
    one_byte_level = ContextTreeLevel(
        NodeTotals(*(column.to_numpy() for column in totals.columns))
    )
    top_levels = [one_byte_level, ContextTreeLevel(one_byte_level.by_parent())]

    def compute_code_lengths(table: pa.Table) -> pa.Table:
        bits = code_lengths(
            table["key"].to_numpy(), table["learned"].to_numpy(), depth, top_levels
        )
        return table.select(["key", "seen"]).append_column("bits", pa.array(bits))

    return checkpointed(
        groups.applyInArrow(compute_code_lengths, "key long, seen long, bits double"),
        "code-lengths",
    )


def context_tree_scores(
    docs: DataFrame,
    learn_from: Column,
    *,
    depth: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score every text with context-tree weighting, returning ``score`` (log10 probability) and ``bits_per_byte``.

    Each bit of a byte is predicted by a mixture of Krichevsky-Trofimov estimates over 0 to ``depth`` bytes of
    context. The tree is not updated during scoring. The end of a text is encoded as one extra byte, so empty
    and null texts also get a score. With no training data, every byte costs eight bits.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    key_table = _add_ngram_code_lengths(
        count_keys(docs, learn_from, extract_ngrams), depth
    )
    return sum_per_document(
        docs, extract_ngrams, key_table, ["bits"], max_broadcast_keys
    ).select(
        "doc_id",
        "version",
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts), NON_WHITESPACE_BYTES)
    tokens = np.insert(words.hashes().view(np.int64), words.first[1:], END_TOKEN)
    return tokens, words.first + np.arange(len(words.first))


def unigram_scores(
    docs: DataFrame, learn_from: Column, *, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each text's unigram log10 probability with add-0.5 smoothing (``base_score``), the context tree baseline.

    Tokens are whitespace-delimited words, identified by 64-bit hashes, plus one end token per text. Also returns the
    text's token count (``n_tokens``), how many were seen in training (``n_known``), and the total ``train_tokens``.
    """
    counts = count_keys(docs, learn_from, _tokenize)
    train_count = F.col("learned")
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum(train_count), F.lit(0)), F.count_if(train_count > 0)
    ).first()
    probability = (train_count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
    key_table = counts.withColumns(
        {
            "n_known": (train_count > 0).cast("double"),
            "base_score": F.log10(probability),
        }
    )
    return sum_per_document(
        docs, _tokenize, key_table, ["n_known", "base_score"], max_broadcast_keys
    ).select(
        "doc_id",
        "version",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
