"""Corpus-wide counts of keys (words, byte n-grams) and per-document sums of their values."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.documents import text_fingerprint
from grainline.llm.kernels.words import iter_chunks, find_run_starts
from grainline.operators.partitioning import checkpointed, collect_at_most

# Maps a batch of texts to a flat array of 64-bit keys and per-text offsets. Every text must have at least one key.
type KeysOf = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_KEYS_IN_TASK = 500_000
MAX_BROADCAST_KEYS = 1_000_000
LEVELS_PER_DOUBLING = 4


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def count_keys(docs: DataFrame, learn_from: Column, extract_keys: KeysOf) -> DataFrame:
    """Return checkpointed counts of each ``key`` in all texts (``seen``) and in training texts (``learned``).

    Counts are pre-aggregated map-side, so a frequent key is shuffled only a few times per task.
    """

    def count_partition(batches):
        buffers = {True: [], False: []}

        def flush(is_training):
            keys, counts = _merge_counts(buffers[is_training])
            buffers[is_training] = []
            return pa.record_batch(
                {"key": keys, "seen": counts, "learned": counts * is_training}
            )

        for chunk in iter_chunks(batches):
            for is_training in buffers:
                if len(
                    texts := chunk["text"].filter(pc.equal(chunk["learn"], is_training))
                ):
                    buffers[is_training] = [
                        _merge_counts(
                            [
                                *buffers[is_training],
                                np.unique_counts(extract_keys(texts)[0]),
                            ]
                        )
                    ]
                    if len(buffers[is_training][0][0]) > MAX_KEYS_IN_TASK:
                        yield flush(is_training)
        yield from (
            flush(is_training) for is_training in buffers if buffers[is_training]
        )

    texts = docs.select("text", learn_from.eqNullSafe(True).alias("learn"))
    partial_counts = texts.mapInArrow(
        count_partition, "key long, seen long, learned long"
    )
    return checkpointed(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("seen", "learned"))
        ),
        "keys",
    )


def _frequent_key_filter(key_counts: DataFrame, max_keys: int) -> Column:
    """Return a predicate that selects at most ``max_keys`` of the most frequent keys."""
    level = F.floor(F.log2("seen") * LEVELS_PER_DOUBLING)
    histogram = collect_at_most(
        key_counts.groupBy(level).count(), 64 * LEVELS_PER_DOUBLING, "frequency levels"
    )
    for value, count in sorted(histogram, reverse=True):
        if (max_keys := max_keys - count) < 0:
            return level > value
    return F.lit(True)


def sum_per_document(
    docs: DataFrame,
    extract_keys: KeysOf,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return ``n_keys`` and the sum of each value column over a text's keys, per ``doc_id`` and text ``version``.

    ``key_table`` must be checkpointed and have a row for every ``key`` in the texts, with its count in ``seen``.
    Up to ``max_broadcast_keys`` of the most frequent keys are broadcast and looked up map-side. The rest go through
    a shuffle join, which therefore has no hot keys. The result does not depend on the broadcast threshold.
    """
    is_frequent = _frequent_key_filter(key_table, max_broadcast_keys)
    columns = ["key", *(F.col(name).cast("double") for name in value_cols)]
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        key_table.where(is_frequent).select(columns).toArrow()
    )

    def sum_frequent_keys(batches):
        index = pd.Index(broadcast_table.value["key"].to_numpy())
        # Keys missing from the index get position -1, which points at the appended zero.
        value_arrays = {
            name: np.append(broadcast_table.value[name].to_numpy(), 0)
            for name in value_cols
        }
        for chunk in iter_chunks(batches):
            keys, offsets = extract_keys(chunk["text"])
            positions = index.get_indexer(keys)
            rare_indices = np.flatnonzero(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, offsets).astype(np.int32),
                        keys[rare_indices],
                    ),
                    "n_keys": np.diff(offsets),
                    **{
                        name: np.add.reduceat(values[positions], offsets[:-1])
                        for name, values in value_arrays.items()
                    },
                }
            )

    schema = "doc_id long, version int, rare array<long>, n_keys long, " + ", ".join(
        f"{v} double" for v in value_cols
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_fingerprint(), "text")
    doc_key_cols = ["doc_id", "version"]
    partial_sums = checkpointed(
        texts.mapInArrow(sum_frequent_keys, schema).dropDuplicates(doc_key_cols),
        "partial-sums",
    )
    rare_values = partial_sums.select(
        *doc_key_cols, F.explode("rare").alias("key")
    ).join(key_table.where(~is_frequent), "key")
    terms = partial_sums.drop("rare").unionByName(
        rare_values.select(*doc_key_cols, *value_cols), allowMissingColumns=True
    )
    return terms.groupBy(doc_key_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_keys", *value_cols))
    )
