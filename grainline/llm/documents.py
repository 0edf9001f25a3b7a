"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainline.llm.kernels.words import CHUNK_BYTES, iter_chunks
from grainline.operators.joins import BLOOM_FILTER_WORDS, split_by_bloom_filter
from grainline.operators.partitioning import collect_at_most, estimate_input_bytes

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_FILE_BYTES = 16 << 20
# With more ids than bits, the Bloom filter's false positive rate would be about two thirds or higher.
MAX_FILTERED_IDS = 64 * BLOOM_FILTER_WORDS
MAX_CLASSES = 10_000


def text_fingerprint() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash("text").alias("version")


def deterministic_uniform(*values: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a large, non-empty array literal, sent as a single string and parsed once during query planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _is_broadcastable(checkpointed_df: DataFrame) -> bool:
    return (
        estimate_input_bytes(checkpointed_df) <= MAX_BROADCAST_FILE_BYTES
        and checkpointed_df.count() <= MAX_BROADCAST_ROWS
    )


def join_checkpointed(
    rows: DataFrame,
    checkpointed_df: DataFrame,
    on: Sequence[str] | str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a checkpointed DataFrame, broadcasting the latter if it is small in both rows and bytes.

    Otherwise use a shuffle join. Because the checkpoint is a plain scan, Spark can split skewed partitions.
    """
    return rows.join(
        (
            F.broadcast(checkpointed_df)
            if _is_broadcastable(checkpointed_df)
            else checkpointed_df
        ),
        on,
        how,
    )


def join_documents(
    docs: DataFrame,
    checkpointed_df: DataFrame,
    on: Sequence[str] | str | Column,
    how: str,
    *,
    stored_id: str = "doc_id",
) -> DataFrame:
    """Like ``join_checkpointed``, for a table that covers a subset of the documents.

    ``on`` must only match rows where ``stored_id`` equals ``doc_id``. If the table is too large to broadcast, a Bloom
    filter on its ids avoids shuffling the text of unmatched documents. The result is the same either way.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    if _is_broadcastable(checkpointed_df):
        return docs.join(F.broadcast(checkpointed_df), on, how)
    if checkpointed_df.count() > MAX_FILTERED_IDS:
        return docs.join(checkpointed_df, on, how)
    filter_key = unique_column_name(docs, "filtered_id")
    ids = checkpointed_df.select(F.col(stored_id).cast("long").alias(filter_key))
    unmatched, candidates = (
        df.drop(filter_key)
        for df in split_by_bloom_filter(
            docs.withColumn(filter_key, F.col("doc_id").cast("long")), ids, filter_key
        )
    )
    joined = candidates.join(checkpointed_df, on, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def balanced_sample(rows: DataFrame, label: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` labelled rows by hashing ``doc_id``, with an equal quota for each label."""
    labelled = rows.where(F.col(label).isNotNull())
    class_counts = collect_at_most(
        labelled.groupBy(label).count(), MAX_CLASSES, "labels"
    )
    if not class_counts:
        return labelled
    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col(label)
    ]
    approx_rank = deterministic_uniform("doc_id", F.lit(seed)) * class_size
    return (
        labelled.where(approx_rank < max_rows / len(class_counts))
        .orderBy(approx_rank, label)
        .limit(max_rows)
    )


def add_computed_columns(
    docs: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    *,
    reads: Sequence[str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``fields`` to every row without a shuffle. ``compute`` takes a chunk of rows and returns one array per field.

    The columns listed in ``reads`` are available to ``compute`` under their original names.
    """
    added_schema = StructType.fromDDL(fields)
    arrow_types = to_arrow_schema(added_schema).types
    input_names = docs.columns
    passthrough_indices = [
        i
        for i, name in enumerate(input_names)
        if name.lower() not in added_schema.names
    ]
    input_df = docs.withColumn("text", F.col("text").cast("string"))
    input_df = input_df.toDF(
        *(
            name if name in reads else f"column_{i}"
            for i, name in enumerate(input_names)
        )
    )
    schema = StructType(
        [*(input_df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def append_columns(batches):
        for chunk in iter_chunks(batches, chunk_bytes):
            computed = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(compute(chunk), arrow_types, strict=True)
            ]
            passthrough = [
                pa.concat_arrays([chunk.column(i)]) for i in passthrough_indices
            ]
            yield pa.record_batch(passthrough + computed, names=schema.names)

    return input_df.mapInArrow(append_columns, schema).toDF(
        *(input_names[i] for i in passthrough_indices), *added_schema.names
    )
