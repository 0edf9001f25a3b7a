"""Exact stratified splits and folds.

Each row gets a pseudo-random 64-bit *sampling key* (``DRAW``) hashed from the seed and the row's content,
so assignment is independent of row order and partitioning, and deterministic across task retries. Within
each label, the rows with the lowest keys go to the first split. Only the boundary keys between splits
are computed; a label's rows are never fully sorted or collected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from grainline.functions.vectors import array_sql, quoted, build_struct
from grainline.operators.joins import split_unique_keys
from grainline.operators.partitioning import checkpointed, collect_at_most
from grainline.operators.ranks import get_values_at_ranks

SEED = 42
HOLDOUT_FRACTION = Fraction(1, 5)
NUM_FOLDS = 3
MAX_LABELS = 1000
# Maximum number of a row's duplicates to expand in one task; larger groups are spread across several tasks.
DUPLICATES_PER_TASK = 10_000

# Internal columns, prefixed to avoid collisions with input columns.
FINGERPRINT = "_row_fingerprint"
DRAW = "_row_draw"
_PART = "_row_part"


@dataclass(frozen=True)
class Split:
    """A holdout split: ``rows`` flagged by the ``held_out`` column, with per-label row counts for each side."""

    rows: DataFrame
    kept_counts: dict[int, int]
    held_counts: dict[int, int]

    def checkpointed(self) -> Self:
        """Return a copy of this split with its rows checkpointed for reuse across multiple passes."""
        return replace(self, rows=checkpointed(self.rows, "split"))

    @property
    def kept(self) -> DataFrame:
        return self.rows.filter(~F.col("held_out")).drop("held_out")

    @property
    def held(self) -> DataFrame:
        return self.rows.filter("held_out").drop("held_out")

    @property
    def num_kept(self) -> int:
        return sum(self.kept_counts.values())

    @property
    def num_held(self) -> int:
        return sum(self.held_counts.values())


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds: ``rows`` indexed by the ``fold`` column, with row counts in ``counts[fold][label]``."""

    rows: DataFrame
    counts: list[dict[int, int]]

    @property
    def sizes(self) -> list[int]:
        return [sum(label_counts.values()) for label_counts in self.counts]


def count_labels(df: DataFrame) -> dict[int, int]:
    counts = dict(
        collect_at_most(df.groupBy("label").count(), MAX_LABELS, "different labels")
    )
    if None in counts:
        raise ValueError(f"{counts[None]} rows have no label")
    return dict(sorted(counts.items()))


def per_label(numbers: Mapping[int, int]) -> Column:
    """Look up each row's label in ``numbers``, returning null if it is missing."""
    cases = [F.when(F.col("label") == label, value) for label, value in numbers.items()]
    return F.coalesce(*cases, F.lit(None)).cast("bigint")


def allocate_holdout_quotas(
    counts: Mapping[int, int], fraction: Fraction = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows across labels by the largest remainder method; ties go to the lower label."""
    total = sum(counts.values())
    holdout_size = ceil(total * fraction)
    quotas = {label: holdout_size * count // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(holdout_size * counts[label] % total), label)
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``FINGERPRINT``, a 128-bit hash of the entire row that is independent of column order.

    Rows that retain this column and ``label`` get the same split assignment, even if other columns are dropped or packed.
    """
    if FINGERPRINT in df.columns:
        return df
    fields = sorted(df.schema, key=lambda field: field.name)
    nested_types = (ArrayType, MapType, StructType)
    value_exprs = [
        (
            f"to_json({quoted(f.name)})"
            if isinstance(f.dataType, nested_types)
            else quoted(f.name)
        )
        for f in fields
    ]
    # xxhash64 skips nulls, so hash the null mask as well.
    hash_args = ", ".join(
        [*value_exprs, array_sql(f"{quoted(field.name)} IS NULL" for field in fields)]
    )
    return df.selectExpr(
        "*",
        f"struct(xxhash64(1, {hash_args}), xxhash64(2, {hash_args})) AS {FINGERPRINT}",
    )


def with_sampling_key(
    df: DataFrame, seed: str, unique_key: str | None = None
) -> DataFrame:
    """Add the sampling key ``DRAW``. Without a ``unique_key``, potential duplicates are shuffled to index each copy."""
    if unique_key:
        return df.withColumn(DRAW, F.xxhash64(F.lit(seed), unique_key))
    # Use a generator so the fingerprint is computed once per row; a projection would be inlined into the joins.
    unique_df, df = split_unique_keys(
        with_fingerprint(df).withColumn(FINGERPRINT, F.explode(F.array(FINGERPRINT))),
        FINGERPRINT,
    )
    unique_sampling_key = F.xxhash64(F.lit(seed), FINGERPRINT, F.lit(0).cast("bigint"))
    group_cols = (FINGERPRINT, "label")
    payload = build_struct(name for name in df.columns if name != FINGERPRINT)
    groups_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("copies"), F.first(payload).alias("rest")
    )
    num_copies = F.col("copies")
    start_index = F.col("first_copy")
    small_groups_df = groups_df.filter(num_copies <= DUPLICATES_PER_TASK).withColumn(
        "first_copy", F.lit(0)
    )
    large_groups_df = (
        groups_df.filter(num_copies > DUPLICATES_PER_TASK)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(DUPLICATES_PER_TASK))),
        )
        .repartition(FINGERPRINT, start_index)
    )
    copy_indices = F.sequence(
        start_index, F.least(start_index + DUPLICATES_PER_TASK, num_copies) - 1
    )
    return (
        small_groups_df.union(large_groups_df)
        .withColumn("copy", F.explode(copy_indices))
        .withColumn(DRAW, F.xxhash64(F.lit(seed), FINGERPRINT, "copy"))
        .selectExpr(
            *(
                name if name in group_cols else f"rest.{quoted(name)}"
                for name in df.columns
            ),
            DRAW,
        )
        .union(unique_df.withColumn(DRAW, unique_sampling_key))
    )


def _assign_splits(
    df: DataFrame, counts: list[dict[int, int]], seed: str, unique_key: str | None
) -> DataFrame:
    """Add the split index ``_PART``, assigning ``counts[i][label]`` rows of each label to split ``i``."""
    keyed_df = with_sampling_key(df, seed, unique_key)
    boundary_ranks = F.array(*accumulate(map(per_label, counts[:-1])))
    # Use about sqrt(n) buckets, so each bucket holds about sqrt(n) rows.
    bucket_bits = (
        sum(sum(label_counts.values()) for label_counts in counts).bit_length() // 2 + 1
    )
    counts_df = keyed_df.select("label", DRAW, F.lit(1).alias("count"))
    boundaries_df = get_values_at_ranks(
        counts_df,
        ["label"],
        DRAW,
        [F.shiftright(DRAW, 64 - bucket_bits)],
        boundary_ranks,
    )
    boundaries = collect_at_most(
        boundaries_df, MAX_LABELS * len(counts), "beginnings of parts"
    )
    split_index = F.lit(0)
    for slot in range(len(counts) - 1):
        lower_bound = per_label(
            {row.label: row[DRAW] for row in boundaries if row.slot == slot}
        )
        split_index = F.when(F.col(DRAW) >= lower_bound, slot + 1).otherwise(
            split_index
        )
    return keyed_df.withColumn(_PART, split_index).drop(DRAW)


def stratified_split(
    df: DataFrame,
    purpose: str = "test",
    *,
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
    unique_key: str | None = None,
) -> Split:
    """Hold out exactly ``fraction`` of the rows, rounded up, stratified by ``label``.

    Each ``purpose`` is sampled independently, so splits can be nested. Passing a ``unique_key`` avoids
    the shuffle needed to distinguish duplicate rows; otherwise a fingerprint column is added.
    """
    counts = count_labels(df)
    holdout_counts = allocate_holdout_quotas(counts, fraction)
    train_counts = {
        label: count - holdout_counts[label] for label, count in counts.items()
    }
    assigned_df = _assign_splits(
        df, [holdout_counts, train_counts], f"{seed}/{purpose}", unique_key
    )
    return Split(
        assigned_df.withColumn("held_out", F.col(_PART) == 0).drop(_PART),
        train_counts,
        holdout_counts,
    )


def stratified_sample(
    df: DataFrame, counts: Mapping[int, int], max_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``max_rows`` rows (or all, if fewer) in proportion to the label ``counts``. The result includes ``DRAW``."""
    total = sum(counts.values())
    quotas = allocate_holdout_quotas(counts, Fraction(min(max_rows, total), total))
    # A label's lowest sampling keys almost certainly fall in this fraction of the key range, so only those rows are ranked.
    candidate_fraction = (2 * per_label(quotas) + 100) / per_label(counts)
    candidates_df = with_sampling_key(df, f"{seed}/sample").filter(
        F.col(DRAW) / 2.0**64 + 0.5 <= candidate_fraction
    )
    ranked_df = candidates_df.withColumn(
        _PART, F.row_number().over(Window.partitionBy("label").orderBy(DRAW))
    )
    return ranked_df.filter(F.col(_PART) <= per_label(quotas)).drop(_PART)


def stratified_folds(
    df: DataFrame,
    num_folds: int = NUM_FOLDS,
    *,
    seed: int = SEED,
    unique_key: str | None = None,
) -> Folds:
    """Assign rows to stratified folds whose sizes differ by at most one, both per label and in total."""
    counts: list[dict[int, int]] = [{} for _ in range(num_folds)]
    num_assigned = 0
    for label, count in count_labels(df).items():
        for fold in range(num_folds):
            counts[fold][label] = count // num_folds + (
                (fold - num_assigned) % num_folds < count % num_folds
            )
        num_assigned += count
    assigned_df = _assign_splits(df, counts, f"{seed}/folds", unique_key)
    return Folds(assigned_df.withColumnRenamed(_PART, "fold"), counts)
