"""Feature masks, which represent subsets of a feature list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.functions.vectors import array_sql, quoted
from grainline.operators.partitioning import collect_at_most
from grainline.sources.tables import create_local_df

# Indices of the selected features, in ascending order.
Mask = tuple[int, ...]

MAX_POPULATION = 10_000
_BITS_PER_WORD = 60


def read_masks(masks_df: DataFrame, num_features: int) -> dict[int, Mask]:
    """Collect masks from a table of ``mask_id`` and ``flags``. Null or missing flags count as unselected."""
    rows = collect_at_most(
        masks_df.select("mask_id", "flags"), MAX_POPULATION, "feature masks"
    )
    return {
        mask_id: tuple(index for index, flag in enumerate(flags[:num_features]) if flag)
        for mask_id, flags in sorted(rows, key=lambda row: row.mask_id)
    }


def selected_names(mask: Mask, names: Sequence[str]) -> list[str]:
    return [names[index] for index in mask]


def compute_mask_coverage(
    df: DataFrame, names: Sequence[str], masks: Mapping[int, Mask]
) -> DataFrame:
    """Return each mask's feature names and the number of rows in which all those columns are finite.

    Rows are first aggregated by missing-value pattern, encoded as a bitset. A pattern's rows are
    complete for a mask if the two bitsets are disjoint.
    """
    words = [
        range(start, min(start + _BITS_PER_WORD, len(names)))
        for start in range(0, len(names), _BITS_PER_WORD)
    ]
    missing_bits_sql = [
        " + ".join(
            f"if(abs({quoted(names[i])}) < double('inf'), 0L, {1 << (i - word.start)}L)"
            for i in word
        )
        for word in words
    ]
    patterns_df = df.groupBy(F.expr(array_sql(missing_bits_sql)).alias("gaps")).count()

    def is_complete_sql(mask: Mask) -> str:
        bitmasks = [
            sum(1 << (i - word.start) for i in mask if i in word) for word in words
        ]
        return " AND ".join(
            f"gaps[{word_index}] & {bitmask}L = 0"
            for word_index, bitmask in enumerate(bitmasks)
        )

    mask_ids_sql = array_sql(
        f"if({is_complete_sql(mask)}, {mask_id}L, NULL)"
        for mask_id, mask in masks.items()
    )
    counts_df = (
        patterns_df.select(F.explode(F.expr(mask_ids_sql)).alias("mask_id"), "count")
        .groupBy("mask_id")
        .sum("count")
    )
    masks_df = create_local_df(
        df.sparkSession,
        (
            (mask_id, selected_names(mask, names), len(mask))
            for mask_id, mask in masks.items()
        ),
        "mask_id bigint, selected_features array<string>, num_features int",
    )
    complete_rows = F.coalesce("sum(count)", F.lit(0)).alias("complete_rows")
    return masks_df.join(counts_df, "mask_id", "left").select(
        *masks_df.columns, complete_rows
    )
