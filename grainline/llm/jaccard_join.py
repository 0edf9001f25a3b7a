"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Prune sets that have too many exclusive shingles (found in no other set) to reach the similarity threshold.
3. Assign each remaining set to the candidate groups of its rarest shingles. Two similar sets always share a group.
4. Build signature trees for each group's blocks and traverse them against each other.
5. Return the similar pairs (links), or merge them into connected components.

Shingles are identified by 64-bit hashes. Steps 2 and 3 only select candidates; they introduce no false negatives.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.llm.components import connected_components
from grainline.llm.documents import (
    add_computed_columns,
    join_documents,
    join_checkpointed,
    text_fingerprint,
    unique_column_name,
)
from grainline.llm.kernels.signature_tree import all_links, spanning_links
from grainline.llm.kernels.words import (
    iter_chunks,
    mix_hash64,
    counts_to_offsets,
    find_run_starts,
    shingle_sets,
)
from grainline.operators.partitioning import checkpointed, cluster_by, cores

CHUNKS_PER_BATCH = 8
SHINGLES_PER_BUCKET = 1_000_000
# Target number of shingles per block. Small sets get a minimum weight, which also bounds the sets per block.
BLOCK_SHINGLES = 500_000
MIN_SET_WEIGHT = 250
# Sentinel owner for a shingle that occurs in more than one set.
SHARED_OWNER = 0


class SimilarityJoinResult(NamedTuple):
    members: DataFrame
    links: DataFrame


def _group_identical_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return checkpointed tables of all documents with their set's ``digest``, and of the first document per set."""

    def compute_digests(chunk):
        sets = shingle_sets(chunk["text"], width)
        digests = [
            (shingles.sum(), mix_hash64(shingles.view(np.uint64)).view(np.int64).sum())
            for shingles in sets
        ]
        return [len(shingles) for shingles in sets], digests

    def select_min_per_key(df, key, *order_cols):
        return (
            df.groupBy(key)
            .agg(F.min(F.struct(*order_cols)).alias("least"))
            .select(key, "least.*")
        )

    with_digests = add_computed_columns(
        texts, "size long, digest struct<sum: long, mixed_sum: long>", compute_digests
    )
    members = checkpointed(
        select_min_per_key(with_digests, "doc_id", "version", "size", "digest"),
        "shingle-digests",
    )
    representatives = select_min_per_key(
        members.filter(F.col("size") > 0), "digest", "doc_id", "version", "size"
    )
    return members, checkpointed(representatives, "distinct-sets")


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the key's owner, or ``SHARED_OWNER`` if it has several."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    min_owner, max_owner = (
        ufunc.reduceat(owners[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return order[starts], np.where(min_owner == max_owner, min_owner, SHARED_OWNER)


def _count_exclusive_shingles(
    texts: DataFrame, total: int, width: int, percent: int
) -> DataFrame:
    """Return a lower bound (``own``) on each set's number of exclusive shingles, keyed by its hash sum (``owner``).

    Sampling three times the fraction of shingles that the threshold allows to differ is enough to prune a typical
    text. Sampled shingles are shuffled as packed 32-bit keys per bucket; colliding keys appear shared, which is
    conservative. Exact duplicates have the same sum, so they count as one owner without joining or shuffling text.
    """
    sample_fraction = min(1.0, 3 * (100 - percent) / 100)
    num_buckets = max(
        4 * cores(texts), math.ceil(sample_fraction * total / SHINGLES_PER_BUCKET)
    )

    def sample_shingles(chunk):
        sets = shingle_sets(chunk["text"], width)
        hashes = np.concatenate(sets).view(np.uint64)
        owners = np.repeat(
            [shingles.sum() for shingles in sets], [len(shingles) for shingles in sets]
        )
        is_sampled = mix_hash64(hashes) >> 32 < sample_fraction * 2**32
        return ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF)[
            is_sampled
        ], owners[is_sampled]

    def pack_buckets(batches):
        for samples in batched(
            map(sample_shingles, iter_chunks(batches)), CHUNKS_PER_BATCH
        ):
            keys, owners = map(np.concatenate, zip(*samples))
            unique_idx, owners = _resolve_key_owners(keys, owners)
            order = np.lexsort((owners, keys[unique_idx] >> 32))
            keys, owners = keys[unique_idx[order]], owners[order]
            starts = find_run_starts(keys >> 32)
            bounds = list(zip(starts, [*starts[1:], len(keys)]))
            packed = {
                name: pa.array(
                    [values[start:end].tobytes() for start, end in bounds], pa.binary()
                )
                for name, values in (
                    ("keys", keys.astype(np.uint32)),
                    ("owners", owners),
                )
            }
            yield pa.record_batch(
                {"bucket": (keys[starts] >> 32).astype(np.int64), **packed}
            )

    def count_exclusive_keys(table: pa.Table) -> pa.Table:
        keys, owners = (
            np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in (("keys", np.uint32), ("owners", np.int64))
        )
        _, owners = _resolve_key_owners(keys, owners)
        return pa.table(
            list(np.unique_counts(owners[owners != SHARED_OWNER])),
            names=["owner", "own"],
        )

    buckets = texts.select("text").mapInArrow(
        pack_buckets, "bucket long, keys binary, owners binary"
    )
    bucket_counts = buckets.groupBy("bucket").applyInArrow(
        count_exclusive_keys, "owner long, own long"
    )
    return bucket_counts.groupBy("owner").agg(F.sum("own").alias("own"))


def _filter_candidate_sets(
    representatives: DataFrame, exclusive_counts: DataFrame, percent: int
) -> DataFrame:
    """Drop the sets known to have too many exclusive shingles to reach the similarity threshold.

    Distinct sets whose hash sums collide are always kept, because their counts are ambiguous.
    """
    with_counts = representatives.withColumn("owner", F.col("digest.sum")).join(
        exclusive_counts, "owner", "left"
    )
    unambiguous_count = F.when(
        F.count("*").over(Window.partitionBy("owner")) == 1, F.col("own")
    )
    with_max_overlap = with_counts.withColumn(
        "shareable", F.col("size") - F.coalesce(unambiguous_count, F.lit(0))
    )
    can_reach_threshold = 100 * F.col("shareable") >= percent * F.col("size")
    return checkpointed(
        with_max_overlap.filter(can_reach_threshold).select("doc_id", "version"),
        "linkable",
    )


def _checkpoint_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(chunk):
        sets = shingle_sets(chunk["text"], width)
        sizes = [len(shingles) for shingles in sets]
        return sizes, pa.ListArray.from_arrays(
            counts_to_offsets(sizes).astype(np.int32), np.concatenate(sets)
        )

    sets = add_computed_columns(
        texts, "size long, shingles array<long>", compute_shingles
    )
    return checkpointed(sets.select("doc_id", "size", "shingles"), "shingle-sets")


def _build_candidate_groups(
    sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return each set's non-singleton candidate groups, with their number of ``blocks`` and most ``typical`` set.

    Uses prefix filtering: with shingles ordered by frequency, similar sets share a shingle that is followed in both
    by enough others to reach the threshold. Its ``anchor``, the minimum id of the documents containing it, is the
    group key. Near-duplicates have the same anchor for most shingles, so they fall into few groups at any length.
    """
    tokens = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shingle_stats = tokens.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("anchor")
    )
    shared_shingles = checkpointed(
        shingle_stats.filter(F.col("holders") > 1), "shared-shingles"
    )
    anchor_counts = (
        tokens.join(shared_shingles, "shingle")
        .groupBy("doc_id", "holders", "anchor")
        .count()
    )
    doc_window = Window.partitionBy("doc_id")
    anchor_counts = anchor_counts.join(
        sets.select("doc_id", "size"), "doc_id"
    ).withColumns(
        {
            "from_here": F.sum("count").over(
                doc_window.orderBy(F.desc("holders"), F.desc("anchor"))
            ),
            "typicality": F.sum(F.col("count") * F.col("holders")).over(doc_window)
            / F.col("size"),
            "weight": F.greatest("size", F.lit(MIN_SET_WEIGHT)),
        }
    )
    prefixes = anchor_counts.filter(100 * F.col("from_here") >= percent * F.col("size"))
    members = checkpointed(
        prefixes.select("anchor", "doc_id", "weight", "typicality").distinct(),
        "members",
    )
    groups = members.groupBy("anchor").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("typical"),
    )
    groups = checkpointed(groups.filter(F.col("members") > 1), "neighbourhoods")
    return join_checkpointed(members, groups, "anchor").select(
        "anchor", "doc_id", "weight", "blocks", "typical"
    )


def _assigned_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_blocks_col) - 1)


def _run_block_join(
    places: DataFrame, sets: DataFrame, join_cell: Callable, names: Sequence[str]
) -> DataFrame:
    """Partition the sets by the cells assigned in ``places`` and return the integer rows ``join_cell`` yields for each."""

    def iter_members(batches):
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("cell", "label", "is_probe")
            )
            yield from zip(
                *columns, (shingles.values.to_numpy() for shingles in batch["shingles"])
            )

    def iter_links(batches):
        for _, cell_rows in groupby(iter_members(batches), itemgetter(0)):
            _, labels, is_probe, shingles = zip(*cell_rows)
            yield from join_cell(shingles, labels, is_probe)

    def iter_link_batches(batches):
        for links in batched(iter_links(batches), 10_000):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*links)], names=names
            )

    places = checkpointed(places.select("doc_id", "cell", "label", "is_probe"), "cells")
    assigned_sets = join_checkpointed(sets, places, "doc_id").select(
        "cell", "label", "is_probe", "shingles"
    )
    schema = ", ".join(f"{name} long" for name in names)
    return (
        cluster_by(assigned_sets, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(iter_link_batches, schema)
    )


def _find_components(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Map each linked ``node`` to ``parent``, the minimum document id in its connected component.

    Each block is first joined with itself and its group's typical set, which connects most of a large cluster of
    near-duplicates in linear time. Only sets still disconnected from the typical set then probe the other blocks.
    """
    members = _build_candidate_groups(sets, percent, block_shingles)
    is_typical = F.col("doc_id") == F.col("typical")
    block_ids = F.when(is_typical, _all_block_ids("blocks")).otherwise(
        F.array(_assigned_block_id("blocks"))
    )
    intra_block = members.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "cell": F.array("anchor", "block"),
            "label": F.col("doc_id"),
            "is_probe": F.lit(False),
        }
    )
    find_spanning_links = partial(
        _run_block_join,
        sets=sets,
        join_cell=partial(spanning_links, percent=percent),
        names=["node", "parent"],
    )
    components = connected_components(find_spanning_links(intra_block))

    multi_block = members.filter(F.col("blocks") > 1)
    for id_col, label_col in (("doc_id", "label"), ("typical", "bulk")):
        multi_block = join_checkpointed(
            multi_block, components.toDF(id_col, label_col), id_col, "left"
        ).withColumn(label_col, F.coalesce(label_col, id_col))
    multi_block = checkpointed(multi_block, "divided-neighbourhoods")
    is_disconnected = F.col("label") != F.col("bulk")
    if multi_block.filter(is_disconnected).isEmpty():
        return components
    num_probe_blocks = F.ceil(F.sum("weight") / block_shingles).alias("probe_blocks")
    probe_block_counts = (
        multi_block.filter(is_disconnected).groupBy("anchor").agg(num_probe_blocks)
    )
    multi_block = join_checkpointed(
        multi_block, checkpointed(probe_block_counts, "probe-blocks"), "anchor"
    )
    probes = multi_block.filter(is_disconnected).withColumn(
        "block", F.explode(_all_block_ids("blocks"))
    )
    probes = probes.withColumns(
        {"probe_block": _assigned_block_id("probe_blocks"), "is_probe": F.lit(True)}
    )
    targets = multi_block.withColumn(
        "probe_block", F.explode(_all_block_ids("probe_blocks"))
    )
    targets = targets.withColumns(
        {"block": _assigned_block_id("blocks"), "is_probe": F.lit(False)}
    )
    cross_block = probes.unionByName(targets).withColumn(
        "cell", F.array("anchor", "block", "probe_block")
    )
    return connected_components(components.union(find_spanning_links(cross_block)))


def _prepare_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class of identical sets, and the checkpointed sets of candidate classes."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_fingerprint(), "text"
    ).filter(F.col("doc_id").isNotNull())
    members, representatives = _group_identical_sets(texts, width)
    exclusive_counts = _count_exclusive_shingles(
        texts, members.agg(F.sum("size")).first()[0] or 0, width, percent
    )
    candidates = join_documents(
        texts,
        _filter_candidate_sets(representatives, exclusive_counts, percent),
        ["doc_id", "version"],
        "left_semi",
    )
    classes = members.join(
        representatives.select("digest", F.col("doc_id").alias("first")),
        "digest",
        "left",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("class_id"),
    )
    return classes, _checkpoint_shingle_sets(candidates, width)


def similarity_components(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles`` and ``component_id``, the minimum id in its component.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. Words are split on whitespace, with A to Z lowercased. A text shorter than ``width`` words is a
    single shingle; null or wordless texts are never linked. Rows with a null id are dropped. If rows share an id,
    the text with the smallest hash is used. ``block_shingles`` bounds task memory and does not affect the result.
    """
    classes, sets = _prepare_shingle_sets(docs, width, percent)
    components = _find_components(sets, percent, block_shingles).toDF(
        "class_id", "least"
    )
    return join_checkpointed(classes, components, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "class_id").alias("component_id")
    )


def similarity_join(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoinResult:
    """Return the similar pairs and their Jaccard scores, using the same rules as ``similarity_components``.

    ``members`` has one row per ``doc_id``, with ``n_shingles`` and ``class_id``, the minimum id with the same set.
    Exact duplicates are not paired. ``links`` has one row per pair of similar classes: ``class_id``,
    ``earlier_class_id``, ``n_common``, ``n_union`` and ``jaccard``. Each task compares at most two blocks, but the
    number of links is quadratic in the number of distinct near-duplicates. If only clustering is needed,
    ``similarity_components`` is far cheaper.
    """
    classes, sets = _prepare_shingle_sets(docs, width, percent)
    members = _build_candidate_groups(sets, percent, block_shingles).withColumn(
        "block", F.explode(_all_block_ids("blocks"))
    )
    assigned_block = _assigned_block_id("blocks")
    other_block = F.col("block")
    cell = F.array(
        "anchor",
        F.least(assigned_block, other_block),
        F.greatest(assigned_block, other_block),
    )
    cell_assignments = members.withColumns(
        {
            "cell": cell,
            "label": F.col("doc_id"),
            "is_probe": assigned_block > other_block,
        }
    )
    output_columns = ["class_id", "earlier_class_id", "n_common", "n_union"]
    links = _run_block_join(
        cell_assignments, sets, partial(all_links, percent=percent), output_columns
    ).distinct()
    return SimilarityJoinResult(
        classes, links.withColumn("jaccard", F.col("n_common") / F.col("n_union"))
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates, keeping the rows with each component's minimum id and all rows with a null id."""
    components = similarity_components(docs, width=width, percent=percent)
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(duplicate_id_col)
    )
    is_duplicate = F.col("doc_id") == F.col(duplicate_id_col)
    return join_documents(
        docs,
        checkpointed(duplicates, "copies"),
        is_duplicate,
        "left_anti",
        stored_id=duplicate_id_col,
    )
