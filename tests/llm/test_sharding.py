import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from grainline.llm import queries, sharding
from grainline.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_native_plan,
    generate_random_text,
    create_docs_df,
    read_table_rows,
)


def record_size_bytes(text):
    return len((text or "").encode()) + 1


def assert_shards_balanced(assignments, num_shards):
    """Assert that ``assignments``, one (shard, slot, size) per row, form balanced shards with contiguous slots."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    max_record_size = max(size for *_, size in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / num_shards) <= max_record_size
        for shard in range(num_shards)
    )


def test_manifest_is_balanced_and_complete(spark, medium_tables):
    manifest_df = queries.document_shards(spark, medium_tables)
    assert has_native_plan(manifest_df)
    rows = collect_sorted_by_id(manifest_df)
    docs = read_table_rows(medium_tables, "documents")
    expected = sorted(
        (
            doc["doc_id"],
            record_size_bytes(doc["text"]),
            zlib.crc32(doc["text"].encode()),
        )
        for doc in docs
    )
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == expected
    assert_shards_balanced([(row.shard, row.slot, row.size) for row in rows], 16)


def test_writes_balanced_shards_for_skewed_and_edge_case_rows(spark, folder):
    rng = random.Random(0)
    doc_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *["one hot text"] * 1000,
                *(generate_random_text(rng, 3) for _ in range(1000)),
            ]
        )
    )
    doc_rows += [(7, "a repeated row")] * 300 + [
        (None, "no id"),
        (2**63 - 1, "x" * 100),
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("record", "range", "place", "key", "slot")
    }
    docs = create_docs_df(spark, doc_rows).withColumns(conflicting_columns)
    write_shards(docs, f"{folder}/shards", 7)
    rows = spark.read.parquet(f"{folder}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(doc_rows)
    assert {(row.record, row.range, row.place, row.key) for row in rows} == {
        ("record", "range", "place", "key")
    }
    assert_shards_balanced(
        [(row.shard, row.slot, record_size_bytes(row.text)) for row in rows], 7
    )


def test_assignment_is_independent_of_sampling_and_partitioning(spark, monkeypatch):
    rng = random.Random(1)
    texts = [generate_random_text(rng, rng.randint(0, 40)) for _ in range(400)] + [
        "long " * 400_000
    ]
    baseline = collect_sorted_by_id(
        assign_shards(documents(spark, texts, 1), 4).drop("text")
    )
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    assert (
        collect_sorted_by_id(
            assign_shards(documents(spark, texts, 5), 4, max_range_bytes=2000).drop(
                "text"
            )
        )
        == baseline
    )


def test_small_duplicate_groups_are_colocated_and_hot_key_is_split(spark):
    rng = random.Random(2)
    texts = (
        [generate_random_text(rng, 3) for _ in range(150)] * 9
        + ["hot"] * 3000
        + ["x" * 400]
    )
    rows = assign_shards(documents(spark, texts), 12).collect()
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shard_count_by_text.pop("hot") > 2 and set(shard_count_by_text.values()) == {
        1
    }
    assert_shards_balanced(
        [(row.shard, row.slot, record_size_bytes(row.text)) for row in rows], 12
    )


def test_fewer_documents_than_shards(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    assert assign_shards(documents(spark, [None]), 4).first().slot == 0
