from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grainline.operators.partitioning import checkpointed, collect_at_most
from grainline.sources import files
from grainline.sources.feature_files import read_feature_vectors, read_features
from grainline.sources.tables import create_local_df
from grainline.sources.versioned import MicroBatch, VersionedTable

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FRIDAY = date(2025, 1, 10)


def content(table: VersionedTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_feature_file_schemas_are_merged_by_column_name(spark, tmp_path):
    pq.write_table(
        pa.table({"image_id": ["a"], "label": [1], "x": [1.0]}),
        tmp_path / "first.parquet",
    )
    pq.write_table(
        pa.table({"y": [3.0], "x": [2.0], "label": [0], "image_id": ["b"]}),
        tmp_path / "second.parquet",
    )
    (tmp_path / "notes.txt").write_text("not a table")
    rows = read_feature_vectors(spark, str(tmp_path), ["x", "y", "z"]).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", 1, [1.0, None, None]),
        ("b", 0, [2.0, 3.0, None]),
    ]
    assert read_features(spark, str(tmp_path / "first.parquet")).count() == 1


def test_rejects_invalid_feature_inputs(spark, tmp_path):
    (tmp_path / "features.csv").write_text("label\n1")
    for path in (tmp_path / "features.csv", tmp_path):
        with pytest.raises(ValueError, match="Parquet"):
            read_features(spark, str(path))
    pq.write_table(pa.table({"Label": [1]}), tmp_path / "unlabelled.parquet")
    with pytest.raises(ValueError, match="lacks the columns label"):
        read_features(spark, str(tmp_path))


def test_table_supports_self_overwrite_and_plain_parquet_reads(spark, folder):
    table = VersionedTable(spark, folder)
    table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (
        content(table) == sorted(spark.read.parquet(folder).collect()) == [(10,), (11,)]
    )
    (retired_dir,) = (
        path for path in table.unused_folders() if Path(path).parent.name == "_retired"
    )
    assert sorted(spark.read.parquet(retired_dir).collect()) == [(0,), (1,)]


def test_write_interrupted_during_renames_is_atomic_and_completes_on_retry(
    spark, folder, monkeypatch
):
    table = VersionedTable(spark, folder, partition_by="day")
    schema = "value int, day date"
    original_move = files.move
    table.replace(
        create_local_df(spark, [(0, MONDAY), (0, TUESDAY), (0, FRIDAY)], schema)
    )
    for max_moves in range(6):
        remaining_moves = [original_move] * max_moves
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
            df = create_local_df(
                spark, [(max_moves + 1, MONDAY), (max_moves + 1, TUESDAY)], schema
            )
            table.replace_partitions(
                df, [MONDAY, TUESDAY], MicroBatch("stream", max_moves)
            )
        expected = [(0, FRIDAY), (max_moves + 1, MONDAY), (max_moves + 1, TUESDAY)]
        assert content(table) == expected
        table.replace_partitions(df, [MONDAY, TUESDAY], MicroBatch("stream", max_moves))
        assert sorted(spark.read.parquet(folder).collect()) == expected
    assert (
        len(
            {
                path.stat().st_size
                for path in sorted(Path(folder).glob("_commits/*.json"))[1:]
            }
        )
        == 1
    )


def test_uncommitted_write_leaves_table_and_unrelated_files_unchanged(
    spark, tmp_path, stop_before
):
    (tmp_path / "precious.txt").write_text("kept")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with stop_before("_commits"):
        table.append(spark.range(5, 9))
    assert (
        content(table)
        == spark.read.option("pathGlobFilter", "*.parquet").load(table.path).collect()
        == [(0,)]
    )
    table.append(spark.range(1, 2))
    assert content(table) == [(0,), (1,)]
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_rejects_creating_table_over_plain_parquet_files(spark, tmp_path):
    pq.write_table(pa.table({"id": [7]}), tmp_path / "features.parquet")
    with pytest.raises(ValueError, match="would hide"):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1))


def test_overwrites_only_specified_partitions(spark, folder):
    table = VersionedTable(spark, folder, partition_by="day")
    schema = "day date, value int"
    table.replace(
        create_local_df(spark, [(MONDAY, 1), (TUESDAY, 2), (FRIDAY, 3)], schema)
    )
    table.replace_partitions(
        create_local_df(spark, [(MONDAY, 4)], schema), [MONDAY, TUESDAY]
    )
    assert content(table) == [(MONDAY, 4), (FRIDAY, 3)]
    assert table.read([FRIDAY]).collect() == [(FRIDAY, 3)]
    assert table.read([TUESDAY]).collect() == []


def test_batch_replay_is_idempotent_per_stream(spark, folder):
    table = VersionedTable(spark, folder)
    for batch in (
        MicroBatch("first", 0),
        MicroBatch("first", 0),
        MicroBatch("second", 0),
    ):
        table.append(spark.range(1), batch)
    assert content(table) == [(0,), (0,)]


def test_compaction_preserves_rows_partitions_and_committed_batch_ids(spark, folder):
    table = VersionedTable(spark, folder, partition_by="day")
    df = create_local_df(spark, [(MONDAY, 1), (FRIDAY, 2)], "day date, value int")
    for batch_id in range(2):
        table.append(df, MicroBatch("stream", batch_id))
    with pytest.raises(ValueError, match="partitioned by day"):
        VersionedTable(spark, folder).compact()
    table.compact()
    table.append(df, MicroBatch("stream", 1))
    assert content(table) == [(MONDAY, 1)] * 2 + [(FRIDAY, 2)] * 2
    assert len(table.read([MONDAY]).inputFiles()) == 1


def test_write_json_overwrites_only_when_allowed(spark, folder):
    files.write_json(spark, f"{folder}/a.json", 1)
    files.write_json(spark, f"{folder}/a.json", {"é": 2})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{folder}/a.json", 3, replace=False)
    with pytest.raises(IsADirectoryError):
        files.write_json(spark, folder, 4)
    assert files.read_json(spark, f"{folder}/a.json") == {"é": 2}


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(files.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in checkpointed(session.range(3), "test").inputFiles()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
