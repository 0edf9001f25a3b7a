"""Test streaming jobs with multi-file, out-of-order input (newest rows first) and failures during a micro-batch."""

import hashlib

import pytest
from pyspark.sql import functions as F

from grainline.features import SILVER_FEATURES, STORE_FEATURES
from grainline.functions.vectors import assemble_vector
from grainline.plans.feature_store import open_quarantine_table, open_version_table
from grainline.queries import feature_store_sql, streams_sql
from grainline.queries.streams import stream_extract_features, stream_ingest_images
from grainline.sources.versioned import open_table
from grainline.streaming import feature_store, images, labelled, requests, traffic
from grainline.streaming.batches import read_parquet_stream
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import at, body, make_image_file_row, record, make_decision_stumps
from tests.picture_files import noise, png

EDGE_CASE_TABLES = made_up.make_edge_case_tables()
FIRST = png(noise(6, 7))
SECOND = png(noise(5, 5, 3))


@pytest.fixture
def run_in_waves(spark, folder, stop_before):
    """Run a streaming job on two batches of input, interrupting the second before the given write and then resuming."""

    def run(job, batches_by_table: dict[str, tuple[list, list]], failure_point: str):
        def process_available():
            streams = [
                read_parquet_stream(
                    spark, f"{folder}/in/{name}", name, files_per_batch=1
                )
                for name in batches_by_table
            ]
            job(*streams, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()

        for name, (first_batch, second_batch) in batches_by_table.items():
            made_up.write(f"{folder}/all", name, first_batch + second_batch)
            made_up.write(f"{folder}/in/{name}", name, first_batch, "first")
        process_available()
        for name, (_, second_batch) in batches_by_table.items():
            made_up.write(f"{folder}/in/{name}", name, second_batch, "second")
        with stop_before(failure_point):
            process_available()
        process_available()

    return run


def split_into_overlapping_batches(table_name: str) -> tuple[list, list]:
    rows = sorted(EDGE_CASE_TABLES[table_name], key=lambda row: -row[0])
    return rows[::2], rows[1::2] + rows[:10]


@pytest.mark.parametrize("stop", ["hourly/_commits", "counted/_commits"])
def test_hourly_aggregates_count_each_call_exactly_once(
    spark, folder, run_in_waves, stop
):
    run_in_waves(
        traffic.summarise_hourly,
        {"endpoint_log": split_into_overlapping_batches("endpoint_log")},
        stop,
    )
    expected = run_sql(streams_sql.HOURLY_TRAFFIC, f"{folder}/all")
    assert_same_rows(
        open_table(spark, f"{folder}/out/hourly").select(expected.column_names),
        expected,
    )


def test_feature_store_keeps_latest_correction_regardless_of_arrival_order(
    spark, folder, run_in_waves
):
    def start_query(source_df, store_path, checkpoint_dir):
        return feature_store.materialize_continuously(
            source_df, store_path, "texture", "1", checkpoint_dir
        )

    run_in_waves(
        start_query,
        {"feature_source": split_into_overlapping_batches("feature_source")},
        "set_version=1/_commits",
    )
    stored_df = open_version_table(spark, f"{folder}/out", "texture", "1").read()
    stored_df = stored_df.select(
        "image_id",
        "event_ts",
        "window_day",
        "record_id",
        assemble_vector(STORE_FEATURES),
    )
    assert_same_rows(
        stored_df, run_sql(feature_store_sql.CURRENT_RECORDS, f"{folder}/all")
    )
    quarantine_table = open_quarantine_table(spark, f"{folder}/out", "texture", "1")
    quarantined_ids = sorted(row.record_id for row in quarantine_table.read().collect())
    assert quarantined_ids == sorted(
        {row[0] for row in EDGE_CASE_TABLES["feature_source"] if None in row[1:3]}
    )


def test_joins_features_and_labels_regardless_of_arrival_order(
    spark, folder, run_in_waves
):
    record_batches = split_into_overlapping_batches("feature_source")
    label_rows = EDGE_CASE_TABLES["image_labels"]
    batches_by_table = {
        "feature_source": (
            [*record_batches[0], record(100, "first", at(0))],
            [*record_batches[1], record(101, "last", at(0))],
        ),
        "image_labels": (
            [*label_rows[30:], (100, "last", 1, at(0))],
            [*label_rows[:30], (101, "first", 0, at(0))],
        ),
    }
    run_in_waves(labelled.label_continuously, batches_by_table, "current/_commits")
    features_col = F.when(
        F.col("record_id").isNotNull(), assemble_vector(STORE_FEATURES)
    ).alias("features")
    labelled_df = labelled.read_labelled(spark, f"{folder}/out")
    actual_df = labelled_df.select(
        "image_id", "label_id", "label", "record_id", "event_ts", features_col
    )
    assert_same_rows(
        actual_df, run_sql(streams_sql.LATEST_FEATURES_AND_LABELS, f"{folder}/all")
    )


def test_micro_batch_rewrites_only_affected_files(spark, folder):
    made_up.write(f"{folder}/image_labels", "image_labels", [(1, "b", 1, at(0))])
    store_table = open_version_table(spark, f"{folder}/store", "texture", "1")

    def ingest_and_list_files(records):
        made_up.write(
            f"{folder}/feature_source", "feature_source", records, str(records[0][0])
        )
        streams = [
            read_parquet_stream(spark, f"{folder}/{name}", name)
            for name in ("feature_source", "image_labels")
        ]
        labelled.label_continuously(
            *streams, f"{folder}/out", f"{folder}/first", ["raw_mean"]
        ).awaitTermination()
        args = (
            streams[0],
            f"{folder}/store",
            "texture",
            "1",
            f"{folder}/second",
            ["raw_mean"],
        )
        feature_store.materialize_continuously(*args).awaitTermination()
        return set(labelled.read_labelled(spark, f"{folder}/out").inputFiles()), set(
            store_table.read().inputFiles()
        )

    bucket_files, day_files = ingest_and_list_files(
        [
            record(record_id, image_id, at(1))
            for record_id, image_id in enumerate("abcdefgh")
        ]
    )
    new_bucket_files, new_day_files = ingest_and_list_files([record(9, "b", at(2))])
    assert (
        len(bucket_files - new_bucket_files)
        == len(new_bucket_files - bucket_files)
        == 1
        < len(bucket_files)
        and day_files < new_day_files
    )
    current_df = labelled.read_labelled(spark, f"{folder}/out").select(
        "image_id", "record_id", "label"
    )
    assert sorted(current_df.collect())[:3] == [
        ("a", 0, None),
        ("b", 9, 1),
        ("c", 2, None),
    ]


def test_ingestion_deduplicates_files_by_first_arrival(spark, folder, run_in_waves):
    batches = (
        [make_image_file_row("d/yes/a.png", b"first", 9)],
        [
            make_image_file_row("c/yes/a.png", b"older", 0),
            make_image_file_row("c/no/a.png", b""),
        ],
    )
    run_in_waves(images.ingest_continuously, {"image_files": batches}, "_commits")
    assert sorted(
        open_table(spark, f"{folder}/out").select("label", "content").collect()
    ) == [(0, b""), (1, b"first")]


def test_extraction_processes_each_file_exactly_once(spark, folder, run_in_waves):
    batches = (
        [make_image_file_row("d/yes/a.png", FIRST)],
        [
            make_image_file_row("c/no/a.png", SECOND, -9999),
            make_image_file_row("c/no/b.png", b"?"),
        ],
    )
    run_in_waves(
        images.extract_continuously, {"image_files": batches}, "features/_commits"
    )
    rows = sorted(open_table(spark, f"{folder}/out/features").collect())
    assert [row[:3] for row in rows] == [
        ("c/no/a.png", "a", 0),
        ("d/yes/a.png", "a", 1),
    ]
    assert dict(zip(SILVER_FEATURES, rows[0][3:])) == pytest.approx(
        brute_force.file_features(SECOND)
    )
    assert [
        row.reason for row in open_table(spark, f"{folder}/out/quarantine").collect()
    ] == ["undecodable"]


def test_deduplicates_requests_regardless_of_lateness(spark, folder, run_in_waves):
    model_path = made_up.write(
        folder,
        "model_versions",
        [
            (
                3,
                at(0),
                "1",
                ["orig_asm_0"],
                ["no", "yes"],
                make_decision_stumps((0, -1.0)),
            )
        ],
    )
    old_request = (1, at(0), None, body(FIRST))
    new_request = (2, at(2000), None, body(SECOND))
    bad_request = (3, at(-5000), None, None)

    def start_query(requests_df, output_path, checkpoint_dir):
        return requests.score_continuously(
            requests_df, model_path, output_path, checkpoint_dir
        )

    run_in_waves(
        start_query,
        {
            "score_requests": (
                [old_request, new_request, new_request],
                [old_request, bad_request, bad_request],
            )
        },
        "_commits",
    )
    responses_df = open_table(spark, f"{folder}/out").select(
        "request_id", "prediction", "error"
    )
    assert sorted(responses_df.collect()) == [
        (1, "tumor", None),
        (2, "tumor", None),
        (3, None, "bad_json"),
    ]


def test_scoring_stream_does_not_start_without_model(spark, folder):
    requests_df = read_parquet_stream(
        spark, made_up.write(folder, "score_requests", []), "score_requests"
    )
    empty_versions_path = made_up.write(folder, "model_versions", [])
    with pytest.raises(LookupError):
        requests.score_continuously(
            requests_df, empty_versions_path, folder, f"{folder}/checkpoint"
        )
    assert spark.streams.active == []


def test_ingests_image_files_from_watched_directory(spark, tmp_path, stop_before):
    def write_and_ingest(contents):
        watcher = images.WatchedFolders(
            spark, made_up.write_files(tmp_path / "in box", contents)
        )
        images.ingest_continuously(
            watcher, f"{tmp_path}/store", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    with stop_before("batches_done"):
        write_and_ingest({"d 1/yes/t1+c%20é.PNG": FIRST, "d 1/notes.txt": b"?"})
    write_and_ingest({})
    write_and_ingest({"d2/no/b.png": SECOND})
    stored_df = open_table(spark, f"{tmp_path}/store").select("source_path", "content")
    assert sorted(stored_df.collect()) == [
        ("d 1/yes/t1+c%20é.PNG", FIRST),
        ("d2/no/b.png", SECOND),
    ]
