from datetime import date

import numpy as np
import pytest

from grainline.features import ANGLES, GLCM_PROPERTIES, STORE_FEATURES, STORE_IMAGES
from grainline.operators.records import (
    feature_records,
    join_features_point_in_time,
    join_labels,
)
from grainline.plans.feature_store import (
    TimeWindow,
    backfill,
    backfill_all,
    get_latest_day_statuses,
    extract_records,
    materialize_versions,
    open_quarantine_table,
    open_version_table,
)
from grainline.queries.feature_store import extract_store_records
from grainline.sources import files
from grainline.sources.versioned import open_table
from tests import brute_force, made_up
from tests.made_up import START, at, make_image_file_row, record
from tests.picture_files import noise, png

RECORDS = [
    record(1, "a", at(1)),
    record(2, "a", at(1)),
    record(3, "a", at(25)),
    record(4, "b", at(73)),
    record(5, "b", at(90)),
]
NULL_KEY_RECORDS = [
    record(8, None, at(1)),
    record(8, None, at(1)),
    record(9, "a", None),
]


def source(spark, rows):
    return made_up.make_dataframe(spark, "feature_source", rows)


def read_record_ids(table) -> list[int]:
    return sorted(row.record_id for row in table.read().select("record_id").collect())


def read_day_statuses(spark, store_path) -> dict[int, str]:
    return {
        row.window_day.day: row.data_status
        for row in get_latest_day_statuses(
            open_table(spark, f"{store_path}/ledger")
        ).collect()
    }


def test_backfill_records_day_statuses_and_skips_complete_days(spark, folder):
    window = TimeWindow(START, at(84))
    table = backfill(
        spark, source(spark, RECORDS + NULL_KEY_RECORDS), folder, "texture", "1", window
    )
    assert read_record_ids(table) == [2, 3, 4]
    assert table.read().columns == [
        "image_id",
        "event_ts",
        "record_id",
        *STORE_FEATURES,
        "window_day",
    ]
    assert read_day_statuses(spark, folder) == {
        1: "Complete",
        2: "Complete",
        3: "Complete",
        4: "Incomplete",
    }

    late_df = source(
        spark,
        [
            *RECORDS,
            *NULL_KEY_RECORDS[:1],
            record(6, "late", at(2)),
            record(7, "late", at(50)),
        ],
    )
    assert read_record_ids(
        backfill(spark, late_df, folder, "texture", "1", TimeWindow(START, at(96)))
    ) == [2, 3, 4, 5]
    assert set(read_day_statuses(spark, folder).values()) == {"Complete"}

    reprocessed_table = backfill(
        spark,
        late_df.filter("record_id > 3"),
        folder,
        "texture",
        "1",
        window,
        statuses=["Complete"],
    )
    assert read_record_ids(reprocessed_table) == [4, 5, 6, 7]

    backfill(
        spark,
        source(spark, RECORDS),
        folder,
        "other",
        "1",
        window,
        features=["raw_mean"],
    )
    quarantine_df = (
        open_quarantine_table(spark, folder, "texture", "1")
        .read()
        .select("record_id", "reason")
    )
    assert sorted(quarantine_df.collect()) == [(8, "null_key"), (9, "null_time")]


@pytest.mark.parametrize("stop", ["set_version=1/_commits", "ledger/_commits"])
def test_interrupted_backfill_marks_no_days_complete_and_resumes(
    spark, folder, stop_before, stop
):
    ledger_entries = [
        (7, "texture", "1", date(2025, 1, 2), "Pending", START),
        (8, "texture", "2", date(2025, 1, 1), "Complete", START),
    ]
    kwargs = {
        "features": ["raw_mean"],
        "initial_ledger": made_up.make_dataframe(
            spark, "backfill_ledger", ledger_entries
        ),
    }
    args = (
        spark,
        source(spark, RECORDS),
        folder,
        "texture",
        "1",
        TimeWindow(START, at(96)),
    )
    with stop_before(stop):
        backfill(*args, **kwargs)
    with pytest.raises(FileNotFoundError):
        read_day_statuses(spark, folder)
    assert read_record_ids(backfill(*args, **kwargs)) == [2, 4, 5]
    assert sorted(
        row.entry_id for row in open_table(spark, f"{folder}/ledger").collect()
    ) == [7, 8, 9, 10, 11]


def test_overwriting_version_leaves_other_versions_unchanged(spark, folder):
    spec_rows = [
        ("s", "1", 1, "raw_mean", "float"),
        ("s", "1", 0, "raw_std", "float"),
        ("s", "2", 0, "raw_mean", "float"),
    ]
    spec_rows += [("s", "3", 0, "raw_std", "double"), ("s", "3", 1, "x", "float")]
    specs_df = made_up.make_dataframe(spark, "feature_specs", spec_rows)
    materialize_versions(spark, source(spark, RECORDS), specs_df, folder)
    rejected = open_table(spark, f"{folder}/rejected_versions").collect()
    assert rejected == [("s", "3", "raw_std is float, not double; x is missing")]

    materialize_versions(
        spark, source(spark, RECORDS[:1]), specs_df.filter("set_version = '2'"), folder
    )
    v1_table, v2_table, v3_table = (
        open_version_table(spark, folder, "s", version) for version in "123"
    )
    assert v1_table.read().columns == [
        "image_id",
        "event_ts",
        "record_id",
        "raw_std",
        "raw_mean",
        "window_day",
    ]
    assert (
        read_record_ids(v1_table),
        read_record_ids(v2_table),
        v3_table.exists(),
    ) == ([2, 3, 4, 5], [1], False)


def test_label_join_requires_key_and_label_columns(spark):
    labels_df = made_up.make_dataframe(spark, "image_labels", [(1, "a", 1, START)])
    with pytest.raises(ValueError, match="lacks the columns label"):
        join_labels(feature_records(source(spark, RECORDS)), labels_df.drop("label"))
    with pytest.raises(ValueError, match="lacks the columns image_id"):
        feature_records(source(spark, RECORDS).drop("image_id"))


def test_extracted_records_match_brute_force_and_can_be_backfilled(spark, folder):
    image = noise(9, 8, 3)
    contents = [
        ("d/no/a.png", png(noise(4, 4)), 1),
        ("e/yes/a.png", png(image), 1),
        ("d/no/b.png", b"", 1),
    ]
    path = made_up.write(
        folder, "image_files", [make_image_file_row(*file) for file in contents]
    )
    (row,) = extract_store_records(spark, folder).collect()

    filter_images = brute_force.compute_filter_images(brute_force.to_grayscale(image))
    expected = []
    for name in STORE_IMAGES:
        texture = brute_force.texture(
            brute_force.quantize_levels(filter_images[name]), name
        )
        for values in (
            filter_images[name],
            *(
                [texture[f"{name}_{prop}_{angle}"] for angle in ANGLES]
                for prop in GLCM_PROPERTIES
            ),
        ):
            expected += [np.mean(values), np.std(values)]
    assert row.features == pytest.approx(expected, rel=1e-6, abs=1e-7)

    extract_records(spark, path, f"{folder}/out")
    assert backfill(
        spark, f"{folder}/out/records", f"{folder}/store", "texture", "1"
    ).partitions() == {"2025-01-01"}


def test_replaced_file_supersedes_record_without_leaking_future_data(spark, folder):
    for seed, day in ((0, 0), (1, 5), (2, 5), (2, 5)):
        files_df = made_up.make_dataframe(
            spark,
            "image_files",
            [make_image_file_row("d/no/a.png", png(noise(5, 5, 1, seed)), 24 * day)],
        )
        records_df = feature_records(extract_records(spark, files_df, folder))
    assert sorted(row.record_id for row in records_df.collect()) == [1, 2, 3]
    labels_df = made_up.make_dataframe(
        spark, "image_labels", [(1, "a", 1, at(24)), (2, "a", 1, at(24 * 6))]
    )
    assert dict(
        join_features_point_in_time(labels_df, records_df)
        .select("label_id", "record_id")
        .collect()
    ) == {1: 1, 2: 3}


def test_backfill_all_uses_key_and_time_columns_from_specs(spark, folder):
    path = made_up.write(
        folder,
        "image_labels",
        [(1, "a", 1, at(1)), (2, "a", 1, at(1)), (3, "a", None, at(1))],
    )
    base_spec = {
        "version": "1",
        "source": path,
        "keys": ["image_id", "label"],
        "features": [],
    }
    for name in ("labeled_at", "image_id", "absent"):
        files.write_json(
            spark, f"{folder}/{name}.json", base_spec | {"name": name, "time": name}
        )
    backfill_all(
        spark,
        [f"{folder}/{name}.json" for name in ("labeled_at", "image_id", "absent")],
        f"{folder}/store",
    )
    stored_df = (
        open_version_table(spark, f"{folder}/store", "labeled_at", "1")
        .read()
        .drop("labeled_at")
    )
    assert stored_df.first().asDict() == {
        "image_id": "a",
        "label": 1,
        "label_id": 2,
        "window_day": date(2025, 1, 1),
    }
    assert (
        open_quarantine_table(spark, f"{folder}/store", "labeled_at", "1")
        .read()
        .first()
        .label_id
        == 3
    )
    reasons = dict(
        open_table(spark, f"{folder}/store/rejected_versions")
        .select("feature_set", "reason")
        .collect()
    )
    assert reasons == {
        "image_id": "image_id is string, not timestamp",
        "absent": "absent is missing",
    }
