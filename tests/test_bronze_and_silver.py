import math
import os

import pytest

from grainline.features import SILVER_FEATURES
from grainline.plans import silver
from grainline.sources import files
from grainline.sources.feature_files import get_feature_columns
from grainline.sources.versioned import open_table
from tests import brute_force, made_up
from tests.comparison import assert_same_rows
from tests.made_up import make_image_file_row
from tests.picture_files import bmp, noise, png, tiff

FIRST = png(noise(6, 7))
SECOND = png(noise(5, 5, 4))
THIN = png(noise(1, 9))


def make_image_files_df(spark, *rows):
    return made_up.make_dataframe(
        spark, "image_files", [make_image_file_row(*row) for row in rows]
    )


def test_extraction_is_format_agnostic_quarantines_invalid_files_and_overwrites_output(
    spark, folder
):
    silver.extract_features(
        spark,
        make_image_files_df(spark, ("old/no/gone.png", FIRST), ("old/no/bad.png", b"")),
        folder,
    )
    rgb_image = noise(8, 6, 3)
    valid_files = [
        ("d/yes/a.jpg", png(rgb_image)),
        ("d/yes/a.png", bmp(rgb_image)),
        ("d/yes/b.bmp", tiff(rgb_image)),
    ]
    valid_files += [("d/yes/deep.png", png(rgb_image.astype("uint16") * 200))]
    invalid_files = [("d/yes/c.png", THIN), ("d/yes/d.png", b"?")]
    metrics = silver.extract_features(
        spark, make_image_files_df(spark, *valid_files, *invalid_files), folder
    )

    features_df = open_table(spark, silver.features_path(folder))
    assert features_df.columns == ["file_path", "image_id", "label", *SILVER_FEATURES]
    assert sorted(row.image_id for row in features_df.collect()) == [
        "a",
        "a",
        "b",
        "deep",
    ]
    assert len({row[3:] for row in features_df.collect()}) == 1
    assert_same_rows(spark.read.parquet(silver.features_path(folder)), features_df)
    quarantine_df = open_table(spark, silver.quarantine_path(folder)).select(
        "image_id", "reason"
    )
    assert dict(quarantine_df.collect()) == {"c": "too_small", "d": "undecodable"}
    assert files.read_json(spark, f"{folder}/metrics.json") == metrics
    assert (metrics["num_images"], metrics["num_features"]) == (len(valid_files), 168)


def test_upsert_replaces_all_rows_for_key_and_recovers_from_interrupted_commit(
    spark, folder, stop_before
):
    existing_rows = [
        (image_id, 0, math.nan, None, *[1.0] * 166)
        for image_id in ("a", "a", "kept", "kept", "broken")
    ]
    initial_df = made_up.make_dataframe(spark, "silver_features", existing_rows)
    updates_df = make_image_files_df(
        spark,
        ("d/no/a.png", FIRST, 5),
        ("e/yes/a.png", SECOND, 5),
        ("f/no/a.png", FIRST, 4),
        ("g/no/a.png", THIN, 9),
        ("d/no/new.png", FIRST),
        ("d/yes/broken.png", b""),
    )
    merged_df = silver.upsert_features(spark, updates_df, folder, initial_df)
    rows = sorted(merged_df.collect(), key=lambda row: row.image_id)
    unchanged_rows = [("broken", 0, "kept"), ("kept", 0, "kept"), ("kept", 0, "kept")]
    assert [row[:3] for row in rows] == [
        ("a", 1, "updated"),
        *unchanged_rows,
        ("new", 0, "inserted"),
    ]
    assert dict(zip(SILVER_FEATURES, rows[0][3:])) == pytest.approx(
        brute_force.file_features(SECOND)
    )
    assert math.isnan(rows[1][3]) and rows[1][4] is None
    assert [row.file_path for row in rows] == [
        "e/yes/a.png",
        None,
        None,
        None,
        "d/no/new.png",
    ]

    snapshot = merged_df.drop("origin").toArrow()
    with stop_before("features/_commits"):
        silver.upsert_features(
            spark, make_image_files_df(spark, ("d/no/kept.png", FIRST)), folder
        )
    assert_same_rows(
        silver.upsert_features(spark, updates_df, folder).drop("origin"), snapshot
    )


def test_upsert_preserves_extracted_columns_and_unaffected_buckets(spark, folder):
    silver.extract_features(
        spark,
        make_image_files_df(spark, *((f"d/no/{name}.png", FIRST) for name in "abcdef")),
        folder,
    )
    files_before = set(
        silver.upsert_features(
            spark, make_image_files_df(spark, ("e/no/a.png", SECOND)), folder
        ).inputFiles()
    )
    merged_df = silver.upsert_features(
        spark, make_image_files_df(spark, ("f/no/b.png", SECOND)), folder
    )
    assert len(files_before - set(merged_df.inputFiles())) == 1 < len(files_before)
    rows = sorted(merged_df.select("image_id", "file_path", "origin").collect())
    assert rows[:3] == [
        ("a", "e/no/a.png", "kept"),
        ("b", "f/no/b.png", "updated"),
        ("c", "d/no/c.png", "kept"),
    ]
    parquet_df = spark.read.parquet(silver.features_path(folder))
    assert (
        parquet_df.count() == 6 and get_feature_columns(parquet_df) == SILVER_FEATURES
    )
