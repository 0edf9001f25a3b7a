import numpy as np
import pytest

from grainline.features import SERVING_PROFILE, SILVER_PROFILE
from grainline.kernels.filters import to_gray
from grainline.kernels.texture import compute_feature_vectors
from grainline.operators.filters import apply_stencil
from grainline.operators.profiles import measured_files
from grainline.operators.rasters import invalid_rasters, filter_valid_rasters
from grainline.operators.tiles import extract_tiled_features
from grainline.sources.tables import create_local_df
from tests import brute_force, made_up
from tests.picture_files import bmp, noise, png

STRIP_SCHEMA = "name string, height int, width int, top int, channels int, max_sample int, samples array<int>"
IMAGES = {
    "many tiles": noise(37, 29),
    "colour": noise(17, 25, 4),
    "narrow": noise(90, 2),
    "few levels": noise(24, 16) // 100 * 40,
    "flat": np.full((20, 20, 1), 99),
    "bright corner": np.pad(np.full((1, 1, 1), 255), [(25, 0), (25, 0), (0, 0)]),
    "one tile": noise(2, 2),
}


def split_into_strips(images: dict, max_sample: int = 255) -> list[tuple]:
    return [
        (
            name,
            *image.shape[:2],
            top,
            image.shape[2],
            max_sample,
            image[top : top + 5].ravel().tolist(),
        )
        for name, image in images.items()
        for top in range(0, len(image), 5)
    ]


def test_invalid_rasters_report_first_failed_check(spark):
    rows = [
        (1, 1, 1, 1, [5]),
        (2, 0, 1, 2, []),
        (3, 1, 1, 2, [1, 2]),
        (4, 1, 1, 1, None),
        (5, 1, 2, 1, [1, None]),
    ]
    rasters_df = made_up.make_dataframe(spark, "rasters", [*rows, (6, 1, 1, 1, [-1])])
    assert dict(invalid_rasters(rasters_df, "raster_id").collect()) == {
        2: "bad_size",
        3: "bad_channels",
        4: "wrong_sample_count",
        5: "null_sample",
        6: "sample_out_of_range",
    }


@pytest.mark.parametrize(
    ("across", "border", "message"),
    [((0.5, 0.5), "zero", "odd number"), ((1,), "wrap", "wrap")],
)
def test_rejects_invalid_stencil(spark, across, border, message):
    rasters_df = filter_valid_rasters(
        made_up.make_dataframe(spark, "rasters", [(1, 1, 1, 1, [5])])
    )
    with pytest.raises(ValueError, match=message):
        apply_stencil(rasters_df, across, (1,), {"result": border})


@pytest.mark.parametrize(
    ("profile", "expected", "thin"),
    [
        (SILVER_PROFILE, brute_force.silver_features, {}),
        (SERVING_PROFILE, brute_force.serving_features, {"row": noise(1, 30)}),
    ],
    ids=["silver", "serving"],
)
def test_tiled_features_match_whole_image_features(spark, profile, expected, thin):
    images = IMAGES | thin
    strips = split_into_strips(images)
    features = dict(
        extract_tiled_features(
            create_local_df(spark, strips, STRIP_SCHEMA), "name", profile, tile_side=8
        ).collect()
    )
    for name, image in images.items():
        assert dict(zip(profile.names, features[name])) == pytest.approx(
            expected(image), rel=1e-9, abs=1e-9
        ), name


def test_counts_aggregate_across_partitions_and_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    images = {"gray": noise(70, 66), "colour": noise(41, 50, 3)}
    features = dict(
        extract_tiled_features(
            create_local_df(session, split_into_strips(images), STRIP_SCHEMA),
            "name",
            SILVER_PROFILE,
            5,
        ).collect()
    )
    for name, image in images.items():
        expected = brute_force.silver_features(image)
        assert dict(zip(SILVER_PROFILE.names, features[name])) == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        ), name


def test_preserves_sample_values_inside_and_outside_8_bit_range(spark):
    pixels = noise(5, 12).astype(int)
    pixels[0, :2, 0] = 0, 255
    image = np.vstack([pixels, pixels + 1, pixels * 257, pixels - 1])
    strips_df = create_local_df(
        spark, split_into_strips({"deep": image}, max_sample=65535), STRIP_SCHEMA
    )
    [(_, features)] = extract_tiled_features(
        strips_df, "name", SERVING_PROFILE, tile_side=8
    ).collect()
    assert features == pytest.approx(
        compute_feature_vectors(to_gray(image, 65535)[None], SERVING_PROFILE)[0],
        rel=1e-9,
        abs=1e-9,
    )


def test_drops_null_key_strips_and_counts_duplicate_strips_twice(spark):
    image = noise(5, 6)
    strips_df = create_local_df(
        spark, split_into_strips({None: image, "repeated": image}) * 2, STRIP_SCHEMA
    )
    [(name, features)] = extract_tiled_features(
        strips_df, "name", SILVER_PROFILE
    ).collect()
    expected = brute_force.silver_features(np.vstack([image, image]))
    assert name == "repeated" and dict(
        zip(SILVER_PROFILE.names, features)
    ) == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert (
        extract_tiled_features(
            strips_df.filter("name IS NULL"), "name", SILVER_PROFILE
        ).collect()
        == []
    )


def test_oversized_files_are_tiled_without_dropping_rows(spark):
    large_png = png(noise(30, 20))
    contents = {
        "large": large_png,
        "colour": bmp(noise(9, 40, 3)),
        "small": png(noise(5, 5)),
        "line": png(noise(300, 1)),
    }
    files_df = create_local_df(
        spark,
        (contents | {"cut": large_png[:-60]}).items(),
        "name string, file_bytes binary",
    )
    with measured_files(
        files_df, "name", SILVER_PROFILE, max_pixels=100
    ) as features_df:
        rows = features_df.collect()
    assert {row.name: row.reason for row in rows if not row.features} == {
        "cut": "undecodable",
        "line": "too_small",
    }
    features = {
        row.name: dict(zip(SILVER_PROFILE.names, row.features))
        for row in rows
        if row.features
    }
    assert len(rows) == 5
    for name in ("large", "colour", "small"):
        assert features[name] == pytest.approx(
            brute_force.file_features(contents[name]), rel=1e-9, abs=1e-9
        )
