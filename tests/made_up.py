"""Small synthetic test tables covering ties, missing values, duplicates and malformed input."""

import base64
import hashlib
import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from grainline.features import SILVER_FEATURES, STORE_FEATURES
from tests.picture_files import noise, png

START = datetime(2025, 1, 1, tzinfo=UTC)
TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
NODE_TYPE = pa.struct(
    dict(
        tree_no=INT,
        node_no=INT,
        feature_no=INT,
        threshold=DOUBLE,
        low_node=INT,
        high_node=INT,
        leaf_share=DOUBLE,
    )
)
SCHEMAS = {
    "image_files": dict(
        file_path=TEXT,
        drop_name=TEXT,
        modified_at=TIME,
        size_bytes=LONG,
        file_bytes=pa.binary(),
    ),
    "stored_blobs": dict(
        blob_path=TEXT, size_bytes=LONG, content_md5=TEXT, uploaded_at=TIME
    ),
    "rasters": dict(
        raster_id=LONG, height=INT, width=INT, channels=INT, samples=pa.list_(INT)
    ),
    "silver_features": dict(image_id=TEXT, label=INT)
    | dict.fromkeys(SILVER_FEATURES, DOUBLE),
    "feature_source": dict(
        record_id=LONG, image_id=TEXT, event_ts=TIME, arrived_at=TIME
    )
    | dict.fromkeys(STORE_FEATURES, pa.float32()),
    "image_labels": dict(label_id=LONG, image_id=TEXT, label=INT, labeled_at=TIME),
    "score_requests": dict(
        request_id=LONG, received_at=TIME, caller=TEXT, raw_body=TEXT
    ),
    "endpoint_log": dict(
        call_id=LONG, called_at=TIME, run_id=LONG, deployment=TEXT, image_name=TEXT
    )
    | dict(pred=TEXT, truth=TEXT, probability=DOUBLE, latency_ms=DOUBLE),
    "backfill_ledger": dict(
        entry_id=LONG, feature_set=TEXT, set_version=TEXT, window_day=pa.date32()
    )
    | dict(data_status=TEXT, recorded_at=TIME),
    "feature_specs": dict(
        feature_set=TEXT,
        set_version=TEXT,
        column_no=INT,
        field_name=TEXT,
        field_type=TEXT,
    ),
    "feature_masks": dict(mask_id=LONG, flags=pa.list_(pa.bool_())),
    "model_versions": dict(model_version=LONG, registered_at=TIME, set_version=TEXT)
    | dict(
        selected_features=pa.list_(TEXT),
        class_names=pa.list_(TEXT),
        nodes=pa.list_(NODE_TYPE),
    ),
}
SCHEMAS["variant_files"] = SCHEMAS["image_files"]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def write(
    data_dir: str | Path, name: str, rows: list[tuple], file_name: str | None = None
) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = f"{data_dir}/{file_name or name}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    return path


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_image_file_row(path: str, content: bytes, hours: float = 0) -> tuple:
    return path, path.split("/")[0], at(hours), len(content), content


def record(
    record_id: int,
    image_id: str | None,
    event_ts: datetime | None,
    value: float | None = None,
) -> tuple:
    return (
        record_id,
        image_id,
        event_ts,
        START,
        *[float(record_id) if value is None else value] * len(STORE_FEATURES),
    )


def body(content: bytes, key: str = "image_base64") -> str:
    return json.dumps({key: base64.b64encode(content).decode()})


def make_decision_stumps(*splits: tuple[int, float]) -> list[tuple]:
    """Build one stump per (feature index, threshold), predicting 0.25 at or below the threshold and 1.0 above it."""
    return [
        node
        for tree_idx, (feature_idx, threshold) in enumerate(splits)
        for node in (
            (5 * tree_idx, 7, None, None, None, None, 1.0),
            (5 * tree_idx, 0, feature_idx, threshold, 9, 7, None),
            (5 * tree_idx, 9, None, None, None, None, 0.25),
        )
    ]


def _inject_missing_values(
    values: np.ndarray, rng: np.random.Generator, missing_rate: float
) -> list:
    missing_values = (None, math.nan, math.inf, -math.inf)
    return [
        missing_values[rng.integers(4)] if rng.random() < missing_rate else value
        for value in values.tolist()
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)

    def pick(*choices):
        return choices[rng.integers(len(choices))]

    png_a = png(noise(3, 4))
    png_b = png(noise(3, 4, seed=1))
    file_names = [
        "a.png",
        "A.PNG",
        "a.b.Jpeg",
        "._a.png",
        ".png",
        "..png",
        "a.png.bak",
        "a.",
        "a",
        "a.png\n",
        "é\n+%20.tif",
    ]
    paths = [f"d1/yes/{name}" for name in file_names] + [
        "d1/Yes/a.png",
        "d1/yes /a.png",
        "d1/yes/x/a.png",
        "yes/a.png",
    ]
    file_rows = [make_image_file_row(path, png_a) for path in paths]
    file_rows += [
        make_image_file_row(f"{drop_name}/no/a.png", pick(png_a, png_b), pick(1, 2))
        for drop_name in ("b", "B", "é", "😀", "￮")
    ]
    file_rows += [
        make_image_file_row(f"d2/no/{name}.bmp", png_a)
        for name in ("same", "unsure", "resized", "edited")
    ]
    digest = hashlib.md5(png_a).hexdigest()
    blobs = {
        "same": (len(png_a), digest),
        "unsure": (len(png_a), None),
        "resized": (1, None),
        "edited": (len(png_a), "0"),
    }
    blobs |= {"gone": (1, None), "SAME": (len(png_a), digest)}

    images = [
        noise(*shape)
        for shape in (
            (1, 1),
            (1, 5),
            (6, 1),
            (2, 2),
            (3, 5, 3),
            (4, 5, 4),
            (21, 5),
            (9, 23),
        )
    ]
    images += [
        np.full((3, 3, 1), 77),
        np.full((2, 3, 3), 255),
        np.zeros((2, 4, 1), int),
        noise(5, 7) // 128 * 10,
    ]
    images += [np.arange(11).reshape(1, 11, 1)]
    rasters = [(*image.shape, image.ravel().tolist()) for image in images]
    rasters += [
        (0, 0, 1, []),
        (None, 1, 1, [1]),
        (1, 1, None, [1]),
        (1, 1, 2, [1, 2]),
        (1, 2, 1, [1]),
        (1, 1, 1, None),
    ]
    rasters += [(1, 2, 1, [1, None]), (1, 2, 1, [0, 256]), (1, 2, 1, [-1, 3])]
    rasters += [(-1, -1, 1, [1]), (2**31 - 1, 2**31 - 1, 4, [1])]

    silver_rows = []
    for i in range(45):
        values = rng.normal(i % 2, 1, len(SILVER_FEATURES)).round(1)
        values[4:8] = 0.1
        features = _inject_missing_values(values, rng, 0.3 if i % 5 == 0 else 0)
        features[8:13] = [None] * 4 + [features[12] if i % 2 else None]
        silver_rows.append((pick("hot", f"image {i}", f"Bild é{i}"), i % 2, *features))

    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2000, 1, 1, tzinfo=UTC),
    ]
    timestamps += [at(0), at(23.99), at(24)]
    timestamps += [
        at(50),
        datetime(2025, 3, 28, 10, 59, tzinfo=UTC),
        datetime(2025, 3, 28, 11, tzinfo=UTC),
    ]
    image_ids = ("hot", "hot", "hot", "HOT", " hot", "", "a", "b.c", ".d")
    feature_rows = [
        (
            record_id,
            pick(None, *image_ids),
            pick(*timestamps),
            START,
            *_inject_missing_values(rng.random(len(STORE_FEATURES)), rng, 0.05),
        )
        for record_id in rng.permutation(70).tolist()
    ]
    label_rows = [
        (
            label_id,
            pick("no features", *image_ids[:-1]),
            pick(0, 1, None),
            pick(*timestamps[1:]),
        )
        for label_id in range(60)
    ]

    request_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "12",
        body(png_a),
        body(png_b, "image_bytes"),
        body(b""),
        body(png_a)[:-2],
    ]
    request_bodies += [
        body(png_a) + suffix for suffix in (" \n", "x", "]", ",{}", "{}")
    ]
    request_bodies += [f"[{body(png_a)}]", body(png_a).replace('"', "'")]
    values = [None, 1234, True, ["QQ=="], {"a": "QQ=="}]
    values += ["QQ==", "QQ=", "Q=Q=", "Q===", "====", "Q\nQ é==", "@@@", "QQ==QQ=="]
    request_bodies += [
        json.dumps({"image_bytes": "QUJD", "image_base64": value}) for value in values
    ]
    request_bodies += [
        '{"Image_Base64": "QQ=="}',
        '{"data": {"image_base64": "QQ=="}}',
        r'{"image_bytes": "\/\/\/\/"}',
    ]

    endpoint_calls = [
        (
            call_id,
            pick(at(0), at(0.999), at(1), at(23.9), at(24 * 31 - 0.1), at(24 * 31)),
            pick(1, 1, 2, call_id),
            pick("blue", "blue", "Blue", ""),
            pick(
                "hot.png", "hot.png", "hot", "hot.", "b.c.png", "b.c", ".d", "a.PNG", ""
            ),
            pick(
                "tumor",
                "no_tumor",
                "unknown",
                "1",
                "False",
                "Tumor",
                "no ",
                "",
                "😀",
                "￮",
            ),
            pick("tumor", "no_tumor", None),
            0.5,
            pick(
                None,
                math.nan,
                math.inf,
                -3.0,
                0.0,
                10.0,
                10.0,
                10.0001,
                rng.random() * 100,
            ),
        )
        for call_id in range(300)
    ]
    endpoint_calls += [(900, at(5), 900, "idle", "x", "unknown", None, None, None)]

    backfill_statuses = [
        (1, "Complete"),
        (1, "Incomplete"),
        (2, "None"),
        (2, "Complete"),
        (3, "incomplete"),
    ]
    feature_specs = {
        ("texture", "1"): [("image_id", "string")]
        + [(name, "float") for name in STORE_FEATURES],
        ("odd/name =", "1.0"): [
            ("raw_std", "float"),
            ("image_id", "string"),
            ("raw_mean", "float"),
        ],
        ("keys", "1"): [("image_id", "string")],
        ("texture", "2"): [("image_id", "string"), ("Raw_Mean", "float")],
        ("texture", "3"): [("image_id", "string"), ("raw_mean", "double")],
    }
    masks = [
        [],
        [True] * 200,
        [None, True],
        [False] * 8 + [True],
        [False] * 12 + [True],
        [None, True],
    ]
    masks += (rng.random((4, len(SILVER_FEATURES))) < 0.05).tolist()
    models = [
        (None, ["False", "True"], make_decision_stumps((33, 0.1))),
        (
            ["sobel_std", "gray_glcm_asm_0"],
            ["no", "yes"],
            make_decision_stumps((0, 0.1), (1, 0.1)),
        ),
        (
            ["raw_std", "raw_mean"],
            ["0", "1"],
            make_decision_stumps((0, 0.5), (1, 0.5), (1, 0.9)),
        ),
        (
            ["orig_contrast_45", "orig_contrast_0"],
            ["0", "1"],
            make_decision_stumps((0, 0.5), (0, 0.1), (0, 1.0)),
        ),
        (
            ["sobel_asm_0", "sobel_asm_0", "gabor_asm_90"],
            ["benign", "yes"],
            make_decision_stumps((1, 0.5), (2, 0.5)),
        ),
        (["ORIG_contrast_0"], ["0", "1"], make_decision_stumps((0, 0.5))),
        ([], ["0", "1"], make_decision_stumps((0, 0.5))),
    ]
    return {
        "image_files": file_rows,
        "stored_blobs": [
            (f"tumor_images/no/{name}.bmp", *metadata, START)
            for name, metadata in blobs.items()
        ],
        "rasters": [(100 - 3 * i, *raster) for i, raster in enumerate(rasters)],
        "silver_features": silver_rows + silver_rows[:3] * 4,
        "feature_source": feature_rows + feature_rows[:10] * 2,
        "image_labels": label_rows,
        "score_requests": [
            (i, at(7 * i), pick(None, "unknown", "ward"), raw_body)
            for i, raw_body in enumerate(request_bodies)
        ]
        * 2,
        "endpoint_log": endpoint_calls + endpoint_calls[:40] + endpoint_calls[:1] * 150,
        "backfill_ledger": [
            (entry_id, "texture", "1", date(2025, 1, day), status, START)
            for entry_id, (day, status) in enumerate(backfill_statuses)
        ],
        "feature_specs": [
            (*key, i, *field)
            for key, fields in feature_specs.items()
            for i, field in enumerate(fields)
        ],
        "feature_masks": [(5 - i, flags) for i, flags in enumerate(masks)],
        "model_versions": [
            (2 * i + 1, at(20 + 5 * i), "1", *model) for i, model in enumerate(models)
        ][::-1],
    }


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_separable_df(
    spark: SparkSession, num_rows: int = 90, seed: int = 0
) -> DataFrame:
    """Build a labelled DataFrame where only ``signal`` separates the classes and ``gappy`` has missing values."""
    rng = np.random.default_rng(seed)
    labels = (np.arange(num_rows) % 3 > 0).astype(np.int32)
    columns = {"image_id": [f"image {i}" for i in range(num_rows)], "label": labels}
    columns |= {f"noise_{i}": rng.random(num_rows) for i in range(3)}
    columns |= {
        "signal": labels * 5 + rng.random(num_rows),
        "constant": np.full(num_rows, 0.1),
    }
    return spark.createDataFrame(
        pa.table(
            columns | {"gappy": _inject_missing_values(rng.random(num_rows), rng, 0.3)}
        )
    )


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
