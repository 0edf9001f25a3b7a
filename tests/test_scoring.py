import json
from collections import Counter

import pytest

from grainline.features import SILVER_FEATURES
from grainline.operators.prediction import Predictor
from grainline.operators.requests import parse_request_bodies
from grainline.plans import scoring
from grainline.plans.registry import ModelRegistry, load_model
from grainline.queries import scoring as queries
from grainline.queries import streams
from grainline.sources.models import (
    METADATA_FILE,
    load_model_folder,
    find_latest_compatible_model,
    save_model,
)
from grainline.sources.tables import read_table, create_local_df
from grainline.sources.versioned import open_table
from tests import brute_force, made_up
from tests.comparison import assert_same_rows
from tests.made_up import START, body, make_image_file_row, make_decision_stumps
from tests.picture_files import noise, png

NODE_SCHEMA = "tree_no int, node_no int, feature_no int, threshold double, low_node int, high_node int, leaf_share double"


def read_models_by_version(data_dir: str) -> dict[int, dict]:
    return {
        model["model_version"]: model
        for model in made_up.read(data_dir, "model_versions")
    }


def read_requests_by_id(data_dir: str) -> dict[int, dict]:
    return {
        request["request_id"]: request
        for request in made_up.read(data_dir, "score_requests")
    }


@pytest.mark.parametrize(
    ("query", "version", "serving"),
    [
        (queries.score_request_batch, 7, False),
        (streams.stream_score_requests, 7, False),
        (queries.score_without_metadata, 1, True),
    ],
)
def test_responses_match_brute_force(spark, medium_tables, query, version, serving):
    model = read_models_by_version(medium_tables)[version]
    expected = [
        (
            request_id,
            version,
            *brute_force.respond(
                brute_force.decode_request_body(request["raw_body"]), model, serving
            ),
        )
        for request_id, request in sorted(read_requests_by_id(medium_tables).items())
    ]
    assert sorted(query(spark, medium_tables).collect()) == expected


def test_scores_with_latest_model_as_of_request_time(spark, folder):
    edge_case_tables = made_up.make_edge_case_tables()
    bodies = [
        body(png(noise(8, 8, 4))),
        body(png(noise(1, 3))),
        body(b"not a picture"),
        "{",
    ]
    hour_offsets = range(15, 55, 5)
    rows = [
        (10 * hours + i, made_up.at(hours), None, raw_body)
        for hours in hour_offsets
        for i, raw_body in enumerate(bodies)
    ]
    made_up.write(folder, "score_requests", rows)
    made_up.write(folder, "model_versions", edge_case_tables["model_versions"])
    models = read_models_by_version(folder)
    expected = []
    for request_id, request_ts, _, raw_body in rows:
        version = max(
            (
                version
                for version, model in models.items()
                if model["registered_at"] <= request_ts
            ),
            default=None,
        )
        content = brute_force.decode_request_body(raw_body)
        if version is None:
            response = None, None, "no_model"
        elif models[version]["selected_features"] == []:
            response = brute_force.respond(
                content, {"selected_features": ["asked for by its tree"]}, serving=True
            )
        else:
            response = brute_force.respond(
                content, models[version], serving=version <= 3
            )
        expected.append((request_id, version, *response))
    errors = {row[-1] for row in expected}
    assert errors == {
        None,
        "no_model",
        "bad_json",
        "undecodable",
        "too_small",
        "missing_feature",
    }
    assert sorted(streams.stream_model_rollover(spark, folder).collect()) == expected


def test_error_summary_matches_brute_force(spark, medium_tables):
    outcome_counts = Counter()
    for request in read_requests_by_id(medium_tables).values():
        content = brute_force.decode_request_body(request["raw_body"])
        outcome = (
            content if isinstance(content, str) else brute_force.file_features(content)
        )
        outcome_counts[
            request["caller"] or "unknown",
            outcome if isinstance(outcome, str) else "ok",
        ] += 1
    rows = queries.score_error_summary(spark, medium_tables).collect()
    assert {row[:2]: row.num_requests for row in rows} == outcome_counts
    for row in rows:
        assert row.share == row.num_requests / sum(
            other.num_requests for other in rows if other.caller == row.caller
        )


def test_endpoint_test_matches_brute_force(spark, medium_tables):
    model = read_models_by_version(medium_tables)[7]
    counts_by_drop = {}
    for file in made_up.read(medium_tables, "image_files"):
        segments, counts = file["file_path"].split("/"), counts_by_drop.setdefault(
            file["drop_name"], Counter()
        )
        if len(segments) == 3 and segments[1] in ("yes", "no"):
            pred = brute_force.respond(file["file_bytes"], model, serving=False)[0]
            counts.update(
                samples=1,
                unknown=pred is None,
                correct=pred == brute_force.RESPONSE_LABELS[segments[1]],
            )
    expected = [
        (
            drop_name,
            counts["samples"],
            counts["unknown"],
            counts["correct"],
            counts["correct"] / max(counts["samples"], 1),
        )
        for drop_name, counts in counts_by_drop.items()
    ]
    assert sorted(queries.endpoint_test_run(spark, medium_tables).collect()) == sorted(
        expected
    )


def test_request_body_must_be_single_strict_json_object(spark):
    # Synthetic malformed bodies that lenient JSON parsers accept.
    malformed_bodies = [
        '{"image_bytes": "QQ==",}',
        '{"a": NaN}',
        '{"a": 01}',
        '{}, {"grainline_seal": 0}] ',
        "/**/{}",
    ]
    malformed_bodies += [
        '{"a": "line\nbreak"}',
        '{"image_bytes": "QQ\n=="}',
        '{"image_base64": "QQ==", "image_bytes": "QQ==\t}',
    ]
    expected_statuses = dict.fromkeys(malformed_bodies, "bad_json") | {
        '{"image_bytes": 1, "image_bytes": "QQ=="}': "ok",
        '{"seal": {"a": 1}, "image\\u005fbytes": "QQ\\u003d="}': "ok",
        '{"other": {"a": 1, "a": 2}, "image_bytes": "QR=="}': "ok",
        '{"image_base64": {"a": 1, "a": 2}, "image_bytes": "QQ=="}': "bad_base64",
        '{"image_base64": 1e999}': "bad_base64",
        '{"image_base64": "QUJD", "grainline_seal": 1}': "ok",
        '{"image_base64": "QUJD", "grainline_seal": {"a": [1]}}': "ok",
        '{"number": ' + "9" * 1200 + ', "image_base64": "QUJD"}': "ok",
        '{"deep": ' + "[" * 1500 + "]" * 1500 + ', "image_base64": "QUJD"}': "ok",
        '{"image_base64": ' + "9" * 1200 + "}": "bad_base64",
        "null": "bad_json",
    }
    parsed_df = parse_request_bodies(
        create_local_df(
            spark,
            [(text, text) for text in expected_statuses],
            "text string, raw_body string",
        )
    )
    assert dict(parsed_df.select("text", "status").collect()) == expected_statuses


def test_parses_very_large_request_body(spark):
    body_expr = """concat('{"image_base64": "', repeat('QUJD', int(id) + 5250000), '"}') AS raw_body"""
    parsed_df = parse_request_bodies(spark.range(1).selectExpr(body_expr)).selectExpr(
        "status", "length(file_bytes)"
    )
    assert parsed_df.collect() == [("ok", 15_750_000)]


def test_written_responses_contain_either_prediction_or_error(spark, folder):
    rows = [(1, START, None, body(png(noise(5, 5))))] * 2 + [(2, START, None, "{}")]
    requests_df = made_up.make_dataframe(spark, "score_requests", rows)
    output_path = f"{folder}/responses"
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(spark, requests_df, f"{folder}/model", output_path)
    nodes_df = create_local_df(spark, make_decision_stumps((0, 2.0)), NODE_SCHEMA)
    save_model(
        f"{folder}/model", nodes_df, ["orig_asm_0"], "1", class_names=["benign", "yes"]
    )
    for _ in range(2):
        responses_df = scoring.score_requests(
            spark, requests_df, f"{folder}/model", output_path
        )
    lines = [row.value for row in spark.read.text(responses_df.inputFiles()).collect()]
    assert [json.loads(line) for line in sorted(lines)] == [
        {"request_id": 1, "response": {"prediction": "benign", "probability": 0.75}},
        {"request_id": 2, "response": {"error": "missing_key"}},
    ]


def test_endpoint_test_logs_every_sample_with_latency(spark, folder):
    save_model(
        f"{folder}/model",
        create_local_df(spark, make_decision_stumps((0, -1.0)), NODE_SCHEMA),
        ["orig_asm_0"],
        "1",
    )
    contents = {
        "d/yes/a.txt": png(noise(90, 90)),
        "d/no/b.png": png(noise(4, 4)),
        "d/no/c": b"",
        "empty/readme": b"",
    }
    files_df = made_up.make_dataframe(
        spark, "image_files", [make_image_file_row(*file) for file in contents.items()]
    )
    summary, empty_summary = sorted(
        scoring.run_endpoint_test(spark, files_df, f"{folder}/model", folder).collect()
    )
    log_rows = sorted(
        open_table(spark, f"{folder}/responses")
        .select("name", "pred", "truth", "latency_ms")
        .collect()
    )
    assert [row[:3] for row in log_rows] == [
        ("a.txt", "tumor", "tumor"),
        ("b.png", "tumor", "no_tumor"),
        ("c", "unknown", "no_tumor"),
    ]
    assert all(row.latency_ms > 0 for row in log_rows)
    assert summary.avg_latency_ms == pytest.approx(
        sum(row.latency_ms for row in log_rows) / 3
    )
    assert (summary.num_samples, summary.num_unknown, summary.accuracy) == (3, 1, 1 / 3)
    assert (
        empty_summary.num_samples,
        empty_summary.accuracy,
        empty_summary.p95_latency_ms,
    ) == (0, 0, None)


def test_forest_over_broadcast_limit_is_applied_in_multiple_passes(spark, small_tables):
    model = find_latest_compatible_model(
        read_table(spark, small_tables, "model_versions"), SILVER_FEATURES
    )
    features_df = read_table(spark, small_tables, "silver_features")
    columns = ("image_id", "prediction", "probability")
    multi_pass_df = Predictor(model, max_broadcast_nodes=model.num_nodes - 1).predict(
        features_df
    )
    assert_same_rows(
        multi_pass_df.select(*columns),
        Predictor(model).predict(features_df).select(*columns),
    )


@pytest.mark.parametrize(
    ("nodes", "message"),
    [
        (make_decision_stumps((0, 0.5))[:2], "missing"),
        ([(0, 0, 0, 0.5, 0, 0, None)], "cycle"),
        (make_decision_stumps((1, 0.5)), "more inputs"),
    ],
)
def test_rejects_malformed_forest(spark, folder, nodes, message):
    save_model(folder, create_local_df(spark, nodes, NODE_SCHEMA), ["id"], "1")
    with pytest.raises(Exception, match=message):
        Predictor(load_model_folder(spark, folder)).predict(spark.range(1)).collect()


def test_queries_return_no_rows_without_compatible_model(spark, folder):
    edge_case_tables = made_up.make_edge_case_tables()
    for name in ("silver_features", "feature_source", "score_requests"):
        made_up.write(folder, name, edge_case_tables[name])
    made_up.write(folder, "model_versions", edge_case_tables["model_versions"][:2])
    for query in (
        queries.predict_silver_rows,
        queries.score_feature_store,
        queries.score_without_metadata,
        queries.compare_model_versions,
        queries.stored_model_metrics,
    ):
        assert query(spark, folder).collect() == []
    with pytest.raises(LookupError):
        queries.register_model_version(spark, folder)


def test_load_model_folder_allows_missing_metadata_but_rejects_partial_write(
    spark, tmp_path, stop_before
):
    nodes_df = create_local_df(spark, make_decision_stumps((0, 0.5)), NODE_SCHEMA)
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model_folder(spark, model_dir)
    save_model(model_dir, nodes_df, ["a"], "1")
    with stop_before("_commits"):
        save_model(model_dir, nodes_df, ["b"], "2")
    with pytest.raises(ValueError, match="half written"):
        load_model_folder(spark, model_dir)
    (tmp_path / METADATA_FILE).unlink()
    assert load_model_folder(spark, model_dir).selected_features is None


def test_only_registered_versions_can_be_deployed(spark, folder, stop_before):
    registry = ModelRegistry(spark, f"{folder}/registry")
    model_dir = f"{folder}/model"
    save_model(
        model_dir,
        create_local_df(spark, make_decision_stumps((0, 0.5)), NODE_SCHEMA),
        None,
        None,
    )
    registry.deploy(registry.register(model_dir))
    save_model(
        model_dir,
        create_local_df(spark, make_decision_stumps((0, 0.5), (1, 0.5)), NODE_SCHEMA),
        ["it's", "b"],
        "2",
    )
    with stop_before("versions/_commits"):
        registry.register(model_dir)
    with pytest.raises(LookupError):
        registry.deploy(2)
    assert load_model(spark, f"{folder}/registry").version == 1

    registry.deploy(registry.register(model_dir), "green")
    assert load_model(spark, f"{folder}/registry").selected_features == ["it's", "b"]
    assert registry.deployed_model("blue").version == 1
    assert sorted(registry.overview().collect()) == [(1, 0, None, 1), (2, 100, 2, 2)]


def test_registered_model_reloads_unchanged(spark, medium_tables):
    predictions = [
        row.prediction
        for row in queries.predict_silver_rows(spark, medium_tables).collect()
    ]
    *previous_versions, new_version = sorted(
        queries.register_model_version(spark, medium_tables).collect()
    )
    assert new_version == (
        8,
        100,
        *previous_versions[-1][2:4],
        len(predictions) - predictions.count(None),
        predictions.count(1),
    )
    assert [(row.traffic_percent, row.rows_scored) for row in previous_versions] == [
        (0, None)
    ] * 7
