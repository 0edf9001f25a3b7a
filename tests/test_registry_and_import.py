import pytest

from grainline.features import SILVER_FEATURES
from grainline.plans import scoring
from grainline.plans.importing import import_outputs
from grainline.plans.registry import ModelRegistry
from grainline.queries.scoring import check_named_deployments, register_named_models
from grainline.sources.models import save_model
from grainline.sources.tables import create_local_df
from tests import brute_force, made_up
from tests.made_up import START, body, make_decision_stumps
from tests.picture_files import noise, png
from tests.test_scoring import NODE_SCHEMA, read_models_by_version


def test_versions_are_numbered_per_model_name(spark, small_tables):
    models_by_name = {"earlier_model": [], "tumor_ga_model": []}
    for _, model in sorted(read_models_by_version(small_tables).items()):
        is_silver = model["selected_features"] and set(
            model["selected_features"]
        ) <= set(SILVER_FEATURES)
        models_by_name["tumor_ga_model" if is_silver else "earlier_model"].append(model)
    expected = [
        (
            name,
            version,
            "Forest on silver features" if name == "tumor_ga_model" else None,
            "gold_flow",
            f"{model['registered_at']:%Y%m%d%H%M%S}",
            version == len(models),
            model["selected_features"],
            len(model["nodes"]),
        )
        for name, models in models_by_name.items()
        for version, model in enumerate(models, 1)
    ]
    assert sorted(register_named_models(spark, small_tables).collect()) == expected


def test_unknown_name_version_or_deployment_raises(spark, folder):
    registry = ModelRegistry(spark, f"{folder}/registry")
    save_model(
        f"{folder}/model",
        create_local_df(spark, make_decision_stumps((0, 0.5)), NODE_SCHEMA),
        ["a"],
        "1",
    )
    registry.deploy(registry.register(f"{folder}/model", "Mine"), name="Mine")
    registry.deploy(1, name="Mine", take_traffic=False)
    assert registry.deployed_model().selected_features == ["a"]
    for version, name in ((2, "Mine"), (1, "mine")):
        with pytest.raises(LookupError):
            registry.model(version, name)
    with pytest.raises(LookupError):
        scoring.check_deployment(
            spark, folder, registry.root, f"{folder}/check", "green"
        )


def test_each_deployment_is_checked_with_its_own_model(spark, small_tables):
    contents = {
        row["file_path"]: row["file_bytes"]
        for row in made_up.read(small_tables, "image_files")
    }
    sample_paths = sorted(
        path
        for path in contents
        if path.count("/") == 2 and path.split("/")[1] in ("yes", "no")
    )
    rows = sorted(check_named_deployments(spark, small_tables).collect())
    models = read_models_by_version(small_tables)
    for name, version, traffic_percent in (("blue", 6, 100), ("green", 7, 0)):
        deployment_rows = [row for row in rows if row.deployment == name]
        expected_responses = [
            brute_force.respond(contents[path], models[version], serving=False)
            for path in sample_paths
        ]
        assert [row[1:4] for row in deployment_rows] == [
            (path, version, traffic_percent) for path in sample_paths
        ]
        assert [(row.pred, row.probability) for row in deployment_rows] == [
            (pred or "unknown", p) for pred, p, _ in expected_responses
        ]
        assert {row.accuracy for row in deployment_rows} == {
            sum(row.pred == row.truth for row in deployment_rows) / len(deployment_rows)
        }


def test_model_with_uppercase_asm_feature_scores_only_if_renamed(spark, folder):
    features_df = create_local_df(
        spark, [("ASM_1", 1, 0.5)], "image_id string, label int, orig_ASM_0 double"
    )
    save_model(
        f"{folder}/model",
        create_local_df(spark, make_decision_stumps((0, -1.0)), NODE_SCHEMA),
        ["orig_ASM_0"],
        "1",
    )
    requests_df = made_up.make_dataframe(
        spark, "score_requests", [(1, START, None, body(png(noise(5, 5))))]
    )
    for rename, column, expected in (
        (False, "orig_ASM_0", "missing_feature"),
        (True, "orig_asm_0", "tumor"),
    ):
        assert (
            import_outputs(
                spark,
                features_df,
                f"{folder}/model",
                f"{folder}/out",
                rename_asm=rename,
            ).first()[1]
            == rename
        )
        imported_df = spark.read.parquet(f"{folder}/out/features")
        assert imported_df.first().asDict() == {
            "image_id": "ASM_1",
            "label": 1,
            column: 0.5,
        }
        response = scoring.score_requests(
            spark, requests_df, f"{folder}/out/models", f"{folder}/answers"
        ).first()
        assert (response.prediction or response.error) == expected
    with pytest.raises(ValueError, match="two columns would be called orig_asm_0"):
        import_outputs(
            spark,
            features_df.selectExpr("*", "1D AS orig_asm_0"),
            f"{folder}/model",
            folder,
            rename_asm=True,
        )
