import json
from pathlib import Path

import pytest

from grainline import cli
from grainline.plans.scoring import read_responses
from grainline.sources.versioned import open_table
from tests import made_up
from tests.made_up import START, body
from tests.picture_files import make_noisy_png, make_gradient_png


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, **options) -> str:
        cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["extract", "--images", "somewhere"])
    assert "--output" in capsys.readouterr().err


def test_end_to_end_from_images_to_deployed_model(spark, tmp_path, run):
    contents = {f"yes/rough {seed}.png": make_noisy_png(seed) for seed in range(15)}
    contents |= {f"no/smooth {seed}.png": make_gradient_png(seed) for seed in range(15)}
    images_dir = made_up.write_files(
        tmp_path / "scans", contents | {"no/empty.png": b""}
    )
    rows = [
        (1, START, None, body(make_noisy_png(99))),
        (2, START, None, body(make_gradient_png(99))),
        (3, START, None, "{}"),
    ]
    root = tmp_path / "run"
    for num_requests in (1, 3):
        requests_path = made_up.write(tmp_path, "score_requests", rows[:num_requests])
        result = json.loads(
            run(
                "run-all",
                images=images_dir,
                requests=requests_path,
                root=root,
                fitness="bayes",
            )
        )
        assert result == {"num_images": 30, "test_accuracy": 1.0}
    assert len(list(root.glob("gold/model_output/forest/_commits/*.json"))) == 1
    responses_df = read_responses(spark, f"{root}/responses").select(
        "request_id", "prediction", "error"
    )
    assert sorted(responses_df.collect()) == [
        (1, "tumor", None),
        (2, "no_tumor", None),
        (3, None, "missing_key"),
    ]

    deploy_output = run(
        "deploy", model=root / "gold/model_output", registry=tmp_path / "registry"
    )
    assert json.loads(deploy_output) == {"deployment": "blue", "model_version": 1}
    assert "no_tumor" in run(
        "score",
        requests=requests_path,
        model=tmp_path / "registry",
        output=tmp_path / "answers",
    )
    run(
        "check-endpoint",
        images=root / "bronze",
        model=tmp_path / "registry",
        output=tmp_path / "check",
    )
    assert open_table(spark, f"{tmp_path}/check/summary").first().accuracy == 30 / 31

    cli.main(
        [
            "deploy",
            f"--registry={tmp_path}/registry",
            "--deployment=green",
            "--no-traffic",
        ]
    )
    run(
        "check-endpoint",
        images=images_dir,
        model=tmp_path / "registry",
        output=tmp_path / "check",
        deployment="green",
    )
    assert (
        open_table(spark, f"{tmp_path}/check/deployment=green/summary").first().accuracy
        == 30 / 31
    )
    traffic_split_df = open_table(spark, f"{tmp_path}/registry/deployments").select(
        "deployment", "traffic_percent"
    )
    assert dict(traffic_split_df.collect()) == {"blue": 100, "green": 0}


def test_backfill_selects_features_from_specs(spark, small_tables, folder, run):
    tables_dir = Path(small_tables)
    run(
        "backfill",
        source=tables_dir / "feature_source.parquet",
        specs=tables_dir / "feature_specs.parquet",
        store=folder,
        feature_set="intensity",
        version="1",
        start="2025-02-01",
        end="2025-03-01T01:00+01:00",
    )
    stored_df = open_table(spark, f"{folder}/feature_set=intensity/set_version=1")
    assert len(stored_df.columns) == 4 + 16
    assert {row.window_day.month for row in stored_df.collect()} == {2}
