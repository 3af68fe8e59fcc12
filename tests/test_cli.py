"""Tests that the CLI dispatches to each job with the correct arguments."""

import inspect
import json

import pytest

from riskloom import cli

pytestmark = pytest.mark.usefixtures("spark")


def test_run_prints_and_saves_job_output(spark, awkward_data, tmp_path, capsys):
    cli.main(
        [
            "run",
            "default_rate_by_age",
            awkward_data,
            "--output",
            str(tmp_path / "rates"),
        ]
    )
    assert "18-25" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "rates")).count() == 6


def test_missing_input_exits_with_clear_message(tmp_path):
    with pytest.raises(SystemExit, match="run the training job first"):
        cli.main(["predict", str(tmp_path)])


def test_train_accepts_settings_and_can_resume(awkward_data, tmp_path, capsys):
    train_args = [
        "train",
        awkward_data,
        str(tmp_path),
        "--max-rounds",
        "2",
        "--balance-classes",
    ]
    cli.main(train_args)
    first_output = capsys.readouterr().out
    plan = json.loads((tmp_path / "plan.json").read_text())
    assert (
        plan["request"]["settings"]["max_rounds"] == 2
        and plan["request"]["settings"]["balance_classes"]
    )
    cli.main([*train_args, "--resume"])
    assert capsys.readouterr().out == first_output
    assert len(list((tmp_path / "fold_models").iterdir())) == 1


@pytest.mark.parametrize(
    "line",
    [
        "load csv data --quoted-line-breaks",
        "load csv data --infer-types",
        "explain run",
        "report run 7 8",
        "explore data report",
        "features data out --shared-codes",
        "predict run --submission-path out",
        "score data run out",
        "stream stream_daily_intake data out --files-per-batch 3",
    ],
)
def test_parsed_arguments_match_job_signature(line):
    options = vars(cli.build_parser().parse_args(line.split()))
    inspect.signature(options.pop("action")).bind("spark", **options)
