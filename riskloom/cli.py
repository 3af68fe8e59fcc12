"""Loan-default analytics on Spark. Folders may be local paths or any URI that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.relational import create_literal_df
from riskloom.plans import (
    evaluation,
    experiments,
    explanation,
    exploration,
    exploration_report,
    features,
    intake,
    loading,
    prediction,
    quality,
    run_reports,
    screening,
    steps,
    training,
)
from riskloom.schema import CLIENT_ID
from riskloom.session import build_session
from riskloom.sources.storage import store_table
from riskloom.streaming import history as history_streams
from riskloom.streaming import intake as intake_streams
from riskloom.training.settings import BoostingSettings

MAX_DISPLAY_ROWS = 30


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir) -> DataFrame`` functions defined in the given modules."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required_params = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_api
                and required_params == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


JOBS = _discover_jobs(
    intake,
    quality,
    exploration,
    exploration_report,
    features,
    screening,
    training,
    experiments,
    evaluation,
    prediction,
    explanation,
    steps,
)
STREAMS = _discover_jobs(intake_streams, history_streams)


def _train(spark: SparkSession, data_dir: str, run_dir: str, **options) -> DataFrame:
    boosting_params = {
        setting.name: options.pop(setting.name) for setting in fields(BoostingSettings)
    }
    result = training.train(
        spark, data_dir, run_dir, BoostingSettings(**boosting_params), **options
    )
    return result.run.load("fold_report").orderBy("fold")


def _load(spark: SparkSession, infer_types: bool, **options) -> DataFrame:
    return (loading.load_inferred_dataset if infer_types else loading.load_dataset)(
        spark, **options
    )


def _report(spark: SparkSession, run_dir: str, ids: list[int]) -> DataFrame:
    return run_reports.report_named_clients(
        spark, run_dir, create_literal_df(spark, zip(ids), f"{CLIENT_ID} long")
    )


def _run(spark: SparkSession, job: str, data_dir: str, output: str | None) -> DataFrame:
    result = JOBS[job](spark, data_dir)
    return store_table(result, output) if output else result


def _stream(spark: SparkSession, job: str, **options) -> DataFrame:
    return STREAMS[job](spark, **options)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable | None, help_text: str, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        return subparser

    load_parser = add_command(
        "load", _load, "Turn CSV exports into tables.", "source_dir", "output_dir"
    )
    load_parser.add_argument(
        "--quoted-line-breaks", action="store_true", help="fields may span lines"
    )
    load_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="take every column's type from its values",
    )

    add_command(
        "explore",
        exploration_report.exploration_report,
        "Profile the tables.",
        "data_dir",
        "report_dir",
    )
    features_parser = add_command(
        "features",
        features.feature_matrix_build,
        "Build the feature matrices.",
        "data_dir",
        "output_dir",
    )
    train_parser = add_command(
        "train",
        _train,
        "Cross-validate a model and save the run.",
        "data_dir",
        "run_dir",
    )
    train_parser.add_argument(
        "--resume", action="store_true", help="go on with a stopped run"
    )
    for subparser in (features_parser, train_parser):
        subparser.add_argument(
            "--shared-codes", action="store_true", help="encode test text like train"
        )
    for setting in fields(BoostingSettings):
        arg_kwargs = (
            {"action": "store_true"} if setting.type is bool else {"type": setting.type}
        )
        option = f"--{setting.name.replace('_', '-')}"
        train_parser.add_argument(
            option, default=setting.default, help="default: %(default)s", **arg_kwargs
        )

    predict_parser = add_command(
        "predict",
        prediction.predict,
        "Write a run's reports and submission.",
        "run_dir",
    )
    predict_parser.add_argument("--submission-path")
    add_command(
        "score",
        intake.score_deliveries,
        "Score delivered applications with a run's model.",
        "data_dir",
        "run_dir",
        "output_dir",
    )
    add_command(
        "explain",
        run_reports.explain_run,
        "Explain every application of a run.",
        "run_dir",
    )
    report_parser = add_command(
        "report", _report, "Report on named clients of a run.", "run_dir"
    )
    report_parser.add_argument("ids", type=int, nargs="+", metavar="id")

    stream_parser = add_command(
        "stream", _stream, "Bring a streaming job's tables up to date."
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="job")
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument("--files-per-batch", type=int)

    run_parser = add_command("run", _run, "Run any single job and show its result.")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="also write the result here, as Parquet")

    add_command("jobs", None, "List the jobs that run and stream accept.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    action = options.pop("action")
    if action is None:
        for name, job in {**JOBS, **STREAMS}.items():
            print(f"{name:32}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = action(build_session(), **options)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"riskloom: {exc}") from exc
    result.show(MAX_DISPLAY_ROWS, truncate=40)
