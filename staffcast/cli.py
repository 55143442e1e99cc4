"""The command line: run the stages and review them, or run any single job, a stream or SQL."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from staffcast import jobs
from staffcast.models.tuning import Search
from staffcast.plans import stages
from staffcast.plans.screening.report import REVIEW_FOLDER, review
from staffcast.session import get_session
from staffcast.sources.stage_files import (
    CSV,
    PARQUET,
    WRITERS,
    StageFiles,
    StageInputError,
)
from staffcast.sources.tables import SCHEMAS, read_sql
from staffcast.streaming.feeds import Feed
from staffcast.study import DEFAULT_STUDY, Study

Settings = TypeVar("Settings", Study, Search)

_REVIEW_OPTIONS = {"feature": str, "label": str, "pattern": str, "top": int}
_PREVIEW_ROWS = 100
_OPTION_TYPES = {
    "str": str,
    "str | None": str,
    "Sequence[str]": lambda text: text.split(",") if text else [],
    "int": int,
    "float": float,
    "bool": lambda text: bool(["false", "true"].index(text.lower())),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in jobs.__all__:
            print(f"{name:28} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return 0

    try:
        study = _apply_overrides(DEFAULT_STUDY, args)
        options = _parse_job_options(args, study) if args.command == "run" else {}
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staffcast").setLevel(logging.INFO)
    try:
        _run_command(get_session(args.master), args, study, options)
    except StageInputError as error:
        print(f"staffcast: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(
    spark: SparkSession, args: argparse.Namespace, study: Study, options: dict
) -> None:
    if args.command == "review":
        _run_review(StageFiles(spark, args.output, args.format), args)
        return
    data = args.input or dict(args.tables)
    if args.command == "stages":
        files = StageFiles(spark, args.output, args.format)
        reused = stages.run(files, data, args.stages, study, args.force)
        stages.summarise(files, reused).show()
    elif args.command == "sql":
        _output_result(read_sql(spark, data, args.text), "query", args)
    else:
        _output_result(getattr(jobs, args.job)(spark, data, **options), args.job, args)


def _run_review(files: StageFiles, args: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(args).items() if name in _REVIEW_OPTIONS
    }
    tables = review(files, **options)
    tables.write(files)
    for name, table in tables._asdict().items():
        print(f"{name}, in full at {files.path(f'{REVIEW_FOLDER}/{name}')}")
        table.orderBy(*table.columns).show(_PREVIEW_ROWS, truncate=False)


def _output_result(result: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.output is None:
        result.show(truncate=40)
        return
    path = f"{args.output}/results/{name}"
    WRITERS[args.format](result, path)
    print(f"Wrote {path}")


def _apply_overrides(defaults: Settings, args: argparse.Namespace) -> Settings:
    """Return a copy of `defaults` with fields overridden by CLI arguments of the same name."""
    arg_values = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(defaults)
    }
    overrides = {
        k: tuple(v) if isinstance(v, list) else v
        for k, v in arg_values.items()
        if v is not None
    }
    return dataclasses.replace(defaults, **overrides)


def _parse_job_options(args: argparse.Namespace, study: Study) -> dict:
    """Build and validate the selected job's keyword arguments before Spark starts."""
    parameters = inspect.signature(getattr(jobs, args.job)).parameters
    if args.feed and "feed" not in parameters:
        raise ValueError(f"{args.job} is not a streaming job and takes no --feed")
    feed = Feed(args.feed, args.files_per_batch, args.interval) if args.feed else None
    search = (
        _apply_overrides(parameters["search"].default, args)
        if "search" in parameters
        else None
    )
    common_options = {
        "study": study,
        "search": search,
        "output_dir": args.output,
        "feed": feed,
    }
    options = {
        name: value for name, value in common_options.items() if name in parameters
    }
    converters = {
        name: _OPTION_TYPES[parameter.annotation]
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTION_TYPES
        and name not in common_options
    }
    for name, _, text in (option.partition("=") for option in args.set):
        if name not in converters:
            raise ValueError(
                f"{args.job} has no option {name!r}; it has {sorted(converters)}"
            )
        options[name] = converters[name](text)
    return options


def _parse_table_arg(text: str) -> tuple[str, str]:
    name, _, source = text.partition("=")
    if name not in SCHEMAS or not source:
        raise argparse.ArgumentTypeError(
            f"give one of {list(SCHEMAS)}, '=' and a table or query"
        )
    return name, source


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    source_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    input_group = source_args.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", help="folder of the input tables")
    input_group.add_argument(
        "--tables",
        type=_parse_table_arg,
        nargs="*",
        metavar="NAME=SOURCE",
        help="read the catalog instead: the given tables or queries, and the others by name",
    )

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument("--output", required=True, help="folder of the stage files")
    file_args.add_argument("--format", choices=WRITERS, default=CSV)

    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--output", help="folder for the results; without it, rows are shown"
    )
    result_args.add_argument("--format", choices=WRITERS, default=PARQUET)

    study_args = argparse.ArgumentParser(add_help=False)
    for month_option in (
        "first-month",
        "last-month",
        "last-training-month",
        "holdout-from",
    ):
        study_args.add_argument(f"--{month_option}", type=int, metavar="YYYYMM")
    study_args.add_argument("--windows", type=int, nargs="+", metavar="MONTHS")
    study_args.add_argument(
        "--exclude", nargs="+", dest="excluded_departments", metavar="DEPT"
    )
    study_args.add_argument("--further-predictors", nargs="+", metavar="COLUMN")
    study_args.add_argument("--seed", type=int)

    parser = argparse.ArgumentParser(prog="staffcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    stages_parser = subparsers.add_parser(
        "stages",
        parents=[source_args, file_args, study_args],
        help="run or resume the stages",
    )
    stages_parser.add_argument(
        "--stages", nargs="+", choices=stages.STAGES, default=stages.STAGES
    )
    stages_parser.add_argument(
        "--force", action="store_true", help="overwrite finished stages"
    )

    review_parser = subparsers.add_parser(
        "review",
        parents=[session_args, file_args],
        help="rank the finished report and inspect one feature",
    )
    for name, option_type in _REVIEW_OPTIONS.items():
        review_parser.add_argument(
            f"--{name}", type=option_type, default=argparse.SUPPRESS
        )

    run_parser = subparsers.add_parser(
        "run", parents=[source_args, result_args, study_args], help="run one job"
    )
    run_parser.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    stream_group = run_parser.add_argument_group("streaming jobs")
    stream_group.add_argument("--feed", help="folder to watch for Parquet files")
    stream_group.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch
    )
    stream_group.add_argument(
        "--interval", help="keep watching the feed, e.g. every '5 minutes'"
    )
    tuning_group = run_parser.add_argument_group("tuning jobs")
    tuning_group.add_argument("--boosters", nargs="+", choices=Search.boosters)
    tuning_group.add_argument("--max-depths", type=int, nargs="+", metavar="DEPTH")
    tuning_group.add_argument("--n-estimators", type=int, nargs="+", metavar="LENGTH")
    tuning_group.add_argument("--n-trials", type=int)
    tuning_group.add_argument("--n-folds", type=int)

    sql_parser = subparsers.add_parser(
        "sql", parents=[source_args, result_args], help="query the input tables"
    )
    sql_parser.add_argument("text", help="a Spark SQL query")
    return parser
