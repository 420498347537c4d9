"""The command line: run the study, its report, or any job by name."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.penalties import penalty_grid
from halfstar.jobs import all_jobs, stores_tables, summary
from halfstar.operators.tuning import STUDY_MODELS
from halfstar.plans.report import run_report
from halfstar.plans.study import StudySettings, run_study
from halfstar.session import build_session
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import EXPORT_OPTIONS, write_table

MAX_DISPLAY_ROWS = 30


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that 'run' accepts")

    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    shared.add_argument(
        "--export", metavar="DIR", help="write the result to this new folder"
    )
    shared.add_argument("--format", choices=EXPORT_OPTIONS, default="parquet")

    for name, help_text in [
        ("study", "run the study"),
        ("report", "run it and write its report"),
    ]:
        command = commands.add_parser(
            name, parents=[shared], help=f"{help_text}, from text files"
        )
        command.add_argument("--ratings", required=True, metavar="DIR")
        command.add_argument("--movies", required=True, metavar="DIR")
        command.add_argument("--output", required=True, metavar="DIR")
        _add_settings_arguments(command)

    command = commands.add_parser(
        "run", parents=[shared], help="run one job on Parquet tables"
    )
    command.add_argument("job", choices=all_jobs(), metavar="JOB")
    command.add_argument("--data", required=True, metavar="DIR")
    command.add_argument(
        "--output", metavar="DIR", help="where the job keeps its tables"
    )
    return parser


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    def grid(text: str) -> tuple[float, ...]:
        return penalty_grid(*map(float, text.split(":")))

    for split in ("holdout", "tuning"):
        command.add_argument(f"--{split}-seed", type=int)
        command.add_argument(
            f"--{split}-share", type=Fraction, help="such as 0.2 or 1/3"
        )
    command.add_argument("--single-grid", type=grid, metavar="FROM:TO:STEP")
    command.add_argument("--staged-grid", type=grid, metavar="FROM:TO:STEP")
    command.add_argument("--zone", help="time zone of the hour effect")
    command.add_argument(
        "--final-model", choices=[model.name for model in STUDY_MODELS]
    )
    command.set_defaults(**vars(StudySettings()))


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30}{summary(job)}")
        return
    if (
        args.command == "run"
        and args.output
        and not stores_tables(all_jobs()[args.job])
    ):
        parser.error(f"{args.job} keeps no tables; use --export to save its result")

    spark = build_session(args.master)
    with scratch_scope():
        result = _run(spark, args)
        if args.export:
            write_table(result, args.export, args.format)
        else:
            result.orderBy(*result.columns).show(MAX_DISPLAY_ROWS, truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "run":
        options = {"output_dir": args.output} if args.output else {}
        return all_jobs()[args.job](spark, args.data, **options)
    run = run_study if args.command == "study" else run_report
    settings = StudySettings(
        **{field.name: getattr(args, field.name) for field in fields(StudySettings)}
    )
    return run(spark, args.ratings, args.movies, args.output, settings)
