"""CLI entry point: run a job on a directory of tables and preview the result."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from slopewise.catalog import JOBS
from slopewise.errors import SlopewiseError
from slopewise.plans.own_table import fit_table, score_table
from slopewise.plans.workflow import STAGES
from slopewise.session import build_session

COMMANDS = {"fit_table": fit_table, "score_table": score_table, **JOBS}
JOB_OPTIONS = ("output_dir", "only", "key", "target", "categories", "ignore")


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> int:
    parser = _build_parser(commands)
    args = parser.parse_args(argv)
    job = commands[args.job]
    raw_options = {name: getattr(args, name) for name in JOB_OPTIONS}
    options = {name: value for name, value in raw_options.items() if value is not None}
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    for name in JOB_OPTIONS:
        flag = f"--{name.replace('_', '-')}"
        if name in options and name not in parameters:
            parser.error(f"{args.job} takes no {flag}")
        if name in required and name not in options:
            parser.error(f"{args.job} needs {flag}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("slopewise").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.data_dir, **options)
    except SlopewiseError as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = result.sparkSession.read.parquet(args.save)
    result.show(truncate=40)
    return 0


def _build_parser(commands: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in commands.items()
    )
    parser = argparse.ArgumentParser(
        prog="slopewise",
        description="Run one job on a folder of Parquet tables.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=commands, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder that holds <table>.parquet, or your own table"
    )
    parser.add_argument(
        "--output-dir", help="folder for the job's tables, models and reports"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--only",
        nargs="+",
        choices=STAGES,
        metavar="STAGE",
        help="run just these workflow stages",
    )
    parser.add_argument("--key", help="column that identifies a row of your own table")
    parser.add_argument("--target", help="column of your own table to predict")
    parser.add_argument(
        "--categories", nargs="+", help="columns of numbers that are really codes"
    )
    parser.add_argument(
        "--ignore", nargs="+", help="columns of your own table to leave out"
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    return parser


if __name__ == "__main__":
    sys.exit(main())
