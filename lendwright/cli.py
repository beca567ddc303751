"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from lendwright.jobs import find_jobs
from lendwright.session import build_session

COMMON_OPTIONS = {
    "as_of": "the reporting day, as YYYY-MM-DD (default: today)",
    "out_dir": "the warehouse to write to (default: a new one under spark.checkpoint.dir)",
    "overwrite": "replace a saved table of the same name",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendwright", description="Run one lending library job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a folder of <table>.parquet, or a warehouse"
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, num_rows, result_dir = (
        options.pop(name) for name in ("job", "show", "result_dir")
    )
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows, truncate=False)


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        kwargs = {
            "default": None if name == "as_of" else parameter.default,
            "help": COMMON_OPTIONS.get(name, "default: %(default)s"),
        }
        if param_type is bool:
            kwargs["action"] = "store_true"
        else:
            kwargs["type"] = date.fromisoformat if param_type is date else param_type
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
