"""Command-line interface: ``python -m macrofolio JOB --source FOLDER [--output FOLDER] [options]``.

A job's options are derived from its function signature. The exit code is 1 if an input is missing
or fails validation; the report of a failed audit is still displayed or written.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from macrofolio.errors import InvalidInputError
from macrofolio.jobs import JOBS
from macrofolio.session import get_or_create_session
from macrofolio.sources.warehouse import Warehouse
from macrofolio.streaming.runner import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)

# Job parameters that the CLI supplies itself or exposes through dedicated flags.
_COMMON_PARAMS = ("spark", "source", "output", "enforce", "pace")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        parser.add_argument(
            "--source",
            action="append",
            required=True,
            help="FOLDER, catalog:DATABASE, TABLE=FILE or prepared:FOLDER; may be repeated",
        )
    if "output" in parameters:
        parser.add_argument(
            "--output", required=True, help="the folder of the job's tables"
        )
    else:
        parser.add_argument(
            "--output", help="store the result here instead of showing it"
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running, and look for files this often"
        )

    defaults = {
        name: p.default for name, p in parameters.items() if name not in _COMMON_PARAMS
    }
    if "run_year" in defaults:
        defaults["run_year"] = date.today().year
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="macrofolio")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    parameters = inspect.signature(JOBS[job_name]).parameters
    output_dir = None if "output" in parameters else options.pop("output")
    if "enforce" in parameters:
        options["enforce"] = True
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )

    spark = get_or_create_session(f"macrofolio {job_name}")

    def write_or_show(df: DataFrame) -> None:
        if output_dir:
            Warehouse(spark, output_dir).write(job_name, df)
        else:
            df.show(50, truncate=40)

    try:
        write_or_show(JOBS[job_name](spark, **options))
    except InvalidInputError as exc:
        if exc.report is not None:
            write_or_show(exc.report)
        log.error("%s", exc)
        return 1
    return 0
