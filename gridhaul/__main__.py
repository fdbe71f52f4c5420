"""Run one job from the command line: ``python -m gridhaul JOB FOLDER [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from gridhaul.plans.catalog import JOBS
from gridhaul.runtime import session_builder


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    parser = argparse.ArgumentParser(
        prog="gridhaul", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "folder", help="the export, with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=default,
                type={int: int, date: date.fromisoformat}.get(type(default), str),
                nargs="+" if isinstance(default, tuple) else None,
                help=None if default is None else f"default: {default}",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridhaul").setLevel(logging.INFO)
    result = jobs[job_name](
        session_builder(f"gridhaul {job_name}").getOrCreate(), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
