"""CLI for running a single corpus job. See ``python -m keeplake.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from keeplake.llm.jobs import JOBS
from keeplake.options import add_options, options_to_kwargs
from keeplake.session import build_session
from keeplake.sinks.plain import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keeplake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        job_parser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
        add_options(job_parser, job)
    options = parser.parse_args(argv)
    result_df = options.job(
        build_session(), options.data, **options_to_kwargs(options, options.job)
    )
    write_parquet(result_df, options.save, mode="errorifexists")


if __name__ == "__main__":
    main()
