"""CLI that exposes each ``run_*`` function in :mod:`millrace.plans` as a subcommand with the same parameters."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millrace.plans import (
    ads,
    auctions,
    corpus,
    forecasting,
    listening,
    movies,
    networks,
    prices,
    quizzes,
    segments,
    sentiment,
    streams,
    surfaces,
    word_vectors,
)
from millrace.runtime import session

COMMAND_MODULES = (
    quizzes,
    auctions,
    networks,
    segments,
    listening,
    movies,
    sentiment,
    corpus,
    word_vectors,
    forecasting,
    prices,
    ads,
    surfaces,
    streams,
)


def get_jobs() -> dict[str, Callable]:
    """Return a mapping from command name to job function."""
    return {
        name.removeprefix("run_").replace("_", "-"): job
        for module in COMMAND_MODULES
        for name, job in vars(module).items()
        if name.startswith("run_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Required job parameters become positional arguments and the rest become options."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for command, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
            option = "--" + name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(name, type=arg_type)
            elif arg_type is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows if it returns a DataFrame."""
    args = vars(build_parser().parse_args(argv))
    result = args.pop("job")(session(), **args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
