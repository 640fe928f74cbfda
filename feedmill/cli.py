"""Command-line job runner. Options come from a job's signature and help from its docstring."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedmill.jobs import JOBS
from feedmill.operators.mapping import FieldMapping
from feedmill.session import build_session
from feedmill.sinks.files import FORMATS, write_files

type Job = Callable[..., DataFrame]

# argparse settings per parameter type; unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "*"},
    Sequence[FieldMapping]: {
        "type": json.loads,
        "help": "a JSON list of [source, source type, target, target type]",
    },
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the selected job, then write its result or show the first rows."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedmill").setLevel(logging.INFO)

    spark = build_session(args.job.__name__, dict(args.conf))
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    result_df = args.job(spark, **job_kwargs)
    if args.output:
        write_files(result_df, args.output, args.output_format)
    elif "show" not in job_kwargs:
        result_df.show(truncate=False)


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of every job")
    group.add_argument("--output", help="a new folder for the whole result")
    group.add_argument(
        "--output-format", type=str.lower, choices=FORMATS, default="parquet"
    )
    group.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    parser = argparse.ArgumentParser("feedmill", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            parents=[common_parser],
        )
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.default is param.empty:
        base_kwargs = {"required": True}
    else:
        base_kwargs = {"default": param.default, "help": "default: %(default)s"}
    type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {})
    parser.add_argument(
        "--" + param.name.replace("_", "-"), **(base_kwargs | type_kwargs)
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
