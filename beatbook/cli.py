"""Command-line interface for ingesting source files or running a job by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from beatbook.catalog import JOBS
from beatbook.plans.ingest.loading import Source, ingest_to_parquet
from beatbook.session import build_session
from beatbook.sources.tables import MissingInputError


def _parse_source_arg(argument: str) -> tuple[str, str]:
    dataset, _, path = argument.partition("=")
    if not dataset or not path:
        raise argparse.ArgumentTypeError(f"expected DATASET=PATH, not {argument!r}")
    return dataset, path


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option of the same name for each job parameter that can be parsed from a string."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        default_kwargs = {"default": default, "help": "default: %(default)s"}
        if default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif parameter.annotation == str | None:
            parser.add_argument(flag)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, int | float | str):
            parser.add_argument(flag, type=type(default), **default_kwargs)
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", type=type(default[0]), **default_kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="beatbook", description="Spark jobs on crime reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        return subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[output_parser],
        )

    ingest = add_command("ingest", ingest_to_parquet)
    ingest.add_argument("--target", required=True, help="the data folder to fill")
    ingest.add_argument(
        "--csv", nargs="+", type=_parse_source_arg, default=[], metavar="DATASET=PATH"
    )
    ingest.add_argument(
        "--codebook", metavar="PATH", help="becomes the dataset mo_codes"
    )
    ingest.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    for name, job in JOBS.items():
        _add_options(add_command(name, job), job)
    return parser


def _build_ingest_arguments(
    target: str, csv: Sequence[tuple[str, str]], codebook: str | None, multiline: bool
) -> dict:
    sources = [Source(dataset, path, multiline=multiline) for dataset, path in csv]
    if codebook:
        sources.append(Source("mo_codes", codebook, "codebook"))
    return {"sources": sources, "target": target}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command, num_rows, output_path = (
        options.pop(name) for name in ("command", "show", "save")
    )
    spark = build_session(f"beatbook {command}")
    try:
        if command == "ingest":
            result_df = ingest_to_parquet(spark, **_build_ingest_arguments(**options))
        else:
            result_df = JOBS[command](spark, **options)
    except (MissingInputError, FileExistsError, ValueError) as exc:
        parser.exit(1, f"beatbook {command}: {exc}\n")
    if output_path:
        result_df.write.parquet(output_path, mode="errorifexists")
        result_df = spark.read.parquet(output_path)
    if num_rows:
        result_df.show(num_rows, truncate=60)
