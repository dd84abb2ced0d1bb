"""Run any job from the command line: ``python -m motorpool JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from motorpool.catalog import Job, discover_jobs
from motorpool.functions.dates import Period
from motorpool.functions.money import Tariff
from motorpool.session import build_session

# The parser and help metavar for each option type.
_OPTION_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (Period.parse, "FIRST..LAST"),
    Tariff: (Tariff.parse, "DRIVER_FEE,CAR_COST"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, output, n_rows = (options.pop(name) for name in ("job", "output", "show"))
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="motorpool", description="Spark jobs for rental fleets."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of an export or of a store")
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after ``spark`` and ``source``."""
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        required = parameter.default is inspect.Parameter.empty
        kwargs: dict[str, Any] = {"required": required, "default": argparse.SUPPRESS}
        option_type = _unwrap_optional(hints[parameter.name])
        if get_origin(option_type) is Sequence:
            kwargs["nargs"], option_type = "+", _unwrap_optional(
                get_args(option_type)[0]
            )
        if option_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"], kwargs["metavar"] = _OPTION_PARSERS[option_type]
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _unwrap_optional(hint: Any) -> Any:
    if isinstance(hint, UnionType):
        return next(member for member in get_args(hint) if member is not NoneType)
    return hint
