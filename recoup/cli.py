"""Run the duty-drawback and chargeback jobs, reports and streams."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from recoup import jobs
from recoup.periods import Period
from recoup.plans.catalogue import QUERIES
from recoup.plans.disputes.targets import Economics
from recoup.plans.drawback.parameters import Destinations, Pull, Scope
from recoup.runtime.session import build_session

JOBS = {
    "claim-quarter": jobs.claim_quarter,
    "replay-pulls": jobs.replay_pulls,
    "calibrate": jobs.calibrate,
    "merge-chargebacks": jobs.merge_chargebacks,
    "take-in-imports": jobs.take_in_imports,
    "stream": jobs.stream,
    "score-orders": jobs.score_orders,
    "classify-notices": jobs.classify_notices,
    "suggest-tariffs": jobs.suggest_tariffs,
}

# Maps each parameter type to the (parser, metavar) of its CLI option.
_OPTION_TYPES = {
    str: (str, None),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (Period.parse, "YYYYQn|FROM..UNTIL"),
    Destinations: (Destinations.parse, "only:XX,YY|except:XX,YY"),
    Pull: (Pull.parse, "PERIOD@DAY@DESTINATIONS"),
    Scope: (Scope.parse, "PERIOD@DESTINATIONS"),
    Economics: (lambda text: Economics(**json.loads(text)), "JSON"),
    jobs.Stream: (jobs.Stream, "|".join(jobs.Stream)),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings = options.pop("conf")
    output = options.pop("output")
    spark = build_session(f"recoup {command.__name__}", settings=dict(settings))
    result = command(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recoup", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    report_parser = subparsers.add_parser(
        "report", help="Compute a report, or a single step of a job."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_command(report_subparsers, name, query)
    return parser


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    """Register ``function`` as a subcommand with one option per parameter after ``spark``."""
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=function)
    type_hints = get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        # ``X | None`` and ``Sequence[X]`` are both parsed as X.
        annotation = type_hints[parameter.name]
        value_type = next(iter(get_args(annotation)), annotation)
        parse_value, metavar = _OPTION_TYPES[value_type]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=parse_value,
            metavar=metavar,
            nargs="+" if annotation == Sequence[value_type] else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else _format_default_help(parameter.default),
        )
    parser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _format_default_help(default: object) -> str | None:
    values = default if isinstance(default, tuple) else [default]
    return None if default in (None, ()) else f"default: {' '.join(map(str, values))}"


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
