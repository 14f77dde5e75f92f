"""Command-line interface: ``python -m tillroll NAME DATA_DIR [options]``.

Each query and job is a subcommand that exposes its keyword parameters as options. Business rules
such as a tariff are passed as JSON: ``--tariff '{"prices": {"Vegetarian": 11.5}, "per_km": 0.35}'``.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from decimal import Decimal
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillroll.catalog import PLANS, QUERIES
from tillroll.sources.tables import Table

# AQE detects skew by compressed size. Identical rows compress so well that the default 256 MB
# threshold can leave tens of millions of them in one task. Explicit settings take precedence.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_ARG_PARSERS = {int: int, float: float, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description="Loyalty, delivery and weekly sales analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, plan in PLANS.items():
        docstring = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder of raw tables")
        subparser.add_argument(
            "--output-dir",
            required=name not in QUERIES,
            help="the folder to store tables in",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="how to sort printed rows",
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query or job in the session configured by ``spark-submit``, or in a local session."""
    options = vars(build_parser().parse_args(argv))
    name, num_rows, sort_columns = (
        options.pop(option) for option in ("name", "show", "order_by")
    )
    spark = SparkSession.builder.appName(f"tillroll {name}").getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    # Jobs write their own tables; query results are written here if --output-dir is set.
    result_dir = options.pop("output_dir") if name in QUERIES else None
    result = PLANS[name](spark, **options)
    if result_dir:
        result = Table(spark, f"{result_dir}/{name}").replace(result)
    if sort_columns:
        result = result.orderBy(*map(asc_nulls_last, sort_columns))
    if num_rows:
        result.show(num_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=(
            _make_rules_parser(parameter.default)
            if is_dataclass(annotation)
            else _ARG_PARSERS.get(annotation, str)
        ),
        nargs="+" if Sequence[str] in (annotation, *get_args(annotation)) else None,
        choices=get_args(annotation) if get_origin(annotation) is Literal else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _make_rules_parser(defaults: object) -> Callable[[str], object]:
    """Return a parser that applies JSON field overrides to the ``defaults`` rules dataclass."""

    def rules(text: str) -> object:
        return replace(defaults, **json.loads(text, parse_float=Decimal))

    return rules
