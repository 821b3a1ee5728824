"""Command-line interface with one subcommand per registered query, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from caseflow.jobs.corrections import create_current_fields_view
from caseflow.plans import get_all_queries
from caseflow.session import build_session
from caseflow.sources.tables import INPUT_TABLES
from caseflow.sources.warehouse import Warehouse

_SHARED_OPTIONS = {
    "every": 'keep running, with a batch at this interval, such as "1 minute"; else work off what is there and stop',
    "threshold": "the confidence that separates what passes from what needs a look",
    "model": "module:function of a document model that reads images and PDFs",
    "tier": "the model's quota: standard, advanced or unmetered",
    "bucket": "the address by which messages name the warehouse's tree of files",
    "retrain": "fit and save a new model; else use the one that the warehouse has",
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def sql(
    spark: SparkSession,
    source: Warehouse,
    statement: str,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over the input tables and current_fields, binding values to its :named parameters."""
    for table in INPUT_TABLES:
        source.create_view(table)
    create_current_fields_view(source)
    return spark.sql(statement, values)


def _argparse_type_kwargs(annotation) -> dict:
    """Return the argparse keyword arguments for parsing a value of the annotated type."""
    origin = get_origin(annotation)
    if origin is UnionType:
        return _argparse_type_kwargs(
            next(arg for arg in get_args(annotation) if arg is not NoneType)
        )
    if origin in (Sequence, Collection):
        return {**_argparse_type_kwargs(get_args(annotation)[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {
        "type": {date: date.fromisoformat, datetime: instant}.get(
            annotation, annotation
        )
    }


def _argparse_default_kwargs(param: inspect.Parameter) -> dict:
    """Return the argparse keyword arguments for an omitted option. ``now`` and ``today`` use the current UTC time."""
    now = datetime.now(timezone.utc)
    if param.name in ("now", "today"):
        return {
            "default": now if param.name == "now" else now.date(),
            "help": "default: the present, in UTC",
        }
    if param.default is param.empty or param.name in ("day", "instant", "test_from"):
        return {"required": True}
    return {
        "default": param.default,
        "help": f"{_SHARED_OPTIONS.get(param.name, '')} (default: %(default)s)",
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each registered query and one for SQL."""
    parser = argparse.ArgumentParser(
        prog="caseflow", description="Run a loan-intake job or report on Spark."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in sorted({**get_all_queries(), "sql": sql}.items()):
        description = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--tables", required=True, help="folder of <table>.parquet; never written"
        )
        command.add_argument(
            "--warehouse",
            help="folder for everything that jobs store (default: a new one)",
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: print the first rows)",
        )
        for param in list(inspect.signature(query, eval_str=True).parameters.values())[
            2:
        ]:
            flag = f"--{param.name.replace('_', '-')}"
            command.add_argument(
                flag,
                **_argparse_default_kwargs(param),
                **_argparse_type_kwargs(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print its result or write it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    query, tables, location, output = (
        options.pop(name) for name in ("query", "tables", "warehouse", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    spark = build_session()
    warehouse = Warehouse(spark, location, base=tables)
    result = query(spark, warehouse, **options)
    if not location and warehouse.folder.exists():
        logging.getLogger(__name__).info(
            "Stored in the new warehouse %s", warehouse.folder.path
        )
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
