"""The command line, for schedulers and spark-submit. Each command is one of the library's jobs.

An address, user or password of the form ``env:NAME`` is read from that environment variable,
which keeps it out of process lists and scheduler logs.
"""

from __future__ import annotations

import json
import logging
import os
import traceback
from argparse import SUPPRESS, Action, ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession

from bronzemill.errors import ConfigurationError, IngestionError
from bronzemill.plans.daily import run_loads
from bronzemill.plans.erasure import erase
from bronzemill.plans.flat_tables import load_flat_tables
from bronzemill.plans.full_load import load_collection, load_relational_table
from bronzemill.plans.incremental import incremental_append, incremental_load
from bronzemill.plans.periods import backfill_months, repair_months
from bronzemill.plans.reporting import log
from bronzemill.plans.snapshots import merge_snapshot
from bronzemill.session import build_session
from bronzemill.sources.base import redact
from bronzemill.sources.collections import Collection
from bronzemill.sources.relational import RelationalTable
from bronzemill.storage import read_text
from bronzemill.tables.layout import TABLE_FORMATS, Layout
from bronzemill.tables.maintenance import compact, unused_files
from bronzemill.tables.sql import run_sql
from bronzemill.tables.table import BronzeTable

_CREDENTIAL_OPTIONS = ("address", "user", "password")
_ENV_PREFIX = "env:"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job failed or was rejected."""
    options = vars(_build_parser().parse_args(argv))
    command_name = options.pop("command")
    job = options.pop("job")
    spark_conf = options.pop("conf", {})
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options = _resolve_secrets(options)
        job(spark or build_session(f"bronzemill {command_name}", spark_conf), **options)
    except Exception as exc:
        message = (
            str(exc) if isinstance(exc, IngestionError) else traceback.format_exc()
        )
        log.error(
            "%s failed: %s", command_name, redact(message, options.get("password"))
        )
        return 1
    return 0


def _resolve_secrets(options: Mapping[str, Any]) -> dict[str, Any]:
    resolved = dict(options)
    for name in _CREDENTIAL_OPTIONS:
        if str(resolved.get(name)).startswith(_ENV_PREFIX):
            env_var = resolved[name].removeprefix(_ENV_PREFIX)
            if env_var not in os.environ:
                raise ConfigurationError(
                    f"the environment variable {env_var} is not set"
                )
            resolved[name] = os.environ[env_var]
    return resolved


def _make_table_command(job: Callable[..., object]) -> Callable[..., object]:
    """Build a command handler for a job whose first argument is a bronze table."""
    return lambda spark, path, **options: job(BronzeTable(spark, path), **options)


def _make_source_command(job: Callable[..., object]) -> Callable[..., object]:
    """Build a command handler for a job whose first arguments are a source and a bronze table."""

    def run(spark: SparkSession, path: str, **options: Any) -> object:
        is_collection = "collection" in options and "format" in options
        if is_collection == ("table" in options):
            raise ConfigurationError(
                "name either a --table, or a --collection and its --format"
            )
        if is_collection:
            source = Collection(
                **{"database": None, **_pop_dataclass_fields(options, Collection)}
            )
        else:
            source = RelationalTable(**_pop_dataclass_fields(options, RelationalTable))
        if layout_options := _pop_dataclass_fields(options, Layout):
            options["layout"] = Layout(**layout_options)
        return job(source, BronzeTable(spark, path), **options)

    return run


def _pop_dataclass_fields(
    options: dict[str, Any], dataclass_type: type
) -> dict[str, Any]:
    return {
        field.name: options.pop(field.name)
        for field in fields(dataclass_type)
        if field.name in options
    }


def _run_daily_loads(
    spark: SparkSession, loads: str, root: str, **options: Any
) -> None:
    load_configs = [
        _resolve_secrets(config) for config in json.loads(read_text(spark, loads))
    ]
    failed_sources = [
        load.source_name
        for load in run_loads(spark, load_configs, root, **options)
        if not load.report
    ]
    if failed_sources:
        raise IngestionError(f"{', '.join(failed_sources)} could not be loaded")


def _run_sql_command(
    spark: SparkSession, statement: str, rows: int = 20, output: str = "", **tables: Any
) -> None:
    result_df = run_sql(spark, statement, **tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(rows, truncate=False)


def _print_history(table: BronzeTable) -> None:
    for version in table.versions():
        print(
            version.number,
            version.committed_at,
            version.operation,
            json.dumps(version.notes),
        )


def _export_unused_files(table: BronzeTable, keep_versions: int, output: str) -> None:
    unused_files(table, keep_versions).write.csv(output, header=True)


def _run_erasure(table: BronzeTable, id_column: str, ids: str) -> None:
    n_remaining = erase(table, id_column, table.spark.read.text(ids)).n_left
    if n_remaining:
        raise IngestionError(
            f"the rows are gone from the table, but unused files still hold {n_remaining} of them"
        )


def _run_flatten(table: BronzeTable, **options: Any) -> None:
    load_flat_tables(table.read(), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("bronzemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], summary: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=SUPPRESS
        )
        subparser.add_argument(
            "--conf", action=_KeyValueAction, metavar="KEY=VALUE", help="Spark setting"
        )
        subparser.set_defaults(job=job)
        return subparser

    _add_full_load_commands(add_command)
    _add_update_commands(add_command)
    _add_maintenance_commands(add_command)
    return parser


def _add_full_load_commands(add_command: Callable[..., ArgumentParser]) -> None:
    table = add_command(
        "load-table",
        load_relational_table,
        "replace a bronze table with a relational table",
    )
    _add_connection_arguments(table, "JDBC URL, or the folder of a Parquet dump")
    _add_table_arguments(table, required=True)
    table.add_argument("--partition-by", nargs="+", metavar="COLUMN")

    collection = add_command(
        "load-collection", load_collection, "replace a bronze table with a collection"
    )
    _add_connection_arguments(
        collection, "connection string, or the folder of an export"
    )
    _add_collection_arguments(collection, required=True)
    collection.add_argument(
        "--schema", metavar="DDL", help="columns to take instead of inferring them"
    )
    collection.add_argument(
        "--keep-whole",
        nargs="+",
        metavar="FIELD",
        help="store as variant, without inference",
    )
    collection.add_argument(
        "--month-of", metavar="FIELD", help="partition by this time's year and month"
    )

    daily = add_command(
        "daily", _run_daily_loads, "run a list of full loads, retrying those that fail"
    )
    daily.add_argument(
        "--loads", required=True, metavar="FILE", help="JSON list of loads"
    )
    daily.add_argument("--retries", type=int)
    daily.add_argument(
        "--retry-wait", type=_parse_duration, metavar="TIME", help="such as 30s or 4m"
    )
    daily.add_argument("--max-at-once", type=int)

    for subparser in (table, collection, daily):
        subparser.add_argument(
            "--root", required=True, help="tables are stored at ROOT/bronze/NAME"
        )
    for subparser in (table, collection):
        subparser.add_argument(
            "--name", help="the bronze table's name, if not the source's"
        )
        subparser.add_argument("--drop-columns", nargs="+", metavar="COLUMN")
        subparser.add_argument(
            "--register",
            action=BooleanOptionalAction,
            help="keep bronze.NAME in the catalog",
        )
        subparser.add_argument(
            "--overwrite-schema", action="store_true", help="accept changed columns"
        )
        subparser.add_argument("--num-files", type=int)
        _add_storage_arguments(subparser)


def _add_update_commands(add_command: Callable[..., ArgumentParser]) -> None:
    upsert = add_command(
        "upsert",
        _make_source_command(incremental_load),
        "upsert the rows from the watermark on",
    )
    append = add_command(
        "append",
        _make_source_command(incremental_append),
        "add the new rows of a log without a key",
    )
    merge = add_command(
        "merge", _make_source_command(merge_snapshot), "upsert a whole source"
    )
    backfill = add_command(
        "backfill", _make_source_command(backfill_months), "reload a range of months"
    )
    repair = add_command(
        "repair",
        _make_source_command(repair_months),
        "reload the months that differ from the source",
    )

    for subparser in (upsert, append, merge, backfill, repair):
        subparser.add_argument("--path", required=True, help="the bronze table")
        _add_connection_arguments(subparser, "JDBC URL, connection string or folder")
        _add_table_arguments(subparser, required=False)
        _add_collection_arguments(subparser, required=False)
    for subparser in (upsert, merge, backfill, repair):
        subparser.add_argument("--keys", required=True, nargs="+", metavar="COLUMN")
    for subparser in (upsert, append):
        subparser.add_argument("--watermark-column", required=True, metavar="COLUMN")
        subparser.add_argument(
            "--lookback", type=_parse_duration, metavar="TIME", help="such as 12h or 7d"
        )
    for subparser in (upsert, merge):
        subparser.add_argument(
            "--newest-by", nargs="+", metavar="COLUMN", help="order of a key's versions"
        )
        subparser.add_argument(
            "--evolve-schema", action="store_true", help="add and widen columns"
        )
        subparser.add_argument("--num-files", type=int)
    upsert.add_argument(
        "--strict", dest="inclusive", action="store_false", help="skip rows on the mark"
    )
    upsert.add_argument(
        "--read-at",
        type=_parse_timestamp,
        metavar="TIME",
        help="'now' or ISO; caps the next mark",
    )
    layout_group = upsert.add_argument_group(
        "the layout of a table that this run creates"
    )
    layout_group.add_argument("--month-of", metavar="COLUMN")
    layout_group.add_argument("--partition-by", nargs="+", metavar="COLUMN")
    layout_group.add_argument(
        "--drop-columns", dest="drop", nargs="+", metavar="COLUMN"
    )
    _add_storage_arguments(layout_group)
    backfill.add_argument(
        "--first", required=True, type=_parse_month, metavar="YYYY-MM"
    )
    backfill.add_argument("--last", required=True, type=_parse_month, metavar="YYYY-MM")


def _add_maintenance_commands(add_command: Callable[..., ArgumentParser]) -> None:
    sql = add_command("sql", _run_sql_command, "run a query over bronze tables")
    sql.add_argument("statement")
    sql.add_argument(
        "--path-table",
        dest="paths",
        action=_KeyValueAction,
        metavar="NAME=PATH",
        help="a table to read as NAME",
    )
    sql.add_argument("--rows", type=int, help="rows to show")
    sql.add_argument(
        "--output", metavar="FOLDER", help="write the whole result as Parquet instead"
    )

    history = add_command(
        "history", _make_table_command(_print_history), "list a table's commits"
    )
    restore = add_command(
        "restore",
        _make_table_command(BronzeTable.restore),
        "make an earlier version current",
    )
    restore.add_argument("--version", dest="number", required=True, type=int)
    register = add_command(
        "register",
        _make_table_command(BronzeTable.register),
        "give a table a catalog name",
    )
    register.add_argument("--catalog-name", required=True, metavar="DATABASE.TABLE")
    compaction = add_command(
        "compact", _make_table_command(compact), "rewrite small files as large ones"
    )
    compaction.add_argument("--max-rows-per-file", required=True, type=int)
    unused = add_command(
        "unused-files",
        _make_table_command(_export_unused_files),
        "list the files no recent version needs",
    )
    unused.add_argument("--keep-versions", required=True, type=int)
    unused.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where to write the list as CSV",
    )
    erasure = add_command(
        "erase",
        _make_table_command(_run_erasure),
        "remove the rows of listed ids and give up earlier versions",
    )
    erasure.add_argument("--id-column", required=True, metavar="COLUMN")
    erasure.add_argument(
        "--ids", required=True, metavar="FILE", help="text with one id per line"
    )
    flatten = add_command(
        "flatten",
        _make_table_command(_run_flatten),
        "store a nested table as flat ones, one for each list",
    )
    flatten.add_argument("--keys", required=True, nargs="+", metavar="COLUMN")
    flatten.add_argument("--root", required=True)
    flatten.add_argument(
        "--name", required=True, help="tables are stored at ROOT/bronze/NAME_PART"
    )

    for subparser in (history, restore, register, compaction, unused, erasure, flatten):
        subparser.add_argument("--path", required=True, help="the bronze table")


def _add_storage_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--table-format", choices=TABLE_FORMATS)
    parser.add_argument(
        "--mirror",
        action="store_true",
        help="keep a plain copy in the table's folder 'current'",
    )


def _add_connection_arguments(parser: ArgumentParser, address_help: str) -> None:
    parser.add_argument("--address", required=True, help=address_help)
    parser.add_argument(
        "--option",
        dest="options",
        action=_KeyValueAction,
        metavar="KEY=VALUE",
        help="option of Spark's reader",
    )


def _add_table_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--table", required=required, help="the relational source table"
    )
    parser.add_argument("--user")
    parser.add_argument("--password", metavar="env:NAME")
    parser.add_argument(
        "--split-column", help="numeric column whose ranges are read side by side"
    )
    parser.add_argument("--num-ranges", type=int)


def _add_collection_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument("--collection", required=required)
    parser.add_argument(
        "--format", required=required, help="mongodb, jsonl, parquet and others"
    )
    parser.add_argument("--database")


class _KeyValueAction(Action):
    """Collect repeated ``KEY=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, text, option_string=None):
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes {self.metavar}")
        setattr(namespace, self.dest, {**getattr(namespace, self.dest, {}), key: value})


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def _parse_duration(text: str) -> timedelta:
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units:
        raise ValueError(text)
    return timedelta(**{units[text[-1]]: float(text[:-1])})
