"""Read-only SQL access to bronze tables for analysts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import quote_identifier
from bronzemill.tables.table import BronzeTable

_CATALOG_STATEMENT_PATTERN = re.compile(r"\s*(?:SHOW|DESC|DESCRIBE)\s", re.IGNORECASE)
_EXPLAIN_PATTERN = re.compile(
    r"(?:\s*EXPLAIN\s+(?:(?:EXTENDED|FORMATTED|COST|CODEGEN)\s+)?)?", re.IGNORECASE
)
_TRAILING_SEMICOLON_PATTERN = re.compile(r";[;\s]*(?:--[^\n'\"]*\s*)*\Z")


def run_sql(
    spark: SparkSession,
    statement: str,
    paths: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query, or an EXPLAIN, SHOW or DESCRIBE statement.

    Queries can reference registered tables by catalog name and the tables in ``paths`` by their keys.
    ``parameters`` binds ``:name`` markers. All other statements are rejected, because a write would
    modify committed files and leave no version to roll back to.
    """
    sql_args = dict(parameters or {})
    if _CATALOG_STATEMENT_PATTERN.match(statement):
        return spark.sql(statement, sql_args)

    explain_prefix = _EXPLAIN_PATTERN.match(statement)[0]
    query = _TRAILING_SEMICOLON_PATTERN.sub("", statement.removeprefix(explain_prefix))
    with ExitStack() as cleanup_stack:
        ctes = []
        for name, path in (paths or {}).items():
            view_name = f"table_{uuid.uuid4().hex}"
            BronzeTable(spark, path).read().createTempView(view_name)
            cleanup_stack.callback(spark.catalog.dropTempView, view_name)
            ctes.append(f"{quote_identifier(name)} AS (TABLE {view_name})")
        with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
        try:
            # Spark's grammar only allows a query inside parentheses, so DDL and DML fail to parse.
            return spark.sql(f"{explain_prefix}{with_clause}({query}\n)", sql_args)
        except ParseException as exc:
            raise ConfigurationError(
                f"only valid queries can be run; jobs change the tables. {exc}"
            ) from None
