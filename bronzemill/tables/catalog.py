"""Catalog registration for bronze tables, with atomic blue-green switching between versions.

Each catalog name is a view over one of two external tables, ``<name>__a`` and ``<name>__b``, which have
one partition per data folder. A commit syncs the inactive table and then repoints the view, so readers
see either the old or the new version even if the job fails partway. This module never copies or deletes
data, and the view is read-only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import (
    quote_identifier,
    quote_identifiers,
    sql_literal,
)
from bronzemill.tables.files import WRITE_COLUMNS, FileSet, parse_partition_values

# Table properties that record a catalog entry's owning bronze table and synced version.
_OWNER_PROPERTY = "bronzemill.table"
_VERSION_PROPERTY = "bronzemill.version"
_BLUE_GREEN_SUFFIXES = ("__a", "__b")
_PARTITIONS_PER_STATEMENT = 500


def require_available_name(name: str, file_set: FileSet) -> None:
    """Raise if ``name`` is invalid or used by another table; replacing a managed table would delete its data."""
    for entry in (name, *(name + suffix for suffix in _BLUE_GREEN_SUFFIXES)):
        properties = _get_table_properties(file_set.spark, entry)
        if properties is not None and properties.get(_OWNER_PROPERTY) != _owner_id(
            file_set
        ):
            raise ConfigurationError(
                f"the catalog name {entry} belongs to another table"
            )


def get_backing_table(spark: SparkSession, name: str) -> str | None:
    """Return the external table currently backing the view ``name``, or None if the view does not exist."""
    if not spark.catalog.tableExists(_quote_table_name(name)):
        return None
    view_ddl = spark.sql(f"SHOW CREATE TABLE {_quote_table_name(name)}").collect()[0][0]
    return name + next(
        suffix
        for suffix in _BLUE_GREEN_SUFFIXES
        if view_ddl.rstrip("`\n ").endswith(suffix)
    )


def publish_view(
    name: str, file_set: FileSet, version: int, get_file_set: Callable[[int], FileSet]
) -> None:
    """Make ``database.table`` show ``data``.

    ``data_of`` gives an earlier version's folders, so that only changed partitions are added and dropped.
    """
    spark = file_set.spark
    active_table = get_backing_table(file_set.spark, name)
    inactive_table = next(
        name + suffix
        for suffix in _BLUE_GREEN_SUFFIXES
        if name + suffix != active_table
    )
    _sync_external_table(inactive_table, file_set, version, get_file_set)
    query = f"SELECT {', '.join(quote_identifiers(file_set.schema.names))} FROM {_quote_table_name(inactive_table)}"
    if active_table:
        spark.sql(f"ALTER VIEW {_quote_table_name(name)} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {_quote_table_name(name)} {_owner_properties_clause(file_set)} AS {query}"
        )


def _sync_external_table(
    name: str, file_set: FileSet, version: int, get_file_set: Callable[[int], FileSet]
) -> None:
    """Sync the external table's partitions with ``file_set``.

    The version property is unset during the update, so a partially updated table is recreated on the next sync.
    """
    spark = file_set.spark
    table = _quote_table_name(name)
    synced_version = int(
        (_get_table_properties(spark, name) or {}).get(_VERSION_PROPERTY, 0)
    )
    synced_files = (
        get_file_set(synced_version) if 0 < synced_version < version else None
    )
    if synced_files and synced_files.has_shape_of(file_set):
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{_VERSION_PROPERTY}')")
    else:
        _create_external_table(name, file_set)
        synced_files = file_set.only(())

    def partition_spec(folder: str) -> str:
        pairs = zip(
            quote_identifiers([*WRITE_COLUMNS, *file_set.partition_columns]),
            map(sql_literal, parse_partition_values(folder)),
        )
        return f"PARTITION ({', '.join(map(' = '.join, pairs))})"

    for folders in _batch_folders(file_set.folders - synced_files.folders):
        clauses = (
            f"{partition_spec(folder)} LOCATION {sql_literal(file_set.location(folder))}"
            for folder in folders
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
    for folders in _batch_folders(synced_files.folders - file_set.folders):
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(map(partition_spec, folders))}")
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"
    )


def _create_external_table(name: str, file_set: FileSet) -> None:
    spark = file_set.spark
    table = _quote_table_name(name)
    columns_ddl = ", ".join(
        [file_set.schema.toDDL(), *(f"{column} STRING" for column in WRITE_COLUMNS)]
    )
    partition_columns = ", ".join(
        quote_identifiers([*file_set.partition_columns, *WRITE_COLUMNS])
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name.partition('.')[0])}"
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns_ddl}) USING {file_set.format} PARTITIONED BY ({partition_columns})"
        f" LOCATION {sql_literal(file_set.data_dir)} {_owner_properties_clause(file_set)}"
    )


def _batch_folders(folders: Iterable[str]) -> list[list[str]]:
    sorted_folders = sorted(folders)
    batch_size = _PARTITIONS_PER_STATEMENT
    return [
        sorted_folders[start : start + batch_size]
        for start in range(0, len(sorted_folders), batch_size)
    ]


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str] | None:
    table = _quote_table_name(name)
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def _owner_id(file_set: FileSet) -> str:
    return hashlib.sha256(file_set.data_dir.encode()).hexdigest()


def _owner_properties_clause(file_set: FileSet) -> str:
    return f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_owner_id(file_set)}')"


def _quote_table_name(name: str) -> str:
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ConfigurationError(
            f"{name!r} is not database.table in letters, digits and underscores"
        )
    return ".".join(map(quote_identifier, name.split(".")))
