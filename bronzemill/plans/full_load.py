"""Full loads: read an entire source and overwrite a bronze table with it.

Readers see the previous version until the new one is committed, so a failed load is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bronzemill.operators.documents import DocumentSchema
from bronzemill.operators.profile import sample_lines
from bronzemill.plans.reporting import log_read_summary
from bronzemill.sources.base import Source, extract
from bronzemill.sources.collections import Collection
from bronzemill.sources.relational import RelationalTable
from bronzemill.tables.layout import Layout
from bronzemill.tables.table import LAYER, BronzeTable, Version


@dataclass(frozen=True)
class LoadReport:
    """Result of a full load: the committed version, sample rows as JSON, and the skipped line count."""

    table: BronzeTable
    version: Version
    sample: Sequence[str]
    n_left_out: int


def full_load(
    source: Source | DataFrame,
    table: BronzeTable,
    layout: Layout = Layout(),
    *,
    catalog_name: str | None = None,
    overwrite_schema: bool = False,
    num_files: int | None = None,
) -> LoadReport:
    """Overwrite the table with the source rows.

    The report's sample is taken from the written files, so the source is read only once.
    """
    extracted = extract(table.spark, source)
    version = table.overwrite(
        extracted.rows,
        layout,
        catalog_name=catalog_name,
        overwrite_schema=overwrite_schema,
        num_files=num_files,
    )
    report = LoadReport(
        table, version, sample_lines(version.read()), extracted.count_left_out()
    )
    log_read_summary(
        f"{table.path} (version {version.number})",
        version.schema,
        report.sample,
        report.n_left_out,
    )
    return report


def load_relational_table(
    spark: SparkSession,
    *,
    address: str,
    table: str,
    root: str,
    user: str | None = None,
    password: str | None = None,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    drop_columns: Sequence[str] = (),
    table_format: str = "parquet",
    mirror: bool = False,
    register: bool | str = False,
    overwrite_schema: bool = False,
    num_files: int | None = None,
    **reading: Any,
) -> LoadReport:
    """Load a relational table into ``<root>/bronze/<name>``. ``name`` defaults to the source table name.

    ``register`` also registers it in the catalog, as ``bronze.<name>`` or under the given name.
    ``reading`` holds extra ``RelationalTable`` options, such as ``split_column``, whose partition
    bounds are balanced using the data distribution of the previous load.
    """
    name = name or table
    source = RelationalTable(address, table, user, password, **reading)
    target = BronzeTable.under(spark, root, name)
    previous_version = target.latest() if source.split_column else None
    return full_load(
        source.balanced_for(previous_version.read()) if previous_version else source,
        target,
        Layout(
            partition_by=partition_by,
            drop=drop_columns,
            table_format=table_format,
            mirror=mirror,
        ),
        catalog_name=_resolve_catalog_name(name, register),
        overwrite_schema=overwrite_schema,
        num_files=num_files,
    )


def load_collection(
    spark: SparkSession,
    *,
    format: str,
    address: str,
    collection: str,
    root: str,
    database: str | None = None,
    name: str | None = None,
    schema: DocumentSchema | StructType | str | None = None,
    month_of: str | None = None,
    drop_columns: Sequence[str] = (),
    table_format: str = "parquet",
    mirror: bool = False,
    register: bool | str = True,
    overwrite_schema: bool = False,
    num_files: int | None = None,
    **reading: Any,
) -> LoadReport:
    """Load a collection as the catalog table ``bronze.<name>`` at ``<root>/bronze/<name>``.

    ``name`` defaults to the collection name. Set ``register`` to a custom catalog name, or to
    ``False`` to skip registration. ``month_of`` partitions by the year and month of that timestamp
    field. ``reading`` holds extra ``Collection`` options.
    """
    name = name or collection
    if isinstance(schema, (StructType, str)):
        schema = DocumentSchema(schema)
    return full_load(
        Collection(format, address, database, collection, schema, **reading),
        BronzeTable.under(spark, root, name),
        Layout(
            month_of=month_of,
            drop=drop_columns,
            table_format=table_format,
            mirror=mirror,
        ),
        catalog_name=_resolve_catalog_name(name, register),
        overwrite_schema=overwrite_schema,
        num_files=num_files,
    )


def _resolve_catalog_name(name: str, register: bool | str) -> str | None:
    return f"{LAYER}.{name}" if register is True else register or None
