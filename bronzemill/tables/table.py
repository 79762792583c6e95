"""Versioned bronze tables: folders of data files, plus a small manifest per commit listing the active ones.

Spark cannot overwrite files it is reading, and a plain overwrite that fails partway corrupts
the table. Jobs therefore only add files and then publish the next manifest, which makes every
change atomic. Each table should have one writer at a time.

The data of all versions is stored in a hidden folder that file readers skip, so reading the
table path directly cannot return outdated rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bronzemill import storage
from bronzemill.errors import (
    ConcurrentCommit,
    ConfigurationError,
    SchemaMismatch,
    TableNotFound,
)
from bronzemill.functions.timestamps import YEAR_MONTH
from bronzemill.operators.schema import require_same_schema, to_storage_type
from bronzemill.tables import catalog
from bronzemill.tables.files import PendingWrite, FileSet
from bronzemill.tables.layout import Layout
from bronzemill.tables.mirror import update_mirror

LAYER = "bronze"


@dataclass(frozen=True)
class Version:
    """Snapshot of the table as of one commit.

    ``progress`` holds each resumable writer's last completed step. It is committed atomically
    with that step's rows, which makes retries idempotent. ``notes`` holds the metrics of this
    commit only. Versions before ``first_kept`` have expired.
    """

    data: FileSet
    layout: Layout
    number: int = 0
    first_kept: int = 1
    operation: str = ""
    committed_at: str = ""
    catalog_name: str | None = None
    progress: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return self.data.schema

    @property
    def source_schema(self) -> StructType | None:
        """The read schema for a schemaless source, or None if the layout depends on a dropped column."""
        if self.layout.month_of and self.layout.month_of not in self.schema.names:
            return None
        derived_columns = YEAR_MONTH if self.layout.month_of else ()
        return StructType(
            [column for column in self.schema if column.name not in derived_columns]
        )

    def read(self) -> DataFrame:
        return self.data.read()

    def write(self, rows: DataFrame) -> FileSet:
        """Apply this version's layout and schema to ``rows`` and write them without committing."""
        prepared_df = self.layout.apply(rows)
        require_same_schema(
            self.schema, prepared_df.schema, "an append cannot change columns"
        )
        return PendingWrite(self.data).write(prepared_df.to(self.schema))

    def with_data(self, data: FileSet) -> Version:
        return replace(self, data=data)

    def with_progress(self, writer: str, step: Any) -> Version:
        return replace(self, progress={**self.progress, writer: step})


class BronzeTable:
    """Handle to the table at ``path``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.mirror_path = storage.join_path(self.path, "current")
        self._data_dir = storage.join_path(self.path, "_data")
        self._versions_dir = storage.join_path(self.path, "_versions")

    @classmethod
    def under(cls, spark: SparkSession, root: str, name: str) -> BronzeTable:
        """Return the table at ``<root>/bronze/<name>``."""
        if not name or "/" in name or name in (".", ".."):
            raise ConfigurationError(f"{name!r} is not a table name")
        return cls(spark, storage.join_path(root, LAYER, name))

    def latest(self) -> Version | None:
        """Return the current version, or None before the first commit."""
        manifest_name = storage.find_last_matching_name(
            self.spark, self._versions_dir, "*.json"
        )
        return (
            self._load(int(manifest_name.removesuffix(".json")))
            if manifest_name
            else None
        )

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the current one. Version numbers start at 1."""
        current = self.latest()
        if current is None:
            raise TableNotFound(f"no table at {self.path}")
        if number is not None and 0 < number < current.first_kept:
            raise TableNotFound(
                f"version {number} of {self.path} was given up in an erasure"
            )
        return current if number is None else self._load(number)

    def versions(self) -> list[Version]:
        """Return all retained versions, oldest first."""
        current = self.version()
        return [
            self._load(number)
            for number in range(current.first_kept, current.number + 1)
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version. Later commits do not affect it."""
        return self.version(version).read()

    def blank(self, template_df: DataFrame, layout: Layout = Layout()) -> Version:
        """Return an empty initial version with the schema of ``template_df`` after applying ``layout``."""
        schema = to_storage_type(layout.apply(template_df).schema)
        return Version(self._no_data(schema, layout), layout)

    def open(self, template_df: DataFrame, layout: Layout | None = None) -> Version:
        """Return the current version, or an empty one if the table does not exist yet.

        An existing table keeps its layout; requesting a different one raises ``ConfigurationError``.
        """
        current = self.latest()
        if current and layout and layout != current.layout:
            raise ConfigurationError(f"{self.path} has {current.layout}, not {layout}")
        return current or self.blank(template_df, layout or Layout())

    def replacement(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        *,
        catalog_name: str | None = None,
        overwrite_schema: bool = False,
        num_files: int | None = None,
    ) -> Version:
        """Stage ``rows`` as a full overwrite of the table, without committing.

        Schema or partitioning changes are rejected unless ``overwrite_schema`` is set.
        ``catalog_name`` registers the table as ``database.table`` on commit.
        """
        new_version = self.blank(rows, layout)
        current = self.latest()
        if current and current.data.format != new_version.data.format:
            raise ConfigurationError(
                f"{self.path} is stored as {current.data.format}; load a new table instead"
            )
        if current and not overwrite_schema:
            _require_same_structure(current.data, new_version.data)
        if current:
            data = new_version.data if overwrite_schema else current.data
            new_version = replace(current, data=data, layout=layout, progress={})
        if catalog_name:
            catalog.require_available_name(catalog_name, new_version.data)
        written_files = PendingWrite(new_version.data).write(
            layout.apply(rows).to(new_version.schema), num_files
        )
        return replace(
            new_version,
            data=written_files,
            catalog_name=catalog_name or new_version.catalog_name,
        )

    def overwrite(
        self, rows: DataFrame, layout: Layout = Layout(), **options: Any
    ) -> Version:
        """Replace all rows atomically. ``options`` are passed to ``replacement``."""
        return self.commit(self.replacement(rows, layout, **options), "overwrite")

    def append(self, rows: DataFrame, base: Version | None = None) -> Version:
        """Append rows matching the table schema to ``base``, by default the current version."""
        base = base or self.open(rows)
        return self.commit(base.with_data(base.data.plus(base.write(rows))), "append")

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by committing a new version that reuses its files."""
        current = self.version()
        preserved_fields = {
            name: getattr(current, name)
            for name in ("number", "first_kept", "catalog_name")
        }
        restored_version = replace(self.version(number), **preserved_fields)
        return self.commit(restored_version, "restore", restored_version=number)

    def register(self, catalog_name: str) -> Version:
        """Make the table readable as ``database.table``; every later commit updates that entry."""
        return self.commit(
            replace(self.version(), catalog_name=catalog_name), "register"
        )

    def commit(self, pending_version: Version, operation: str, **notes: Any) -> Version:
        """Publish ``pending_version``, a modified copy of version n, as version n + 1."""
        if pending_version.catalog_name:
            catalog.require_available_name(
                pending_version.catalog_name, pending_version.data
            )
        version = replace(
            pending_version,
            number=pending_version.number + 1,
            operation=operation,
            committed_at=datetime.now(timezone.utc).isoformat(),
            notes=notes,
        )
        try:
            storage.write_text_atomic(
                self.spark, self._record_path(version.number), _to_json(version)
            )
        except FileExistsError:
            raise ConcurrentCommit(
                f"{self.path} already has a version {version.number}"
            ) from None
        if version.catalog_name:
            catalog.publish_view(
                version.catalog_name, version.data, version.number, self._data_of
            )
        if version.layout.mirror or storage.exists(self.spark, self.mirror_path):
            update_mirror(self.mirror_path, version.data, version.number, self._data_of)
        return version

    def _no_data(self, schema: StructType, layout: Layout) -> FileSet:
        return FileSet(
            self.spark,
            self._data_dir,
            schema,
            layout.partition_columns,
            layout.table_format,
        )

    def _data_of(self, number: int) -> FileSet:
        return self._load(number).data

    def _record_path(self, number: int) -> str:
        return storage.join_path(self._versions_dir, f"{number:010d}.json")

    def _load(self, number: int) -> Version:
        try:
            manifest = json.loads(
                storage.read_text(self.spark, self._record_path(number))
            )
        except FileNotFoundError:
            raise TableNotFound(f"{self.path} has no version {number}") from None
        layout = Layout(**manifest.pop("layout"))
        file_set_fields = {
            name: frozenset(manifest.pop(name)) for name in ("folders", "whole_writes")
        }
        data = replace(
            self._no_data(StructType.fromJson(manifest.pop("schema")), layout),
            **file_set_fields,
        )
        return Version(data, layout, number, **manifest)


def _to_json(version: Version) -> str:
    manifest = {
        "first_kept": version.first_kept,
        "operation": version.operation,
        "committed_at": version.committed_at,
        "notes": version.notes,
        "progress": version.progress,
        "catalog_name": version.catalog_name,
        "layout": asdict(version.layout),
        "schema": version.schema.jsonValue(),
        "folders": sorted(version.data.folders),
        "whole_writes": sorted(version.data.whole_writes),
    }
    return json.dumps(manifest, indent=1)


def _require_same_structure(current_files: FileSet, new_files: FileSet) -> None:
    hint = "ask for overwrite_schema to replace the table's"
    require_same_schema(current_files.schema, new_files.schema, hint)
    if current_files.partition_columns != new_files.partition_columns:
        change = f"{list(current_files.partition_columns)} would become {list(new_files.partition_columns)}"
        raise SchemaMismatch({"partitioning": change}, hint)
