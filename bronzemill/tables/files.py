"""Read and write a table's data folders.

Each write creates folders named ``bronze_write=<id>/bronze_piece=<n>/<partition>``, each holding the output
of a bounded number of tasks. Folders are immutable, and commits record and replace them as a unit, so jobs
never track individual files. Spark treats ``bronze_write`` and ``bronze_piece`` as extra partition columns,
so a single scan covers any number of writes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import quote_identifiers
from bronzemill.session import get_shuffle_partitions, temporary_setting
from bronzemill.storage import UniqueFolder, escape_glob, join_path, glob_uris
from bronzemill.tables.layout import NULL_PARTITION

FOLDER = "_folder"
FILE_URI_COLUMN = "_file_uri"
ROW_INDEX_COLUMN = "_row_in_file"
WRITE_COLUMNS = ("bronze_write", "bronze_piece")

# In partition paths, Spark formats binary values as text and timestamps in the writer's session time zone.
_UNSUPPORTED_PARTITION_TYPES = (BinaryType, TimestampType)
# With fewer hash buckets, large partitions often collide. Spark coalesces the buckets that stay small.
_MIN_BUCKETS = 256
# The first tasks of a write each get their own piece ID, which limits how much a merge into a small table rewrites.
_SINGLE_TASK_PIECES = 16
_TASKS_PER_PIECE = 64

# Partition values as strings.
Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class FileSet:
    """A set of data folders belonging to one table.

    ``folders`` are URI-encoded paths relative to ``data_dir``. ``whole_writes`` lists the writes
    whose folders are all in the set; each of these is read through a single path.
    """

    spark: SparkSession
    data_dir: str
    schema: StructType
    partition_columns: tuple[str, ...]
    format: str
    folders: frozenset[str] = frozenset()
    whole_writes: frozenset[str] = frozenset()

    def __post_init__(self):
        partition_columns = {name.lower() for name in self.partition_columns}
        for field in self.schema:
            if field.name.lower() in (
                *WRITE_COLUMNS,
                FOLDER,
                FILE_URI_COLUMN,
                ROW_INDEX_COLUMN,
            ):
                raise ConfigurationError(
                    f"the column name {field.name} is reserved; rename or drop it"
                )
            if field.name.lower() in partition_columns and isinstance(
                field.dataType, _UNSUPPORTED_PARTITION_TYPES
            ):
                raise ConfigurationError(
                    f"the values of {field.name} would not survive as folder names"
                )

    def read(self) -> DataFrame:
        return self._scan.select(*quote_identifiers(self.schema.names))

    def read_with_origin(self) -> DataFrame:
        """Read the rows with ``FOLDER`` and ``FILE_URI_COLUMN``, plus ``ROW_INDEX_COLUMN`` for Parquet."""
        metadata = self._scan.metadataColumn("_metadata")
        relative_path = substring_index(metadata["file_path"], "/", -self.depth - 1)
        return self._scan.select(
            *quote_identifiers(self.schema.names),
            substring_index(relative_path, "/", self.depth).alias(FOLDER),
            metadata["file_path"].alias(FILE_URI_COLUMN),
            *(
                [metadata["row_index"].alias(ROW_INDEX_COLUMN)]
                if self.format == "parquet"
                else []
            ),
        )

    @property
    def depth(self) -> int:
        """The number of segments in a data folder's relative path."""
        return len(WRITE_COLUMNS) + len(self.partition_columns)

    @property
    def paths(self) -> list[str]:
        """Spark input paths that cover exactly these folders."""
        partial_write_folders = [
            folder
            for folder in self.folders
            if get_write_name(folder) not in self.whole_writes
        ]
        return [
            escape_glob(self.location(name))
            for name in sorted([*self.whole_writes, *partial_write_folders])
        ]

    @cached_property
    def partitions(self) -> dict[Partition, set[str]]:
        """Folders grouped by partition values."""
        folders_by_partition = defaultdict(set)
        for folder in self.folders:
            folders_by_partition[
                parse_partition_values(folder)[len(WRITE_COLUMNS) :]
            ].add(folder)
        return dict(folders_by_partition)

    def location(self, folder: str) -> str:
        return join_path(self.data_dir, unquote(folder))

    def has_shape_of(self, other: FileSet) -> bool:
        """Return whether ``other`` has the same schema, partition columns and format."""
        return all(
            getattr(self, name) == getattr(other, name)
            for name in ("schema", "partition_columns", "format")
        )

    def with_ids(self, ids: Iterable[int]) -> frozenset[str]:
        """Return the folders whose ``folder_id`` is in ``ids``. An unknown ID raises ``KeyError``."""
        folders_by_id: dict[int, list[str]] = {}
        for folder in self.folders:
            folders_by_id.setdefault(zlib.crc32(folder.encode()), []).append(folder)
        return frozenset(folder for id_ in ids for folder in folders_by_id[id_])

    def only(self, folders: Iterable[str]) -> FileSet:
        return self.without(self.folders.difference(folders))

    def without(self, folders: Iterable[str]) -> FileSet:
        removed = self.folders.intersection(folders)
        if not removed:
            return self
        return replace(
            self,
            folders=self.folders - removed,
            whole_writes=self.whole_writes - set(map(get_write_name, removed)),
        )

    def plus(self, other: FileSet) -> FileSet:
        return replace(
            self,
            folders=self.folders | other.folders,
            whole_writes=self.whole_writes | other.whole_writes,
        )

    @cached_property
    def _scan(self) -> DataFrame:
        schema = StructType(
            [*self.schema, *(StructField(name, StringType()) for name in WRITE_COLUMNS)]
        )
        options = {"basePath": self.data_dir} if self.folders else {}
        return (
            self.spark.read.format(self.format)
            .schema(schema)
            .options(**options)
            .load(self.paths)
        )


class PendingWrite:
    """An uncommitted write, invisible to readers until a commit references its folders."""

    def __init__(self, like: FileSet):
        self._like = like
        self._folder = UniqueFolder(like.spark, like.data_dir, f"{WRITE_COLUMNS[0]}=")

    def written(self) -> FileSet:
        """Return the folders written so far."""
        depth = self._like.depth
        uris = glob_uris(
            self._like.spark, self._folder.path, "/".join(["*=*"] * (depth - 1))
        )
        folders = frozenset("/".join(uri.split("/")[-depth:]) for uri in uris)
        return replace(
            self._like,
            folders=folders,
            whole_writes=frozenset(map(get_write_name, folders)),
        )

    def write(self, df: DataFrame, num_files: int | None = None) -> FileSet:
        """Shuffle ``df`` by the partition columns, then append it to this write.

        Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        ``num_files`` requests that many similarly sized files instead; a partitioned table
        gets an extra file wherever one would cross a partition boundary.
        """
        partition_columns = quote_identifiers(self._like.partition_columns)
        if num_files and partition_columns:
            row_hash = xxhash64(struct(*quote_identifiers(df.columns)).cast("string"))
            df = df.repartitionByRange(num_files, *partition_columns, row_hash)
        elif num_files:
            df = df.repartition(num_files)
        elif partition_columns:
            n_buckets = max(get_shuffle_partitions(df.sparkSession), _MIN_BUCKETS)
            df = df.hint("rebalance", n_buckets, *map(col, partition_columns))
        return self.write_as_is(df)

    def write_as_is(self, df: DataFrame, **options: str | int) -> FileSet:
        """Append ``df`` to this write without a shuffle."""
        template = self._like
        task_id = spark_partition_id()
        shared_piece_id = _SINGLE_TASK_PIECES + floor(task_id / _TASKS_PER_PIECE)
        piece_id = (
            when(task_id < _SINGLE_TASK_PIECES, task_id)
            .otherwise(shared_piece_id)
            .alias(WRITE_COLUMNS[1])
        )
        writer = (
            df.select(*quote_identifiers(template.schema.names), piece_id)
            .write.mode("append")
            .options(**options)
        )
        # Each task has a single piece ID, so enable concurrent writers to avoid sorting by it.
        concurrent_writers = temporary_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"
        )
        with nullcontext() if template.partition_columns else concurrent_writers:
            writer.save(
                self._folder.path,
                template.format,
                partitionBy=[WRITE_COLUMNS[1], *template.partition_columns],
            )
        return self.written()

    def discard(self) -> None:
        self._folder.remove()


def folder_id() -> Column:
    """Return a CRC32 hash of ``FOLDER`` that is cheap to shuffle. Collisions are rare but possible."""
    return crc32(FOLDER)


def collect_folders(df: DataFrame) -> frozenset[str]:
    """Collect the distinct source folders of rows returned by ``read_with_origin``."""
    return frozenset(folder for (folder,) in df.select(FOLDER).distinct().collect())


def get_write_name(folder: str) -> str:
    """Return the name of the write that ``folder`` belongs to."""
    return folder.partition("/")[0]


def parse_partition_values(folder: str) -> Partition:
    """Parse the write ID, piece ID and partition values from a folder path.

    Values are decoded twice, to undo both the URI encoding and Spark's partition escaping.
    """
    values = (
        unquote(unquote(segment.partition("=")[2])) for segment in folder.split("/")
    )
    return tuple(None if value == NULL_PARTITION else value for value in values)
