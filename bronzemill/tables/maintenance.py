"""Table maintenance: per-file row counts, compaction and unreferenced file detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    struct,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import quote_identifiers
from bronzemill.functions.fingerprints import row_fingerprint
from bronzemill.operators.upsert import anti_join
from bronzemill.scratch import materialize_lookup, scratch_folder
from bronzemill.storage import escape_glob, exists
from bronzemill.tables.files import (
    FILE_URI_COLUMN,
    FOLDER,
    ROW_INDEX_COLUMN,
    PendingWrite,
    FileSet,
    collect_folders,
)
from bronzemill.tables.table import BronzeTable, Version


def rows_per_file(file_set: FileSet) -> DataFrame:
    """Return each data file's partition values, ``FOLDER``, ``FILE_URI_COLUMN`` and ``n_rows``."""
    by_file = file_set.read_with_origin().groupBy(
        *quote_identifiers(file_set.partition_columns), FOLDER, FILE_URI_COLUMN
    )
    return by_file.agg(count("*").alias("n_rows"))


def compact(table: BronzeTable, max_rows_per_file: int) -> Version:
    """Compact each partition into as few files as ``max_rows_per_file`` allows.

    A row's position in its partition is its file's offset plus its row index in that file. This assigns
    rows to output files without sorting the partition, so a skewed partition is written by many tasks.
    Partitions that are already compact are not rewritten.
    """
    if max_rows_per_file < 1:
        raise ConfigurationError("a file must be allowed at least one row")
    base_version = table.version()
    file_set = base_version.data
    partition_columns = quote_identifiers(base_version.layout.partition_columns)
    with scratch_folder(table.spark, "file-offsets") as folder:
        offsets_df = materialize_lookup(
            _file_offsets(file_set, max_rows_per_file), folder
        )
        folders_to_compact = collect_folders(offsets_df.where("_is_loose"))
        if not folders_to_compact:
            return base_version
        indexed_df = (
            file_set.only(folders_to_compact)
            .read_with_origin()
            .join(offsets_df.select(FILE_URI_COLUMN, "_offset"), FILE_URI_COLUMN)
        )
        if ROW_INDEX_COLUMN not in indexed_df.columns:
            file_window = Window.partitionBy(FILE_URI_COLUMN).orderBy(
                *row_fingerprint(file_set.schema)
            )
            indexed_df = indexed_df.withColumn(
                ROW_INDEX_COLUMN, row_number().over(file_window) - 1
            )
        # At most one output file per partition is not full, so the file count is unchanged when a
        # task receives rows for several files and splits them at maxRecordsPerFile.
        repartitioned_df = indexed_df.repartition(
            *partition_columns,
            expr(f"(_offset + {ROW_INDEX_COLUMN}) div {int(max_rows_per_file)}"),
        )
        compacted_files = file_set.without(folders_to_compact).plus(
            PendingWrite(file_set).write_as_is(
                repartitioned_df, maxRecordsPerFile=max_rows_per_file
            )
        )
    return table.commit(
        base_version.with_data(compacted_files),
        "compact",
        n_folders_rewritten=len(folders_to_compact),
    )


def compaction_report(
    before: Version, after: Version, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Report each partition's row count, ``aggregations``, and file counts before and after compaction."""
    partition_columns = after.layout.partition_columns
    partition_key = struct(lit(0), *quote_identifiers(partition_columns)).alias(
        "_partition"
    )
    before_df = (
        rows_per_file(before.data)
        .groupBy(partition_key)
        .agg(count("*").alias("n_files_before"))
    )
    after_df = (
        after.data.read_with_origin()
        .groupBy(*quote_identifiers(partition_columns))
        .agg(
            partition_key,
            count("*").alias("n_rows"),
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
            count_distinct(FILE_URI_COLUMN).alias("n_files_after"),
        )
    )
    output_columns = [
        *partition_columns,
        "n_rows",
        *aggregations,
        "n_files_before",
        "n_files_after",
    ]
    return after_df.join(before_df, "_partition").select(
        *quote_identifiers(output_columns)
    )


def unused_files(table: BronzeTable, keep_versions: int) -> DataFrame:
    """Return the ``path`` and ``n_bytes`` of data files not referenced by the last ``keep_versions`` versions.

    These files were replaced by a later commit or orphaned by an interrupted job. Files newer than the
    last commit are excluded because they may belong to a running job. No files are deleted.
    """
    if keep_versions < 1:
        raise ConfigurationError("at least the current version must be kept")
    current = table.version()
    oldest_retained = max(current.number - keep_versions + 1, current.first_kept)
    referenced_paths = {
        path
        for version in range(oldest_retained, current.number + 1)
        for path in table.version(version).data.paths
    }

    def list_files(paths: Iterable[str]) -> DataFrame:
        return table.spark.read.load(
            sorted(paths), "binaryFile", recursiveFileLookup=True
        )

    data_dir = current.data.data_dir
    predates_last_commit = col("modificationTime") <= lit(current.committed_at).cast(
        "timestamp"
    )
    all_files_df = list_files(
        [escape_glob(data_dir)] if exists(table.spark, data_dir) else []
    )
    unused_df = anti_join(
        all_files_df.where(predates_last_commit), list_files(referenced_paths), ["path"]
    )
    return unused_df.select("path", col("length").alias("n_bytes"))


def _file_offsets(file_set: FileSet, max_rows: int) -> DataFrame:
    """Return each non-empty file's row offset in its partition, and whether that partition needs compaction."""
    partition_window = Window.partitionBy(
        *quote_identifiers(file_set.partition_columns)
    )
    n_rows = col("n_rows")
    has_too_many_files = (count("*").over(partition_window) - 1) * max_rows >= F.sum(
        n_rows
    ).over(partition_window)
    has_oversized_file = F.max(n_rows).over(partition_window) > max_rows
    offset = F.sum(n_rows).over(partition_window.orderBy(FILE_URI_COLUMN)) - n_rows
    needs_compaction = has_too_many_files | has_oversized_file
    return rows_per_file(file_set).select(
        FOLDER,
        FILE_URI_COLUMN,
        offset.alias("_offset"),
        needs_compaction.alias("_is_loose"),
    )
