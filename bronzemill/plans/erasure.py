"""Erasure of data subjects' rows from a table, which upserts never delete."""

from __future__ import annotations

from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column, quote_identifier, get_column_type
from bronzemill.operators.keys import SourceKeyStats, compute_key_stats
from bronzemill.operators.upsert import semi_join, anti_join
from bronzemill.plans.reporting import log
from bronzemill.scratch import materialize, scratch_folder
from bronzemill.storage import UniqueFolder, escape_glob, exists
from bronzemill.tables.files import PendingWrite, FileSet, collect_folders
from bronzemill.tables.table import BronzeTable, Version


@dataclass(frozen=True)
class ErasureReport:
    """Row counts before and after an erasure, and the number of erased rows remaining in old files."""

    version: Version
    n_before: int
    n_after: int
    n_left: int


def erase(table: BronzeTable, id_column: str, ids_df: DataFrame) -> ErasureReport:
    """Delete the rows whose ``id_column`` is in ``ids_df``, a single-column DataFrame of any size.

    A single commit rewrites the affected folders and expires all earlier versions, which can no
    longer be read or restored. The operation is idempotent.

    The library only deletes files written in the current run, so only those obsolete folders are removed
    immediately. Files from earlier runs remain until your retention job removes what ``unused_files`` lists.
    ``n_left`` counts the erased rows in all files under the table; the erasure is complete when it is 0.
    """
    base_version = table.version()
    if id_column.lower() in map(str.lower, base_version.layout.partition_columns):
        raise ConfigurationError(
            f"{id_column} is in folder names and commit records, where it cannot be erased"
        )
    typed_ids_df = ids_df.select(
        column(ids_df.columns[0])
        .try_cast(get_column_type(base_version.read(), id_column))
        .alias(id_column)
    )
    version = base_version
    n_before = base_version.read().count()

    with scratch_folder(table.spark, "erased-ids") as folder:
        key_stats = compute_key_stats(
            materialize(typed_ids_df.distinct(), folder), [id_column]
        )
        affected_folders = collect_folders(
            _filter_rows_to_erase(base_version.data.read_with_origin(), key_stats)
        )
        if affected_folders or base_version.first_kept < base_version.number:
            file_set, history = (
                base_version.data.without(affected_folders),
                table.versions(),
            )
            if affected_folders:
                file_set = file_set.plus(
                    PendingWrite(file_set).write(
                        anti_join(
                            base_version.data.only(affected_folders).read(),
                            key_stats.rows,
                            [id_column],
                        )
                    )
                )
            version = table.commit(
                replace(
                    base_version, data=file_set, first_kept=base_version.number + 1
                ),
                "erase",
            )
            _remove_owned_folders(
                {name for old_version in history for name in old_version.data.folders}
                - file_set.folders,
                file_set,
            )
        report = ErasureReport(
            version,
            n_before,
            version.read().count(),
            _count_unerased_rows(version.data, key_stats),
        )

    log.info("%s: %d rows erased", table.path, report.n_before - report.n_after)
    if report.n_left:
        log.warning(
            "%s: unused files still hold %d erased rows and must be removed",
            table.path,
            report.n_left,
        )
    return report


def _filter_rows_to_erase(df: DataFrame, key_stats: SourceKeyStats) -> DataFrame:
    return semi_join(
        df.where(key_stats.in_range), key_stats.rows, key_stats.rows.columns
    )


def _remove_owned_folders(obsolete_folders: set[str], file_set: FileSet) -> None:
    for folder in obsolete_folders:
        write_dir, _, subpath = folder.partition("/")
        if owned_folder := UniqueFolder.of_this_run(file_set.location(write_dir)):
            owned_folder.remove(unquote(subpath))


def _count_unerased_rows(file_set: FileSet, key_stats: SourceKeyStats) -> int:
    if not exists(file_set.spark, file_set.data_dir):
        return 0
    id_schema = (
        file_set.read().select(quote_identifier(key_stats.rows.columns[0])).schema
    )
    all_files_df = file_set.spark.read.load(
        escape_glob(file_set.data_dir),
        file_set.format,
        id_schema,
        recursiveFileLookup=True,
    )
    return _filter_rows_to_erase(all_files_df, key_stats).count()
