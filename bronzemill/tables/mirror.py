"""Maintain a plain copy of a table's current rows for tools that read by format and path only.

Only changed partitions are copied again. The mirror folder is moved aside while they are swapped,
so readers see either one complete version or no folder, never a mix. After an interrupted update, the
next commit makes a full copy. Outdated partitions are archived with the table's old data; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from bronzemill import storage
from bronzemill.storage import UniqueFolder, join_path
from bronzemill.tables.files import WRITE_COLUMNS, FileSet, Partition

_VERSION_MARKER_PREFIX = "_version_"


def update_mirror(
    path: str,
    files: FileSet,
    version: int,
    load_version_files: Callable[[int], FileSet],
) -> None:
    """Sync the mirror at ``path`` with ``files``. ``load_version_files`` returns an earlier version's files."""
    spark = files.spark
    work_dir = UniqueFolder(files.spark, files.data_dir, "mirror-").path
    updates_dir, archive_dir, staging_dir = (
        join_path(work_dir, name) for name in ("fresh", "outdated", "upcoming")
    )
    marker = storage.find_last_matching_name(
        spark, path, f"{_VERSION_MARKER_PREFIX}{'[0-9]' * 10}"
    )
    old_files = (
        load_version_files(int(marker.removeprefix(_VERSION_MARKER_PREFIX)))
        if marker
        else None
    )

    if (
        old_files
        and old_files.has_shape_of(files)
        and files.partition_columns
        and old_files.folders & files.folders
    ):
        changed_partitions = {
            *old_files.without(files.folders).partitions,
            *files.without(old_files.folders).partitions,
        }
        _write_mirror_data(
            files.only(
                folder
                for partition in changed_partitions
                for folder in files.partitions.get(partition, ())
            ),
            updates_dir,
        )
        storage.move(spark, path, staging_dir)
        for partition_path in _mirror_partition_paths(old_files, changed_partitions):
            storage.move(
                spark,
                join_path(staging_dir, partition_path),
                join_path(archive_dir, partition_path),
            )
        for partition_path in _mirror_partition_paths(files, changed_partitions):
            storage.move(
                spark,
                join_path(updates_dir, partition_path),
                join_path(staging_dir, partition_path),
            )
    else:
        _write_mirror_data(files, staging_dir)
        if old_files:
            storage.move(spark, path, archive_dir)
    storage.write_text_atomic(
        spark, join_path(staging_dir, f"{_VERSION_MARKER_PREFIX}{version:010d}"), ""
    )
    storage.move(spark, staging_dir, path)


def _write_mirror_data(files: FileSet, path: str) -> None:
    """Copy the rows to ``path``. Empty data is written unpartitioned so one empty file preserves the schema."""
    files.read().write.save(
        path, files.format, partitionBy=files.partition_columns if files.folders else ()
    )


def _mirror_partition_paths(
    files: FileSet, partitions: Iterable[Partition]
) -> list[str]:
    folders = (
        min(files.partitions[partition])
        for partition in partitions
        if partition in files.partitions
    )
    return [unquote(folder.split("/", len(WRITE_COLUMNS))[-1]) for folder in folders]
