"""Table reads that use partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from bronzemill.errors import ConfigurationError
from bronzemill.functions.timestamps import as_utc, in_period, month_number
from bronzemill.operators.compare import row_changes
from bronzemill.operators.watermark import Watermark, compute_high_watermark
from bronzemill.tables.table import BronzeTable, Version

# A (year, month) pair; both are None for undated rows.
Month = tuple[int | None, int | None]
UNDATED: Month = (None, None)


def folders_by_month(version: Version) -> dict[Month, set[str]]:
    """Group the folders of a month-partitioned table by month."""
    if not version.layout.month_of:
        raise ConfigurationError("the table is not partitioned by year and month")
    month_folders: dict[Month, set[str]] = {}
    for (year, month, *_), folders in version.data.partitions.items():
        month_folders.setdefault(
            UNDATED if year is None else (int(year), int(month)), set()
        ).update(folders)
    return month_folders


def read_table_watermark(
    version: Version, name: str, ceiling: datetime | None = None
) -> Watermark:
    """Return the high watermark of column ``name``, reading only the latest month if partitioned by it."""
    files = version.data
    if version.layout.month_of == name:
        month_folders = folders_by_month(version)
        month_folders.pop(UNDATED, None)
        files = files.only(month_folders[max(month_folders)] if month_folders else ())
    return compute_high_watermark(files.read(), name, ceiling)


def read_changed_folders(
    old_version: Version, new_version: Version
) -> tuple[DataFrame, DataFrame]:
    """Read the folders removed and added between two versions, both with the newer schema."""
    removed_files = old_version.data.without(new_version.data.folders)
    added_files = new_version.data.without(old_version.data.folders)
    return removed_files.read().to(new_version.schema), added_files.read()


def changes_between(
    old_version: Version, new_version: Version, keys: Sequence[str]
) -> DataFrame:
    """Return the ``row_changes`` between two table versions as a change feed for downstream jobs.

    Folders are immutable, so those shared by both versions are skipped.
    """
    return row_changes(*read_changed_folders(old_version, new_version), keys)


def read_period(
    table: BronzeTable,
    start: date | datetime,
    end: date | datetime,
    time_column: str | None = None,
) -> DataFrame:
    """Read the rows from ``start`` (inclusive) to ``end`` (exclusive), in UTC.

    ``time_column`` defaults to the one the table is partitioned by. Spark does not know that
    year and month are derived from it, so the partition filter is added explicitly.
    """
    version = table.version()
    df = version.read()
    time_column = time_column or version.layout.month_of
    if not time_column:
        raise ConfigurationError(
            "name a time column: the table is not partitioned by one"
        )
    df = df.where(in_period(df, time_column, start, end))
    if time_column != version.layout.month_of:
        return df
    min_ts = as_utc(start)
    max_ts = as_utc(end) - timedelta(microseconds=1)
    return df.where(
        month_number().between(*(ts.year * 12 + ts.month for ts in (min_ts, max_ts)))
    )
