"""Materialized daily aggregates, refreshed incrementally from a bronze table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, when, year

from bronzemill.functions.columns import column, quote_identifiers
from bronzemill.functions.timestamps import month_number, utc_time
from bronzemill.operators.compare import control_totals
from bronzemill.plans.reporting import log
from bronzemill.tables.files import collect_folders
from bronzemill.tables.reads import read_changed_folders
from bronzemill.tables.table import BronzeTable, Version

# Progress metadata key for the bronze version that the summary was computed from.
_SOURCE_VERSION_KEY = "bronze-version"


@dataclass(frozen=True)
class DailySummary:
    """Aggregates ``totals`` by the UTC day of ``time_column`` (as ``day_column``) and by ``group_by``."""

    time_column: str
    day_column: str
    group_by: Sequence[str]
    totals: Mapping[str, Column]

    def with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.day_column, utc_time(df, self.time_column).cast("date")
        )

    def of(self, with_day_df: DataFrame) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in self.totals.items()]
        return with_day_df.groupBy(
            *quote_identifiers([self.day_column, *self.group_by])
        ).agg(*agg_exprs)


def refresh_summary(
    bronze: BronzeTable, table: BronzeTable, summary: DailySummary
) -> Version:
    """Refresh the summary in ``table`` from the bronze table's current version.

    Only days with rows added or removed since the last refresh are recomputed; null timestamps count as
    one day. Changed days are detected from the folders that differ between the two versions. Each day is
    recomputed in full, so aggregates need not be additive. The summary is fully rebuilt on the first run,
    or if the version it was computed from has expired or had a different schema.
    """
    current = bronze.version()
    summary_version = table.latest()
    last_source_version = (
        summary_version.progress.get(_SOURCE_VERSION_KEY, 0) if summary_version else 0
    )
    if last_source_version == current.number:
        return summary_version
    previous = (
        bronze.version(last_source_version)
        if current.first_kept <= last_source_version < current.number
        else None
    )
    bronze_df = summary.with_day(current.read())
    if previous is None or previous.schema != current.schema:
        rebuilt_version = table.replacement(
            summary.of(bronze_df), overwrite_schema=True
        )
        return table.commit(
            rebuilt_version.with_progress(_SOURCE_VERSION_KEY, current.number),
            "overwrite",
        )

    day = column(summary.day_column)
    totals_df = control_totals(
        *map(summary.with_day, read_changed_folders(previous, current)),
        [summary.day_column],
    )
    changed_days = (
        totals_df.where(~F.col("in_sync"))
        .select(unix_date(day), year(day) * 12 + F.month(day))
        .collect()
    )
    is_changed = _null_safe_isin(
        unix_date(day), {epoch_day for epoch_day, _ in changed_days}
    )
    if current.layout.month_of == summary.time_column:
        bronze_df = bronze_df.where(
            _null_safe_isin(month_number(), {month for _, month in changed_days})
        )

    stale_folders = collect_folders(
        summary_version.data.read_with_origin().where(is_changed)
    )
    unchanged_df = summary_version.data.only(stale_folders).read().where(~is_changed)
    new_files = summary_version.write(
        summary_version.layout.gather(
            unchanged_df.unionByName(summary.of(bronze_df.where(is_changed)))
        )
    )
    next_version = summary_version.with_data(
        summary_version.data.without(stale_folders).plus(new_files)
    )
    log.info(
        "%s: %d days recomputed for version %d of %s",
        table.path,
        len(changed_days),
        current.number,
        bronze.path,
    )
    return table.commit(
        next_version.with_progress(_SOURCE_VERSION_KEY, current.number),
        "refresh",
        n_days=len(changed_days),
    )


def _null_safe_isin(col: Column, values: set[int | None]) -> Column:
    return when(col.isNull(), None in values).otherwise(
        col.isin(sorted(values - {None}))
    )
