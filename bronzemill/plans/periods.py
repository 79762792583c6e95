"""Backfills and chunked loads by calendar period."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, trunc, zeroifnull

from bronzemill.errors import ConfigurationError
from bronzemill.functions.timestamps import (
    YEAR_MONTH,
    in_months,
    months_spanned,
    quarter_start,
    utc_time,
)
from bronzemill.operators.compare import control_totals
from bronzemill.plans.reporting import log, log_merge
from bronzemill.scratch import scratch_folder
from bronzemill.sources.base import Source, extract
from bronzemill.storage import UniqueFolder, escape_glob, exists
from bronzemill.tables.layout import Layout
from bronzemill.tables.merge import MergeResult, merge_into
from bronzemill.tables.reads import UNDATED, Month, folders_by_month
from bronzemill.tables.table import BronzeTable, Version

# Progress metadata keys for a chunked load: the planned quarters, the staging path (if any),
# and a [quarter, cumulative row count] pair for each completed chunk.
_CHUNKS = "chunks"
_STAGED_SOURCE = "staged-source"
_CHUNKED_LOAD = "chunked-load"
_QUARTER_COLUMN = "bronze_quarter"


def backfill_months(
    source: Source | DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    first: date,
    last: date,
) -> MergeResult:
    """Reload the months from ``first`` through ``last``, picking up deletes and late-arriving rows.

    Only that period is queried from the source, and its existing files are dropped without being read.
    A row that has moved into the period is removed from its previous partition.
    """
    n_months = months_spanned(first, last)
    if n_months < 1:
        raise ConfigurationError(
            f"the period {first:%Y-%m} to {last:%Y-%m} runs backwards"
        )
    base = _require_monthly_partitioning(table)
    offsets = (divmod(first.month - 1 + n, 12) for n in range(n_months))
    months = {
        (first.year + year_offset, month_index + 1)
        for year_offset, month_index in offsets
    }
    source_df = extract(table.spark, source, base.source_schema).rows
    return _reload_month_partitions(source_df, table, base, keys, months)


def repair_months(
    source: Source | DataFrame, table: BronzeTable, keys: Sequence[str]
) -> set[Month]:
    """Reload the months whose ``control_totals`` differ from the source's, and return them.

    This recovers all changes missed by a watermark without rewriting months that are in sync.
    """
    base = _require_monthly_partitioning(table)
    source_df = extract(table.spark, source, base.source_schema).rows
    totals_df = control_totals(base.read(), base.layout.apply(source_df), YEAR_MONTH)
    drifted_months = set(
        map(tuple, totals_df.where(~col("in_sync")).select(*YEAR_MONTH).collect())
    )
    log.info("%s differs from its source in %d months", table.path, len(drifted_months))
    if drifted_months:
        _reload_month_partitions(source_df, table, base, keys, drifted_months)
    return drifted_months


def _require_monthly_partitioning(table: BronzeTable) -> Version:
    version = table.version()
    if not version.layout.month_of:
        raise ConfigurationError(f"{table.path} is not partitioned by year and month")
    return version


def _reload_month_partitions(
    source_df: DataFrame,
    table: BronzeTable,
    base: Version,
    keys: Sequence[str],
    months: set[Month],
) -> MergeResult:
    month_folders = folders_by_month(base)
    retained_files = base.data.without(
        folder for month in months for folder in month_folders.get(month, ())
    )
    reload_df = source_df.where(
        _months_predicate(source_df, base.layout.month_of, months)
    )
    merge_result = merge_into(
        table, reload_df, keys, base=base.with_data(retained_files)
    )
    log_merge(table.path, merge_result)
    return merge_result


def _months_predicate(df: DataFrame, name: str, months: set[Month]) -> Column:
    """Build a predicate matching the given months, with a first-to-last range filter for pushdown."""
    timestamp = utc_time(df, name)
    predicate = timestamp.isNull() & lit(UNDATED in months)
    month_starts = sorted(date(*month, 1) for month in months - {UNDATED})
    if month_starts:
        in_range = in_months(
            df, name, month_starts[0], months_spanned(month_starts[0], month_starts[-1])
        )
        predicate |= in_range & trunc(timestamp.cast("date"), "month").isin(
            [*map(str, month_starts)]
        )
    return predicate


def load_in_quarters(
    source: Source | DataFrame,
    table: BronzeTable,
    time_column: str,
    layout: Layout | None = None,
    *,
    stage: bool = False,
) -> Version:
    """Load an empty table one calendar quarter at a time, oldest first and null timestamps last.

    The first commit records the chunk plan, and each chunk is committed atomically with its progress
    entry. An interrupted job resumes from the first incomplete chunk when rerun.

    The source is queried once per quarter. If it cannot prune by time (an unsorted dump, for example),
    set ``stage`` to read it once into a scratch folder partitioned by quarter.
    """
    spark, current = table.spark, table.latest()
    source_df = extract(spark, source, current.source_schema if current else None).rows
    version = table.open(source_df, layout)
    if _CHUNKS not in version.progress:
        if version.data.folders:
            raise ConfigurationError(f"{table.path} holds rows of another load")
        version = table.commit(
            _with_chunk_plan(version, source_df, time_column, stage), "plan"
        )

    completed_chunks = dict(version.progress.get(_CHUNKED_LOAD, []))
    staging_path = version.progress[_STAGED_SOURCE]
    staged_df = (
        _read_staged(staging_path, like=source_df)
        if staging_path and exists(spark, staging_path)
        else None
    )
    for quarter in [
        quarter
        for quarter in version.progress[_CHUNKS]
        if quarter not in completed_chunks
    ]:
        if staged_df is not None:
            chunk_df = staged_df.where(col(_QUARTER_COLUMN).eqNullSafe(quarter)).drop(
                _QUARTER_COLUMN
            )
        elif quarter is None:
            chunk_df = version.layout.gather(
                source_df.where(utc_time(source_df, time_column).isNull())
            )
        else:
            chunk_df = version.layout.gather(
                source_df.where(
                    in_months(source_df, time_column, date.fromisoformat(quarter), 3)
                )
            )
        new_files = version.write(chunk_df)
        completed_chunks[quarter] = (
            max(completed_chunks.values(), default=0) + new_files.read().count()
        )
        next_version = version.with_data(version.data.plus(new_files))
        version = table.commit(
            next_version.with_progress(_CHUNKED_LOAD, [*completed_chunks.items()]),
            "append",
        )
        log.info(
            "%s: %d rows after chunk %s",
            table.path,
            completed_chunks[quarter],
            quarter or "undated",
        )
    if staging_path and (owned_folder := UniqueFolder.of_this_run(staging_path)):
        owned_folder.remove()
    return version


def chunk_progress(version: Version) -> tuple[int, int]:
    """Return the completed and total chunk counts of a load by quarter."""
    return len(version.progress.get(_CHUNKED_LOAD, [])), len(
        version.progress.get(_CHUNKS, [])
    )


def _with_chunk_plan(
    version: Version, df: DataFrame, time_column: str, stage: bool
) -> Version:
    with_quarter_df, staging_path = (
        df.withColumn(_QUARTER_COLUMN, quarter_start(df, time_column).cast("string")),
        None,
    )
    if stage:
        staging_path = scratch_folder(df.sparkSession, "quarters").path
        with_quarter_df.hint("rebalance", col(_QUARTER_COLUMN)).write.partitionBy(
            _QUARTER_COLUMN
        ).parquet(staging_path)
        with_quarter_df = _read_staged(staging_path, like=df)
    distinct_quarters = [
        quarter
        for (quarter,) in with_quarter_df.select(_QUARTER_COLUMN).distinct().collect()
    ]
    quarters = sorted(distinct_quarters, key=lambda quarter: (quarter is None, quarter))
    return version.with_progress(_CHUNKS, quarters).with_progress(
        _STAGED_SOURCE, staging_path
    )


def _read_staged(path: str, like: DataFrame) -> DataFrame:
    schema = like.withColumn(_QUARTER_COLUMN, lit(None).cast("string")).schema
    return like.sparkSession.read.schema(schema).parquet(escape_glob(path))


def chunk_report(table: BronzeTable, time_column: str) -> DataFrame:
    """Return one row per completed chunk, with its current row count and the table's count at its commit."""
    version = table.version()
    table_df = version.read()
    completed_chunks = from_json(
        lit(json.dumps(version.progress.get(_CHUNKED_LOAD, []))), "array<array<string>>"
    )
    chunks_df = table.spark.tvf.posexplode(completed_chunks).select(
        (col("pos") + 1).alias("chunk_no"),
        col("col")[0].cast("date").alias("quarter_start"),
        col("col")[1].cast("bigint").alias("n_rows_so_far"),
    )
    counts_df = table_df.groupBy(
        quarter_start(table_df, time_column).alias("quarter")
    ).count()
    return chunks_df.join(
        counts_df, col("quarter_start").eqNullSafe(col("quarter")), "left"
    ).select(
        "chunk_no",
        "quarter_start",
        zeroifnull("count").alias("n_rows"),
        "n_rows_so_far",
    )
