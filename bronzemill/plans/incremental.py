"""Incremental loads: upsert the rows that changed since the table's watermark.

The watermark is read from the committed table, so a failed run does not advance it and is safe to
retry. A watermark misses deletes and changes with an old or null timestamp; ``reconcile`` lists
those, and a lookback, a snapshot merge or a backfill repairs them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bronzemill.errors import ConfigurationError
from bronzemill.functions.timestamps import time_literal, utc_time
from bronzemill.operators.keys import deduplicate_keeping_null_keys
from bronzemill.operators.runs import (
    RunWatermark,
    compute_run_watermarks,
    filter_rows_for_runs,
    filter_by_run_watermark,
)
from bronzemill.operators.schema import require_same_schema
from bronzemill.operators.watermark import (
    Watermark,
    find_unloaded_rows,
    filter_since_watermark,
)
from bronzemill.plans.reporting import log, log_merge, log_read_summary
from bronzemill.sources.base import Source, extract
from bronzemill.tables.files import PendingWrite
from bronzemill.tables.layout import Layout
from bronzemill.tables.merge import MergeResult, merge_into
from bronzemill.tables.reads import read_table_watermark
from bronzemill.tables.table import BronzeTable, Version

# Progress metadata key for the ``read_at`` of the last incremental load.
_LAST_READ_KEY = "last-read"


@dataclass(frozen=True)
class IncrementReport:
    """Result of an incremental load: the starting watermark, increment schema and merge result."""

    watermark: Watermark
    schema: StructType
    merge: MergeResult
    n_left_out: int = 0


def read_increment(source: DataFrame, watermark: Watermark) -> DataFrame:
    """Return the rows at or after the watermark and log their count, without loading them."""
    increment_df = filter_since_watermark(source, watermark)
    log.info(
        "%d rows lie at or after the watermark %s", increment_df.count(), watermark.text
    )
    return increment_df


def incremental_load(
    source: Source | DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    watermark_column: str,
    *,
    inclusive: bool = True,
    lookback: timedelta | int | None = None,
    read_at: datetime | None = None,
    newest_by: Sequence[str] = (),
    layout: Layout | None = None,
    evolve_schema: bool = False,
    num_files: int | None = None,
) -> IncrementReport:
    """Upsert the source rows since the table's watermark; see ``watermark_predicate`` for the boundary.

    If the source can have several versions of a key, ``newest_by`` orders them and the latest is
    kept. The table's existing layout is applied to the increment, and a schemaless source is read
    with the table's types. The first run creates the table using ``layout``.

    A single future-dated row would cause all changes to be skipped until that time. To prevent this,
    pass the source read time as ``read_at``, which caps the next run's watermark.
    """
    if layout:
        layout.require_stored([*keys, watermark_column])
    current = table.latest()
    fallback_schema = current.source_schema if current and not evolve_schema else None
    extracted = extract(table.spark, source, fallback_schema)
    base = table.open(extracted.rows, layout)
    base.layout.require_stored([*keys, watermark_column])

    watermark = read_table_watermark(
        base, watermark_column, ceiling=_get_last_read_time(base)
    )
    base = base.with_progress(_LAST_READ_KEY, read_at.isoformat() if read_at else None)
    log.info(
        "%s has the watermark %s = %s", table.path, watermark_column, watermark.text
    )
    increment_df = filter_since_watermark(
        extracted.rows, watermark, inclusive=inclusive, lookback=lookback
    )
    if newest_by:
        increment_df = deduplicate_keeping_null_keys(increment_df, keys, newest_by)
    elif watermark.text is not None:
        increment_df = base.layout.gather(increment_df)
    merge_result = merge_into(
        table,
        increment_df,
        keys,
        base=base,
        evolve_schema=evolve_schema,
        num_files=num_files,
    )

    report = IncrementReport(
        watermark, increment_df.schema, merge_result, extracted.count_left_out()
    )
    log_read_summary(
        f"the increment of {table.path}",
        report.schema,
        merge_result.sample,
        report.n_left_out,
    )
    log_merge(table.path, merge_result)
    return report


def incremental_append(
    source: Source | DataFrame,
    table: BronzeTable,
    watermark_column: str,
    *,
    lookback: timedelta | int | None = None,
) -> Version:
    """Append new rows from an append-only source that has no key.

    Duplicate source rows are preserved, and reruns are idempotent.
    """
    base = table.version()
    base.layout.require_stored([watermark_column])
    source_df = base.layout.apply(extract(table.spark, source, base.source_schema).rows)
    require_same_schema(
        base.schema, source_df.schema, "an append cannot change columns"
    )
    watermark = read_table_watermark(base, watermark_column)
    new_df = find_unloaded_rows(
        source_df.to(base.schema), base.read(), watermark, lookback
    )
    new_files = PendingWrite(base.data).write(base.layout.gather(new_df))
    n_rows = new_files.read().count()
    version = table.commit(
        base.with_data(base.data.plus(new_files)), "append", n_inserted=n_rows
    )
    log.info(
        "%s: %d new rows from the watermark %s on", table.path, n_rows, watermark.text
    )
    return version


def apply_runs(
    feed_df: DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    watermark_column: str,
    run_column: str,
) -> IncrementReport:
    """Apply a series of runs, ordered by ``run_column``, in a single merge.

    The result matches one ``incremental_load`` per run, each starting from the previous run's
    watermark, but files are rewritten only once regardless of the number of runs.
    """
    base = table.version()
    watermark = read_table_watermark(base, watermark_column)
    latest_df = deduplicate_keeping_null_keys(
        filter_by_run_watermark(feed_df, watermark, run_column), keys, [run_column]
    )
    merge_result = merge_into(table, latest_df, keys, base=base)
    log_merge(table.path, merge_result)
    return IncrementReport(watermark, latest_df.schema, merge_result)


def apply_guarded_runs(
    feed_df: DataFrame,
    table: BronzeTable,
    keys: Sequence[str],
    watermark_column: str,
    run_column: str,
    *,
    loaded_at: datetime | None = None,
) -> list[RunWatermark]:
    """Like ``apply_runs``, but cap each watermark at the previous run's read time (``run_column``).

    The cap keeps a future-dated row from masking later changes. The last read time is committed with the
    data, even if no run selected any rows, and the next call resumes with the runs after it. ``loaded_at``
    is the initial read time, used when the table has none recorded.
    """
    base = table.version()
    last_read_at = _get_last_read_time(base)
    if last_read_at:
        feed_df = feed_df.where(
            utc_time(feed_df, run_column) > time_literal(last_read_at)
        )
    elif not loaded_at:
        raise ConfigurationError(
            f"{table.path} has no read time on record; pass loaded_at"
        )
    runs = compute_run_watermarks(
        feed_df,
        base.read(),
        keys,
        watermark_column,
        run_column,
        last_read_at or loaded_at,
    )
    for run in runs:
        origin = (
            "lowered to the previous read time"
            if run.lowered
            else "the table's greatest time"
        )
        log.info(
            "%s: the run of %s has the watermark %s, %s",
            table.path,
            run.read_at,
            run.watermark,
            origin,
        )
    if runs:
        latest_df = deduplicate_keeping_null_keys(
            filter_rows_for_runs(feed_df, runs, watermark_column, run_column),
            keys,
            [run_column],
        )
        base = base.with_progress(_LAST_READ_KEY, runs[-1].read_at.isoformat())
        log_merge(table.path, merge_into(table, latest_df, keys, base=base))
    return runs


def _get_last_read_time(version: Version) -> datetime | None:
    last_read_iso = version.progress.get(_LAST_READ_KEY)
    return datetime.fromisoformat(last_read_iso) if last_read_iso else None
