"""Streaming ingestion jobs. Each starts a query; see ``start`` for ``checkpoint`` and ``interval``.

Bronze tables retain all input, so none of these jobs drops late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bronzemill.operators.documents import DocumentSchema, split_lines_materialized
from bronzemill.operators.keys import deduplicate_keeping_null_keys, compute_key_stats
from bronzemill.operators.upsert import anti_join
from bronzemill.operators.volume import hourly_counts
from bronzemill.streaming.batches import MicroBatch, start
from bronzemill.tables.layout import Layout
from bronzemill.tables.merge import merge_into
from bronzemill.tables.table import BronzeTable


def append_stream(
    stream: DataFrame,
    table: BronzeTable,
    checkpoint: str,
    *,
    layout: Layout | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every row of the stream, exactly once across restarts."""
    return start(
        stream,
        lambda batch: batch.append_once(table, batch.rows, layout),
        checkpoint,
        interval,
    )


def upsert_stream(
    stream: DataFrame,
    table: BronzeTable,
    checkpoint: str,
    keys: Sequence[str],
    version_column: str,
    *,
    layout: Layout | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the row with the highest ``version_column`` for each key, regardless of arrival order.

    Each batch is evaluated once, and one scan of the target's keys and versions finds the rows to replace.
    """

    def write_batch(batch: MicroBatch) -> None:
        if base_version := batch.claim(table, batch.rows, layout):
            latest_df = deduplicate_keeping_null_keys(
                batch.rows, keys, [version_column]
            )
            merge_into(
                table, latest_df, keys, base=base_version, version_column=version_column
            )

    return start(stream, write_batch, checkpoint, interval)


def append_deduplicated_stream(
    stream: DataFrame,
    table: BronzeTable,
    checkpoint: str,
    keys: Sequence[str],
    *,
    layout: Layout | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows deduplicated by key, no matter how late a duplicate arrives.

    Batches are deduplicated against the target table, because streaming state would have to
    either grow without bound or expire old keys.
    """

    def write_batch(batch: MicroBatch) -> None:
        if base_version := batch.claim(table, batch.rows, layout):
            existing_df = compute_key_stats(batch.rows, keys).candidates(
                base_version.read()
            )
            table.append(
                anti_join(
                    deduplicate_keeping_null_keys(batch.rows, keys, keys),
                    existing_df,
                    keys,
                ),
                base_version,
            )

    return start(stream, write_batch, checkpoint, interval)


def load_document_stream(
    lines: DataFrame,
    text_column: str,
    schema: DocumentSchema,
    table: BronzeTable,
    quarantine: BronzeTable,
    checkpoint: str,
    *,
    layout: Layout | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid documents to ``table`` and rejected lines to ``quarantine``.

    Each table tracks its own progress, so a failure between the two commits causes no data loss or duplicates.
    """

    def write_batch(batch: MicroBatch) -> None:
        with split_lines_materialized(batch.rows, text_column, schema) as (
            valid_df,
            rejected_df,
        ):
            batch.append_once(table, valid_df, layout)
            batch.append_once(quarantine, rejected_df.hint("rebalance"))

    return start(lines, write_batch, checkpoint, interval)


def watch_hourly_volume(
    stream: DataFrame,
    table: BronzeTable,
    checkpoint: str,
    time_column: str,
    group_by: Sequence[str],
    run_column: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite ``table`` after each batch with the ``hourly_counts`` of all rows received so far.

    The state holds one row per hour and group, which is small enough that it never needs to expire.
    """
    counts_df = hourly_counts(stream, time_column, group_by, run_column)

    def write_batch(batch: MicroBatch) -> None:
        table.overwrite(batch.rows.hint("rebalance"))

    return start(counts_df, write_batch, checkpoint, interval, "complete")
