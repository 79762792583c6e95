"""Crash recovery scenarios: fail a job after it writes data but before it commits, then retry it.

Readers must see the previous table version until the retry commits, and the retry must not require cleanup.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from bronzemill.filmshop.increments import UPSERTED_TRANSACTIONS_SQL
from bronzemill.filmshop.lake import TXN_KEY, TXN_TIME, Lake, union_with_labels
from bronzemill.plans.full_load import full_load
from bronzemill.plans.incremental import incremental_load
from bronzemill.plans.periods import chunk_progress, chunk_report, load_in_quarters
from bronzemill.tables.table import BronzeTable, Version


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


class FaultInjectingTable(BronzeTable):
    """A table that crashes between writing files and committing the first version matching ``is_fatal``."""

    def __init__(
        self, table: BronzeTable, is_fatal: Callable[[Version], bool] = lambda _: True
    ):
        super().__init__(table.spark, table.path)
        self._is_fatal = is_fatal

    def commit(self, pending_version: Version, operation: str, **notes) -> Version:
        if self._is_fatal(pending_version):
            raise SimulatedCrash
        return super().commit(pending_version, operation, **notes)


def _crash_and_retry(
    table: BronzeTable, job: Callable[[BronzeTable], object]
) -> DataFrame:
    with suppress(SimulatedCrash):
        job(FaultInjectingTable(table))
    after_crash_df = table.read()
    job(table)
    snapshots_df = union_with_labels(
        "phase", {"after_stop": after_crash_df, "after_retry": table.read()}
    )
    return snapshots_df.select("phase", "txn_id", TXN_TIME, "txn_status", "amount")


def full_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows visible to readers after a full load crashes and after it is retried."""
    lake = Lake(spark, data_dir)
    source_df = lake.source("txn_later")
    return _crash_and_retry(
        lake.load("txn_first"), lambda table: full_load(source_df, table)
    )


FULL_LOAD_RESTART_SQL = """
SELECT 'after_stop' AS phase, txn_id, txn_date, txn_status, amount FROM txn_first
UNION ALL
SELECT 'after_retry', txn_id, txn_date, txn_status, amount FROM txn_later
"""


def incremental_upsert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows visible to readers after an incremental upsert crashes and after it is retried."""
    lake = Lake(spark, data_dir)
    source_df = lake.source("txn_later")
    return _crash_and_retry(
        lake.load("txn_first"),
        lambda table: incremental_load(source_df, table, TXN_KEY, TXN_TIME),
    )


UPSERT_RESTART_SQL = f"""
SELECT 'after_stop' AS phase, txn_id, txn_date, txn_status, amount FROM txn_first
UNION ALL
SELECT 'after_retry', txn_id, txn_date, txn_status, amount FROM ({UPSERTED_TRANSACTIONS_SQL})
"""


def chunked_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in quarterly chunks, crash on the third (or last, if fewer), resume and return the chunk report."""

    def should_crash(version: Version) -> bool:
        n_finished, n_chunks = chunk_progress(version)
        return n_finished == min(3, n_chunks)

    lake = Lake(spark, data_dir)
    source_df = lake.source("txn_later")
    table = lake.table("transactions")
    with suppress(SimulatedCrash):
        load_in_quarters(
            source_df, FaultInjectingTable(table, should_crash), TXN_TIME, stage=True
        )
    load_in_quarters(source_df, table, TXN_TIME, stage=True)
    return chunk_report(table, TXN_TIME)


QUARTER_CHUNKS_SQL = """
SELECT (row_number() OVER oldest_first)::INT AS chunk_no, quarter_start, n_rows,
       (sum(n_rows) OVER oldest_first)::BIGINT AS n_rows_so_far
FROM (
    SELECT date_trunc('quarter', txn_date)::DATE AS quarter_start, count(*) AS n_rows
    FROM txn_later GROUP BY 1
)
WINDOW oldest_first AS (ORDER BY quarter_start NULLS LAST)
"""
