"""Backfill, repair, rollback and read queries for the stored transaction table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bronzemill.filmshop.audits import SNAPSHOT_CHANGES_SQL
from bronzemill.filmshop.increments import INCREMENT_SQL
from bronzemill.filmshop.lake import (
    MONTHLY_LAYOUT,
    TXN_KEY,
    TXN_TIME,
    YEAR_MONTH_SQL,
    Lake,
    union_with_labels,
)
from bronzemill.filmshop.merges import MERGED_SNAPSHOTS_SQL
from bronzemill.plans.incremental import incremental_load
from bronzemill.plans.periods import backfill_months, repair_months
from bronzemill.plans.snapshots import merge_snapshot
from bronzemill.tables.reads import changes_between, read_period


def partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the May to July 2024 partitions, including late rows and deletes, and return the table."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first", MONTHLY_LAYOUT)
    backfill_months(
        lake.source("txn_later"), table, TXN_KEY, date(2024, 5, 1), date(2024, 7, 1)
    )
    return table.read()


BACKFILLED_TRANSACTIONS_SQL = f"""
WITH reload AS (SELECT * FROM txn_later WHERE txn_date >= '2024-05-01' AND txn_date < '2024-08-01')
SELECT *, {YEAR_MONTH_SQL} FROM (
    SELECT * FROM reload
    UNION ALL
    SELECT * FROM txn_first ANTI JOIN reload USING (txn_id)
    WHERE txn_date IS NULL OR txn_date < '2024-05-01' OR txn_date >= '2024-08-01'
)
"""


def repair_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each monthly partition that differs from the source and return the table."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first", MONTHLY_LAYOUT)
    repair_months(lake.source("txn_later"), table, TXN_KEY)
    return table.read()


REPAIRED_TRANSACTIONS_SQL = f"SELECT *, {YEAR_MONTH_SQL} FROM txn_later"


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by an incremental upsert, reading only the added and removed files."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    previous_version = table.version()
    incremental_load(lake.source("txn_later"), table, TXN_KEY, TXN_TIME)
    return changes_between(previous_version, table.version(), TXN_KEY)


UPSERT_CHANGES_SQL = (
    f"SELECT * FROM ({SNAPSHOT_CHANGES_SQL}) SEMI JOIN ({INCREMENT_SQL}) USING (txn_id)"
)


def table_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for three table versions: the initial load, a merge and its rollback."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    merge_snapshot(lake.source("txn_later"), table, TXN_KEY)
    table.restore(1)
    totals_by_version = {
        version.number: version.read().agg(
            count("*").alias("n_rows"),
            F.max(TXN_TIME).alias("watermark"),
            F.sum("amount").alias("total_amount"),
        )
        for version in table.versions()
    }
    return union_with_labels("version_no", totals_by_version)


TOTALS_PER_VERSION_SQL = f"""
SELECT unnest([1, 3]) AS version_no, count(*) AS n_rows, max(txn_date) AS watermark,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM txn_first
UNION ALL
SELECT 2, count(*), max(txn_date), sum(amount)::DECIMAL(22,2) FROM ({MERGED_SNAPSHOTS_SQL})
"""


def time_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions in a fixed time range from the four monthly partitions it overlaps."""
    table = Lake(spark, data_dir).load("txn_later", MONTHLY_LAYOUT)
    return read_period(table, datetime(2023, 11, 15, 12), datetime(2024, 2, 10))


TIME_RANGE_TRANSACTIONS_SQL = f"""
SELECT *, {YEAR_MONTH_SQL} FROM txn_later
WHERE txn_date >= '2023-11-15 12:00:00' AND txn_date < '2024-02-10'
"""
