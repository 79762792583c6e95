"""Jobs for downstream consumers of bronze tables: external readers, summaries and data erasure requests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from bronzemill.filmshop.increments import UPSERTED_TRANSACTIONS_SQL
from bronzemill.filmshop.lake import (
    MONTHLY_LAYOUT,
    MONTHLY_TOTALS_SQL,
    TXN_KEY,
    TXN_TIME,
    Lake,
    union_with_labels,
)
from bronzemill.filmshop.merges import MERGED_SNAPSHOTS_SQL
from bronzemill.functions.timestamps import YEAR_MONTH
from bronzemill.plans.erasure import erase
from bronzemill.plans.flat_tables import load_flat_tables
from bronzemill.plans.full_load import full_load
from bronzemill.plans.incremental import incremental_load
from bronzemill.plans.snapshots import merge_snapshot
from bronzemill.plans.summaries import DailySummary, refresh_summary
from bronzemill.scratch import materialize
from bronzemill.session import run_concurrently
from bronzemill.tables.layout import TABLE_FORMATS, Layout
from bronzemill.tables.table import BronzeTable


def table_for_outside_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals a plain Parquet or ORC reader sees after a load, a merge and a reload."""
    lake = Lake(spark, data_dir)
    first_df = lake.source("txn_first")
    later_df = lake.source("txn_later")

    def compute_mirror_totals(table_format: str) -> DataFrame:
        table = lake.table(f"transactions_{table_format}")
        layout = Layout(month_of=TXN_TIME, table_format=table_format, mirror=True)
        totals_by_commit = {}
        load_steps = [
            partial(full_load, first_df, table, layout),
            partial(merge_snapshot, later_df, table, TXN_KEY, layout=layout),
            partial(full_load, later_df, table, layout),
        ]
        for commit_no, load_step in enumerate(load_steps, 1):
            load_step()
            totals_by_commit[commit_no] = materialize(
                _aggregate_monthly_metrics(
                    spark.read.format(table_format).load(table.mirror_path)
                )
            )
        return union_with_labels("commit_no", totals_by_commit)

    results = run_concurrently(
        spark,
        [
            partial(compute_mirror_totals, table_format)
            for table_format in TABLE_FORMATS
        ],
    )
    return union_with_labels("table_format", dict(zip(TABLE_FORMATS, results)))


def _aggregate_monthly_metrics(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.groupBy(*(col(name).cast("int") for name in YEAR_MONTH)).agg(
        count("*").alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.max(TXN_TIME).alias("last_txn_date"),
    )


TOTALS_PER_COMMIT_SQL = f"""
SELECT unnest(['parquet', 'orc']) AS table_format, * FROM (
    SELECT commit_no, {MONTHLY_TOTALS_SQL}, max(txn_date) AS last_txn_date FROM (
        SELECT 1 AS commit_no, * FROM txn_first
        UNION ALL SELECT 2, * FROM ({MERGED_SNAPSHOTS_SQL})
        UNION ALL SELECT 3, * FROM txn_later
    ) GROUP BY 1, 2, 3
)
"""


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sales summary by day and currency after a load, an incremental upsert and a reload."""
    lake = Lake(spark, data_dir)
    metrics = {
        "n_txns": count("*"),
        "n_accounts": count_distinct("account_id"),
        "total_amount": F.sum("amount"),
    }
    bronze_table = lake.load("txn_first", MONTHLY_LAYOUT)
    later_df = lake.source("txn_later")
    sales_summary = DailySummary(TXN_TIME, "txn_day", ["currency"], metrics)
    refresh = partial(
        refresh_summary, bronze_table, lake.table("daily_sales"), sales_summary
    )

    sales_by_commit = {1: refresh().read()}
    incremental_load(later_df, bronze_table, TXN_KEY, TXN_TIME)
    sales_by_commit[2] = refresh().read()
    full_load(later_df, bronze_table, MONTHLY_LAYOUT)
    sales_by_commit[3] = refresh().read()
    return union_with_labels("commit_no", sales_by_commit)


DAILY_SALES_SQL = f"""
SELECT commit_no, txn_date::DATE AS txn_day, currency, count(*) AS n_txns,
       count(DISTINCT account_id) AS n_accounts, sum(amount)::DECIMAL(22,2) AS total_amount
FROM (
    SELECT 1 AS commit_no, * FROM txn_first
    UNION ALL SELECT 2, * FROM ({UPSERTED_TRANSACTIONS_SQL})
    UNION ALL SELECT 3, * FROM txn_later
) GROUP BY ALL
"""


def flatten_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten transactions into main, tags and extras tables and return the union of their rows."""
    lake = Lake(spark, data_dir)
    versions_by_table = load_flat_tables(
        lake.source("txn_later"), TXN_KEY, lake.root, "transactions"
    )
    flat_dfs = [
        version.read().withColumn("table_name", lit(name))
        for name, version in versions_by_table.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flat_dfs
    )
    leading_columns = ["table_name", *TXN_KEY, "element_no"]
    return combined_df.select(
        *leading_columns, *combined_df.drop(*leading_columns, "has_object_id").columns
    )


FLAT_TABLES_SQL = """
SELECT 'main' AS table_name, txn_id, NULL::INT AS element_no, object_id.oid AS object_id_oid, txn_date,
       account_id, movie_id, txn_kind, txn_status, amount, currency, payment IS NOT NULL AS has_payment,
       payment.tender AS payment_tender, payment.last4 AS payment_last4,
       payment.installments AS payment_installments, len(tags)::INT AS n_tags, len(extras)::INT AS n_extras, note
FROM txn_later
UNION ALL BY NAME
SELECT 'tags' AS table_name, txn_id, generate_subscripts(tags, 1)::INT AS element_no, unnest(tags) AS tag
FROM txn_later
UNION ALL BY NAME
SELECT 'extras' AS table_name, txn_id, element_no::INT AS element_no, extra.sku, extra.qty, extra.price
FROM (SELECT txn_id, generate_subscripts(extras, 1) AS element_no, unnest(extras) AS extra FROM txn_later)
"""


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase inactive accounts from three tables, including old versions, and report row counts before and after."""
    lake = Lake(spark, data_dir)
    inactive_ids_df = lake.source("accounts").where(~col("is_active")).select("id")

    def load_and_erase(
        table: BronzeTable, id_column: str, *source_names: str
    ) -> DataFrame:
        for source_name in source_names:
            table.overwrite(lake.source(source_name))
        report = erase(table, id_column, inactive_ids_df)
        return report.version.read().agg(
            lit(report.n_before).cast("bigint").alias("n_before"),
            count("*").alias("n_after"),
            count_distinct(id_column).alias("n_accounts_after"),
            lit(report.n_left).cast("bigint").alias("n_left"),
        )

    tables = {
        "accounts": ("id", "accounts"),
        "ratings": ("account_id", "ratings"),
        "transactions": ("account_id", "txn_first", "txn_later"),
    }
    reports = run_concurrently(
        spark,
        [
            partial(load_and_erase, lake.table(name), *args)
            for name, args in tables.items()
        ],
    )
    return union_with_labels("table_name", dict(zip(tables, reports)))


ERASURE_COUNTS_SQL = """
WITH owners AS (
    SELECT *, coalesce(id NOT IN (SELECT id FROM accounts WHERE NOT is_active), true) AS stays FROM (
        SELECT 'accounts' AS source, id FROM accounts
        UNION ALL SELECT 'ratings', account_id FROM ratings
        UNION ALL SELECT 'transactions', account_id FROM txn_later
    )
)
SELECT table_name, count(source) AS n_before, count(*) FILTER (stays) AS n_after,
       count(DISTINCT id) FILTER (stays) AS n_accounts_after, 0::BIGINT AS n_left
FROM (VALUES ('accounts'), ('ratings'), ('transactions')) AS names (table_name)
LEFT JOIN owners ON source = table_name GROUP BY table_name
"""
