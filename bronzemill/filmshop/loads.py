"""Full loads of the relational tables and of the transaction collection."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bronzemill.errors import SchemaMismatch
from bronzemill.filmshop.lake import (
    MONTHLY_TOTALS_SQL,
    TXN_TIME,
    YEAR_MONTH_SQL,
    Lake,
    union_with_labels,
    monthly_totals,
)
from bronzemill.plans.daily import outcome_report, run_loads
from bronzemill.plans.full_load import load_relational_table
from bronzemill.plans.reporting import log
from bronzemill.scratch import materialize


def _copy_table(lake: Lake, table: str, **options: Any) -> DataFrame:
    """Load a relational table and read it back by path."""
    load_relational_table(
        lake.spark, address=lake.data_dir, table=table, root=lake.root, **options
    )
    return lake.table(options.get("name", table)).read()


def relational_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the movie links unchanged into an unpartitioned table."""
    return _copy_table(Lake(spark, data_dir), "movie_links")


MOVIE_LINKS_SQL = "SELECT * FROM movie_links"


def relational_full_load_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies partitioned by the raw genre value. An empty genre reads back as null."""
    return _copy_table(Lake(spark, data_dir), "movies", partition_by=["genre"])


MOVIES_BY_GENRE_SQL = "SELECT * REPLACE (nullif(genre, '') AS genre) FROM movies"


def relational_parallel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings, which have no primary key, by reading eight ``account_id`` ranges in parallel."""
    return _copy_table(
        Lake(spark, data_dir), "ratings", split_column="account_id", num_ranges=8
    )


RATINGS_SQL = "SELECT * FROM ratings"


def document_full_load_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions partitioned by year and month. Both are null when the timestamp is null."""
    return Lake(spark, data_dir).load_collection("txn_later", month_of=TXN_TIME)


TRANSACTIONS_BY_MONTH_SQL = f"SELECT *, {YEAR_MONTH_SQL} FROM txn_later"


def document_full_load_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions without the payment and note columns. Unknown names in the drop list are ignored."""
    drop_columns = ["payment", "note", "no_such_column"]
    return Lake(spark, data_dir).load_collection("txn_later", drop_columns=drop_columns)


SLIM_TRANSACTIONS_SQL = "SELECT * EXCLUDE (payment, note) FROM txn_later"


def document_full_load_year_month_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions partitioned by year and month, dropping the source timestamp, payment and note."""
    lake = Lake(spark, data_dir)
    drop_columns = [TXN_TIME, "payment", "note"]
    return lake.load_collection(
        "txn_later", month_of=TXN_TIME, drop_columns=drop_columns
    )


SLIM_TRANSACTIONS_BY_MONTH_SQL = f"""
SELECT * EXCLUDE (txn_date, payment, note), {YEAR_MONTH_SQL} FROM txn_later
"""


def full_load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table's monthly totals after each of two full loads. The second leaves no stale partitions."""
    load = partial(
        Lake(spark, data_dir).load_collection, name="transactions", month_of=TXN_TIME
    )
    first_totals_df = materialize(monthly_totals(load("txn_first")))
    second_totals_df = monthly_totals(load("txn_later"))
    return union_with_labels("load_no", {1: first_totals_df, 2: second_totals_df})


TOTALS_PER_LOAD_SQL = f"""
SELECT 1 AS load_no, {MONTHLY_TOTALS_SQL} FROM txn_first GROUP BY 2, 3
UNION ALL
SELECT 2, {MONTHLY_TOTALS_SQL} FROM txn_later GROUP BY 2, 3
"""


def full_load_overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts after a schema change is rejected, and after ``overwrite_schema`` allows it."""
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    try:
        _copy_table(lake, "accounts_migrated", name="accounts")
    except SchemaMismatch as exc:
        log.warning("%s", exc)
    unchanged_df = table.read().select(lit("refused").alias("phase"), "*")
    overwritten_df = _copy_table(
        lake, "accounts_migrated", name="accounts", overwrite_schema=True
    )
    overwritten_df = overwritten_df.withColumn("phase", lit("replaced"))
    return unchanged_df.unionByName(overwritten_df, allowMissingColumns=True)


ACCOUNTS_IN_BOTH_SCHEMAS_SQL = """
SELECT 'refused' AS phase, * FROM accounts
UNION ALL BY NAME
SELECT 'replaced' AS phase, * FROM accounts_migrated
"""


def daily_bronze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six daily full loads and report their outcomes. One fails on a missing source table."""
    relational_config = {"kind": "relational", "address": data_dir}
    collection_config = {
        "kind": "collection",
        "format": "parquet",
        "address": data_dir,
        "month_of": TXN_TIME,
    }
    lake = Lake(spark, data_dir)
    load_configs = [
        {**relational_config, "table": "movie_links"},
        {**relational_config, "table": "no_such_table"},
        {**relational_config, "table": "movies", "partition_by": ["genre"]},
        {**relational_config, "table": "ratings"},
        {**relational_config, "table": "accounts"},
        {
            **collection_config,
            "collection": "txn_later",
            "register": lake.catalog_name("txn_later"),
        },
    ]
    outcomes = run_loads(
        spark, load_configs, lake.root, retry_wait=timedelta(0), max_at_once=4
    )
    return outcome_report(spark, outcomes)


DAILY_OUTCOMES_SQL = """
SELECT 'movie_links' AS source_name, 'succeeded' AS outcome, 1 AS attempts,
       count(*) AS n_rows, 3 AS n_columns
FROM movie_links
UNION ALL SELECT 'no_such_table', 'failed', 2, NULL, NULL
UNION ALL SELECT 'movies', 'succeeded', 1, count(*), 8 FROM movies
UNION ALL SELECT 'ratings', 'succeeded', 1, count(*), 4 FROM ratings
UNION ALL SELECT 'accounts', 'succeeded', 1, count(*), 10 FROM accounts
UNION ALL SELECT 'txn_later', 'succeeded', 1, count(*), 15 FROM txn_later
"""
