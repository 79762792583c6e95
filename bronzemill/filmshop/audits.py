"""Data quality audits: profiling, source reconciliation, ingestion lag and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzemill.filmshop.increments import UPSERTED_TRANSACTIONS_SQL
from bronzemill.filmshop.lake import (
    ACCOUNT_KEY,
    ACCOUNT_TIME,
    MONTHLY_LAYOUT,
    RUN_TIME,
    TXN_KEY,
    TXN_TIME,
    YEAR_MONTH_SQL,
    Lake,
    read_source,
)
from bronzemill.operators import compare, estimates
from bronzemill.operators.history import build_scd2_history
from bronzemill.operators.profile import preview, profile_columns
from bronzemill.operators.references import ForeignKey, find_orphan_keys
from bronzemill.operators.runs import ingestion_lag_report
from bronzemill.operators.volume import daily_anomalies
from bronzemill.operators.watermark import compute_high_watermark, watermark_predicate
from bronzemill.plans.reporting import log

REFERENCES = (
    ForeignKey("txn_later", "account_id", "accounts", "id"),
    ForeignKey("ratings", "account_id", "accounts", "id"),
    ForeignKey("txn_later", "movie_id", "movies", "movie_id"),
    ForeignKey("ratings", "movie_id", "movies", "movie_id"),
    ForeignKey("movie_links", "movie_id", "movies", "movie_id"),
)


def _read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, data_dir, "txn_first"), read_source(
        spark, data_dir, "txn_later"
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five transactions with the lowest IDs to preview the source before loading it."""
    transactions_df = read_source(spark, data_dir, "txn_later")
    log.info("txn_later has the schema\n%s", transactions_df.schema.treeString())
    return preview(transactions_df, TXN_KEY)


FIRST_TRANSACTIONS_SQL = "SELECT * FROM txn_later ORDER BY txn_id LIMIT 5"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction column: type, null count, distinct count, range and maximum length."""
    return profile_columns(read_source(spark, data_dir, "txn_later"))


# Each transaction column's data type and the SQL for its six type-specific statistics.
_NUMERIC_STATS_SQL = "count(DISTINCT {0}), min({0})::DECIMAL(22,2), max({0})::DECIMAL(22,2), NULL, NULL, NULL"
_TIMESTAMP_STATS_SQL = "count(DISTINCT {0}), NULL, NULL, min({0}), max({0}), NULL"
_STRING_STATS_SQL = "count(DISTINCT {0}), NULL, NULL, NULL, NULL, max(length({0}))::INT"
_ARRAY_STATS_SQL = "NULL, NULL, NULL, NULL, NULL, max(len({0}))::INT"
_STRUCT_STATS_SQL = "NULL, NULL, NULL, NULL, NULL, NULL"
_PROFILED_COLUMNS = (
    ("txn_id", "bigint", _NUMERIC_STATS_SQL),
    ("object_id", "struct<oid:string>", _STRUCT_STATS_SQL),
    ("txn_date", "timestamp_ntz", _TIMESTAMP_STATS_SQL),
    ("account_id", "bigint", _NUMERIC_STATS_SQL),
    ("movie_id", "bigint", _NUMERIC_STATS_SQL),
    ("txn_kind", "string", _STRING_STATS_SQL),
    ("txn_status", "string", _STRING_STATS_SQL),
    ("amount", "decimal(12,2)", _NUMERIC_STATS_SQL),
    ("currency", "string", _STRING_STATS_SQL),
    (
        "payment",
        "struct<tender:string,last4:string,installments:int>",
        _STRUCT_STATS_SQL,
    ),
    ("tags", "array<string>", _ARRAY_STATS_SQL),
    (
        "extras",
        "array<struct<sku:string,qty:int,price:decimal(8,2)>>",
        _ARRAY_STATS_SQL,
    ),
    ("note", "string", _STRING_STATS_SQL),
)
_PROFILE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', {position}, '{data_type}', count(*), count(*) - count({name}),"
    f" {stats_sql.format(name)} FROM txn_later"
    for position, (name, data_type, stats_sql) in enumerate(_PROFILED_COLUMNS, 1)
)
COLUMN_PROFILE_SQL = f"""
SELECT * FROM ({_PROFILE_ROWS_SQL}) AS profile (
    column_name, column_no, data_type, n_rows, n_null, n_distinct,
    min_number, max_number, min_time, max_time, max_length
)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between two snapshots, with the changed column names."""
    return compare.snapshot_diff(*_read_snapshots(spark, data_dir), TXN_KEY)


SNAPSHOT_CHANGES_SQL = """
SELECT coalesce(old.txn_id, new.txn_id) AS txn_id,
       CASE WHEN old.txn_id IS NULL THEN 'insert'
            WHEN new.txn_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       [name FOR name IN json_keys(to_json(old))
        IF old.txn_id = new.txn_id AND (to_json(old) -> name) IS DISTINCT FROM (to_json(new) -> name)
       ] AS changed_columns
FROM txn_first AS old FULL JOIN txn_later AS new ON old.txn_id = new.txn_id
WHERE old IS DISTINCT FROM new
"""


def source_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source changes an incremental upsert misses: late-arriving rows and deletes."""
    target_df, source_df = _read_snapshots(spark, data_dir)
    incremental_filter = watermark_predicate(
        source_df, compute_high_watermark(target_df, TXN_TIME)
    )
    return compare.reconcile(
        target_df, source_df, TXN_KEY, shown=TXN_TIME, merged=incremental_filter
    )


MISSED_CHANGES_SQL = f"""
SELECT coalesce(target.txn_id, source.txn_id) AS txn_id,
       CASE WHEN target.txn_id IS NULL THEN 'missing_in_target'
            WHEN source.txn_id IS NULL THEN 'deleted_at_source' ELSE 'stale' END AS issue,
       target.txn_date AS target_txn_date, source.txn_date AS source_txn_date
FROM ({UPSERTED_TRANSACTIONS_SQL}) AS target
FULL JOIN txn_later AS source ON target.txn_id = source.txn_id
WHERE target IS DISTINCT FROM source
"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows re-read and the changes captured and missed for lookback windows of 0 to 90 days."""
    target_df, source_df = _read_snapshots(spark, data_dir)
    watermark = compute_high_watermark(target_df, TXN_TIME)
    return compare.lookback_coverage(
        target_df, source_df, TXN_KEY, watermark, hours=[0, 24, 168, 720, 2160]
    )


LOOKBACK_COVERAGE_SQL = """
WITH judged AS (
    SELECT unnest([0, 24, 168, 720, 2160]) AS lookback_hours, new.txn_date,
           old IS DISTINCT FROM new AS is_change, (SELECT max(txn_date) FROM txn_first) AS mark
    FROM txn_later AS new LEFT JOIN txn_first AS old ON old.txn_id = new.txn_id
)
SELECT lookback_hours, count(*) FILTER (is_read) AS n_read,
       count(*) FILTER (is_change AND is_read) AS n_caught,
       count(*) FILTER (is_change) - n_caught AS n_missed
FROM (SELECT unnest([0, 24, 168, 720, 2160]) AS lookback_hours)
LEFT JOIN (
    SELECT *, mark IS NULL OR txn_date >= mark - to_hours(lookback_hours) AS is_read FROM judged
) USING (lookback_hours)
GROUP BY lookback_hours
"""


def partition_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and total amounts for target and source, and whether each month is in sync."""
    target_df, source_df = map(MONTHLY_LAYOUT.apply, _read_snapshots(spark, data_dir))
    return compare.control_totals(
        target_df, source_df, MONTHLY_LAYOUT.partition_columns, summed=["amount"]
    )


CONTROL_TOTALS_SQL = f"""
WITH copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 't') AS n_target,
           count(*) FILTER (side = 's') AS n_source
    FROM (SELECT *, 't' AS side FROM txn_first UNION ALL SELECT *, 's' FROM txn_later) GROUP BY ALL
)
SELECT {YEAR_MONTH_SQL}, sum(n_target)::BIGINT AS target_rows, sum(n_source)::BIGINT AS source_rows,
       sum(amount * nullif(n_target, 0))::DECIMAL(22,2) AS target_amount,
       sum(amount * nullif(n_source, 0))::DECIMAL(22,2) AS source_amount,
       bool_and(n_target = n_source) AS in_sync
FROM copies GROUP BY 1, 2
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and future-dated documents per daily run, to help size the lookback window."""
    return ingestion_lag_report(
        read_source(spark, data_dir, "txn_feed"), TXN_KEY, TXN_TIME, RUN_TIME
    )


LAG_QUANTILES_SQL = """
WITH runs AS (
    SELECT extracted_at, sum(n_copies)::BIGINT AS n_delivered, count(*) AS n_docs,
           count(*) - count(lag) AS n_undated, count(*) FILTER (txn_date > extracted_at) AS n_future,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (
        SELECT extracted_at, txn_date, count(*) AS n_copies,
               epoch_us(extracted_at) - epoch_us(txn_date) AS micros,
               (micros - (micros % 1000000 + 1000000) % 1000000) // 1000000 AS lag
        FROM txn_feed GROUP BY extracted_at, txn_id, txn_date
    )
    GROUP BY extracted_at
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_s,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag_s, lags[-1] AS max_lag_s
FROM runs
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account and movie IDs that are referenced by other tables but missing from their parent table."""
    table_names = {
        name for fk in REFERENCES for name in (fk.child_table, fk.parent_table)
    }
    return find_orphan_keys(
        {name: read_source(spark, data_dir, name) for name in table_names}, REFERENCES
    )


ORPHANS_SQL = """
WITH used (child_table, child_column, missing_id) AS (
    SELECT 'txn_later', 'account_id', account_id FROM txn_later ANTI JOIN accounts ON id = account_id
    UNION ALL SELECT 'ratings', 'account_id', account_id FROM ratings ANTI JOIN accounts ON id = account_id
    UNION ALL SELECT 'txn_later', 'movie_id', movie_id FROM txn_later ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'ratings', 'movie_id', movie_id FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'movie_links', 'movie_id', movie_id FROM movie_links ANTI JOIN movies USING (movie_id)
)
SELECT *, count(*) AS n_rows FROM used WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table tracking each account's tier and country."""
    lake = Lake(spark, data_dir)
    updates_df = lake.source("account_updates")
    versions_df = lake.source("accounts").unionByName(
        updates_df, allowMissingColumns=True
    )
    table = lake.table("account_history")
    table.overwrite(
        build_scd2_history(
            versions_df, ACCOUNT_KEY, ACCOUNT_TIME, ["tier", "country"], ["change_id"]
        )
    )
    return table.read()


ACCOUNT_PERIODS_SQL = """
WITH timeline AS (
    SELECT * FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM account_updates)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM timeline WINDOW earlier AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER earlier = 1 OR tier IS DISTINCT FROM lag(tier) OVER earlier
        OR country IS DISTINCT FROM lag(country) OVER earlier
)
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, tier, country
FROM starts
"""


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily transaction counts with the volume expected from trend and day of week."""
    daily_volume_df = daily_anomalies(
        read_source(spark, data_dir, "txn_later"), TXN_TIME
    )
    return daily_volume_df.withColumnRenamed("day", "txn_day")


DAILY_VOLUME_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(txn_date)::DATE, max(txn_date)::DATE, INTERVAL 1 DAY))::DATE AS txn_day
    FROM txn_later
),
days AS (
    SELECT txn_day, count(txn_id) AS n_rows, txn_day - DATE '1970-01-01' AS number
    FROM calendar LEFT JOIN txn_later ON txn_date::DATE = txn_day GROUP BY txn_day
),
centred AS (
    SELECT *, number - avg(number) OVER weekday AS x, avg(n_rows) OVER weekday AS level
    FROM days WINDOW weekday AS (PARTITION BY dayofweek(txn_day))
),
fitted AS (
    SELECT txn_day, n_rows, level + x * coalesce(
        sum(x * (n_rows - level)) OVER () / nullif(sum(x * x) OVER (), 0), 0
    ) AS expected_rows
    FROM centred
)
SELECT *, abs(n_rows - expected_rows) > greatest(1, 3 * sqrt(avg((n_rows - expected_rows) ** 2) OVER ()))
          AS is_anomaly
FROM fitted
"""


def approx_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts with estimates of distinct accounts, distinct movies and median amount."""
    return estimates.group_profile(
        MONTHLY_LAYOUT.apply(read_source(spark, data_dir, "txn_later")),
        MONTHLY_LAYOUT.partition_columns,
        distinct={"approx_accounts": "account_id", "approx_movies": "movie_id"},
        medians={"approx_median_amount": "amount"},
    )


def approx_scan_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds for reading transactions in 16 balanced partitions by transaction or account ID."""
    transactions_df = read_source(spark, data_dir, "txn_later")
    return estimates.estimate_partition_bounds(
        transactions_df, ["txn_id", "account_id"], num_ranges=16
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and movies that appear in at least 1% of transactions."""
    transactions_df = read_source(spark, data_dir, "txn_later")
    return estimates.find_heavy_hitters(
        transactions_df, ["account_id", "movie_id"], min_share=0.01
    )
