"""Watermark-based incremental loads of transactions and accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from bronzemill.filmshop.lake import (
    ACCOUNT_KEY,
    ACCOUNT_TIME,
    MONTHLY_LAYOUT,
    MONTHLY_TOTALS_SQL,
    ACCOUNT_VERSION_ORDER,
    RUN_TIME,
    TXN_KEY,
    TXN_TIME,
    YEAR_MONTH_SQL,
    Lake,
    union_with_labels,
    monthly_totals,
    read_source,
)
from bronzemill.operators.compare import merge_actions, partition_movements
from bronzemill.operators.runs import build_run_log
from bronzemill.operators.watermark import (
    compute_high_watermark,
    filter_since_watermark,
    watermark_summary,
)
from bronzemill.plans.incremental import (
    apply_guarded_runs,
    apply_runs,
    incremental_append,
    incremental_load,
    read_increment,
)
from bronzemill.plans.reporting import log
from bronzemill.sources.relational import RelationalTable
from bronzemill.tables.layout import Layout


def high_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's high watermark, with counts of rows at the watermark and with null timestamps."""
    time_columns = {
        "txn_first": TXN_TIME,
        "accounts": ACCOUNT_TIME,
        "ratings": "rated_at",
    }
    summaries = {
        table_name: watermark_summary(
            read_source(spark, data_dir, table_name), time_column
        )
        for table_name, time_column in time_columns.items()
    }
    return union_with_labels("table_name", summaries)


WATERMARKS_SQL = """
WITH times AS (
    SELECT 'txn_first' AS source, txn_date AS stamp FROM txn_first
    UNION ALL SELECT 'accounts', updated_at FROM accounts
    UNION ALL SELECT 'ratings', rated_at FROM ratings
)
SELECT table_name, max(stamp) AS watermark, count(source) AS n_rows,
       count(*) FILTER (stamp = mark) AS n_at_watermark, count(source) - count(stamp) AS n_undated
FROM (VALUES ('txn_first'), ('accounts'), ('ratings')) AS names (table_name)
LEFT JOIN (SELECT *, max(stamp) OVER (PARTITION BY source) AS mark FROM times) ON source = table_name
GROUP BY table_name
"""


def increment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions at or after the watermark, flagging those a strict comparison would miss."""
    watermark = compute_high_watermark(
        read_source(spark, data_dir, "txn_first"), TXN_TIME
    )
    increment_df = read_increment(read_source(spark, data_dir, "txn_later"), watermark)
    on_boundary = coalesce(col(TXN_TIME) == watermark.literal, lit(False))
    return increment_df.withColumn("on_boundary", on_boundary)


INCREMENT_SQL = """
SELECT * FROM txn_later
WHERE txn_date >= (SELECT max(txn_date) FROM txn_first)
   OR (SELECT max(txn_date) FROM txn_first) IS NULL
"""
FLAGGED_INCREMENT_SQL = f"""
SELECT *, coalesce(txn_date = (SELECT max(txn_date) FROM txn_first), false) AS on_boundary
FROM ({INCREMENT_SQL})
"""


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions at or after the watermark and return the updated table."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    incremental_load(lake.source("txn_later"), table, TXN_KEY, TXN_TIME)
    return table.read()


UPSERTED_TRANSACTIONS_SQL = f"""
WITH increment AS ({INCREMENT_SQL})
SELECT * FROM increment UNION ALL SELECT * FROM txn_first ANTI JOIN increment USING (txn_id)
"""


def incremental_upsert_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with a one-week lookback to catch late-arriving rows and updates with unchanged timestamps."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    lookback = timedelta(hours=168)
    incremental_load(
        lake.source("txn_later"), table, TXN_KEY, TXN_TIME, lookback=lookback
    )
    return table.read()


UPSERTED_WITH_LOOKBACK_SQL = """
WITH increment AS (
    SELECT * FROM txn_later
    WHERE txn_date >= (SELECT max(txn_date) - INTERVAL 168 HOUR FROM txn_first)
       OR (SELECT max(txn_date) FROM txn_first) IS NULL
)
SELECT * FROM increment UNION ALL SELECT * FROM txn_first ANTI JOIN increment USING (txn_id)
"""


def incremental_upsert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions, applying the target's monthly partitioning and column drops to the increment."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first", Layout(month_of=TXN_TIME, drop=["payment", "note"]))
    incremental_load(lake.source("txn_later"), table, TXN_KEY, TXN_TIME)
    return table.read()


UPSERTED_BY_MONTH_SQL = f"""
SELECT * EXCLUDE (payment, note), {YEAR_MONTH_SQL} FROM ({UPSERTED_TRANSACTIONS_SQL})
"""


def incremental_upsert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest change strictly after the watermark and return the updated table.

    Incomplete sign-ups have a null id, so they never match and are all inserted.
    """
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    changes_df = lake.source("account_updates")
    incremental_load(
        changes_df,
        table,
        ACCOUNT_KEY,
        ACCOUNT_TIME,
        inclusive=False,
        newest_by=ACCOUNT_VERSION_ORDER,
    )
    return table.read()


UPSERTED_ACCOUNTS_SQL = """
WITH increment AS (
    SELECT * EXCLUDE (change_id) FROM account_updates
    WHERE updated_at > (SELECT max(updated_at) FROM accounts)
       OR (SELECT max(updated_at) FROM accounts) IS NULL
    QUALIFY id IS NULL
        OR row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT * FROM accounts ANTI JOIN increment USING (id) UNION ALL BY NAME SELECT * FROM increment
"""


def keyless_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new rows to the ratings table, which has no primary key, using a one-week lookback."""
    table = Lake(spark, data_dir).load("ratings")
    incremental_append(
        RelationalTable(data_dir, "ratings_later"),
        table,
        "rated_at",
        lookback=timedelta(days=7),
    )
    return table.read()


APPENDED_RATINGS_SQL = """
SELECT * FROM ratings
UNION ALL
SELECT * FROM (SELECT * FROM ratings_later EXCEPT ALL SELECT * FROM ratings)
WHERE coalesce(rated_at >= (SELECT max(rated_at) - INTERVAL 7 DAY FROM ratings), true)
"""


def incremental_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for three runs: an initial load into an empty table, an incremental load and a rerun."""
    lake = Lake(spark, data_dir)
    first_df = lake.source("txn_first")
    later_df = lake.source("txn_later")
    table = lake.table("transactions")
    table.commit(table.blank(first_df), "create")
    metrics_by_run = {}
    for run_no, source_df in enumerate([first_df, later_df, later_df], 1):
        run = incremental_load(source_df, table, TXN_KEY, TXN_TIME)
        metrics_by_run[run_no] = run.merge.version.read().agg(
            run.watermark.literal.alias("watermark"),
            lit(run.merge.n_source_rows).cast("bigint").alias("n_increment"),
            lit(run.merge.n_updated).cast("bigint").alias("n_updated"),
            lit(run.merge.n_inserted).cast("bigint").alias("n_inserted"),
            count("*").alias("n_rows_after"),
        )
    return union_with_labels("run_no", metrics_by_run)


FIRST_RUNS_SQL = f"""
WITH second AS ({INCREMENT_SQL}),
stored AS ({UPSERTED_TRANSACTIONS_SQL}),
third AS (
    SELECT * FROM txn_later
    WHERE txn_date >= (SELECT max(txn_date) FROM stored) OR (SELECT max(txn_date) FROM stored) IS NULL
)
SELECT 1 AS run_no, NULL::TIMESTAMP AS watermark, count(*) AS n_increment, 0::BIGINT AS n_updated,
       count(*) AS n_inserted, count(*) AS n_rows_after
FROM txn_first
UNION ALL
SELECT 2, (SELECT max(txn_date) FROM txn_first), count(*), count(old.txn_id),
       count(*) - count(old.txn_id), (SELECT count(*) FROM stored)
FROM second LEFT JOIN txn_first AS old ON old.txn_id = second.txn_id
UNION ALL
SELECT 3, (SELECT max(txn_date) FROM stored), count(*), count(old.txn_id),
       count(*) - count(old.txn_id), (SELECT count(*) FROM stored) + count(*) - count(old.txn_id)
FROM third LEFT JOIN stored AS old ON old.txn_id = third.txn_id
"""


def upsert_row_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert, classifying each row of the increment as insert, update or unchanged."""
    target_df = read_source(spark, data_dir, "txn_first")
    increment_df = filter_since_watermark(
        read_source(spark, data_dir, "txn_later"),
        compute_high_watermark(target_df, TXN_TIME),
    )
    return merge_actions(target_df, increment_df, TXN_KEY, shown=TXN_TIME)


ROW_ACTIONS_SQL = f"""
SELECT new.txn_id,
       CASE WHEN old.txn_id IS NULL THEN 'insert'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged' ELSE 'update' END AS merge_action,
       old.txn_date AS old_txn_date, new.txn_date AS new_txn_date
FROM ({INCREMENT_SQL}) AS new LEFT JOIN txn_first AS old ON old.txn_id = new.txn_id
"""


def upsert_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly partition's row counts before and after an upsert, plus inserts, updates and moves."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first", MONTHLY_LAYOUT)
    source_df = lake.source("txn_later")
    before_df = table.read()
    run = incremental_load(source_df, table, TXN_KEY, TXN_TIME)
    increment_df = MONTHLY_LAYOUT.apply(
        filter_since_watermark(source_df, run.watermark)
    )
    return partition_movements(
        before_df, increment_df, table.read(), TXN_KEY, MONTHLY_LAYOUT.partition_columns
    )


PARTITION_MOVEMENTS_SQL = f"""
WITH moves AS (
    SELECT new.txn_date AS new_date, old.txn_date AS old_date, old.txn_id IS NULL AS is_new,
           date_trunc('month', new.txn_date) IS DISTINCT FROM date_trunc('month', old.txn_date) AS moved
    FROM ({INCREMENT_SQL}) AS new LEFT JOIN txn_first AS old ON old.txn_id = new.txn_id
),
ledger AS (
    SELECT txn_date, 'before' AS kind FROM txn_first
    UNION ALL SELECT new_date, 'inserted' FROM moves WHERE is_new
    UNION ALL SELECT new_date, if(moved, 'in', 'updated') FROM moves WHERE NOT is_new
    UNION ALL SELECT old_date, 'out' FROM moves WHERE moved AND NOT is_new
    UNION ALL SELECT txn_date, 'after' FROM ({UPSERTED_TRANSACTIONS_SQL})
)
SELECT {YEAR_MONTH_SQL},
       count(*) FILTER (kind = 'before') AS n_before, count(*) FILTER (kind = 'inserted') AS n_inserted,
       count(*) FILTER (kind = 'updated') AS n_updated, count(*) FILTER (kind = 'in') AS n_moved_in,
       count(*) FILTER (kind = 'out') AS n_moved_out, count(*) FILTER (kind = 'after') AS n_after,
       count(*) > n_before + n_after AS touched
FROM ledger GROUP BY 1, 2
"""


def catalog_table_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a table by path, then return its monthly totals read by catalog name and by path."""
    lake = Lake(spark, data_dir)
    catalog_name = lake.catalog_name("txn_first")
    lake.load("txn_first", MONTHLY_LAYOUT).register(catalog_name)
    log.info(
        "%s has %d rows before the upsert",
        catalog_name,
        spark.table(catalog_name).count(),
    )
    table = lake.table("txn_first")
    incremental_load(lake.source("txn_later"), table, TXN_KEY, TXN_TIME)
    totals_by_read_method = {
        "name": monthly_totals(spark.table(catalog_name)),
        "path": monthly_totals(table.read()),
    }
    return union_with_labels("read_by", totals_by_read_method)


TOTALS_BY_NAME_AND_PATH_SQL = f"""
SELECT unnest(['name', 'path']) AS read_by, *
FROM (SELECT {MONTHLY_TOTALS_SQL} FROM ({UPSERTED_TRANSACTIONS_SQL}) GROUP BY 1, 2)
"""


def scheduled_upsert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch of transactions using that run's watermark and return the final table."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_later")
    apply_runs(lake.source("txn_feed"), table, TXN_KEY, TXN_TIME, RUN_TIME)
    return table.read()


FLAGGED_DELIVERIES_SQL = """
SELECT *, coalesce(watermark IS NULL OR txn_date >= watermark, false) AS taken
FROM (
    SELECT DISTINCT *, greatest(
        (SELECT max(txn_date) FROM txn_later),
        (SELECT max(txn_date) FROM txn_feed AS earlier WHERE earlier.extracted_at < feed.extracted_at)
    ) AS watermark
    FROM txn_feed AS feed
)
"""
TRANSACTIONS_AFTER_RUNS_SQL = f"""
WITH last_taken AS (
    SELECT * EXCLUDE (extracted_at, watermark, taken) FROM ({FLAGGED_DELIVERIES_SQL}) WHERE taken
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY extracted_at DESC) = 1
)
SELECT * FROM last_taken UNION ALL SELECT * FROM txn_later ANTI JOIN last_taken USING (txn_id)
"""


def scheduled_runs_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch with the watermark capped at the previous extraction time.

    The cap prevents a future-dated row from causing later runs to skip data.
    """
    lake = Lake(spark, data_dir)
    table = lake.load("txn_later")
    loaded_at = datetime(2024, 7, 20, 6, 1)
    apply_guarded_runs(
        lake.source("txn_feed"), table, TXN_KEY, TXN_TIME, RUN_TIME, loaded_at=loaded_at
    )
    return table.read()


TRANSACTIONS_AFTER_GUARDED_RUNS_SQL = """
WITH RECURSIVE runs AS (
    SELECT extracted_at, row_number() OVER by_time AS run_no,
           lag(extracted_at, 1, TIMESTAMP '2024-07-20 06:01:00') OVER by_time AS last_read
    FROM (SELECT DISTINCT extracted_at FROM txn_feed) WINDOW by_time AS (ORDER BY extracted_at)
),
deliveries AS (SELECT DISTINCT txn_id, txn_date, runs.* FROM txn_feed JOIN runs USING (extracted_at)),
states AS (
    SELECT 0::BIGINT AS run_no, txn_id, txn_date, NULL::TIMESTAMP AS taken_at
    FROM (SELECT txn_id FROM txn_later UNION SELECT txn_id FROM txn_feed) LEFT JOIN txn_later USING (txn_id)
    UNION ALL
    SELECT old.run_no + 1, old.txn_id, if(new.txn_id IS NULL, old.txn_date, new.txn_date),
           coalesce(new.extracted_at, old.taken_at)
    FROM (SELECT *, max(txn_date) OVER () AS mark FROM states) AS old
    LEFT JOIN deliveries AS new ON new.txn_id = old.txn_id AND new.run_no = old.run_no + 1
        AND (mark IS NULL OR new.txn_date >= least(mark, last_read))
    WHERE old.run_no < (SELECT count(*) FROM runs)
),
taken AS (
    SELECT txn_id, taken_at AS extracted_at FROM states
    WHERE run_no = (SELECT count(*) FROM runs) AND taken_at IS NOT NULL
)
SELECT DISTINCT * EXCLUDE (extracted_at) FROM txn_feed SEMI JOIN taken USING (txn_id, extracted_at)
UNION ALL
SELECT * FROM txn_later ANTI JOIN taken USING (txn_id)
"""


def scheduled_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's watermark and its counts of skipped, updated and inserted documents."""
    target_df, feed_df = (
        read_source(spark, data_dir, name) for name in ("txn_later", "txn_feed")
    )
    return build_run_log(
        feed_df,
        target_df,
        compute_high_watermark(target_df, TXN_TIME),
        TXN_KEY,
        RUN_TIME,
    )


RUN_LOG_SQL = f"""
WITH judged AS ({FLAGGED_DELIVERIES_SQL}),
looked_up AS (
    SELECT *, txn_id IN (SELECT txn_id FROM txn_later) OR EXISTS (
        SELECT 1 FROM judged AS earlier
        WHERE earlier.taken AND earlier.txn_id = doc.txn_id AND earlier.extracted_at < doc.extracted_at
    ) AS held
    FROM judged AS doc
)
SELECT extracted_at, watermark, count(*) AS n_docs, count(*) FILTER (NOT taken) AS n_skipped,
       count(*) FILTER (taken AND held) AS n_updated, count(*) FILTER (taken AND NOT held) AS n_inserted
FROM looked_up GROUP BY 1, 2
"""
