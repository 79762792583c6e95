"""Full-snapshot merges, including handling of null, duplicate and struct keys and schema changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from bronzemill.errors import AmbiguousMatch, SchemaMismatch
from bronzemill.filmshop.lake import (
    ACCOUNT_KEY,
    ACCOUNT_VERSION_ORDER,
    TXN_KEY,
    Lake,
    read_source,
)
from bronzemill.operators.keys import latest_per_key, find_duplicate_keys
from bronzemill.operators.schema import schema_change_report
from bronzemill.plans.reporting import log
from bronzemill.plans.snapshots import (
    merge_marking_deleted,
    merge_setting_aside,
    merge_snapshot,
)
from bronzemill.tables.layout import Layout
from bronzemill.tables.maintenance import rows_per_file


def _version_count_aggregates() -> dict[str, Column]:
    return {"n_versions": count_distinct("change_id")}


def full_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every transaction in a later snapshot, regardless of timestamp, and return the updated table."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    merge_snapshot(lake.source("txn_later"), table, TXN_KEY, stable_source=True)
    return table.read()


MERGED_SNAPSHOTS_SQL = """
SELECT * FROM txn_later UNION ALL SELECT * FROM txn_first ANTI JOIN txn_later USING (txn_id)
"""


def upsert_mark_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a snapshot and soft-delete transactions that are no longer in the source."""
    lake = Lake(spark, data_dir)
    table = lake.table("transactions")
    table.overwrite(lake.source("txn_first").withColumn("is_deleted", lit(False)))
    merge_marking_deleted(lake.source("txn_later"), table, TXN_KEY, flag="is_deleted")
    return table.read()


FLAGGED_DELETES_SQL = """
SELECT *, false AS is_deleted FROM txn_later
UNION ALL
SELECT *, true FROM txn_first ANTI JOIN txn_later USING (txn_id)
"""


def upsert_struct_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on the document store's ``object_id`` struct, deduplicating the source by highest ``txn_id``."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    merge_snapshot(lake.source("txn_later"), table, ["object_id"], newest_by=TXN_KEY)
    return table.read()


MERGED_ON_OBJECT_ID_SQL = """
WITH new AS (
    SELECT * FROM txn_later
    QUALIFY row_number() OVER (PARTITION BY object_id.oid ORDER BY txn_id DESC) = 1
)
SELECT new.* FROM new LEFT JOIN txn_first AS old
    ON old.object_id.oid IS NOT DISTINCT FROM new.object_id.oid
UNION ALL
SELECT old.* FROM txn_first AS old ANTI JOIN new
    ON old.object_id.oid IS NOT DISTINCT FROM new.object_id.oid
"""


def upsert_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with a target of eight files and return the row count, file count and maximum rows per file."""
    lake = Lake(spark, data_dir)
    table = lake.load("txn_first")
    merge_snapshot(
        lake.source("txn_later"), table, TXN_KEY, num_files=8, stable_source=True
    )
    return rows_per_file(table.version().data).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count("*").cast("int").alias("n_files"),
        zeroifnull(F.max("n_rows")).alias("largest_file_rows"),
    )


def newest_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change and the version count for each account."""
    changes_df = read_source(spark, data_dir, "account_updates")
    latest_df = latest_per_key(
        changes_df, ACCOUNT_KEY, ACCOUNT_VERSION_ORDER, _version_count_aggregates()
    )
    return latest_df.select(
        *[
            "id",
            "updated_at",
            "email",
            "full_name",
            "country",
            "tier",
            "points",
            "balance",
        ],
        *["is_active", "joined_on", "change_id", "n_versions"],
    )


LATEST_ACCOUNTS_SQL = """
SELECT id, updated_at, email, full_name, country, tier, points, balance, is_active, joined_on,
       change_id, count(DISTINCT change_id) OVER (PARTITION BY id) AS n_versions
FROM account_updates WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
"""


def upsert_partitioned_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest change into a table partitioned by country.

    An account whose country changes moves to the new partition.
    """
    lake = Lake(spark, data_dir)
    table = lake.load("accounts", Layout(partition_by=["country"]))
    latest_df = latest_per_key(
        lake.source("account_updates"), ACCOUNT_KEY, ACCOUNT_VERSION_ORDER
    )
    merge_snapshot(latest_df, table, ACCOUNT_KEY)
    return table.read()


ACCOUNTS_BY_COUNTRY_SQL = f"""
WITH newest AS (SELECT * EXCLUDE (change_id, n_versions) FROM ({LATEST_ACCOUNTS_SQL}))
SELECT * REPLACE (nullif(country, '') AS country)
FROM (SELECT * FROM newest UNION ALL BY NAME SELECT * FROM accounts ANTI JOIN newest USING (id))
"""


def merge_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate account keys in the raw change log, flagging those that cause the merge to fail."""
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    changes_df = lake.source("account_updates")
    report_df = find_duplicate_keys(
        changes_df, table.read(), ACCOUNT_KEY, _version_count_aggregates()
    )
    try:
        merge_snapshot(changes_df, table, ACCOUNT_KEY)
    except AmbiguousMatch as exc:
        log.warning("%s", exc)
    return report_df


DUPLICATE_ACCOUNTS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT change_id) AS n_versions,
       id IN (SELECT id FROM accounts) AS blocks_merge
FROM account_updates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def upsert_null_and_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw change log into the accounts table, quarantining ambiguous matches."""
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    quarantine_table = lake.table("accounts_quarantine")
    merge_setting_aside(
        lake.source("account_updates"), table, ACCOUNT_KEY, quarantine_table
    )
    return table.read()


ACCOUNTS_WITHOUT_AMBIGUOUS_SQL = """
WITH usable AS (
    SELECT * EXCLUDE (change_id) FROM account_updates ANTI JOIN (
        SELECT id FROM account_updates SEMI JOIN accounts USING (id) GROUP BY id HAVING count(*) > 1
    ) USING (id)
)
SELECT * FROM accounts ANTI JOIN usable USING (id) UNION ALL BY NAME SELECT * FROM usable
"""


def schema_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema differences that prevent merging the migrated accounts into the target table."""
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    migrated_df = lake.source("accounts_migrated")
    report_df = schema_change_report(table.read(), migrated_df, ACCOUNT_KEY)
    try:
        merge_snapshot(migrated_df, table, ACCOUNT_KEY)
    except SchemaMismatch as exc:
        log.warning("%s", exc)
    return report_df


SCHEMA_CHANGES_SQL = """
WITH spellings AS (
    SELECT side, column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS type_name
    FROM (SELECT 'target' AS side, * FROM (DESCRIBE accounts)
          UNION ALL SELECT 'source', * FROM (DESCRIBE accounts_migrated))
)
SELECT column_name, max(type_name) FILTER (side = 'target') AS target_type,
       max(type_name) FILTER (side = 'source') AS source_type,
       CASE WHEN target_type IS NULL THEN 'added' WHEN source_type IS NULL THEN 'missing'
            WHEN target_type = source_type THEN 'same' ELSE 'retyped' END AS difference,
       CASE column_name
           WHEN 'ui_lang' THEN (SELECT count(ui_lang) FROM accounts_migrated)
           WHEN 'country' THEN (SELECT count(country) FROM accounts SEMI JOIN accounts_migrated USING (id))
           WHEN 'points' THEN (SELECT count(points) - count(TRY_CAST(points AS INT)) FROM accounts_migrated)
           ELSE 0 END AS n_at_risk
FROM spellings GROUP BY column_name
"""


def upsert_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the migrated accounts with schema evolution.

    One column is added, one is widened and one that is missing from the source is preserved.
    """
    lake = Lake(spark, data_dir)
    table = lake.load("accounts")
    merge_snapshot(
        lake.source("accounts_migrated"),
        table,
        ACCOUNT_KEY,
        evolve_schema=True,
        stable_source=True,
    )
    return table.read()


EVOLVED_ACCOUNTS_SQL = """
SELECT * FROM accounts ANTI JOIN accounts_migrated USING (id)
UNION ALL BY NAME
SELECT new.*, old.country FROM accounts_migrated AS new LEFT JOIN accounts AS old ON old.id = new.id
"""
