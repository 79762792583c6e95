"""Analytical queries that reference tables only by catalog name or path.

The ``_..._QUERY`` statements are Spark SQL. Those with joins pre-aggregate transactions by
join key to avoid data skew from hot keys: the reseller's account and the best-selling movie.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bronzemill.filmshop.increments import (
    UPSERTED_ACCOUNTS_SQL,
    UPSERTED_TRANSACTIONS_SQL,
)
from bronzemill.filmshop.lake import (
    ACCOUNT_KEY,
    ACCOUNT_TIME,
    MONTHLY_LAYOUT,
    ACCOUNT_VERSION_ORDER,
    TXN_KEY,
    TXN_TIME,
    YEAR_MONTH_SQL,
    Lake,
)
from bronzemill.functions.columns import all_not_null
from bronzemill.operators.history import as_of_join
from bronzemill.operators.ordered import slice_skewed_groups
from bronzemill.plans.incremental import incremental_load
from bronzemill.session import run_concurrently
from bronzemill.tables.sql import run_sql

# Flag each buyer's first month per year and first month overall to make distinct counts additive across months.
# A count(DISTINCT) in the rollup would shuffle every buyer, along with the totals, once per grain.
_MONTHLY_REVENUE_QUERY = """
WITH txns AS (SELECT currency, year, month, account_id, amount FROM IDENTIFIER(:txn_later)),
buyer_months AS (
    SELECT currency, year, month,
           row_number() OVER history = 1 AS first_ever, lag(year) OVER history AS previous_year
    FROM (SELECT DISTINCT currency, year, month, account_id FROM txns WHERE account_id IS NOT NULL)
    WINDOW history AS (PARTITION BY currency, account_id ORDER BY year, month)
),
txns_and_buyers AS (
    SELECT currency, year, month, 1 AS n_txns, amount,
           false AS is_buyer, false AS first_of_year, false AS first_ever
    FROM txns
    UNION ALL
    SELECT currency, year, month, 0 AS n_txns, NULL AS amount,
           true AS is_buyer, first_ever OR year IS DISTINCT FROM previous_year AS first_of_year, first_ever
    FROM buyer_months
),
per_month AS (
    SELECT currency, year, month, sum(n_txns) AS n_txns, sum(amount) AS amount, count_if(is_buyer) AS n_buyers,
           count_if(first_of_year) AS n_first_of_year, count_if(first_ever) AS n_first_ever
    FROM txns_and_buyers GROUP BY ALL
)
SELECT currency, CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
       year, month, sum(n_txns) AS n_txns,
       CASE grouping_id() WHEN 0 THEN sum(n_buyers) WHEN 1 THEN sum(n_first_of_year)
                          ELSE sum(n_first_ever) END AS n_accounts,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM per_month GROUP BY currency, ROLLUP (year, month)
"""

_MOVIE_REVENUE_QUERY = """
WITH sales AS (
    SELECT movie_id, currency, count(*) AS n_txns, sum(amount) AS total_amount
    FROM IDENTIFIER(:txn_later) WHERE movie_id IS NOT NULL GROUP BY ALL
),
opinions AS (
    SELECT movie_id, count(stars) AS n_ratings, avg(CAST(stars AS DOUBLE)) AS mean_stars
    FROM IDENTIFIER(:ratings) GROUP BY movie_id
)
SELECT movie_id, currency, title, catalog_ref, n_txns, total_amount,
       coalesce(n_ratings, 0) AS n_ratings, mean_stars
FROM sales
LEFT JOIN IDENTIFIER(:movies) USING (movie_id)
LEFT JOIN IDENTIFIER(:movie_links) USING (movie_id)
LEFT JOIN opinions USING (movie_id)
"""

_TOP_MOVIES_QUERY = """
WITH counted AS (
    SELECT year(txn_date) AS year, month(txn_date) AS month, movie_id, count(*) AS n_txns
    FROM IDENTIFIER(:txn_later) WHERE txn_date IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY n_txns DESC, movie_id) AS place
    FROM counted
)
SELECT year, month, place, movie_id, title, n_txns
FROM ranked LEFT JOIN IDENTIFIER(:movies) USING (movie_id) WHERE place <= 10
"""

_EXTRAS_QUERY = """
SELECT extra.sku, currency, payment.tender, count(*) AS n_lines, count(DISTINCT txn_id) AS n_txns,
       sum(extra.qty) AS total_qty, CAST(sum(extra.qty * extra.price) AS DECIMAL(29,2)) AS total_value
FROM IDENTIFIER(:txn_later) LATERAL VIEW explode(extras) AS extra
GROUP BY ALL
"""

_SPEND_QUERY = """
WITH per_account AS (
    SELECT account_id, currency, count(*) AS n_txns, sum(amount) AS amount
    FROM IDENTIFIER(:transactions) GROUP BY ALL
)
SELECT country, tier, currency, sum(n_txns) AS n_txns, count(account_id) AS n_accounts,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM per_account LEFT JOIN IDENTIFIER(:accounts) ON id = account_id
GROUP BY ALL
"""

_BUYER_RATINGS_QUERY = """
WITH purchases AS (
    SELECT account_id, movie_id, count(*) AS n_txns FROM bronze.txn_later GROUP BY ALL
),
opinions AS (SELECT account_id, movie_id, max(stars) AS stars FROM bronze.ratings GROUP BY ALL),
per_movie AS (
    SELECT movie_id, tier, sum(n_txns) AS n_txns, count(stars) AS n_rated, sum(stars) AS stars
    FROM purchases
    LEFT JOIN opinions USING (account_id, movie_id)
    JOIN bronze.accounts ON id = account_id
    GROUP BY ALL
)
SELECT genre, tier, sum(n_txns) AS n_txns, count(catalog_ref) AS n_linked_movies,
       sum(n_rated) AS n_rated, try_divide(CAST(sum(stars) AS DOUBLE), sum(n_rated)) AS mean_stars
FROM per_movie JOIN movies USING (movie_id) LEFT JOIN movie_links USING (movie_id)
GROUP BY ALL
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, distinct buyers and revenue per currency by month, year and overall."""
    lake = Lake(spark, data_dir)
    lake.load("txn_later", MONTHLY_LAYOUT, register=True)
    return run_sql(
        spark,
        _MONTHLY_REVENUE_QUERY,
        parameters={"txn_later": lake.catalog_name("txn_later")},
    )


MONTHLY_REVENUE_SQL = f"""
SELECT currency, CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
       year, month, count(*) AS n_txns, count(DISTINCT account_id) AS n_accounts,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM (SELECT *, {YEAR_MONTH_SQL} FROM txn_later)
GROUP BY GROUPING SETS ((currency, year, month), (currency, year), (currency))
"""


def movie_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's revenue per currency, with its title, external catalog reference and mean rating."""
    catalog_names = Lake(spark, data_dir).attach(
        "txn_later", "movies", "movie_links", "ratings"
    )
    return run_sql(spark, _MOVIE_REVENUE_QUERY, parameters=catalog_names)


MOVIE_REVENUE_SQL = """
SELECT sale.movie_id, currency, any_value(title) AS title, any_value(catalog_ref) AS catalog_ref,
       count(*) AS n_txns, sum(amount)::DECIMAL(22,2) AS total_amount,
       (SELECT count(stars) FROM ratings WHERE ratings.movie_id = sale.movie_id) AS n_ratings,
       (SELECT avg(stars) FROM ratings WHERE ratings.movie_id = sale.movie_id) AS mean_stars
FROM txn_later AS sale LEFT JOIN movies USING (movie_id) LEFT JOIN movie_links USING (movie_id)
WHERE sale.movie_id IS NOT NULL GROUP BY sale.movie_id, currency
"""


def top_movies_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per month by transaction count, breaking ties by lowest ``movie_id``."""
    catalog_names = Lake(spark, data_dir).attach("txn_later", "movies")
    return run_sql(spark, _TOP_MOVIES_QUERY, parameters=catalog_names)


TOP_MOVIES_SQL = f"""
SELECT year, month,
       (row_number() OVER (PARTITION BY year, month ORDER BY n_txns DESC, movie_id))::INT AS place,
       movie_id, title, n_txns
FROM (
    SELECT {YEAR_MONTH_SQL}, movie_id, count(*) AS n_txns FROM txn_later
    WHERE txn_date IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
) LEFT JOIN movies USING (movie_id)
QUALIFY place <= 10
"""


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a chronological row number and running total per account and currency."""
    transactions_df = spark.table(
        Lake(spark, data_dir).attach("txn_later")["txn_later"]
    )
    entries_df = transactions_df.where(all_not_null(["account_id", TXN_TIME])).select(
        "txn_id", "account_id", "currency", TXN_TIME, "amount"
    )
    sliced_groups = slice_skewed_groups(
        entries_df, ["account_id", "currency"], [TXN_TIME, "txn_id"]
    )
    with_totals = sliced_groups.with_running_sums(
        {"entry_no": lit(1), "running_total": col("amount")}
    )
    return with_totals.rows().withColumn(
        "running_total", col("running_total").cast("decimal(22,2)")
    )


RUNNING_TOTALS_SQL = """
SELECT txn_id, account_id, currency, txn_date, amount, row_number() OVER statement AS entry_no,
       (sum(coalesce(amount, 0)) OVER statement)::DECIMAL(22,2) AS running_total
FROM txn_later WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
WINDOW statement AS (PARTITION BY account_id, currency ORDER BY txn_date, txn_id)
"""


def accounts_as_of_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's tier and country as of the transaction time."""
    catalog_names = Lake(spark, data_dir).attach(
        "txn_later", "accounts", "account_updates"
    )
    transactions_df, accounts_df, changes_df = map(spark.table, catalog_names.values())
    versions_df = accounts_df.unionByName(
        changes_df, allowMissingColumns=True
    ).withColumns(
        {
            "account_id": col("id"),
            TXN_TIME: col(ACCOUNT_TIME),
            "account_updated_at": col(ACCOUNT_TIME),
        }
    )
    events_df = transactions_df.select(
        "txn_id", "account_id", TXN_TIME, "amount", "currency"
    )
    state_columns = ["account_updated_at", "tier", "country"]
    return as_of_join(
        events_df,
        versions_df,
        ["account_id"],
        TXN_TIME,
        state_columns,
        tie_break=["change_id"],
    )


ACCOUNTS_AS_OF_TRANSACTIONS_SQL = """
WITH versions AS (
    SELECT * FROM (SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM account_updates)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT txn_id, account_id, txn_date, amount, currency, updated_at AS account_updated_at, tier, country
FROM txn_later LEFT JOIN versions ON id = account_id AND updated_at <= txn_date
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1
"""


def extras_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ``extras`` array and aggregate ticket add-on sales by SKU, currency and payment method."""
    return run_sql(
        spark, _EXTRAS_QUERY, parameters=Lake(spark, data_dir).attach("txn_later")
    )


EXTRAS_SALES_SQL = """
SELECT extra.sku, currency, payment.tender, count(*) AS n_lines, count(DISTINCT txn_id) AS n_txns,
       sum(extra.qty)::BIGINT AS total_qty,
       sum(extra.qty * extra.price::DECIMAL(20,2))::DECIMAL(29,2) AS total_value
FROM (SELECT *, unnest(extras) AS extra FROM txn_later) GROUP BY ALL
"""


def spend_after_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load transactions and accounts, then aggregate spend by country, tier and currency."""
    lake = Lake(spark, data_dir)

    def upsert_transactions() -> None:
        table = lake.load("txn_first", register=True)
        incremental_load(lake.source("txn_later"), table, TXN_KEY, TXN_TIME)

    def upsert_accounts() -> None:
        table = lake.load("accounts", register=True)
        changes_df = lake.source("account_updates").where(all_not_null(ACCOUNT_KEY))
        incremental_load(
            changes_df,
            table,
            ACCOUNT_KEY,
            ACCOUNT_TIME,
            inclusive=False,
            newest_by=ACCOUNT_VERSION_ORDER,
        )

    run_concurrently(spark, [upsert_transactions, upsert_accounts])
    catalog_names = {
        "transactions": lake.catalog_name("txn_first"),
        "accounts": lake.catalog_name("accounts"),
    }
    return run_sql(spark, _SPEND_QUERY, parameters=catalog_names)


SPEND_BY_COUNTRY_SQL = f"""
SELECT country, tier, currency, count(*) AS n_txns, count(DISTINCT account_id) AS n_accounts,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM ({UPSERTED_TRANSACTIONS_SQL}) LEFT JOIN ({UPSERTED_ACCOUNTS_SQL}) ON id = account_id
GROUP BY ALL
"""


def ad_hoc_sql(
    spark: SparkSession, data_dir: str, statement: str = _BUYER_RATINGS_QUERY
) -> DataFrame:
    """Run an ad hoc query over five bronze tables. The default summarizes buyers' ratings of their purchases.

    ``bronze.ratings`` reads a table by its catalog name, and ``ratings`` reads it by its path.
    """
    lake = Lake(spark, data_dir)
    table_names = ("txn_later", "accounts", "movies", "movie_links", "ratings")
    tables = run_concurrently(
        spark, [partial(lake.load, name, register=True) for name in table_names]
    )
    with lake.plain_names(*table_names):
        return run_sql(
            spark,
            statement,
            {name: table.path for name, table in zip(table_names, tables)},
        )


BUYER_RATINGS_SQL = """
WITH bought AS (
    SELECT account_id, movie_id, count(*) AS n_txns,
           (SELECT max(stars) FROM ratings
            WHERE ratings.account_id = sale.account_id AND ratings.movie_id = sale.movie_id) AS stars
    FROM txn_later AS sale GROUP BY account_id, movie_id
)
SELECT genre, tier, sum(n_txns)::BIGINT AS n_txns,
       count(DISTINCT movie_id) FILTER (catalog_ref IS NOT NULL) AS n_linked_movies,
       count(stars) AS n_rated, avg(stars) AS mean_stars
FROM bought JOIN accounts ON id = account_id JOIN movies USING (movie_id)
LEFT JOIN movie_links USING (movie_id)
GROUP BY genre, tier
"""
