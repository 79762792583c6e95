"""Test the revenue report's aggregates and shuffle behavior. All transactions are synthetic."""

import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from bronzemill.filmshop import reports
from tests.odd_tables import GREATEST, LEAST, TRANSACTION_SCHEMA, make_transaction
from tests.support import make_arrow_table, assert_rows_equal, get_query_plan


def test_monthly_revenue_counts_distinct_buyers_per_currency_and_period(
    spark, tmp_path
):
    duplicate_txn = make_transaction(1, datetime(2023, 12, 1))
    rows = [
        duplicate_txn,
        duplicate_txn,
        make_transaction(2, datetime(2024, 1, 1)),
        make_transaction(3, datetime(2024, 2, 1)),
        make_transaction(4, None),
        make_transaction(5, datetime(2024, 2, 1), account_id=GREATEST),
        make_transaction(6, None, account_id=LEAST, amount=None),
        make_transaction(7, datetime(2024, 3, 1), account_id=None),
        make_transaction(8, datetime(2024, 1, 1), currency=None),
        make_transaction(9, datetime(2024, 2, 1), currency=None),
        make_transaction(10, datetime(2024, 2, 1), currency="eur"),
        make_transaction(11, None, currency="", account_id=None, amount=None),
    ]
    pq.write_table(
        make_arrow_table(TRANSACTION_SCHEMA, rows), tmp_path / "txn_later.parquet"
    )
    expected = [
        ("EUR", "month", None, None, 2, 2, Decimal("4.50")),
        ("EUR", "month", 2023, 12, 2, 1, Decimal("9.00")),
        ("EUR", "month", 2024, 1, 1, 1, Decimal("4.50")),
        ("EUR", "month", 2024, 2, 2, 2, Decimal("9.00")),
        ("EUR", "month", 2024, 3, 1, 0, Decimal("4.50")),
        ("EUR", "year", None, None, 2, 2, Decimal("4.50")),
        ("EUR", "year", 2023, None, 2, 1, Decimal("9.00")),
        ("EUR", "year", 2024, None, 4, 2, Decimal("18.00")),
        ("EUR", "all", None, None, 8, 3, Decimal("31.50")),
        (None, "month", 2024, 1, 1, 1, Decimal("4.50")),
        (None, "month", 2024, 2, 1, 1, Decimal("4.50")),
        (None, "year", 2024, None, 2, 1, Decimal("9.00")),
        (None, "all", None, None, 2, 1, Decimal("9.00")),
        ("eur", "month", 2024, 2, 1, 1, Decimal("4.50")),
        ("eur", "year", 2024, None, 1, 1, Decimal("4.50")),
        ("eur", "all", None, None, 1, 1, Decimal("4.50")),
        ("", "month", None, None, 1, 0, None),
        ("", "year", None, None, 1, 0, None),
        ("", "all", None, None, 1, 0, None),
    ]
    assert_rows_equal(reports.monthly_revenue(spark, str(tmp_path)), expected)


def test_monthly_revenue_shuffles_buyers_without_totals_or_per_grain_duplication(
    spark, folders
):
    plan = get_query_plan(reports.monthly_revenue(spark, folders["odd"]))
    shuffle_inputs = [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns in re.findall(r"Exchange\nInput (.*)", plan)
    ]
    buyer_shuffle_inputs = [
        column_names for column_names in shuffle_inputs if "account_id" in column_names
    ]
    assert set().union(*buyer_shuffle_inputs) == {
        "currency",
        "year",
        "month",
        "account_id",
    }
    assert len(buyer_shuffle_inputs) <= 2 and "Broadcast" not in plan
