"""Test film shop jobs with approximate or nondeterministic output against exact values computed in Python."""

import json
import math
from collections import Counter, defaultdict

import pytest

from bronzemill.filmshop import audits, merges
from tests.support import run_duckdb, get_sample_data_dir

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, folders):
    """Return a dataset directory. The regular dataset is sf0.1, as sketches and samples are exact on small inputs."""
    return folders.get(request.param) or get_sample_data_dir("sf0.1")


def read_column_values(data_dir, name, table="txn_later"):
    return [
        value for (value,) in run_duckdb(data_dir, f"SELECT {name} FROM {table}")[1]
    ]


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_approx_partition_profile_is_within_tolerance(spark, data_dir):
    rows_by_month = defaultdict(list)
    query = "SELECT year(txn_date), month(txn_date), account_id, movie_id, amount FROM txn_later"
    for year, month, *values in run_duckdb(data_dir, query)[1]:
        rows_by_month[year, month].append(values)

    profiles = audits.approx_partition_profile(spark, data_dir).collect()

    assert Counter((profile.year, profile.month) for profile in profiles) == Counter(
        rows_by_month.keys()
    )
    for profile in profiles:
        rows = rows_by_month[profile.year, profile.month]
        accounts, movies, amounts = map(drop_nulls, zip(*rows))
        assert profile.n_rows == len(rows)
        assert profile.approx_accounts == pytest.approx(
            len(set(accounts)), rel=0.05, abs=3
        )
        assert profile.approx_movies == pytest.approx(len(set(movies)), rel=0.05, abs=3)
        median = profile.approx_median_amount
        assert median in (amounts or [None])
        assert sum(amount < median for amount in amounts) <= 0.51 * len(amounts) + 1
        assert sum(amount > median for amount in amounts) <= 0.51 * len(amounts) + 1


def test_approx_scan_bounds_produce_balanced_ranges(spark, data_dir):
    actual = audits.approx_scan_bounds(spark, data_dir).collect()
    for column in ("txn_id", "account_id"):
        values = drop_nulls(read_column_values(data_dir, column))
        bounds = sorted(row[1:] for row in actual if row.split_column == column)
        assert [index for index, *_ in bounds] == list(range(1, 16) if values else [])
        assert [bound for _, bound, _ in bounds] == sorted(
            bound for _, bound, _ in bounds
        )
        for index, bound, n_rows in bounds:
            assert bound in values and n_rows == len(values)
            assert (
                sum(value < bound for value in values)
                <= (index / 16 + 0.01) * n_rows + 1
            )
            assert (
                sum(value <= bound for value in values)
                >= (index / 16 - 0.01) * n_rows - 1
            )


def test_approx_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    actual = audits.approx_hot_keys(spark, data_dir).collect()
    for column in ("account_id", "movie_id"):
        values = read_column_values(data_dir, column)
        counts, n_rows = Counter(drop_nulls(values)), len(values)
        estimates = {
            row.key_value: row.approx_rows
            for row in actual
            if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * n_rows
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= 0.005 * n_rows
            assert abs(estimate - counts[value]) <= math.ceil(0.005 * n_rows)


def test_upsert_writes_requested_file_count(spark, data_dir):
    n_keys = len(
        {
            *read_column_values(data_dir, "txn_id"),
            *read_column_values(data_dir, "txn_id", "txn_first"),
        }
    )

    ((n_rows, n_files, largest_file_rows),) = merges.upsert_file_count(
        spark, data_dir
    ).collect()

    assert n_rows == n_keys and n_files <= 8
    if n_rows >= 100:
        assert n_files == 8 and largest_file_rows <= n_rows / 4
