"""Test incremental summaries, flattening, as-of joins and data erasure."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from bronzemill import (
    ConfigurationError,
    DailySummary,
    Layout,
    TableNotFound,
    erase,
    merge_snapshot,
    refresh_summary,
    unused_files,
)
from bronzemill.operators.flatten import flatten
from bronzemill.operators.history import as_of_join
from bronzemill.storage import UniqueFolder
from tests.support import assert_rows_equal, list_parquet_files

SALES_SCHEMA = "k int, at timestamp_ntz, buyer int"


def test_summary_refresh_recomputes_only_affected_days(table, new_table, frame):
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    table.overwrite(
        frame(
            SALES_SCHEMA, [(1, jan_1, 7), (2, jan_2, 7), (3, jan_3, 7), (4, None, 7)]
        ),
        Layout(month_of="at"),
    )
    summary = new_table("summary")
    spec = DailySummary("at", "day", [], {"n_buyers": count_distinct("buyer")})
    refresh_summary(table, summary, spec)

    merge_snapshot(frame(SALES_SCHEMA, [(1, jan_2, 8), (3, jan_3, 7)]), table, ["k"])
    table.append(frame(SALES_SCHEMA, [(5, None, 9)]))
    refreshed = refresh_summary(table, summary, spec)

    assert_rows_equal(
        refreshed.read(), [(date(2024, 1, 2), 2), (date(2024, 1, 3), 1), (None, 2)]
    )
    assert refreshed.notes == {"n_days": 3}
    assert refresh_summary(table, summary, spec).number == refreshed.number

    erase(table, "buyer", frame("id int", [(7,)]))
    assert_rows_equal(
        refresh_summary(table, summary, spec).read(), [(date(2024, 1, 2), 1), (None, 1)]
    )


def test_flatten_explodes_nested_arrays_and_maps_into_child_tables(frame):
    schema = "id struct<oid:string>, items array<struct<sku:string,codes:array<int>>>, labels map<string,int>"
    rows = [(("a",), [("x", [5, None]), None], [("new", 1)]), (("b",), None, [])]

    tables = flatten(frame(schema, rows), ["id"])

    assert tables["items_codes"].columns == [
        "has_id",
        "id_oid",
        "items_no",
        "element_no",
        "code",
    ]
    assert_rows_equal(tables["main"], [(True, "a", 2, 1), (True, "b", None, 0)])
    assert_rows_equal(
        tables["items"], [(True, "a", 1, "x", 2), (True, "a", 2, None, None)]
    )
    assert_rows_equal(
        tables["items_codes"], [(True, "a", 1, 1, 5), (True, "a", 1, 2, None)]
    )
    assert_rows_equal(tables["labels"], [(True, "a", 1, "new", 1)])


def test_flatten_rejects_column_name_collisions(frame):
    with pytest.raises(ConfigurationError, match="pay_by twice"):
        flatten(frame("k int, pay struct<by:string>, pay_by string"), ["k"])


def test_as_of_join_forward_fills_versions_across_hot_key_slices(frame):
    rng = random.Random(5)

    def sample_key_and_time():
        return rng.choice([1, 1, 1, 1, 1, 1, 2, None]), rng.choice([None, *range(40)])

    events = [sample_key_and_time() for _ in range(400)] + [(3, 5)]
    versions = [
        (*sample_key_and_time(), change_id, rng.choice(["a", "b", None]))
        for change_id in range(8)
    ]
    versions += [(1, 20, None, "loses"), (1, 20, 99, "wins")]

    def get_value_as_of(key, time):
        candidates = [
            row
            for row in versions
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return (
            max(candidates, key=lambda row: (row[1], row[2] is not None, row[2]))[3]
            if candidates
            else None
        )

    versions_df = frame("k int, at int, change int, v string", versions * 2)
    joined_df = as_of_join(
        frame("k int, at int", events), versions_df, ["k"], "at", ["v"], ["change"]
    )
    assert_rows_equal(
        joined_df, [(*event, get_value_as_of(*event)) for event in events]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erase_purges_rows_from_all_files_and_is_idempotent(
    spark, table, frame, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    retained = [(2, None, 8), (2, None, 8), (3, None, None)]
    ids_df = frame("id bigint", [(7,), (7,), (None,), (2**40,)])
    table.overwrite(frame(SALES_SCHEMA, [(0, None, 7)]))
    table.overwrite(frame(SALES_SCHEMA, [(1, None, 7), *retained]).coalesce(1))

    report = erase(table, "buyer", ids_df)

    assert (report.n_before, report.n_after, report.n_left) == (4, 3, 0)
    assert_rows_equal(
        spark.read.parquet(*map(str, list_parquet_files(table))), retained
    )
    with pytest.raises(TableNotFound, match="given up"):
        table.restore(2)
    assert erase(table, "buyer", ids_df).version.number == report.version.number


def test_erase_reports_files_from_previous_runs_and_defers_to_retention_job(
    table, frame, monkeypatch
):
    table.overwrite(frame(SALES_SCHEMA, [(1, None, 7), (2, None, 8)]))
    previous_files = list_parquet_files(table)
    ids_df = frame("id int", [(7,)])
    monkeypatch.setattr(UniqueFolder, "_of_this_run", {})

    assert erase(
        table, "buyer", ids_df
    ).n_left == 1 and previous_files <= list_parquet_files(table)

    for file in unused_files(table, keep_versions=5).collect():
        Path(file.path.removeprefix("file:")).unlink()
    assert erase(table, "buyer", ids_df).n_left == 0
    assert_rows_equal(table.read(), [(2, None, 8)])
