"""Tests for backfills, partition repairs, loads chunked by quarter, and file pruning."""

from datetime import date, datetime

import pytest

from bronzemill import (
    ConfigurationError,
    Layout,
    backfill_months,
    changes_between,
    load_in_quarters,
    merge_snapshot,
    read_period,
    repair_months,
)
from bronzemill.plans.periods import chunk_report
from bronzemill.tables.reads import read_table_watermark
from tests.support import (
    assert_rows_equal,
    with_row_counter,
    list_parquet_files,
    get_input_files,
)

ROW_SCHEMA = "k int, at timestamp_ntz, v string"
MONTH_PARTITIONED_LAYOUT = Layout(month_of="at")
NOVEMBER = datetime(2023, 11, 30, 23, 59, 59, 999999)
DECEMBER = datetime(2023, 12, 1)
JANUARY = datetime(2024, 1, 31, 23, 59, 59, 999999)
FEBRUARY = datetime(2024, 2, 1)
EXISTING_ROWS = [
    (k, at, "old") for k, at in enumerate([NOVEMBER, DECEMBER, JANUARY, FEBRUARY, None])
]


def corrupt_files(files):
    """Overwrite files with invalid bytes so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def test_backfill_syncs_period_with_source(table, frame):
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS), MONTH_PARTITIONED_LAYOUT)
    moved_row = (0, DECEMBER, "new")
    late_row = (9, JANUARY, "new")
    out_of_range_row = (3, FEBRUARY, "new")
    for _ in range(2):
        backfill_months(
            frame(ROW_SCHEMA, [moved_row, late_row, out_of_range_row]),
            table,
            ["k"],
            DECEMBER,
            JANUARY,
        )
        assert_rows_equal(
            table.read().drop("year", "month"),
            [moved_row, late_row, *EXISTING_ROWS[3:]],
        )


def test_backfill_requires_ordered_range_and_month_partitioned_table(table, frame):
    table.overwrite(frame(ROW_SCHEMA))
    with pytest.raises(ConfigurationError, match="backwards"):
        backfill_months(frame(ROW_SCHEMA), table, ["k"], JANUARY, DECEMBER)
    with pytest.raises(ConfigurationError, match="not partitioned"):
        backfill_months(frame(ROW_SCHEMA), table, ["k"], DECEMBER, JANUARY)


def test_repair_rewrites_only_months_that_differ_from_source(table, frame):
    before = table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS), MONTH_PARTITIONED_LAYOUT)
    source_rows = [(0, NOVEMBER, "new"), *EXISTING_ROWS[1:3], (4, None, "new")]
    assert repair_months(frame(ROW_SCHEMA, source_rows), table, ["k"]) == {
        (2023, 11),
        (2024, 2),
        (None, None),
    }
    assert_rows_equal(table.read().drop("year", "month"), source_rows)
    assert (
        len(get_input_files(before.data) & get_input_files(table.version().data)) == 2
    )
    assert (
        not repair_months(frame(ROW_SCHEMA, source_rows), table, ["k"])
        and table.version().number == 2
    )


@pytest.mark.parametrize("n_finished", [0, 2])
@pytest.mark.parametrize("stage, n_passes", [(False, 5), (True, 1)])
def test_load_in_quarters_resumes_at_first_uncommitted_chunk(
    table, frame, monkeypatch, n_finished, stage, n_passes
):
    """Without staging, the source is scanned to list quarters, for each of three chunks, and for the retry."""
    (source, rows_read), original_commit = (
        with_row_counter(frame(ROW_SCHEMA, EXISTING_ROWS).coalesce(1)),
        table.commit,
    )

    def commit_or_interrupt(version, operation):
        if version.number > n_finished:
            raise InterruptedError
        return original_commit(version, operation)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(table, "commit", commit_or_interrupt)
        load_in_quarters(source, table, "at", stage=stage)
    committed_data = table.version().data
    assert committed_data.read().count() == 2 * n_finished

    assert get_input_files(committed_data) <= get_input_files(
        load_in_quarters(source, table, "at", stage=stage).data
    )
    assert_rows_equal(table.read(), EXISTING_ROWS)
    expected_chunks = [
        (1, date(2023, 10, 1), 2, 2),
        (2, date(2024, 1, 1), 2, 4),
        (3, None, 1, 5),
    ]
    assert_rows_equal(chunk_report(table, "at"), expected_chunks)
    assert rows_read.value == n_passes * len(EXISTING_ROWS)


def test_load_in_quarters_rejects_table_written_by_another_load(table, frame):
    load_in_quarters(frame(ROW_SCHEMA, EXISTING_ROWS[:1]), table, "at")
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS))
    with pytest.raises(ConfigurationError, match="another load"):
        load_in_quarters(frame(ROW_SCHEMA, EXISTING_ROWS), table, "at")


def test_read_period_prunes_partitions_outside_range(table, frame):
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS), MONTH_PARTITIONED_LAYOUT)
    corrupt_files(
        file
        for file in list_parquet_files(table)
        if file.parent.name not in ("month=12", "month=1")
    )
    assert_rows_equal(
        read_period(table, DECEMBER, FEBRUARY).drop("year", "month"), EXISTING_ROWS[1:3]
    )


def test_read_period_requires_time_column_for_unpartitioned_table(table, frame):
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS))
    assert_rows_equal(read_period(table, DECEMBER, FEBRUARY, "at"), EXISTING_ROWS[1:3])
    with pytest.raises(ConfigurationError, match="name a time column"):
        read_period(table, DECEMBER, FEBRUARY)


def test_watermark_is_read_only_from_latest_month_partition(table, frame):
    version = table.overwrite(
        frame(ROW_SCHEMA, EXISTING_ROWS), MONTH_PARTITIONED_LAYOUT
    )
    corrupt_files(
        file for file in list_parquet_files(table) if file.parent.name != "month=2"
    )
    assert read_table_watermark(version, "at").text == "2024-02-01 00:00:00"


def test_changes_between_skips_files_shared_by_both_versions(table, frame):
    before = table.overwrite(
        frame(ROW_SCHEMA, [*EXISTING_ROWS, (5, DECEMBER, "old")]),
        MONTH_PARTITIONED_LAYOUT,
    )
    source = frame(
        f"{ROW_SCHEMA}, n int", [(1, DECEMBER, "new", 1), (9, DECEMBER, "new", 1)]
    )
    after = merge_snapshot(source, table, ["k"], evolve_schema=True).version
    corrupt_files(
        file for file in list_parquet_files(table) if file.parent.name != "month=12"
    )
    assert_rows_equal(
        changes_between(before, after, ["k"]),
        [(1, "update", ["v", "n"]), (9, "insert", [])],
    )


def test_changes_between_ignores_unchanged_rows_with_null_or_duplicate_keys(
    table, frame
):
    schema = "k int, v string"
    v1 = table.overwrite(
        frame(schema, [(1, "old"), (None, "x"), (2, "a"), (2, "b"), (2, "c")]).coalesce(
            1
        )
    )
    v2 = merge_snapshot(frame(schema, [(1, "new")]), table, ["k"]).version
    v3 = merge_snapshot(
        frame(schema, [(2, "a"), (None, "x"), (3, "y"), (3, "y")]), table, ["k"]
    ).version

    assert_rows_equal(changes_between(v1, v2, ["k"]), [(1, "update", ["v"])])
    updates = [(2, "update", ["v"])] * 2
    new_keys = [None, 3, 3]
    assert_rows_equal(
        changes_between(v2, v3, ["k"]), updates + [(k, "insert", []) for k in new_keys]
    )
    assert_rows_equal(
        changes_between(v3, v2, ["k"]), updates + [(k, "delete", []) for k in new_keys]
    )
