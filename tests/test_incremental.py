from datetime import date, datetime, timedelta, timezone

import pytest

from bronzemill import (
    ConfigurationError,
    Layout,
    apply_guarded_runs,
    apply_runs,
    incremental_append,
    incremental_load,
)
from bronzemill.operators.runs import build_run_log
from bronzemill.operators.watermark import (
    compute_high_watermark,
    filter_since_watermark,
)
from tests.odd_tables import (
    TRANSACTION_FEED,
    UPDATED_TRANSACTIONS,
    RUN_TIMESTAMPS,
    TRANSACTION_SCHEMA,
)
from tests.support import assert_rows_equal, get_query_plan

ROW_SCHEMA = "k int, at timestamp_ntz, v string"
WATERMARK = datetime(2024, 3, 10, 2, 30, 0, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
EXISTING_ROWS = [
    (1, WATERMARK, "old"),
    (2, None, "old"),
    (3, datetime(2023, 1, 1), "old"),
]
BEFORE = (5, WATERMARK - ONE_MICROSECOND, "x")
ON = (4, WATERMARK, "x")
AFTER = (3, WATERMARK + ONE_MICROSECOND, None)
UNDATED = (6, None, "x")
SOURCE_ROWS = [BEFORE, ON, AFTER, UNDATED]


@pytest.mark.parametrize(
    "boundary, taken",
    [
        ({}, [ON, AFTER]),
        ({"inclusive": False}, [AFTER]),
        ({"lookback": ONE_MICROSECOND}, [BEFORE, ON, AFTER]),
    ],
)
def test_watermark_boundary_is_exact_and_load_is_idempotent(
    table, frame, boundary, taken
):
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS))
    for _ in range(2):
        incremental_load(frame(ROW_SCHEMA, SOURCE_ROWS), table, ["k"], "at", **boundary)
        assert_rows_equal(table.read(), [*EXISTING_ROWS[:2], *taken])


def test_load_logs_watermark_schema_sample_and_counts(table, frame, log_text):
    table.overwrite(frame(ROW_SCHEMA, EXISTING_ROWS))
    incremental_load(frame(ROW_SCHEMA, SOURCE_ROWS), table, ["k"], "at")
    for expected in (
        "2024-03-10 02:30:00.000001",
        "at: timestamp_ntz",
        '{"k":4',
        "1 updated and 1 inserted",
    ):
        assert expected in log_text()


def test_initial_load_ingests_all_rows_and_later_loads_preserve_layout(table, frame):
    incremental_load(
        frame(ROW_SCHEMA, EXISTING_ROWS),
        table,
        ["k"],
        "at",
        layout=Layout(month_of="at", drop=["v"]),
    )
    incremental_load(frame(ROW_SCHEMA, SOURCE_ROWS), table, ["k"], "at")
    assert_rows_equal(
        table.read().drop("at"),
        [(1, 2024, 3), (2, None, None), (3, 2024, 3), (4, 2024, 3)],
    )
    with pytest.raises(ConfigurationError):
        incremental_load(
            frame(ROW_SCHEMA, SOURCE_ROWS), table, ["k"], "at", layout=Layout()
        )


@pytest.mark.parametrize("dropped", ["k", "at"])
def test_rejects_table_missing_key_or_watermark_column(table, frame, dropped):
    table.overwrite(
        frame(ROW_SCHEMA, EXISTING_ROWS), Layout(month_of="at", drop=[dropped])
    )
    with pytest.raises(ConfigurationError, match=f"needs {dropped}"):
        incremental_load(frame(ROW_SCHEMA, SOURCE_ROWS), table, ["k"], "at")


@pytest.mark.parametrize(
    "data_type, rising",
    [
        ("bigint", [2**62, 2**62 + 1, 2**62 + 2]),
        ("date", [date(2024, 1, day) for day in (1, 2, 3)]),
        (
            "string",
            [
                "2024-01-01T12:00:00+05:00",
                "2024-01-01T08:00:00Z",
                "2024-01-01T04:00:00-05:00",
            ],
        ),
        (
            "timestamp",
            [datetime(2024, 11, 3, hour, tzinfo=timezone.utc) for hour in (4, 5, 6)],
        ),
    ],
)
def test_watermark_supports_other_column_types(frame, data_type, rising):
    source = frame(f"k int, at {data_type}", enumerate(rising))
    watermark = compute_high_watermark(source.where("k <= 1"), "at")
    assert_rows_equal(
        filter_since_watermark(source, watermark).select("k"), [(1,), (2,)]
    )


def test_watermark_filter_is_pushed_down_to_source_scan(table, frame):
    source = table.overwrite(frame(ROW_SCHEMA, SOURCE_ROWS)).read()
    incremental_df = filter_since_watermark(
        source,
        compute_high_watermark(frame(ROW_SCHEMA, EXISTING_ROWS), "at"),
        lookback=timedelta(days=1),
    )
    assert "GreaterThanOrEqual(at,2024-03-09T02:30:00.000001)" in get_query_plan(
        incremental_df
    )


def test_string_watermark_pushes_down_date_bound_that_allows_extreme_utc_offsets(
    table, frame
):
    timestamp_strings = [
        "2024-03-09T02:31:00-23:59",
        "2024-03-11T02:28:59+23:59",
        "2024-03-10T02:30:00",
        "2024-03-01",
        "soon",
    ]
    source = table.overwrite(
        frame("k int, at string", enumerate(timestamp_strings))
    ).read()
    incremental_df = filter_since_watermark(
        source, compute_high_watermark(source.where("k = 2"), "at")
    )
    assert "GreaterThanOrEqual(at,2024-03-08)" in get_query_plan(incremental_df)
    assert_rows_equal(incremental_df.select("k"), [(0,), (2,)])


def test_guarded_runs_lower_watermark_when_future_row_is_replaced_and_persist_read_time(
    table, frame
):
    def day(number):
        return datetime(2024, 7, number)

    table.overwrite(frame(ROW_SCHEMA, [(1, day(30), "future"), (2, day(1), "old")]))
    feed_rows = [
        (1, day(10), "mended", day(12)),
        (3, day(9), "late", day(12)),
        (4, day(11), "taken", day(14)),
    ]
    feed_rows += [(5, None, "undated", day(16))]
    feed_df = frame(f"{ROW_SCHEMA}, run timestamp_ntz", feed_rows * 2)

    runs = apply_guarded_runs(feed_df, table, ["k"], "at", "run", loaded_at=day(10))

    assert [(run.watermark, run.lowered) for run in runs] == [
        (day(10), True),
        (day(10), False),
        (day(11), False),
    ]
    assert_rows_equal(
        table.read().select("k", "v"), [(1, "mended"), (2, "old"), (4, "taken")]
    )
    assert apply_guarded_runs(feed_df, table, ["k"], "at", "run") == []


def test_future_timestamp_does_not_skip_new_rows_when_read_time_is_recorded(
    table, frame
):
    future_row = (1, datetime(2030, 1, 1), "wrong clock")
    valid_row = (2, WATERMARK + ONE_MICROSECOND, "x")
    incremental_load(
        frame(ROW_SCHEMA, [future_row]), table, ["k"], "at", read_at=WATERMARK
    )
    incremental_load(
        frame(ROW_SCHEMA, [future_row, valid_row, BEFORE]),
        table,
        ["k"],
        "at",
        read_at=WATERMARK + 2 * ONE_MICROSECOND,
    )
    assert_rows_equal(table.read(), [future_row, valid_row])


@pytest.mark.parametrize("stored", [UPDATED_TRANSACTIONS, []], ids=["filled", "empty"])
def test_batched_runs_match_sequential_loads(new_table, frame, stored):
    target = frame(TRANSACTION_SCHEMA, stored)
    feed_df = frame(
        f"{TRANSACTION_SCHEMA}, extracted_at timestamp_ntz", TRANSACTION_FEED
    )
    sequential_table = new_table("stepwise")
    batched_table = new_table("together")
    expected_log = []
    sequential_table.overwrite(target)
    batched_table.overwrite(target)
    for run_time in RUN_TIMESTAMPS:
        documents = {
            row["txn_id"]: row
            for row in TRANSACTION_FEED
            if row["extracted_at"] == run_time
        }.values()
        report = incremental_load(
            frame(TRANSACTION_SCHEMA, documents),
            sequential_table,
            ["txn_id"],
            "txn_date",
        )
        watermark = report.watermark.text and datetime.fromisoformat(
            report.watermark.text
        )
        merge_result = report.merge
        n_skipped = len(documents) - merge_result.n_source_rows
        expected_log.append(
            (
                run_time,
                watermark,
                len(documents),
                n_skipped,
                merge_result.n_updated,
                merge_result.n_inserted,
            )
        )

    initial_watermark = apply_runs(
        feed_df, batched_table, ["txn_id"], "txn_date", "extracted_at"
    ).watermark

    assert_rows_equal(batched_table.read(), sequential_table.read())
    assert_rows_equal(
        build_run_log(feed_df, target, initial_watermark, ["txn_id"], "extracted_at"),
        expected_log,
    )


@pytest.mark.parametrize(
    "stored", [[ON, UNDATED], [UNDATED]], ids=["with a mark", "without"]
)
def test_incremental_append_preserves_duplicates_and_is_idempotent(
    table, frame, stored
):
    table.overwrite(frame(ROW_SCHEMA, stored), Layout(month_of="at"))
    log_rows = [BEFORE, ON, ON, ON, AFTER, AFTER, UNDATED, UNDATED, (7, None, "new")]
    for n_new in (len(log_rows) - len(stored), 0):
        assert incremental_append(
            frame(ROW_SCHEMA, log_rows), table, "at", lookback=ONE_MICROSECOND
        ).notes == {"n_inserted": n_new}
        assert_rows_equal(table.read().drop("year", "month"), log_rows)
