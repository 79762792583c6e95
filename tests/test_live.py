from datetime import datetime, timedelta

from bronzemill import Layout, load_live_collection
from bronzemill.sources.base import Extract
from tests.support import assert_rows_equal

ROW_SCHEMA = "k int, written timestamp_ntz, v string"
START_TIME = datetime(2024, 7, 1)
ONE_MINUTE = timedelta(minutes=1)
OLD_TIMESTAMP = START_TIME - timedelta(days=90)


class StubStore:
    """Stub source that returns the given DataFrames in order, one per extract."""

    def __init__(self, *dfs):
        self._reads = iter(dfs)

    def extract(self, spark, like=None):
        return Extract(next(self._reads))


def test_concurrent_writes_during_scan_are_included_in_same_commit(table, frame):
    unchanged_row = (1, OLD_TIMESTAMP, "quiet")
    rescanned_row = (2, START_TIME + ONE_MINUTE, "moved ahead of the scan")
    missed_rows = [
        (3, START_TIME + ONE_MINUTE, "changed behind it"),
        (4, START_TIME - ONE_MINUTE, "not yet on the replica"),
    ]
    scan_df = frame(
        ROW_SCHEMA,
        [
            unchanged_row,
            (2, OLD_TIMESTAMP, "stale"),
            rescanned_row,
            (3, OLD_TIMESTAMP, "stale"),
        ],
    )
    final_rows = [unchanged_row, rescanned_row, *missed_rows]

    store = StubStore(scan_df, frame(ROW_SCHEMA, final_rows))
    load_live_collection(
        store,
        table,
        ["k"],
        "written",
        Layout(month_of="written"),
        started_at=START_TIME,
    )

    assert_rows_equal(table.read().drop("year", "month"), final_rows)
    assert table.version().number == 1


def test_document_scanned_twice_is_deduplicated_even_if_absent_from_catch_up_read(
    table, frame
):
    scan_df = frame(
        ROW_SCHEMA,
        [(1, OLD_TIMESTAMP, "older"), (1, OLD_TIMESTAMP + ONE_MINUTE, "newer")],
    )
    load_live_collection(
        StubStore(scan_df, frame(ROW_SCHEMA)),
        table,
        ["k"],
        "written",
        started_at=START_TIME,
    )
    assert_rows_equal(table.read().select("v"), [("newer",)])
