"""Tests for streaming loads. Each ``deliver`` call restarts the stream from its checkpoint."""

import uuid
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bronzemill import DocumentSchema, Layout
from bronzemill.streaming import loads
from bronzemill.streaming.batches import read_file_stream
from tests.support import make_arrow_table, assert_rows_equal, with_row_counter

ROW_SCHEMA = "k int, run int, v string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to one landing file and runs the job until it consumes them."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, rows, schema=ROW_SCHEMA):
        if rows:
            pq.write_table(
                make_arrow_table(schema, rows),
                landing_dir / f"{uuid.uuid4().hex}.parquet",
            )
        stream_df = read_file_stream(spark, str(landing_dir), schema)
        job(stream_df, checkpoint=str(tmp_path / "checkpoint")).awaitTermination()

    return write_and_process


@pytest.fixture
def die_after_next_commit(monkeypatch):
    """Return a helper that fails a stream after the table commit but before Spark's checkpoint commit."""

    def inject_failure(table):
        def commit_then_fail(*args, **kwargs):
            monkeypatch.undo()
            table.commit(*args, **kwargs)
            raise InterruptedError

        monkeypatch.setattr(table, "commit", commit_then_fail)
        return pytest.raises(StreamingQueryException)

    return inject_failure


def test_append_is_idempotent_on_batch_replay(table, deliver, die_after_next_commit):
    job = partial(loads.append_stream, table=table, layout=Layout(partition_by=["run"]))
    rows = [(1, 1, "a"), (1, 1, "a"), (2, None, "b")]
    with die_after_next_commit(table):
        deliver(job, rows)
    deliver(job, rows[:1])
    assert_rows_equal(table.read(), rows + rows[:1])


def test_upsert_ignores_stale_record_versions(
    table, frame, deliver, die_after_next_commit
):
    table.overwrite(frame(ROW_SCHEMA, [(1, None, "loaded"), (9, None, "loaded")]))
    job = partial(loads.upsert_stream, table=table, keys=["k"], version_column="run")
    with die_after_next_commit(table):
        deliver(
            job,
            [
                (1, 3, "newest"),
                (1, 1, "oldest"),
                (2, 1, "oldest"),
                (None, 1, "keyless"),
            ],
        )
    deliver(job, [(1, 2, "late"), (2, 2, None), (2, 2, None)])
    assert_rows_equal(
        table.read(),
        [(1, 3, "newest"), (2, 2, None), (9, None, "loaded"), (None, 1, "keyless")],
    )


def test_upsert_reads_batch_once_and_rewrites_only_changed_partitions(
    table, frame, deliver
):
    def start_upsert(stream_df, checkpoint):
        counted_df, counter = with_row_counter(stream_df)
        counters.append(counter)
        return loads.upsert_stream(counted_df, table, checkpoint, ["k"], "run")

    existing_rows = [(1, 1, "changed"), (2, 5, "newer"), (3, 1, "untouched")]
    counters = []
    old_partitions = table.overwrite(
        frame(ROW_SCHEMA, existing_rows), Layout(partition_by=["v"])
    ).data.partitions
    deliver(start_upsert, [(1, 2, "changed"), (2, 4, "changed"), (4, 1, "new")])

    version = table.version()
    assert_rows_equal(
        version.read(), [(1, 2, "changed"), *existing_rows[1:], (4, 1, "new")]
    )
    assert {
        v
        for (v,) in old_partitions
        if old_partitions[v,] == version.data.partitions[v,]
    } == {"newer", "untouched"}
    assert (
        counters[0].value,
        version.notes["n_updated"],
        version.notes["n_inserted"],
    ) == (3, 1, 1)


def test_deduplicated_append_drops_arbitrarily_late_duplicates(table, deliver):
    job = partial(loads.append_deduplicated_stream, table=table, keys=["k", "run"])
    deliver(job, [(1, 5, "a"), (1, 5, "a")])
    deliver(job, [(1, 900, "a")])
    deliver(job, [(1, 5, "a"), (2, 1, "late")])
    assert_rows_equal(table.read(), [(1, 5, "a"), (1, 900, "a"), (2, 1, "late")])


def test_document_stream_writes_exactly_once_after_failure_between_commits(
    new_table, deliver, die_after_next_commit
):
    table = new_table("documents")
    quarantine = new_table("quarantine")
    job = partial(
        loads.load_document_stream,
        text_column="doc",
        schema=DocumentSchema("n int"),
        table=table,
        quarantine=quarantine,
    )
    # The truncated JSON line is synthetic test data.
    with die_after_next_commit(table):
        deliver(job, [('{"n": 1}',), ('{"n":',)], "doc string")
    deliver(job, [('{"n": 1}',)], "doc string")
    assert_rows_equal(table.read(), [(1,), (1,)])
    assert_rows_equal(quarantine.read(), [('{"n":', "malformed")])


def test_hourly_counts_update_after_each_batch_and_include_late_rows(table, deliver):
    schema = "at timestamp_ntz, status string, run int"
    hour = datetime(2024, 3, 10, 2)
    job = partial(
        loads.watch_hourly_volume,
        table=table,
        time_column="at",
        group_by=["status"],
        run_column="run",
    )
    deliver(
        job, [(hour, "ok", 5), (None, None, 5), (datetime(2030, 1, 1), "ok", 5)], schema
    )
    assert table.read().count() == 3
    deliver(job, [(hour.replace(minute=59), "ok", 2), (None, None, 7)], schema)
    expected = [
        (hour, "ok", 2, 2, 5),
        (None, None, 2, 5, 7),
        (datetime(2030, 1, 1), "ok", 1, 5, 5),
    ]
    assert_rows_equal(table.read(), expected)
