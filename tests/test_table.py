"""Tests for table commits, versioning and storage layouts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, when

from bronzemill import (
    BronzeTable,
    ConcurrentCommit,
    ConfigurationError,
    Layout,
    SchemaMismatch,
    TableNotFound,
    merge_snapshot,
    storage,
)
from tests.odd_tables import GENRES
from tests.support import (
    assert_rows_equal,
    list_parquet_files,
    count_files_per_partition,
)


def test_first_commit_creates_table(table, frame):
    with pytest.raises(TableNotFound):
        table.read()
    table.overwrite(frame("k int, v string"))
    assert (
        table.read().dtypes == [("k", "int"), ("v", "string")]
        and table.read().isEmpty()
    )
    with pytest.raises(TableNotFound, match="no version 2"):
        table.read(2)


def test_root_path_supports_trailing_slash_and_glob_characters(spark, tmp_path):
    root = str(tmp_path / "a b[1]{x,y}%20=*")
    BronzeTable.under(spark, root + "/", "t").overwrite(spark.range(2))
    assert_rows_equal(BronzeTable(spark, f"{root}/bronze/t").read(), [(0,), (1,)])


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_empty_or_path_like_table_name(spark, tmp_path, name):
    with pytest.raises(ConfigurationError):
        BronzeTable.under(spark, str(tmp_path), name)


def test_old_versions_stay_readable_and_restore_is_metadata_only(spark, table):
    table.overwrite(spark.range(1))
    first_version_df = table.read()
    table.append(spark.range(5, 6))
    table.overwrite(spark.range(9, 10))
    files_before = list_parquet_files(table)

    table.restore(2)

    assert [v.operation for v in table.versions()] == [
        "overwrite",
        "append",
        "overwrite",
        "restore",
    ]
    assert_rows_equal(first_version_df, [(0,)])
    assert_rows_equal(table.read(3), [(9,)])
    assert_rows_equal(table.read(), [(0,), (5,)])
    assert list_parquet_files(table) == files_before


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    failing_df = spark.range(100, numPartitions=10).where(
        assert_true(col("id") < 95).isNull()
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.overwrite(spark.range(100)).read().count() == 100


def test_task_retries_write_each_row_exactly_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table.overwrite(
        spark.range(40, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    assert_rows_equal(table.read(), spark.range(40))


def test_rejects_concurrent_commit(spark, table):
    base_version = table.overwrite(spark.range(1))
    table.append(spark.range(1, 2), base_version)
    with pytest.raises(ConcurrentCommit):
        table.append(spark.range(2, 3), base_version)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_schema_and_partitioning_changes_require_overwrite_schema(table, frame):
    table.overwrite(frame("k int, gone int, n int", [(1, 2, 3)]))
    evolved_df = frame("k int, n bigint, new int", [(4, 5, 6)])
    with pytest.raises(SchemaMismatch) as exc_info:
        table.overwrite(evolved_df)
    assert exc_info.value.problems == {
        "gone": "missing",
        "n": "retyped from int to bigint",
        "new": "added",
    }
    with pytest.raises(SchemaMismatch):
        table.append(evolved_df)
    with pytest.raises(SchemaMismatch, match="partitioning"):
        table.overwrite(table.read(), Layout(partition_by=["k"]))
    assert table.version().number == 1

    table.overwrite(evolved_df, overwrite_schema=True)
    assert table.read().dtypes == evolved_df.dtypes


def test_columns_are_matched_by_name(table, frame):
    table.overwrite(frame("a int, b int"))
    table.overwrite(frame("B int, a int", [(2, 1)]))
    assert_rows_equal(table.read(), [(1, 2)])


def test_partition_values_round_trip(table, frame):
    rows = [(genre, date(1969, 12, 31), index) for index, genre in enumerate(GENRES)]
    table.overwrite(
        frame("genre string, day date, n int", rows),
        Layout(partition_by=["genre", "day"]),
    )
    assert_rows_equal(table.read(), [(genre or None, *rest) for genre, *rest in rows])
    assert {genre for genre, _ in table.version().data.partitions} == set(GENRES) - {""}


@pytest.mark.parametrize("name", ["a.b", "with space", "_hidden", "UPPER"])
def test_partitioning_supports_special_column_names(table, frame, name):
    table.overwrite(
        frame(f"`{name.lower()}` string, n int", [("x", 1)]),
        Layout(partition_by=[name]),
    )
    assert table.read().columns == [name.lower(), "n"]
    assert_rows_equal(table.read(), [("x", 1)])


@pytest.mark.parametrize(
    "columns", ["p int, Bronze_Write int", "p timestamp, n int", "p binary, n int"]
)
def test_rejects_reserved_column_name_and_unsupported_partition_types(
    table, frame, columns
):
    with pytest.raises(ConfigurationError):
        table.overwrite(frame(columns), Layout(partition_by=["p"]))


def test_dropped_columns_are_excluded_from_data_files(spark, table, frame):
    df = frame(
        "k int, at timestamp_ntz, card string",
        [(1, datetime(2024, 2, 29), "x"), (2, None, "y")],
    )
    table.overwrite(df, Layout(month_of="at", drop=["at", "card", "unknown"]))
    assert_rows_equal(table.read(), [(1, 2024, 2), (2, None, None)])
    assert all(
        spark.read.parquet(str(file)).columns == ["k"]
        for file in list_parquet_files(table)
    )


def test_rejects_dropping_partition_column():
    with pytest.raises(ConfigurationError, match="year"):
        Layout(month_of="at", drop=["YEAR"])


def test_write_splits_only_skewed_partition_across_tasks(spark, table, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    partition_key = when(col("id") % 1000 == 0, "cold").otherwise("hot")
    df = spark.range(100_000, numPartitions=8).withColumn("g", partition_key)
    file_counts = count_files_per_partition(
        table.overwrite(df, Layout(partition_by=["g"])).data
    )
    assert file_counts["cold",] == 1 < file_counts["hot",]


def test_num_files_is_respected_with_skewed_partitions(spark, table):
    df = spark.range(3000).withColumn(
        "g", when(col("id") < 10, "cold").otherwise("hot")
    )
    file_counts = count_files_per_partition(
        table.overwrite(df, Layout(partition_by=["g"]), num_files=4).data
    )
    assert file_counts == {("cold",): 1, ("hot",): 4}
    assert_rows_equal(table.read(), df)


@pytest.mark.parametrize("value", ["__HIVE_DEFAULT_PARTITION__", "/" * 90])
def test_rejects_reserved_or_overlong_partition_value(table, frame, value):
    with pytest.raises(PySparkException, match="g cannot be partitioned by"):
        table.overwrite(
            frame("g string, n int", [(value, 1)]), Layout(partition_by=["g"])
        )
    assert table.latest() is None


def test_direct_parquet_read_fails_instead_of_returning_old_versions(spark, table):
    table.overwrite(spark.range(100))
    table.overwrite(spark.range(100))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_rejects_changed_or_unsupported_table_format(spark, table):
    table.overwrite(spark.range(1), Layout(table_format="orc"))
    with pytest.raises(ConfigurationError, match="stored as orc"):
        table.overwrite(spark.range(1))
    with pytest.raises(ConfigurationError, match="parquet or orc"):
        Layout(table_format="csv")


@pytest.mark.parametrize(
    "table_format, partition_by", [("parquet", ["g"]), ("orc", ["g"]), ("orc", [])]
)
def test_mirror_matches_current_table_version(
    spark, table, frame, table_format, partition_by
):
    def verify_mirror_and_list_files():
        mirror_df = spark.read.format(table_format).load(table.mirror_path)
        assert_rows_equal(mirror_df, table.read())
        return set(mirror_df.inputFiles())

    schema = "k int, g string"
    layout = Layout(partition_by=partition_by, table_format=table_format, mirror=True)
    table.overwrite(frame(schema, [(1, "a b/%"), (2, "stays"), (3, None)]), layout)
    files_before = verify_mirror_and_list_files()
    merge_snapshot(frame(schema, [(1, "c"), (4, None)]), table, ["k"], layout=layout)
    assert len(files_before & verify_mirror_and_list_files()) == len(partition_by)
    table.overwrite(frame(schema), layout)
    verify_mirror_and_list_files()
    table.restore(1)
    verify_mirror_and_list_files()


def test_interrupted_sync_leaves_no_partial_mirror(spark, table, frame, monkeypatch):
    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    schema = "k int, g string"
    original_move = storage.move
    table.overwrite(
        frame(schema, [(1, "a"), (2, "b")]), Layout(partition_by=["g"], mirror=True)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_then_fail)
        merge_snapshot(frame(schema, [(1, "c")]), table, ["k"])
    assert not Path(table.mirror_path.removeprefix("file:")).exists()
    table.append(frame(schema, [(3, "d")]))
    assert_rows_equal(
        spark.read.parquet(table.mirror_path), [(1, "c"), (2, "b"), (3, "d")]
    )
