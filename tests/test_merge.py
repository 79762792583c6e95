"""Tests for table merges, each run with both broadcast and shuffle joins."""

import random
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from bronzemill import (
    AmbiguousMatch,
    ConfigurationError,
    Layout,
    SchemaMismatch,
    merge_marking_deleted,
    merge_setting_aside,
    merge_snapshot,
)
from bronzemill.tables.files import PendingWrite
from bronzemill.tables.maintenance import rows_per_file
from tests.support import assert_rows_equal, list_parquet_files, get_input_files

ROW_SCHEMA = "k int, v string"


@pytest.fixture(autouse=True, params=["10m", "-1"], ids=["broadcast", "shuffle"])
def join_strategy(request, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", request.param)


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(partition_by=["v"])], ids=["plain", "partitioned"]
)
def test_random_merges_match_reference_implementation(table, frame, layout):
    rng = random.Random(7)

    def make_random_rows(keys):
        return [(key, rng.choice([None, "a", "b c", "é/%"])) for key in keys]

    expected = make_random_rows([None, *rng.choices(range(20), k=20)])
    table.overwrite(frame(ROW_SCHEMA, expected), layout)
    for step in range(3):
        source_rows = make_random_rows(
            [None, None, *rng.sample(range(30), 5), 100 + step, 100 + step]
        )
        updates = {
            key: value
            for key, value in source_rows
            if key is not None and key in dict(expected)
        }
        expected = [(key, updates.get(key, value)) for key, value in expected]
        expected += [row for row in source_rows if row[0] not in updates]

        merge_result = merge_snapshot(frame(ROW_SCHEMA, source_rows), table, ["k"])

        assert_rows_equal(table.read(), expected)
        assert (
            merge_result.n_updated,
            merge_result.n_inserted,
            merge_result.n_null_keys,
        ) == (len(updates), 9 - len(updates), 2)


def test_stable_source_is_validated_before_writing(table, frame):
    table.overwrite(
        frame(ROW_SCHEMA, [(1, "a"), (2, "a"), (3, "b")]), Layout(partition_by=["v"])
    )
    with patch.object(PendingWrite, "write_as_is", side_effect=AssertionError):
        merge_snapshot(frame(ROW_SCHEMA), table, ["k"], stable_source=True)
        with pytest.raises(AmbiguousMatch):
            merge_snapshot(
                frame(ROW_SCHEMA, [(1, "x"), (1, "y")]),
                table,
                ["k"],
                stable_source=True,
            )
    for source_rows in ([(1, "c"), (None, "a")], [(4, None)]):
        merge_snapshot(frame(ROW_SCHEMA, source_rows), table, ["k"], stable_source=True)
    assert_rows_equal(
        table.read(), [(1, "c"), (2, "a"), (3, "b"), (None, "a"), (4, None)]
    )


def test_rewrites_only_files_with_matched_keys(spark, table, frame):
    before = table.overwrite(
        spark.range(40, numPartitions=4).withColumn("v", lit("old"))
    )
    merge_result = merge_snapshot(
        frame("id bigint, v string", [(1, "new"), (99, "new")]), table, ["id"]
    )
    assert (
        merge_result.n_folders_rewritten == 1
        and len(
            get_input_files(before.data) & get_input_files(merge_result.version.data)
        )
        == 3
    )
    assert_rows_equal(table.read().groupBy("v").count(), [("old", 39), ("new", 2)])


def test_table_with_many_files_is_tracked_and_rewritten_per_folder(spark, table):
    before = table.overwrite(spark.range(130, numPartitions=130))
    after = merge_snapshot(
        spark.range(129, 130, numPartitions=1), table, ["id"]
    ).version
    assert (
        len(get_input_files(before.data) & get_input_files(after.data)) == 128
        and len(after.data.paths) < 20
    )
    assert_rows_equal(after.read(), spark.range(130))


def test_update_moves_row_to_new_partition_without_rewriting_other_partitions(
    table, frame
):
    before = table.overwrite(
        frame(ROW_SCHEMA, [(1, "a"), (2, "b")]), Layout(partition_by=["v"])
    ).data.partitions
    after = merge_snapshot(
        frame(ROW_SCHEMA, [(1, "c")]), table, ["k"]
    ).version.data.partitions
    assert set(after) == {("b",), ("c",)} and after[("b",)] == before[("b",)]


def test_ambiguous_match_raises_without_committing_or_leaving_files(table, frame):
    table.overwrite(frame(ROW_SCHEMA, [(1, "old")]))
    files = list_parquet_files(table)
    with pytest.raises(AmbiguousMatch, match="1 stored keys"):
        merge_snapshot(frame(ROW_SCHEMA, [(1, "x"), (1, "x"), (2, "y")]), table, ["k"])
    assert table.version().number == 1 and list_parquet_files(table) == files


def test_ambiguous_rows_can_be_quarantined(table, new_table, frame):
    table.overwrite(frame(ROW_SCHEMA, [(1, "old"), (2, "old")]))
    ambiguous_rows = [(1, "x"), (1, "x")]
    valid_rows = [(2, "new"), (3, "a"), (3, "b"), (None, "c"), (None, "c")]
    quarantine = new_table("quarantine")
    merge_setting_aside(
        frame(ROW_SCHEMA, ambiguous_rows + valid_rows), table, ["k"], quarantine
    )
    assert_rows_equal(quarantine.read(), ambiguous_rows)
    assert_rows_equal(table.read(), [(1, "old"), *valid_rows])


def test_empty_source_leaves_files_unchanged(table, frame):
    table.overwrite(frame(ROW_SCHEMA, [(1, "old")]))
    files = list_parquet_files(table)
    merge_snapshot(frame(ROW_SCHEMA), table, ["k"])
    assert_rows_equal(table.read(), [(1, "old")])
    assert list_parquet_files(table) == files


def test_composite_key_containing_null_never_matches(table, frame):
    schema = "a int, `b.c` string, v string"
    table.overwrite(frame(schema, [(1, "x", "old"), (1, "X", "old"), (1, None, "old")]))
    source_rows = [(1, "x", "new"), (1, None, "new")]
    merge_snapshot(frame(schema, source_rows), table, ["a", "b.c"])
    assert_rows_equal(table.read(), [*source_rows, (1, "X", "old"), (1, None, "old")])


def test_struct_key_fields_use_null_safe_equality(table, frame):
    schema = "id struct<oid:string>, v string"
    table.overwrite(frame(schema, [(("a",), "old"), ((None,), "old"), (None, "old")]))
    source_rows = [(("a",), "new"), ((None,), "new"), (None, "new")]
    merge_snapshot(frame(schema, source_rows), table, ["id"])
    assert_rows_equal(table.read(), [*source_rows, (None, "old")])


def test_schema_evolution_adds_widens_and_retains_columns_including_in_unchanged_files(
    table, frame
):
    existing_rows = [(k, "kept", k, Decimal("1.5"), [(k,)]) for k in (1, 2)]
    table.overwrite(
        frame(
            "k int, own string, n int, d decimal(2,1), s array<struct<x:int>>",
            existing_rows,
        )
    )
    widened_values = (2**40, Decimal("100.25"), [(2**40, "y")], True)
    source = frame(
        "k int, n bigint, d decimal(20,2), s array<struct<x:bigint,y:string>>, new boolean",
        [(2, *widened_values), (3, *widened_values)],
    )
    with pytest.raises(SchemaMismatch):
        merge_snapshot(source, table, ["k"])
    unchanged_row = (1, "kept", 1, Decimal("1.5"), [(1, None)], None)
    for _ in range(2):
        merge_snapshot(source, table, ["k"], evolve_schema=True)
        assert_rows_equal(
            table.read(),
            [unchanged_row, (2, "kept", *widened_values), (3, None, *widened_values)],
        )


def test_missing_rows_are_soft_deleted_and_restored_when_they_reappear(table, frame):
    table.overwrite(frame(ROW_SCHEMA, [(1, "old"), (2, "old")]))
    assert (
        merge_marking_deleted(
            frame(ROW_SCHEMA, [(2, "new")]), table, ["k"]
        ).n_marked_deleted
        == 1
    )
    assert_rows_equal(table.read(), [(1, "old", True), (2, "new", False)])
    merge_marking_deleted(frame(ROW_SCHEMA, [(1, "back")]), table, ["k"])
    assert_rows_equal(table.read(), [(1, "back", False), (2, "new", True)])


@pytest.mark.parametrize("stable_source, n_writes", [(False, 2), (True, 1)])
def test_writes_requested_number_of_evenly_sized_files(
    spark, table, stable_source, n_writes
):
    table.overwrite(spark.range(600))
    with patch.object(
        PendingWrite, "write", autospec=True, side_effect=PendingWrite.write
    ) as write_spy:
        merged_version = merge_snapshot(
            spark.range(400, 1000),
            table,
            ["id"],
            num_files=5,
            stable_source=stable_source,
        ).version
    assert write_spy.call_count == n_writes
    assert [
        file.n_rows for file in rows_per_file(merged_version.data).collect()
    ] == pytest.approx([200] * 5, abs=30)
    assert_rows_equal(table.read(), spark.range(1000))


@pytest.mark.parametrize("keys", [[], "k", ["unknown"]])
def test_rejects_invalid_merge_keys(table, frame, keys):
    table.overwrite(frame(ROW_SCHEMA))
    with pytest.raises(ConfigurationError):
        merge_snapshot(frame(ROW_SCHEMA), table, keys)
