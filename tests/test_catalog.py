"""Test that reading a table by catalog name matches reading it by path after every type of commit."""

import uuid
from contextlib import suppress
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from bronzemill import ConfigurationError, Layout, compact, merge_snapshot, run_sql
from bronzemill.filmshop import reports
from bronzemill.tables import catalog
from tests.odd_tables import GENRES
from tests.support import assert_rows_equal, list_parquet_files, get_input_files

ROW_SCHEMA = "k int, g string"
GROUP_PARTITIONED_LAYOUT = Layout(partition_by=["g"])


@pytest.fixture
def name():
    return f"db_{uuid.uuid4().hex}.target"


@pytest.mark.parametrize(
    "layout", [Layout(), GROUP_PARTITIONED_LAYOUT], ids=["plain", "partitioned"]
)
def test_catalog_stays_in_sync_after_every_commit(spark, table, frame, name, layout):
    def assert_in_sync(*expected):
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(spark.table(name), expected)
        partitions = spark.sql(
            f"SHOW PARTITIONS {catalog.get_backing_table(spark, name)}"
        ).collect()
        assert len(partitions) == len(table.version().data.folders)
        if layout.partition_by:
            assert len({path.split("/")[0] for (path,) in partitions}) == len(
                {g for _, g in expected}
            )

    table.overwrite(
        frame(ROW_SCHEMA, [(1, "a"), (2, "b"), (3, None)]), layout, catalog_name=name
    )
    assert_in_sync((1, "a"), (2, "b"), (3, None))
    merge_snapshot(frame(ROW_SCHEMA, [(1, "c"), (4, None)]), table, ["k"])
    assert_in_sync((1, "c"), (2, "b"), (3, None), (4, None))
    table.append(frame(ROW_SCHEMA, [(5, "b")]))
    compact(table, 1)
    assert_in_sync((1, "c"), (2, "b"), (3, None), (4, None), (5, "b"))
    table.overwrite(frame(ROW_SCHEMA), layout)
    assert_in_sync()
    table.restore(1)
    assert_in_sync((1, "a"), (2, "b"), (3, None))


def test_partitions_with_special_values_are_added_relocated_and_dropped(
    spark, table, frame, name
):
    for index, genres in enumerate([GENRES, GENRES, GENRES[::2], GENRES[1::2]]):
        rows = [(index, genre or None) for genre in genres]
        table.overwrite(
            frame(ROW_SCHEMA, rows), GROUP_PARTITIONED_LAYOUT, catalog_name=name
        )
        assert_rows_equal(spark.table(name), rows)


def test_register_does_not_copy_data(spark, table, frame, name):
    table.overwrite(frame(ROW_SCHEMA, [(1, "a"), (2, "b")]), GROUP_PARTITIONED_LAYOUT)
    files = list_parquet_files(table)
    table.register(name)
    assert list_parquet_files(table) == files and spark.table(name).count() == 2


def test_schema_evolution_updates_catalog(spark, table, frame, name):
    table.overwrite(
        frame(ROW_SCHEMA, [(1, "a")]), GROUP_PARTITIONED_LAYOUT, catalog_name=name
    )
    merge_snapshot(
        frame("k bigint, g string, n int", [(2**40, "b", 7)]),
        table,
        ["k"],
        evolve_schema=True,
    )
    assert_rows_equal(
        spark.table(name).select("k", "g", "n"), [(1, "a", None), (2**40, "b", 7)]
    )


def test_rejects_catalog_name_used_by_another_table(spark, table, name):
    spark.sql(f"CREATE DATABASE {name.partition('.')[0]}")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ConfigurationError, match="belongs to another table"):
        table.overwrite(spark.range(1), catalog_name=name)
    assert spark.table(name).count() == 3 and table.latest() is None


@pytest.mark.parametrize(
    "invalid", ["orders", "bronze.order-items", "bronze.public.orders"]
)
def test_rejects_invalid_catalog_name_before_writing(spark, table, invalid):
    with pytest.raises(ConfigurationError, match="database.table"):
        table.overwrite(spark.range(1), catalog_name=invalid)
    assert not list_parquet_files(table)


def test_insert_into_registered_table_does_not_rewrite_files(spark, table, name):
    before = table.overwrite(spark.range(160, numPartitions=16), catalog_name=name)
    merge = merge_snapshot(spark.range(160, 161), table, ["id"])
    assert (
        merge.n_folders_rewritten == 0
        and len(get_input_files(before.data) & get_input_files(merge.version.data))
        == 16
    )
    assert_rows_equal(spark.table(name), spark.range(161))


@pytest.mark.parametrize("change", ["merge", "refresh", "new schema"])
def test_interrupted_catalog_update_serves_old_rows_until_cutover(
    spark, table, frame, name, change
):
    """Inject a failure at each SQL statement in turn, starting each attempt from a valid catalog entry."""
    old_rows = [(1, "a"), (2, "b")]
    new_rows = [(1, "c"), (2, "b")]
    original_sql = spark.sql
    table.overwrite(
        frame(ROW_SCHEMA, old_rows), GROUP_PARTITIONED_LAYOUT, catalog_name=name
    )
    if change == "merge":
        merge_snapshot(frame(ROW_SCHEMA, new_rows[:1]), table, ["k"])
    else:
        schema = ROW_SCHEMA if change == "refresh" else "n bigint, g string"
        table.overwrite(
            frame(schema, new_rows), GROUP_PARTITIONED_LAYOUT, overwrite_schema=True
        )

    def sql_with_injected_failure(statement):
        if not statement.startswith("SHOW") and next(statement_counter) == fail_at:
            raise ConnectionError
        return original_sql(statement)

    for fail_at in count():
        table.restore(1)
        table.restore(1)
        statement_counter = count()
        with patch.object(spark, "sql", sql_with_injected_failure), suppress(
            ConnectionError
        ):
            table.restore(2)
            break
        assert_rows_equal(spark.table(name), old_rows)
    assert fail_at >= 5
    assert_rows_equal(spark.table(name), new_rows)


def test_sql_joins_tables_by_name_and_by_path(spark, new_table, frame, name):
    new_table("named").overwrite(
        frame(ROW_SCHEMA, [(1, "aa"), (2, "bb"), (3, "c")]), catalog_name=name
    )
    path_table = new_table("unnamed")
    path_table.overwrite(frame("k int, n int", [(1, 10), (2, 20), (3, 30)]))
    query = f"""
        WITH pairs AS (SELECT * FROM {name} WHERE g RLIKE '^[a-z]{{2}}$')
        SELECT g, n, '{{;' FROM pairs JOIN sizes USING (k) WHERE n > :least; -- the end"""
    assert_rows_equal(
        run_sql(spark, query, {"sizes": path_table.path}, {"least": 15}),
        [("bb", 20, "{;")],
    )
    assert [
        k for (k,) in run_sql(spark, f"SELECT k FROM {name} ORDER BY k DESC").collect()
    ] == [3, 2, 1]
    assert run_sql(spark, f"describe {name}").count() == 2
    assert (
        "Physical Plan"
        in run_sql(spark, "EXPLAIN TABLE sizes", {"sizes": path_table.path}).first()[0]
    )


def test_sql_cannot_modify_committed_version(spark, table, name):
    table.overwrite(spark.range(100), catalog_name=name)
    backing_table = catalog.get_backing_table(spark, name)
    for statement in [
        f"INSERT OVERWRITE {name} VALUES (7)",
        f"WITH one AS (SELECT 7) INSERT OVERWRITE {backing_table} TABLE one",
        f"FROM range(1) INSERT OVERWRITE DIRECTORY '{table.path}' USING parquet SELECT id",
        f"EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW {name}'",
        f"SELECT 1); DROP VIEW {name}; (SELECT 1",
    ]:
        with pytest.raises(ConfigurationError, match="only valid queries"):
            run_sql(spark, statement)
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT OVERWRITE {name} VALUES (7)")
    assert table.read(1).count() == spark.table(name).count() == 100


def test_ad_hoc_sql_resolves_filmshop_tables_by_name(spark, folders):
    query = "SELECT count(*) FROM bronze.txn_later JOIN txn_later AS same USING (txn_id, currency)"
    result_df = reports.ad_hoc_sql(
        spark, folders["odd"], f"{query} WHERE currency RLIKE '^[a-z]{{3}}$'"
    )
    assert_rows_equal(result_df, [(1,)])
