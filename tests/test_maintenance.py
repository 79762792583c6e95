from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from bronzemill import Layout, compact, unused_files
from bronzemill.tables.maintenance import compaction_report, rows_per_file
from tests.support import assert_rows_equal, list_parquet_files, get_input_files


def test_compaction_minimizes_file_count_within_row_limit(spark, table):
    partition_col = when(col("id") < 25, "uneven").when(col("id") < 45, "even")
    batch_df = spark.range(46).withColumn("g", partition_col)
    table.overwrite(batch_df, Layout(partition_by=["g"]))
    table.append(batch_df)
    before = table.append(batch_df)

    after = compact(table, max_rows_per_file=30)

    assert_rows_equal(after.read(), before.read())
    expected_report = [("uneven", 75, 3, 3), ("even", 60, 3, 2), (None, 3, 3, 1)]
    assert_rows_equal(compaction_report(before, after, {}), expected_report)
    assert after.data.partitions[("uneven",)] == before.data.partitions[("uneven",)]
    assert compact(table, max_rows_per_file=30).number == after.number


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_compaction_splits_oversized_file(spark, table, table_format):
    table.overwrite(
        spark.range(101, numPartitions=1), Layout(table_format=table_format)
    )
    row_counts_df = rows_per_file(compact(table, max_rows_per_file=10).data).select(
        "n_rows"
    )
    assert_rows_equal(row_counts_df, [*[(10,)] * 10, (1,)])
    assert_rows_equal(table.read(), spark.range(101))


def test_compaction_drops_empty_files(spark, table):
    non_empty_files = get_input_files(
        table.overwrite(spark.range(5, numPartitions=1)).data
    )
    table.append(spark.range(0))
    assert get_input_files(compact(table, max_rows_per_file=10).data) == non_empty_files


def test_unused_files_lists_files_from_expired_versions_and_aborted_jobs(spark, table):
    def get_unused_paths(keep_versions):
        files = unused_files(table, keep_versions).collect()
        return {Path(file.path.removeprefix("file:")) for file in files}

    df = spark.range(3, numPartitions=1)
    table.commit(table.blank(df), "create")
    assert not get_unused_paths(keep_versions=1)
    table.replacement(df)
    orphaned_files = list_parquet_files(table)
    table.overwrite(df)
    stale_files = list_parquet_files(table)
    table.overwrite(df)
    uncommitted_version = table.replacement(df)

    assert get_unused_paths(keep_versions=5) == orphaned_files
    assert get_unused_paths(keep_versions=1) == stale_files
    assert uncommitted_version.read().count() == table.read(2).count() == 3
