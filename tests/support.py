"""Shared test helpers for building test data, running DuckDB reference queries and comparing results."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bronzemill.session import run_concurrently

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def make_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def normalize_value(value):
    """Convert nested Spark or DuckDB values to tuples and round floats to nine significant digits."""
    if isinstance(value, dict):
        return tuple(map(normalize_value, value.values()))
    if isinstance(value, (Row, list, tuple)):
        return tuple(map(normalize_value, value))
    return float(f"{round(value, 9):.9g}") if isinstance(value, float) else value


def to_row_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(
        map(normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(actual, expected, label: str = "") -> None:
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not extra and not missing, (
        f"{label} {len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def run_duckdb(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return (
            list(zip(result.columns, map(_to_spark_type, result.types))),
            result.fetchall(),
        )


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.child)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(field)}' for name, field in kind.children)}>"
    return _SPARK_TYPE_NAMES.get(kind.id, str(kind).lower())


def assert_job_matches_sql(
    spark: SparkSession,
    data_dirs: Mapping[str, str],
    job: Callable[[SparkSession, str], DataFrame],
    query: str,
) -> None:
    """Run a job on all datasets concurrently and assert that its columns, types and rows match DuckDB's."""

    def run_job(data_dir: str) -> tuple[list[tuple[str, str]], list[Row]]:
        result_df = job(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    results = run_concurrently(
        spark, [partial(run_job, data_dir) for data_dir in data_dirs.values()]
    )
    for (label, data_dir), (dtypes, rows) in zip(data_dirs.items(), results):
        expected_dtypes, expected_rows = run_duckdb(data_dir, query)
        assert dtypes == expected_dtypes
        assert_rows_equal(rows, expected_rows, f"On the {label} tables:")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_parquet_files(table) -> set[Path]:
    """Return all Parquet files under the table path, including those no version references."""
    return set(Path(table.path.removeprefix("file:")).rglob("*.parquet"))


def get_input_files(data) -> set[str]:
    """Return the data files backing a table version."""
    return set(data.read().inputFiles())


def count_files_per_partition(data) -> dict[tuple, int]:
    return {
        partition: len(get_input_files(data.only(folders)))
        for partition, folders in data.partitions.items()
    }


def with_row_counter(df: DataFrame):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    accumulator = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), accumulator
