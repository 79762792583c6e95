"""Tests for relational and document sources. All URLs and credentials are dummy values.

JDBC tests use Derby, which ships with Spark and runs in memory within the session.
"""

import gzip
import json
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from bronzemill import (
    Collection,
    ConfigurationError,
    DocumentSchema,
    RelationalTable,
    full_load,
    incremental_load,
    load_collection,
    load_relational_table,
)
from bronzemill.operators.watermark import (
    compute_high_watermark,
    filter_since_watermark,
)
from bronzemill.sources.base import redact
from bronzemill.sources.relational import range_predicates
from bronzemill.tables.maintenance import rows_per_file
from tests.support import assert_rows_equal, get_query_plan

PASSWORD = "made-up-password"
LINK_SCHEMA = "id bigint, code string, price decimal(4,2), changed timestamp_ntz"
LINK_ROWS = [
    (-(2**63), "007", Decimal("1.50"), datetime(2024, 1, 1, 0, 0, 0, 1)),
    *[(0, "", None, None)] * 2,
    (None, None, Decimal("0.00"), datetime(1969, 12, 31)),
    (2**63 - 1, "é", Decimal("-9.99"), datetime(2024, 6, 1)),
]


@pytest.fixture(scope="module")
def database(frame):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    credentials = {"user": "loader", "password": PASSWORD}
    frame(LINK_SCHEMA, LINK_ROWS).coalesce(1).write.jdbc(
        f"{jdbc_url};create=true", "links", properties=credentials
    )
    return jdbc_url


@pytest.mark.parametrize(
    "reading",
    [
        {},
        {"split_column": "ID", "num_ranges": 4},
        {"split_column": "price", "cut_points": [0, 1]},
    ],
    ids=["whole", "in ranges", "at given cuts"],
)
def test_jdbc_load_copies_table_unchanged(spark, database, tmp_path, log_text, reading):
    connection_options = {"address": database, "user": "loader", "password": PASSWORD}
    report = load_relational_table(
        spark, table="links", root=str(tmp_path), **connection_options, **reading
    )
    assert report.table.path == f"file:{tmp_path}/bronze/links"
    assert_rows_equal(report.table.read(), LINK_ROWS)
    assert "price: decimal(4,2)" in log_text() and '"code":"007"' in log_text()
    assert PASSWORD not in log_text() + "".join(
        path.read_text() for path in tmp_path.rglob("*.json")
    )


def test_jdbc_read_has_one_partition_per_range_and_pushes_down_watermark(
    spark, database
):
    df = (
        RelationalTable(database, "links", "loader", PASSWORD, "id", num_ranges=4)
        .extract(spark)
        .rows
    )
    assert df.rdd.getNumPartitions() == 4
    incremental_df = filter_since_watermark(df, compute_high_watermark(df, "changed"))
    assert "*GreaterThanOrEqual(changed,2024-06-01" in get_query_plan(incremental_df)
    assert_rows_equal(incremental_df, LINK_ROWS[-1:])


def test_range_boundaries_use_distribution_of_previous_load(
    spark, frame, database, tmp_path
):
    skewed_df = frame("id bigint", [*[(n,) for n in range(99)], (10**15,)])
    skewed_df.coalesce(1).write.jdbc(database, "gapped")
    load_options = {
        "address": database,
        "table": "gapped",
        "root": str(tmp_path),
        "split_column": "id",
    }

    def load_and_count_rows_per_range(num_ranges):
        version = load_relational_table(
            spark, **load_options, num_ranges=num_ranges
        ).version
        return sorted(file.n_rows for file in rows_per_file(version.data).collect())

    assert load_and_count_rows_per_range(4) == [1, 99]
    assert load_and_count_rows_per_range(4) == pytest.approx([25] * 4, abs=1)
    assert load_and_count_rows_per_range(1) == [100]


def test_partitioned_read_handles_empty_table(spark, frame, database):
    frame("id int").write.jdbc(database, "vacant")
    assert (
        RelationalTable(database, "vacant", split_column="id")
        .extract(spark)
        .rows.isEmpty()
    )


def test_rejects_non_numeric_split_column(spark, database):
    with pytest.raises(ConfigurationError, match="not numeric"):
        RelationalTable(
            database, "links", "loader", PASSWORD, split_column="code"
        ).extract(spark)


@pytest.mark.parametrize("cut_points", [[], [3], [5, 1, 1, 3], [-100, 100]])
def test_each_row_matches_exactly_one_range_predicate(frame, cut_points):
    df = frame("n int", [(None,), *[(n,) for n in range(7)]])
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)" for predicate in range_predicates("n", cut_points)
    )
    assert_rows_equal(df.selectExpr(match_count_expr), [(1,)] * 8)


def test_postgresql_properties_set_driver_and_fetch_size():
    properties = RelationalTable(
        "jdbc:postgresql://db.example/shop", "links"
    ).jdbc_properties()
    assert (
        "org.postgresql.Driver" in properties.values()
        and int(properties["fetchsize"]) > 0
    )


@pytest.mark.parametrize(
    "address",
    [
        f"mongodb://loader:{PASSWORD}@db.example:27017/shop",
        f"jdbc:postgresql://db.example/shop?user=loader&Password={PASSWORD}&ssl=true",
    ],
)
def test_password_is_redacted_from_messages_and_repr(address):
    assert PASSWORD not in redact(f"cannot reach {address}") and "db.example" in redact(
        address
    )
    assert PASSWORD not in repr(RelationalTable(address, "links", "loader", PASSWORD))
    assert PASSWORD not in repr(Collection("mongodb", address, "shop", "orders"))


def test_mongodb_read_preference_defaults_to_secondary_preferred(spark, table):
    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield from self.options.items()

    class EchoConnector(DataSource):
        """Stub MongoDB connector that returns its options as rows."""

        @classmethod
        def name(cls):
            return "mongodb"

        def schema(self):
            return "option string, value string"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(EchoConnector)
    full_load(Collection("mongodb", "mongodb://db.example", "shop", "orders"), table)
    assert dict(table.read().collect()) == {
        "connection.uri": "mongodb://db.example/?readPreference=secondaryPreferred",
        "database": "shop",
        "collection": "orders",
    }


def test_supports_legacy_connector_and_read_preference_in_uri():
    legacy_options = Collection(
        "mongo", "mongodb://db.example", "shop", "orders"
    ).connector_options()
    assert (legacy_options["uri"], legacy_options["readPreference.name"]) == (
        "mongodb://db.example",
        "secondaryPreferred",
    )
    for query, suffix in [
        ("readPreference=primary", ""),
        ("tls=true", "&readPreference=secondaryPreferred"),
    ]:
        uri = f"mongodb://db.example/?{query}"
        options = Collection("mongodb", uri, "shop", "orders").connector_options()
        assert options["connection.uri"] == uri + suffix


def write_export(export_dir, documents, format="jsonl"):
    (export_dir / "shop").mkdir(exist_ok=True)
    payload = "\n".join(map(json.dumps, documents)).encode()
    (export_dir / "shop" / f"orders.{format}").write_bytes(
        gzip.compress(payload) if "gz" in format else payload
    )
    return {
        "format": format,
        "address": str(export_dir),
        "database": "shop",
        "collection": "orders",
    }


@pytest.mark.parametrize("schema", [None, "id bigint"], ids=["inferred", "declared"])
@pytest.mark.parametrize("n_documents", [0, 3])
def test_non_object_json_lines_are_counted_as_rejected(
    spark, tmp_path, schema, n_documents
):
    source_options = write_export(
        tmp_path, [*[{"id": 1}] * n_documents, "text", []], "jsonl.gz"
    )
    report = load_collection(
        spark, **source_options, root=str(tmp_path), schema=schema, register=False
    )
    assert report.n_left_out == 2
    assert_rows_equal(
        report.table.read(), [(1,) if schema else (1, None)] * n_documents
    )


def test_rejected_lines_are_counted_when_shuffle_is_empty(spark, tmp_path):
    source_options = write_export(tmp_path, ["text", []])
    load_options = {"schema": "id int, at date", "month_of": "at", "register": False}
    assert (
        load_collection(
            spark, **source_options, root=str(tmp_path), **load_options
        ).n_left_out
        == 2
    )


def test_collection_is_registered_in_catalog_and_incremental_load_uses_its_schema(
    spark, tmp_path
):
    source_options = write_export(
        tmp_path,
        [{"_id": {"oid": "a"}, "Date": "2024-01-31", "n": 1.5, "year": "1999"}],
    )
    table = load_collection(
        spark, **source_options, root=str(tmp_path), month_of="Date"
    ).table
    updates = [
        {"_id": {"oid": "a"}, "Date": "2024-02-01", "n": "2", "new": 1},
        {"Date": "2024-01-01"},
    ]

    incremental_load(
        Collection(**write_export(tmp_path, updates)), table, ["_id"], "Date"
    )

    assert table.path == f"file:{tmp_path}/bronze/orders"
    assert_rows_equal(
        spark.table("bronze.orders"), [(("a",), "2024-02-01", 2.0, 2024, None, 2)]
    )


def test_loads_collection_dump_in_non_json_format(spark, table, tmp_path):
    spark.range(3).write.orc(str(tmp_path / "orders.orc"))
    full_load(Collection("orc", str(tmp_path), None, "orders"), table)
    assert_rows_equal(table.read(), spark.range(3))


def test_rejects_field_rules_for_non_jsonl_format():
    with pytest.raises(ConfigurationError, match="JSON lines only"):
        Collection(
            "parquet",
            "dumps",
            None,
            "orders",
            DocumentSchema("a int", paths={"a": "b.c"}),
        )
