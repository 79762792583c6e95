import pytest
from pyspark.sql.types import StructType

from bronzemill import SchemaMismatch
from bronzemill.operators.schema import (
    merged_schema,
    require_same_schema,
    schema_change_report,
)
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")
schema = StructType.fromDDL


@pytest.mark.parametrize(
    "target, source, evolved",
    [
        ("a int", "a bigint", "a bigint"),
        ("a float", "a double", "a double"),
        ("a decimal(4,2)", "a decimal(4,1)", "a decimal(5,2)"),
        ("a map<string,int>", "a map<string,bigint>", "a map<string,bigint>"),
        ("a int, b int", "c int, B int", "a int, b int, c int"),
        (
            "a array<struct<x:int>>",
            "a array<struct<y:date,x:bigint>>",
            "a array<struct<x:bigint,y:date>>",
        ),
    ],
)
def test_schema_evolves_only_when_enabled(target, source, evolved):
    assert merged_schema(schema(target), schema(source), evolve=True) == schema(evolved)
    with pytest.raises(SchemaMismatch) as exc_info:
        merged_schema(schema(target), schema(source), evolve=False)
    assert list(exc_info.value.problems) == ["a"]


@pytest.mark.parametrize(
    "target, source",
    [
        ("a int", "a string"),
        ("a bigint", "a double"),
        ("a decimal(38,0)", "a decimal(2,1)"),
        ("a struct<x:int>", "a struct<x:date>"),
    ],
)
def test_schema_evolution_rejects_lossy_type_changes(target, source):
    with pytest.raises(SchemaMismatch, match="no type holds both"):
        merged_schema(schema(target), schema(source), evolve=True)


def test_narrower_and_extra_source_columns_do_not_require_evolution():
    assert merged_schema(
        schema("a bigint"), schema("b int, A int"), evolve=False
    ) == schema("a bigint")


def test_schema_comparison_ignores_column_order_case_and_nullability():
    require_same_schema(schema("a int, b date"), schema("B date NOT NULL, a int"), "")


def test_schema_change_report_counts_values_at_risk(frame):
    target = frame(
        "k int, gone string, n int", [(1, "", 1), (2, "unmatched", 1), (3, None, 1)]
    )
    source = frame(
        "n bigint, k int, new int",
        [(2**31, 1, 0), (2**31 - 1, 1, None), (None, 3, None)],
    )
    assert_rows_equal(
        schema_change_report(target, source, ["k"]),
        [
            ("k", "int", "int", "same", 0),
            ("gone", "string", None, "missing", 1),
            ("n", "int", "bigint", "retyped", 1),
            ("new", None, "int", "added", 1),
        ],
    )


def test_all_non_null_values_are_at_risk_when_cast_is_unsupported(frame):
    source = frame("k int, n array<int>", [(1, [1]), (2, None)])
    report = schema_change_report(frame("k int, n int"), source, ["k"])
    assert_rows_equal(report.select("column_name", "n_at_risk"), [("k", 0), ("n", 1)])
