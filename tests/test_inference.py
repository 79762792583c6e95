import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, to_json, when

from bronzemill import Layout
from bronzemill.operators.census import field_report, estimate_field_frequencies
from bronzemill.operators.inference import VERBATIM_COLUMN, field_as_text, infer_schema
from tests.support import assert_rows_equal

TYPE_NAMES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    list: "array",
    dict: "struct",
}


@pytest.fixture
def lines(frame):
    return lambda *values: frame(
        "doc string", [(json.dumps(value),) for value in values]
    )


def load(json_df):
    return infer_schema(json_df, "doc").apply(json_df, "doc")


def select_fields_as_text(df, *paths):
    return df.select(*[field_as_text(df, path) for path in paths])


def make_random_document(rng, depth=0):
    def make_random_value():
        if depth < 5 and rng.random() < 0.4:
            return make_random_document(rng, depth + 1)
        return rng.choice([None, True, 1, 2.5, "x", [], [{"a": 1}]])

    return {
        name: make_random_value()
        for name in rng.sample(["a", "A", "b: c", "<`>"], rng.randint(0, 3))
    }


def test_field_report_matches_reference_implementation(lines):
    documents = [make_random_document(random.Random(seed % 150)) for seed in range(400)]
    type_counts_by_path = defaultdict(Counter)

    def count_field_types(prefix, document):
        for name, value in document.items():
            type_counts_by_path[prefix + name][TYPE_NAMES.get(type(value))] += 1
            if isinstance(value, dict):
                count_field_types(f"{prefix}{name}.", value)

    for document in documents:
        count_field_types("", document)
    expected = []
    for path, counts in type_counts_by_path.items():
        types = set(counts) - {None} - ({"bigint"} if "double" in counts else set())
        inferred_type = min(types) if len(types) == 1 else "string"
        expected.append(
            (
                path,
                inferred_type,
                len(types) > 1,
                counts.total(),
                counts.total() - counts[None],
            )
        )

    assert_rows_equal(field_report(lines(*documents, [1], "text"), "doc"), expected)


def test_inferred_schema_includes_rare_nested_and_mixed_type_fields(lines):
    common_doc = {"id": 1, "price": 2, "items": [{"sku": "a"}], "blank": None}
    rare_doc = {
        "id": "x",
        "price": 2.5,
        "items": [None, {"qty": 3}],
        "audit": {"ok": True},
    }
    json_df = lines(*[common_doc] * 50, rare_doc, "no document")

    inferred = infer_schema(json_df, "doc")

    assert inferred.n_left_out == 1
    assert inferred.schema.simpleString() == (
        "struct<audit:struct<ok:boolean>,blank:string,id:string,"
        "items:array<struct<qty:bigint,sku:string>>,price:double>"
    )
    assert_rows_equal(
        inferred.apply(json_df, "doc"),
        [
            *[(None, None, "1", [(None, "a")], 2.0, None)] * 50,
            ((True,), None, "x", [None, (3, None)], 2.5, None),
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_random_documents_load_without_data_loss(lines, seed):
    rng = random.Random(seed)

    def make_random_value(depth):
        kind = rng.choice(
            ["scalar", "number", "list", "object"]
            if depth < 3
            else ["scalar", "number"]
        )
        if kind == "list":
            return [make_random_value(depth + 1) for _ in range(rng.randint(0, 2))]
        if kind == "object":
            return {
                name: make_random_value(depth + 1)
                for name in rng.sample("xyz", rng.randint(0, 2))
            }
        return rng.choice(
            [None, False, "text"]
            if kind == "scalar"
            else [3, 0.25, 2**62 + 1, 10**25 + 1]
        )

    def values_match(actual, expected):
        if isinstance(actual, str) and not isinstance(expected, str):
            return json.loads(actual) == expected
        if isinstance(expected, dict):
            return expected.keys() <= actual.keys() and all(
                values_match(actual[key], expected.get(key)) for key in actual
            )
        if isinstance(expected, list):
            return len(actual) == len(expected) and all(
                map(values_match, actual, expected)
            )
        return actual == expected

    documents = [
        {"id": n, **{f"field{field}": make_random_value(0) for field in range(40)}}
        for n in range(2)
    ]
    for row in load(lines(*documents)).collect():
        parsed_values = row.asDict(recursive=True)
        verbatim_values = json.loads(parsed_values.pop(VERBATIM_COLUMN) or "{}")
        for name, actual in (parsed_values | verbatim_values).items():
            assert values_match(actual, documents[row.id][name])


def test_infers_deeply_nested_fields(lines):
    document = 7
    for _ in range(12):
        document = {"in": [document]}
    assert load(lines(document)).first().asDict(recursive=True) == {
        **document,
        VERBATIM_COLUMN: None,
    }


def test_large_integer_mixed_with_floats_preserves_precision(lines):
    small_int_doc = {"a": 1, "b": 2**60}
    large_int_doc = {"a": 2**60 + 1, "b": 1}
    parsed_df = load(
        lines(
            *[small_int_doc] * 30,
            large_int_doc,
            *[small_int_doc] * 30,
            {"a": 0.5, "b": 1},
        )
    )
    assert_rows_equal(
        select_fields_as_text(parsed_df, "a", "b").distinct(),
        [("1", str(2**60)), (str(2**60 + 1), "1"), ("0.5", "1")],
    )
    assert parsed_df.where(col(VERBATIM_COLUMN).isNotNull()).count() == 1


@pytest.mark.parametrize(
    "number", [10**15, 10**40 + 1, 10**1100], ids=["16 digits", "41", "1101"]
)
def test_large_numbers_preserve_precision_without_changing_inferred_types(
    lines, number
):
    json_df = lines({"a": 0.5, "b": "x"}, {"a": number, "b": number})
    parsed_df = load(json_df)
    assert_rows_equal(
        field_report(json_df, "doc").select("field_path", "inferred_type"),
        parsed_df.dtypes[:2],
    )
    assert parsed_df.dtypes[:2] == [("a", "double"), ("b", "string")]
    assert_rows_equal(
        select_fields_as_text(parsed_df, "a", "b"),
        [("0.5", "x"), (str(number), str(number))],
    )


def test_loads_document_with_extreme_nesting_depth(frame):
    nested_json = f'{{"id": 1, "deep": {"[" * 1100}7{"]" * 1100}}}'
    (row,) = (
        load(frame("doc string", [(nested_json,)]))
        .select("id", to_json("deep").alias("deep"))
        .collect()
    )
    assert (row.id, row.deep.replace('"', "")) == (1, f"{'[' * 1100}7{']' * 1100}")


def test_field_names_differing_only_in_case_get_separate_columns(lines):
    parsed_df = load(lines({"Date": 1, "date": 2, "": 4}, {"Date": 3}))
    assert parsed_df.columns == ["_2", "Date", "date_2", VERBATIM_COLUMN]
    assert_rows_equal(parsed_df, [(4, 1, 2, None), (None, 3, None, None)])
    assert_rows_equal(select_fields_as_text(parsed_df, "date"), [("2",), (None,)])


def test_reads_fields_as_text_regardless_of_inferred_type(lines):
    parsed_df = load(lines({"pay": {"by": "card"}, "n": 5}, {"pay": "cash", "n": 0.5}))
    text_df = select_fields_as_text(parsed_df, "pay.by", "n", "N", "n.deeper")
    assert_rows_equal(text_df, [("card", "5", None, None), (None, "0.5", None, None)])


def test_string_containing_json_is_not_parsed_as_object(lines):
    parsed_df = load(lines({"pay": {"by": "card"}}, {"pay": '{"by":"cash"}'}))
    assert_rows_equal(select_fields_as_text(parsed_df, "pay.by"), [("card",), (None,)])


def test_dropped_field_is_also_removed_from_verbatim_column(lines, table):
    json_df = lines({"card": "{1234}", "pay": "{}"}, {"card": "{5678}"})
    assert_rows_equal(
        table.overwrite(load(json_df), Layout(drop=["Card"])).read(),
        [("{}", '{"pay":"{}"}'), (None, None)],
    )


def test_colliding_dotted_and_nested_paths_count_once_per_document(lines):
    report = field_report(
        lines({"a.b": 1, "a": {"b": 2}}, {"a.b": None, "a": {"b": "x"}}), "doc"
    )
    assert_rows_equal(
        report, [("a", "struct", False, 2, 2), ("a.b", "string", True, 2, 2)]
    )


def test_wide_object_loads_as_struct_or_optionally_as_variant(lines, table):
    json_df = lines(
        *[
            {"votes": {f"user{n}": n for n in range(start, 10_050, 2)}}
            for start in (0, 1)
        ]
    ).coalesce(1)
    stored_df = table.overwrite(load(json_df)).read()
    assert len(stored_df.schema["votes"].dataType) == 10_050
    assert_rows_equal(stored_df.select("votes.user10049"), [(10_049,), (None,)])

    variant_df = infer_schema(json_df, "doc", keep_whole=["votes"]).apply(
        json_df, "doc"
    )
    assert variant_df.dtypes[0] == ("votes", "variant")
    assert_rows_equal(
        select_fields_as_text(variant_df, "votes.user10049"), [("10049",), (None,)]
    )


def test_small_sample_is_expanded_and_covers_end_of_input(spark):
    document = when(col("id") < 4500, '{"early": 1}').otherwise('{"late": null}')
    json_df = spark.range(5000).select(document.alias("doc"))
    frequencies = {
        row[:2]: row.approx_share
        for row in estimate_field_frequencies(json_df, "doc", 0.001).collect()
    }
    assert frequencies == pytest.approx(
        {("early", "number"): 0.9, ("late", "null"): 0.1}, abs=0.04
    )
