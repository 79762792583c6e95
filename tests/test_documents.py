"""Test JSON Lines parsing with an explicit schema. The malformed lines are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, length, lit, repeat

from bronzemill import ConfigurationError, DocumentSchema, load_with_quarantine
from bronzemill.operators.documents import split_lines
from tests.support import assert_rows_equal, with_row_counter

WELL_FORMED_DOCUMENTS = [
    "{}",
    ' \t{"a": 1}\r\n',
    '{"a": "}"}',
    '{"a": 1, "a": 1}',
    '{"a": [{"b": 1e400}]}',
]
DEEPLY_NESTED_JSON = '[{"x":' * 550 + "1" + "}]" * 550
WELL_FORMED_DOCUMENTS += [
    f'{{"b": {DEEPLY_NESTED_JSON}}}',
    f'{{"b": {"9" * 5000}}}',
    f'{{"{"n" * 60_000}": 1}}',
]
MALFORMED_DOCUMENTS = [
    *["", "  ", "text", "1", "null", '"{}"', "[]", "[{}]", "{", '{"a":', '{"a": 1'],
    *['{"a": 1} x', '{"a": 1}}', "{}{}", "{},{}", "{},1", "{}]", "{},1]", '{"a": 1,}'],
    *[
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": 1.}',
        '{"a": 1/**/}',
    ],
    *['{"a": "\t"}', '{"a": "\\x"}', "\x0c{}", "\ufeff{}"],
    *[
        f'{{"b": {malformed}}}'
        for malformed in (
            DEEPLY_NESTED_JSON[:-1],
            DEEPLY_NESTED_JSON.replace("1", "1,"),
            DEEPLY_NESTED_JSON.replace('"x":[', "[", 50),
        )
    ],
]
CONVERSIONS = {
    "bigint": {
        **{"7": 7, '"-007"': -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
        **dict.fromkeys(
            [
                str(2**63),
                "7.0",
                "7e0",
                '"+7"',
                '" 7"',
                '"7\\n"',
                '""',
                "true",
                "[7]",
                "null",
            ]
        ),
    },
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    "decimal(4,2)": {
        **{
            "1": Decimal(1),
            "1.005": Decimal("1.01"),
            '"-1.005"': Decimal("-1.01"),
            "10.0": Decimal(10),
        },
        **{"0.00000001": Decimal(0), f'"1.004{"9" * 50}"': Decimal(1)},
        "0.1000000000000000055511151231257827021181583404541015625": Decimal("0.10"),
        **dict.fromkeys(["99.995", "1e1", '".5"', '"5."', '"1,5"', '"NaN"']),
    },
    "double": {"1.5e3": 1500.0, '"2"': 2.0, '"Infinity"': None},
    "boolean": {"true": True, '"false"': False, "1": None, '"yes"': None},
    "string": {
        **{
            '"\\u00e9\\"\\n"': 'é"\n',
            '" x "': " x ",
            '"null"': "null",
            "null": None,
            "12": "12",
        },
        **{
            "12.5": "12.5",
            "12.0": "12.0",
            "true": "true",
            '{"b": [1, null]}': '{"b":[1,null]}',
        },
        **{"1e3": "1000.0", str(10**30): str(10**30), '"\\ud83c\\udfac"': "\U0001f3ac"},
        str(10**40 + 1): str(10**40 + 1),
    },
    "date": {'"2024-01-01T00:30:00+01:00"': date(2023, 12, 31), "20240101": None},
    "timestamp_ntz": {
        '"2024-03-10T02:30:00Z"': datetime(2024, 3, 10, 2, 30),
        '"2023-02-29"': None,
    },
    "array<string>": {
        '["a", null, 1, "a"]': ["a", None, "1", "a"],
        "[]": [],
        '"[]"': None,
        "{}": None,
    },
    "struct<n:int>": {
        '{"n": "1", "m": 2}': (1,),
        '{"N": 1}': (None,),
        '"{}"': None,
        "[]": None,
    },
    "map<string,int>": {'{"n": 1}': {"n": 1}, '{"n": "x"}': {"n": None}, "[]": None},
}


@pytest.fixture
def lines(frame):
    return lambda raw_lines: frame("line int, doc string", enumerate(raw_lines))


def test_accepts_only_lines_with_single_valid_json_object(lines):
    accepted_df, rejected_df = split_lines(
        lines(WELL_FORMED_DOCUMENTS + MALFORMED_DOCUMENTS),
        "doc",
        DocumentSchema("a string"),
    )
    assert_rows_equal(
        accepted_df.select("line"),
        [(index,) for index in range(len(WELL_FORMED_DOCUMENTS))],
    )
    assert_rows_equal(
        rejected_df.select("doc", "reason"),
        [(text, "malformed") for text in MALFORMED_DOCUMENTS],
    )


def test_validation_matches_stdlib_json_parser_on_fuzzed_lines(lines):
    rng = random.Random(11)
    valid_json = json.dumps(
        {"a": [-1.5e-30, 0, {"b": None}], "c": 'é"\n', "d": {}, "e": True}
    )
    mutation_chars = ["", *'{}[]",:\\/-+.e01 \t\n\x00\x7f\xa0\u2028']

    def mutate_json():
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(mutation_chars)
                + text[position + rng.randint(0, 1) :]
            )
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    raw_lines = [mutate_json() for _ in range(20_000)]
    _, rejected_df = split_lines(
        lines(raw_lines), "doc", DocumentSchema("a array<string>, c string")
    )
    assert_rows_equal(
        rejected_df.select("doc"),
        [(text,) for text in raw_lines if not is_json_object(text)],
    )


@pytest.mark.parametrize("data_type", CONVERSIONS)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_cast_returns_null_without_rejecting_row(
    lines, setting, data_type, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    cases = CONVERSIONS[data_type]
    # An oversized number routes the line to the fallback parser, which must match the primary parser.
    raw_lines = [
        f'{{"value": {literal}, "other": 1, "n": {n}}}'
        for n in (1, 10**50)
        for literal in cases
    ]
    accepted_df, _ = split_lines(
        lines(raw_lines), "doc", DocumentSchema(f"value {data_type}, other int")
    )
    assert_rows_equal(
        accepted_df,
        [(index, value, 1) for index, value in enumerate([*cases.values()] * 2)],
    )


def test_resolves_fields_by_path_and_exact_name(lines):
    schema = DocumentSchema(
        'oid string, `a.b` int, `say "x"` int', paths={"oid": "_id.oid"}
    )
    raw_lines = [
        '{"_id": {"oid": "x"}, "a.b": 1, "say \\"x\\"": 2}',
        '{"_id": "x", "a": {"b": 1}, "A.B": 3}',
    ]
    assert_rows_equal(
        split_lines(lines(raw_lines), "doc", schema)[0],
        [(0, "x", 1, 2), (1, None, None, None)],
    )


def test_field_can_share_name_with_raw_json_column(lines):
    schema = DocumentSchema("doc int", required={"doc": "doc"})
    accepted_df, rejected_df = split_lines(lines(['{"doc": 5}', "{}"]), "doc", schema)
    assert_rows_equal(accepted_df, [(0, 5)])
    assert_rows_equal(rejected_df, [(1, "{}", "missing_doc")])


def test_rejects_required_column_missing_from_schema(lines):
    with pytest.raises(ConfigurationError, match="no column id"):
        split_lines(lines([]), "doc", DocumentSchema("a int", required={"key": "id"}))


def test_every_line_is_loaded_or_quarantined_with_first_validation_error(
    lines, new_table, log_text
):
    raw_lines = [
        '{"id": "1", "at": "2024-01-01"}',
        '{"id": null, "at": "soon"}',
        '{"id": "one"}',
        '{"id": 1}',
        *['{"id": 1, "at": 5}'] * 2,
        '{"id": 1',
    ]
    schema = DocumentSchema("id int, at date", required={"key": "id", "date": "at"})
    table = new_table("accepted")
    quarantine = new_table("quarantine")

    source_df, lines_read = with_row_counter(lines(raw_lines))
    counts = load_with_quarantine(source_df, "doc", schema, table, quarantine)

    reasons = [
        "missing_key",
        "bad_key",
        "missing_date",
        "bad_date",
        "bad_date",
        "malformed",
    ]
    assert_rows_equal(table.read(), [(0, 1, date(2024, 1, 1))])
    assert_rows_equal(
        quarantine.read(),
        [(n, raw_lines[n], reason) for n, reason in enumerate(reasons, 1)],
    )
    assert counts == {reason: reasons.count(reason) for reason in reasons}
    assert "2 lines that are bad_date" in log_text()
    assert lines_read.value == len(raw_lines)


def test_parses_very_long_strings(spark):
    line = concat(lit('{"note": "'), repeat(lit("x"), 20_000_001), lit('"}'))
    source_df = spark.range(1, numPartitions=1).select(line.alias("doc"))
    accepted_df, _ = split_lines(source_df, "doc", DocumentSchema("note string"))
    assert_rows_equal(accepted_df.select(length("note")), [(20_000_001,)])


def test_parses_duplicate_keys_without_changing_session_config(spark, lines, setting):
    setting("spark.sql.variant.allowDuplicateKeys", "false")
    assert_rows_equal(
        split_lines(lines(['{"a": 1, "a": 1}']), "doc", DocumentSchema("a int"))[0],
        [(0, 1)],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_unwraps_extended_json_types_at_any_depth(lines):
    raw_lines = [
        '{"id": {"$oid": "ab"}, "at": {"$date": {"$numberLong": "-1"}}, "n": [{"$numberLong": "9007199254740993"}]}',
        '{"at": {"$date": "2024-01-01T00:30:00.250+01:00"}, "n": [{"$numberDecimal": "1.2E+3"}, 1e2, null, 0.5]}',
        '{"at": {"$date": 1710037800000}, "d": [{"$numberDecimal": "-1005E-3"}, {"$numberDecimal": "0E+99"}, 125e-3]}',
        '{"at": {"$date": 9223372036854775807}, "d": [{"$numberDecimal": "NaN"}, {"$numberDecimal": "1E+6000"}]}',
    ]
    ddl = "id struct<oid:string>, at timestamp_ntz, n array<bigint>, d array<decimal(4,2)>"
    assert_rows_equal(
        split_lines(lines(raw_lines), "doc", DocumentSchema(ddl, extended=True))[0],
        [
            (0, ("ab",), datetime(1969, 12, 31, 23, 59, 59, 999000), [2**53 + 1], None),
            (
                1,
                None,
                datetime(2023, 12, 31, 23, 30, 0, 250000),
                [1200, 100, None, None],
                None,
            ),
            (
                2,
                None,
                datetime(2024, 3, 10, 2, 30),
                None,
                [Decimal("-1.01"), Decimal(0), Decimal("0.13")],
            ),
            (3, None, None, None, [None, None]),
        ],
    )
