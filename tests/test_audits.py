"""Test reconciliation, profiling, ordered windows and volume anomalies against reference results."""

import random
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when, zeroifnull

from bronzemill.functions.fingerprints import column_fingerprint, row_fingerprint
from bronzemill.operators.compare import control_totals, reconcile, snapshot_diff
from bronzemill.operators.history import build_scd2_history
from bronzemill.operators.ordered import slice_skewed_groups
from bronzemill.operators.profile import profile_columns
from bronzemill.operators.volume import daily_anomalies
from tests.support import assert_rows_equal

NEAR_DUPLICATES_BY_TYPE = {
    "string": [None, "", " ", "a", "A", "null"],
    "array<string>": [
        *[None, [], [None], [""], ["a"]],
        *[["a", None], [None, "a"], ["a", "b"], ["b", "a"], ["ab"]],
    ],
    "array<array<int>>": [
        [[1], [2]],
        [[1, 2]],
        [[1, 2], []],
        [[], [1, 2]],
        [None, [1, 2]],
    ],
    "struct<x:int,y:int>": [None, (None, None), (1, None), (None, 1), (0, 1)],
    "map<string,int>": [None, {}, {"a": None}, {"a": 1, "b": 2}, {"a": 2, "b": 1}],
}


@pytest.mark.parametrize("data_type", NEAR_DUPLICATES_BY_TYPE)
def test_fingerprints_distinguish_near_duplicates(frame, data_type):
    values = NEAR_DUPLICATES_BY_TYPE[data_type]
    df = frame(
        f"a {data_type}, b {data_type}", [(a, b) for a in values for b in values]
    )
    hash_rows = df.select(
        column_fingerprint(df.schema["a"]), *row_fingerprint(df.schema)
    ).collect()
    assert [len(set(hashes)) for hashes in zip(*hash_rows)] == [
        len(values),
        len(values) ** 2,
        len(values) ** 2,
    ]


def test_diff_and_reconcile_ignore_column_order_and_integer_width(frame):
    old_df = frame(
        "k int, n bigint, v string", [(1, 1, "a"), (2, None, "a"), (3, None, None)]
    )
    new_df = frame(
        "v string, n int, k int", [("a", 1, 1), ("A", 0, 2), (None, None, 4)]
    )
    expected_changes = [(2, "update", ["n", "v"]), (3, "delete", []), (4, "insert", [])]
    assert_rows_equal(snapshot_diff(old_df, new_df, ["k"]), expected_changes)
    assert_rows_equal(
        reconcile(old_df, new_df, ["k"], "v"),
        [
            (2, "stale", "a", "A"),
            (3, "deleted_at_source", None, None),
            (4, "missing_in_target", None, None),
        ],
    )


def test_control_totals_detect_row_mismatches_when_totals_match(frame):
    schema = "g string, n int, v string"
    shared = [(None, 1, "a"), (None, 2, "b")]
    target_df = frame(
        schema,
        [
            *shared,
            ("swapped", 1, "a"),
            ("swapped", 2, "b"),
            *[("pairs", None, "a")] * 2,
        ],
    )
    changed = [("swapped", 2, "a"), ("swapped", 1, "b"), *[("pairs", None, "b")] * 2]
    source_df = frame(schema, shared[::-1] + changed)
    assert_rows_equal(
        control_totals(target_df, source_df, ["g"], summed=["n"]),
        [
            (None, 2, 2, 3, 3, True),
            ("swapped", 2, 2, 3, 3, False),
            ("pairs", 2, 2, None, None, False),
        ],
    )


def test_profile_counts_code_points_and_treats_empty_values_as_non_null(frame):
    df = frame(
        "t string, l array<int>, n double",
        [("\U0001f3ac", [], float("nan")), ("", None, 1.0)],
    )
    stats_df = profile_columns(df).select(
        "column_name", "n_null", "n_distinct", "max_length"
    )
    assert_rows_equal(stats_df, [("t", 0, 2, 1), ("l", 1, None, 0), ("n", 0, 2, None)])
    assert_rows_equal(
        profile_columns(df.select("l")).select(stats_df.columns), [("l", 1, None, 0)]
    )


def test_skewed_group_is_sliced_and_matches_standard_window(spark):
    row_id = col("id")
    group_key = when(row_id % 3 == 0, -1).when(row_id % 3 == 1, row_id % 50)
    df = spark.range(3000).withColumns(
        {"g": group_key, "n": when(row_id % 7 > 0, row_id % 11)}
    )
    window = Window.partitionBy("g").orderBy("id")
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("n").over(window)),
        lag("n").over(window),
        lead("n").over(window),
    )

    groups = slice_skewed_groups(df, ["g"], ["id"])

    assert (
        groups.sliced.groupBy("g", "_slice").count().agg(F.max("count")).first()[0]
        < 500
    )
    n = col("n")
    assert_rows_equal(
        groups.with_running_sums({"sum": n})
        .with_previous("a", n)
        .with_next("b", n)
        .rows(),
        expected_df,
    )


def test_scd2_history_with_hot_key_matches_python_reference(frame):
    rng = random.Random(3)
    keys = [1] * 10 + [*range(20)]
    tiers = [None] * 6 + ["a"]
    versions = [
        (rng.choice(keys), rng.randrange(300), rng.choice(tiers), n)
        for n in range(1500)
    ]
    expected = []
    for key in range(20):
        timeline = sorted({ts: tier for k, ts, tier, _ in versions if k == key}.items())
        starts = [next(run) for _, run in groupby(timeline, lambda version: version[1])]
        ends = [*[ts for ts, _ in starts[1:]], None]
        expected += [
            (key, valid_from, valid_to, tier)
            for (valid_from, tier), valid_to in zip(starts, ends)
        ]

    df = frame(
        "k int, at int, tier string, change int",
        [*versions, (None, 1, "a", 0), (1, None, "a", 0)],
    )

    assert_rows_equal(
        build_scd2_history(df, ["k"], "at", ["tier"], ["change"]), expected
    )


def test_daily_anomalies_match_least_squares_and_flag_missing_and_duplicate_loads(
    frame,
):
    counts = [20 + offset // 4 + 10 * (offset % 7 == 5) for offset in range(100)]
    counts[30], counts[71] = 0, 2 * counts[71]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(100)]
    design_matrix = np.column_stack([np.arange(100), np.eye(7)[np.arange(100) % 7]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counts)[0]
    df = frame(
        "at date",
        [(None,), *[(day,) for day, count in zip(days, counts) for _ in range(count)]],
    )

    actual = sorted(daily_anomalies(df, "at").collect())

    assert [(row.day, row.n_rows) for row in actual] == list(zip(days, counts))
    assert [row.expected_rows for row in actual] == pytest.approx(fitted)
    assert [row.day for row in actual if row.is_anomaly] == [days[30], days[71]]
