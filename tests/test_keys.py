import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    parse_json,
    spark_partition_id,
    when,
)

from bronzemill.operators.compare import merge_actions
from bronzemill.operators.keys import (
    deduplicate_keeping_null_keys,
    latest_per_key,
    compute_key_stats,
    find_duplicate_keys,
    split_ambiguous,
)
from bronzemill.operators.upsert import upsert
from bronzemill.tables.merge import merge_into
from tests.support import assert_rows_equal, get_query_plan

VERSIONED_ROW_SCHEMA = "k int, at int, v string"
KEYED_ROWS = [
    (1, 1, "old"),
    (1, 2, None),
    (1, None, "undated"),
    (2, None, "only"),
    (2, None, "only"),
]
NULL_KEY_ROWS = [(None, 1, "a"), (None, 1, "a"), (None, 2, "b")]


def test_latest_per_key_returns_entire_latest_row(frame):
    df = frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS + NULL_KEY_ROWS)
    assert_rows_equal(
        latest_per_key(df, ["k"], ["at"]), [(1, 2, None), (2, None, "only")]
    )
    with_counts_df = latest_per_key(df, ["k"], ["at"], {"n": count("*")})
    assert_rows_equal(with_counts_df, [(1, 2, None, 3), (2, None, "only", 2)])


def test_deduplication_preserves_all_null_key_rows(frame):
    deduplicated_df = deduplicate_keeping_null_keys(
        frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS + NULL_KEY_ROWS).coalesce(1),
        ["k"],
        ["at"],
    )
    assert_rows_equal(
        deduplicated_df, [(1, 2, None), (2, None, "only"), *NULL_KEY_ROWS]
    )


def test_deduplication_supports_non_orderable_columns(frame):
    df = frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS + NULL_KEY_ROWS).withColumn(
        "document", parse_json(lit("{}"))
    )
    assert len(deduplicate_keeping_null_keys(df, ["k"], ["at"]).collect()) == 2 + len(
        NULL_KEY_ROWS
    )


def test_rows_are_partially_deduplicated_before_shuffle(frame):
    df = frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS)
    assert "Partial" in get_query_plan(latest_per_key(df, ["k"], ["at"]))
    assert "Partial" in get_query_plan(deduplicate_keeping_null_keys(df, ["k"], ["at"]))


def test_duplicate_source_key_blocks_merge_only_if_present_in_target(frame):
    target = frame("k int", [(1,), (1,), (None,)])
    assert_rows_equal(
        find_duplicate_keys(
            frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS + NULL_KEY_ROWS), target, ["k"]
        ),
        [(1, 3, True), (2, 2, False)],
    )


@pytest.mark.parametrize(
    "limit, candidates", [("2k", [2**63 - 1]), ("1k", [5, 6, 2**63 - 1])]
)
def test_broadcasts_keys_within_threshold_and_falls_back_to_range_filter(
    frame, setting, limit, candidates
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    schema = "n bigint, name string"
    long_name = "x" * 1000
    target = frame(schema, [(n, long_name) for n in (4, 5, 6, 2**63 - 1)])

    key_stats = compute_key_stats(
        frame(schema, [(2**63 - 1, long_name), (5, None), (None, "y")]), ["n", "name"]
    )

    assert (key_stats.n_rows, key_stats.n_null, key_stats.is_broadcast) == (
        3,
        2,
        limit == "2k",
    )
    assert_rows_equal(
        key_stats.candidates(target), [(n, long_name) for n in candidates]
    )


def test_upsert_never_matches_null_keys_and_resolves_columns_by_name(frame):
    target = frame(
        "k int, v string", [(1, "old"), (1, "older"), (2, "stays"), (None, "stays")]
    )
    source = frame(
        "v string, k int", [(None, 1), ("new", 3), ("new", 3), ("new", None)]
    )
    expected = [
        (1, None),
        (1, None),
        (2, "stays"),
        (None, "stays"),
        (3, "new"),
        (3, "new"),
        (None, "new"),
    ]
    assert_rows_equal(upsert(target, source, ["k"]), expected)


def test_merge_updates_row_only_if_source_version_is_strictly_newer(table, frame):
    target = frame("k int, at int", [(1, 5), (2, 5), (3, 5), (4, None), (5, 5)])
    table.overwrite(target.withColumn("new", lit(False)))
    source = frame(
        "k int, at int", [(1, 4), (2, 5), (3, 6), (4, 1), (5, None), (6, None)]
    )
    merge_into(table, source.withColumn("new", lit(True)), ["k"], version_column="at")
    assert_rows_equal(
        table.read().where("new").drop("new"), [(3, 6), (4, 1), (6, None)]
    )
    assert_rows_equal(
        table.read().where("NOT new").drop("new"), [(1, 5), (2, 5), (5, 5)]
    )


def test_full_rows_are_shuffled_once_with_distinct_aggregate(frame):
    plan = get_query_plan(
        latest_per_key(
            frame(VERSIONED_ROW_SCHEMA, KEYED_ROWS),
            ["k"],
            ["at"],
            {"n": count_distinct("at")},
        )
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        sum("v#" in columns for columns in exchange_inputs) == 1
        and "max_by" not in plan
    )


def test_dry_run_hashes_only_candidate_target_rows(spark, table):
    target = table.overwrite(spark.range(1000).withColumn("v", lit(0))).read()
    source = spark.range(998, 1001).withColumn("v", (col("id") == 999).cast("int"))
    actions_df = merge_actions(target, source, ["id"], "v")
    assert "GreaterThanOrEqual(id,998)" in get_query_plan(
        actions_df
    ) and "LeftSemi" in get_query_plan(actions_df)
    assert_rows_equal(
        actions_df.select("id", "merge_action"),
        [(998, "unchanged"), (999, "update"), (1000, "insert")],
    )


def test_split_ambiguous_does_not_shuffle_skewed_or_null_keys(spark, frame, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    remainder = col("id") % 3
    key = when(col("id") < 12, 10 + col("id") % 6).when(remainder > 0, remainder)
    source = spark.range(3012, numPartitions=4).select(key.alias("k"))

    split_dfs = split_ambiguous(
        source,
        find_duplicate_keys(source, frame("k long", [(1,), (10,)]), ["k"]),
        ["k"],
    )

    ambiguous_rows, valid_rows = (
        df.withColumn("task", spark_partition_id()).collect() for df in split_dfs
    )
    assert Counter(row.k for row in ambiguous_rows) == {1: 1000, 10: 2}
    assert Counter(row.k for row in valid_rows) == {
        2: 1000,
        None: 1000,
        **dict.fromkeys(range(11, 16), 2),
    }
    assert max(Counter([*ambiguous_rows, *valid_rows]).values()) < 300
