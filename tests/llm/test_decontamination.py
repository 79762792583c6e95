"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from bronzemill.llm import mark_contaminated, queries
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text
from tests.llm.plans import count_shuffled_rows
from tests.support import assert_rows_equal, get_query_plan, run_duckdb

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {1} {2} and {3} walks {4} {5}. How many more {6} does {7} walk than {8} on the way home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 12, "miles", "Ben", 7, "miles", "miles", "Ada", "Ben"
)
LONG = random_text(1, 40)
SHORT = "what colour has the lonely moon"
SERIES = " ".join(map(str, range(20)))
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, LONG),
    (3, SHORT),
    (4, SERIES),
    (5, "yes"),
    (6, None),
    (7, ""),
]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 1 << 10, 0], ids=["broadcast", "filter", "shuffle"]
)
def test_flags_only_copies_and_consistent_variants(
    documents, frame, max_broadcast_bytes
):
    variant = QUESTION_TEMPLATE.format(
        "Zoé", "3.5", "km", "Raj", "two", "km", "km", "Zoé", "Raj"
    )
    cases = {
        f"{random_text(2, 5000)} {ORIGINAL_QUESTION} {random_text(3, 20)}": (
            [1],
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): ([1], False),
        ORIGINAL_QUESTION.lower(): ([1], False),
        LONG.title(): ([2], False),
        variant: ([1], True),
        f"{variant} {ORIGINAL_QUESTION} {LONG}": ([1, 2], True),
        QUESTION_TEMPLATE.format(
            "Zoé", 3, "km", "Raj", 2, "kg", "hours", "Tim", "Eve"
        ): ([], False),
        " ".join(LONG.split()[5:18]): ([2], False),
        " ".join(LONG.split()[5:17]): ([], False),
        f"Tell me: {SHORT}?": ([3], False),
        SHORT.replace("moon", "sun"): ([], False),
        SERIES: ([4], False),
        " ".join(map(str, range(100, 130))): ([], False),
        "yes": ([], False),
    }
    docs = documents(make_doc_rows(cases) * 2 + EDGE_CASE_DOCS)
    marked_df = mark_contaminated(
        docs, frame(ITEMS_SCHEMA, BENCHMARK), max_broadcast_bytes=max_broadcast_bytes
    )

    expected = [
        (doc_id, bool(item_ids), item_ids, is_variant, "mine")
        for doc_id, (item_ids, is_variant) in enumerate(cases.values())
    ] * 2
    expected += [(row[0], False, [], False, "mine") for row in EDGE_CASE_DOCS]
    assert_rows_equal(
        marked_df.select(
            "doc_id", "contaminated", "item_ids", "reparameterised", "start"
        ),
        expected,
    )


def test_prefilters_windows_before_shuffle_when_benchmark_exceeds_broadcast_limit(
    documents, frame, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(
        make_doc_rows([LONG, *(random_text(seed, 1000) for seed in range(10, 30))])
    )
    marked_df = mark_contaminated(
        docs, frame(ITEMS_SCHEMA, BENCHMARK), max_broadcast_bytes=1 << 11
    )
    contaminated_df = marked_df.where("contaminated").select("doc_id")
    assert_rows_equal(contaminated_df, [(0,)])
    assert count_shuffled_rows(contaminated_df) < 1000


def test_common_phrase_does_not_cause_join_explosion(documents, frame):
    phrase = "which of the following is the best account of"
    items = [(n, f"{phrase} item{'x' * n} {random_text(n, 20)}") for n in range(100)]
    docs = documents(
        make_doc_rows(
            [
                items[7][1],
                *(f"{random_text(seed, 20)} {phrase}" for seed in range(100, 700)),
            ]
        )
    )
    contaminated_df = (
        mark_contaminated(docs, frame(ITEMS_SCHEMA, items))
        .where("contaminated")
        .select("doc_id", "item_ids")
    )
    assert_rows_equal(contaminated_df, [(0, [7])])
    assert count_shuffled_rows(contaminated_df) < 100 * 600 / 4


def test_matches_benchmark_item_with_null_id(documents, frame):
    marked_df = mark_contaminated(
        documents([(None, LONG, None, None)]), frame(ITEMS_SCHEMA, [(None, LONG)])
    )
    assert_rows_equal(
        marked_df.select("contaminated", "item_ids", "overlap_tokens"), [(True, [], 40)]
    )


def test_handles_empty_documents_or_benchmark(documents, frame):
    assert (
        mark_contaminated(documents(), frame(ITEMS_SCHEMA, BENCHMARK)).collect() == []
    )
    assert_rows_equal(
        mark_contaminated(documents(make_doc_rows([LONG])), frame(ITEMS_SCHEMA)).select(
            "contaminated"
        ),
        [(False,)],
    )


def test_detects_all_exact_matches_in_sample_without_python_udfs(spark, sample_dir):
    statement = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    exact_matches = set(run_duckdb(sample_dir, statement)[1])
    marked_df = queries.benchmark_contamination(spark, sample_dir)
    detected_matches = {
        (row.doc_id, item_id) for row in marked_df.collect() for item_id in row.item_ids
    }
    assert (
        exact_matches
        and exact_matches <= detected_matches
        and len(detected_matches) < 1.3 * len(exact_matches)
    )
    assert "Python" not in get_query_plan(marked_df)
