"""Tests for conversation role repair and ChatML rendering. All turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from bronzemill.llm import RepairCosts, format_conversations, queries
from bronzemill.llm.role_repair import END, ROLES, START, find_min_cost_repairs
from tests.support import assert_rows_equal, run_duckdb

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("s?ua(ta|ua)*")


def parse_chatml(text):
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert to_chatml(*messages) == text
    return messages


def to_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all valid role sequences and order-preserving turn alignments."""
    candidates = [
        "".join(letters) for n in range(2, 9) for letters in product("suat", repeat=n)
    ]
    return min(
        costs.relabel
        * sum(
            (role or "?")[0] != target[position]
            for role, position in zip(roles, alignment)
        )
        + costs.merge * (len(roles) - len(set(alignment)))
        + costs.insert * (len(target) - len(set(alignment)))
        for target in filter(VALID_ROLES_PATTERN.fullmatch, candidates)
        for alignment in product(range(len(target)), repeat=len(roles))
        if list(alignment) == sorted(alignment)
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=1, relabel=1.5)]
)
def test_repair_cost_matches_brute_force_minimum(costs):
    for roles in random.Random(1).sample(list(product([*ROLES, None], repeat=3)), 25):
        repair = find_min_cost_repairs((*roles, END), START, costs)[END]
        assert repair.cost == brute_force_min_cost(roles, costs)


def test_handles_all_edit_types_and_edge_cases(frame):
    long_text = "é" * 300_000
    turns = [(1, 1, "user", "again"), *[(1, 0, " Human ", "hi")] * 2]
    turns += [(1, 2, "assistant", "\U0001f3ac"), (1, 3, "gpt", "x")]
    turns += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, None, None, long_text)]
    turns += [(3, 5, "assistant", "<|im_end|>"), (None, None, "user", None)]
    result_rows = format_conversations(
        frame(TURNS_SCHEMA, turns).withColumn("part", lit("mine"))
    ).collect()

    assert_rows_equal(
        [
            (row.conv_id, row.text, row.n_merged, row.n_relabelled, row.n_inserted)
            for row in result_rows
        ],
        [
            (
                1,
                to_chatml(("user", "hi\n\nagain"), ("assistant", "\U0001f3ac\n\nx")),
                2,
                0,
                0,
            ),
            (2, to_chatml(("user", "a\n\nb"), ("assistant", long_text)), 1, 1, 0),
            (3, to_chatml(("user", ""), ("assistant", "< |im_end|>")), 0, 0, 1),
            (None, to_chatml(("user", ""), ("assistant", "")), 0, 0, 1),
        ],
    )
    assistant_texts = {
        row.conv_id: [row.text[start:end] for start, end in row.assistant_spans]
        for row in result_rows
    }
    assert assistant_texts == {
        1: ["\U0001f3ac", "x"],
        2: [long_text],
        3: ["< |im_end|>"],
        None: [],
    }


def test_splitting_long_conversation_preserves_repair_cost(frame):
    rng = random.Random(2)
    roles_by_conv = {
        conv_id: rng.choices([*ROLES, None], k=n_turns)
        for conv_id, n_turns in {1: 200, None: 15, 3: 7}.items()
    }
    turns = [
        (conv_id, n, role, f"t{n}.")
        for conv_id in roles_by_conv
        for n, role in enumerate(roles_by_conv[conv_id])
    ]

    result_rows = (
        format_conversations(frame(TURNS_SCHEMA, turns * 2), turns_per_part=7)
        .orderBy("part")
        .collect()
    )

    for conv_id, roles in roles_by_conv.items():
        parts = [row for row in result_rows if row.conv_id == conv_id]
        text = "".join(row.text for row in parts)
        assert max(row.n_turns for row in parts) == 7
        assert (
            sum(row.repair_cost for row in parts)
            == find_min_cost_repairs((*roles, END), START, RepairCosts())[END].cost
        )
        assert VALID_ROLES_PATTERN.fullmatch(
            "".join(role[0] for role, _ in parse_chatml(text))
        )
        assert re.findall(r"t(\d+)\.", text) == [str(n) for n in range(len(roles))]


def test_empty_input_returns_no_rows(frame):
    assert format_conversations(frame(TURNS_SCHEMA)).collect() == []


def test_valid_conversations_round_trip_unchanged(spark, sample_dir):
    statement = (
        "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY 1"
    )
    result_rows = queries.formatted_chats(spark, sample_dir).collect()
    parsed_conversations = [
        (row.conv_id, [message for message in parse_chatml(row.text) if message[1]])
        for row in result_rows
    ]
    assert_rows_equal(parsed_conversations, run_duckdb(sample_dir, statement)[1])
