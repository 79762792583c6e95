"""Conversation formatting for training, with minimum-cost repair of role sequences.

A typical conversation is grouped in one shuffle and repaired whole. A very long one is split into
parts. Each part yields a small matrix of repair costs between all pairs of states. These matrices determine
the boundary states, and the parts are then repaired in parallel. Splitting does not change the total cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from bronzemill.llm.expressions import integer_divide, text_or_empty
from bronzemill.llm.frames import checkpoint_to_storage
from bronzemill.llm.role_repair import (
    END,
    ROLES,
    START,
    STATES,
    RepairCosts,
    find_min_cost_boundary_states,
    find_min_cost_repairs,
)
from bronzemill.operators.ordered import slice_skewed_groups
from bronzemill.shipping import ship_package

# ChatML delimiters and common aliases for its roles.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_MERGE_SEPARATOR = "\n\n"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(
            ("n_turns", "n_merged", "n_relabelled", "n_inserted"), pa.int64()
        ),
        "repair_cost": pa.float64(),
    }
)
_BOUNDARIES_TYPE = pa.list_(
    pa.struct({"part": pa.int64(), "entry": pa.string(), "exit": pa.string()})
)


def format_conversations(
    turns_df: DataFrame, costs: RepairCosts = RepairCosts(), turns_per_part: int = 2000
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ChatML with a valid role sequence.

    A valid conversation has an optional system message, then alternates between user and assistant, and ends
    with the assistant. A tool message may appear between two assistant messages.

    Returns one row per ``conv_id`` and ``part``. Only a conversation of over ``turns_per_part`` turns has parts
    beyond part 0, and concatenating their ``text`` gives the full conversation. ``roles`` lists the roles of the
    messages that begin in the part. ``assistant_spans`` are the character ranges to train on, excluding
    inserted messages. ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and
    ``repair_cost`` describe the repair.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are dropped.
    Roles are trimmed and lowercased, and null or unknown roles are relabelled. Null text is treated as
    empty, long text is not truncated, and ChatML delimiters in the text are escaped by inserting a space. Rows with
    a null ``conv_id`` form one conversation. Empty input produces no rows. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    ship_package(turns_df.sparkSession)
    role_mapping = {role: role for role in ROLES} | _ROLE_ALIASES
    role_lookup = map_from_arrays(
        lit(list(role_mapping)), lit(list(role_mapping.values()))
    )
    cleaned_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        try_element_at(role_lookup, lower(trim("role"))).alias("role"),
        regexp_replace(text_or_empty(), r"<(?=\|im_(?:start|end)\|>)", "< ").alias(
            "text"
        ),
    )
    long_keys_df = checkpoint_to_storage(
        cleaned_df.groupBy("conversation").count().where(col("count") > turns_per_part)
    )
    if long_keys_df.isEmpty():
        parts_df = _build_single_parts(cleaned_df)
    else:
        short_df, long_df = (
            cleaned_df.join(long_keys_df, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        parts_df = _build_single_parts(short_df).unionByName(
            _split_long_conversations(long_df, costs, turns_per_part)
        )
    render_udf = _make_elementwise_udf(
        lambda part: _render(**part, costs=costs), _RENDERED_TYPE
    )
    rendered_df = parts_df.withColumn(
        "rendered", render_udf(struct("roles", "texts", "entry", "exit"))
    )
    return rendered_df.select("conversation.conv_id", "part", "rendered.*")


def _make_elementwise_udf(
    func: Callable, return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value in a batch."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            (func(value.as_py()) for value in values), return_type, size=len(values)
        )

    return arrow_udf(apply, from_arrow_type(return_type))


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_SORT_COLUMNS)))
    return df.groupBy(*keys).agg(
        sorted_turns["role"].alias("roles"), sorted_turns["text"].alias("texts")
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    part_columns = {"part": lit(0).cast("long"), "entry": lit(START), "exit": lit(END)}
    return _collect_turns(df, "conversation").withColumns(part_columns)


def _split_long_conversations(
    df: DataFrame, costs: RepairCosts, turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states in the minimum-cost repair."""

    def build_cost_matrix(roles: list[str | None]) -> list[list[float]]:
        repairs = [
            find_min_cost_repairs(tuple(roles), entry, costs)
            | find_min_cost_repairs((*roles, END), entry, costs)
            for entry in STATES
        ]
        return [
            [by_exit[state].cost if state in by_exit else math.inf for state in STATES]
            for by_exit in repairs
        ]

    def find_boundaries(
        cost_matrices: list[list[list[float]]],
    ) -> list[tuple[int, str, str]]:
        states = find_min_cost_boundary_states(cost_matrices)
        return list(zip(range(len(cost_matrices)), states, states[1:]))

    numbered_groups = slice_skewed_groups(
        df.distinct(), ["conversation"], _TURN_SORT_COLUMNS
    ).with_running_sums({"number": lit(1)})
    assigned_df = numbered_groups.rows().withColumn(
        "part", integer_divide(col("number") - 1, turns_per_part)
    )
    parts_df = checkpoint_to_storage(
        _collect_turns(assigned_df, "conversation", "part")
    )
    part_costs_df = parts_df.withColumn(
        "costs",
        _make_elementwise_udf(build_cost_matrix, pa.list_(pa.list_(pa.float64())))(
            col("roles")
        ),
    )
    cost_matrices = sort_array(collect_list(struct("part", "costs")))["costs"]
    matrices_df = part_costs_df.groupBy("conversation").agg(
        cost_matrices.alias("tables")
    )
    boundaries_df = matrices_df.select(
        "conversation",
        inline(_make_elementwise_udf(find_boundaries, _BOUNDARIES_TYPE)(col("tables"))),
    )
    return parts_df.join(boundaries_df, ["conversation", "part"])


def _render(
    roles: list[str | None], texts: list[str], entry: str, exit: str, costs: RepairCosts
) -> dict:
    """Render one part as ChatML. Closing a message is deferred to the next step, since a merge may extend it."""
    input_roles = (*roles, END) if exit == END else tuple(roles)
    cost, steps = find_min_cost_repairs(input_roles, entry, costs)[exit]
    fragments = []
    output_roles = []
    spans = []
    length = 0
    for step, text in zip(steps, [*texts, ""]):
        prefix = _MERGE_SEPARATOR if step.merged else ""
        for role in () if step.merged else (*step.inserted, step.role):
            if output_roles or entry != START:
                prefix += _CLOSE
            if role != END:
                prefix += f"{_OPEN}{role}\n"
                output_roles.append(role)
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if step.role == "assistant" and text:
            spans.append((length - len(text), length))
    return {
        "text": "".join(fragments),
        "roles": output_roles,
        "assistant_spans": spans,
        "n_turns": len(roles),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(step.role != role for step, role in zip(steps, roles)),
        "n_inserted": sum(len(step.inserted) for step in steps),
        "repair_cost": cost,
    }
