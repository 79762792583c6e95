"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    md5,
    regexp_extract_all,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def row_key(*extra_columns: str) -> Column:
    """Return a non-null 16-byte hash of ``doc_id``, ``text`` and ``extra_columns``.

    As a join key, it handles null and duplicate ids and spreads copies of a text across tasks to avoid skew.
    """
    hashes = [xxhash64(name).cast("string") for name in ("text", *extra_columns)]
    return unhex(md5(concat_ws(":", *hashes, col("doc_id").cast("string"))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision beyond 53 bits."""
    return call_function("div", dividend, lit(divisor))


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def positions_covered(starts: Column, width: Column | int) -> Column:
    """Count the distinct positions covered by windows of size ``width`` that begin at ``starts``."""

    def count_new_positions(sorted_starts: Column) -> Column:
        return transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), lit(width)),
        )

    return array_sum(let(sort_array(starts), count_new_positions))
