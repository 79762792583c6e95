"""Strict fallback parser for the few JSON lines that Spark's parser rejects or would round.

Spark's parser limits nesting depth and the length of numbers, keys and strings, may reject duplicate
keys, and stores numbers of over 38 digits as doubles. This parser converts any standard JSON object to
a VARIANT. Numbers too long for a decimal and containers nested deeper than ``MAX_DEPTH`` levels become
strings holding their original text.
"""

from __future__ import annotations

import json
import re
import struct
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType

MAX_DECIMAL_DIGITS = 38
# Spark and Parquet traverse values and types recursively, so containers nested deeper than this are kept as text.
MAX_DEPTH = 64
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])(\s*+:)?', re.DOTALL
)
# Header bytes of the Apache Parquet Variant encoding, using four bytes for every size and offset.
_NULL, _TRUE, _FALSE = b"\x00", b"\x04", b"\x08"
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_DECIMAL = b"\x28"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_NAMES = b"\xc1"


def parse_json_strict(text: Column, keep_digits: bool) -> Column:
    """Parse a line as VARIANT, returning null if it is not a standard JSON object.

    If ``keep_digits`` is false, a number too long for a decimal is rounded to a double rather than kept as a string.
    """

    @arrow_udf(VariantType())
    def parse(lines: pa.Array) -> pa.Array:
        parsed = [
            line and _parse_to_variant(line, keep_digits) for line in lines.to_pylist()
        ]
        return pa.array(parsed, to_arrow_type(VariantType()))

    return parse(text)


def _parse_to_variant(line: str, keep_digits: bool) -> dict[str, bytes] | None:
    try:
        document = _load_json(_stringify_deep_containers(line), keep_digits)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    key_ids: dict[str, int] = {}
    value = _encode(document, key_ids)
    return {
        "value": value,
        "metadata": _NAMES
        + _pack_uint32([len(key_ids)])
        + _pack_with_offsets([*map(_encode_utf8, key_ids)]),
    }


def _load_json(text: str, keep_digits: bool = True) -> object:
    """Parse JSON, encoding numbers directly as Variant bytes to avoid float rounding of decimals and huge ints."""

    def encode_number(literal: str) -> bytes | str:
        if "e" in literal.lower():
            return _DOUBLE + struct.pack("<d", float(literal))
        sign, digits, exponent = Decimal(literal).as_tuple()
        if max(len(digits), -exponent) > MAX_DECIMAL_DIGITS:
            return (
                literal if keep_digits else _DOUBLE + struct.pack("<d", float(literal))
            )
        unscaled = int(Decimal((sign, digits, 0)))
        if not exponent and -(2**63) <= unscaled < 2**63:
            return _LONG + struct.pack("<q", unscaled)
        return (
            _DECIMAL + bytes([-exponent]) + unscaled.to_bytes(16, "little", signed=True)
        )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    return json.loads(
        text,
        parse_int=encode_number,
        parse_float=encode_number,
        parse_constant=reject_constant,
    )


def _stringify_deep_containers(line: str) -> str:
    """Quote containers nested deeper than ``MAX_DEPTH``, after validating them that many levels at a time."""
    layers: list[list[str]] = [[]]
    layer_starts, depth, cursor = [], 0, 0
    for token in _STRING_OR_BRACKET.finditer(line):
        open_bracket, close_bracket, trailing_colon = token.groups()
        if trailing_colon:
            raise ValueError("a container cannot be a member's name")
        depth -= bool(close_bracket)
        if depth > 0 and depth % MAX_DEPTH == 0:
            if open_bracket:
                layers[-1].append(line[cursor : token.start()])
                layers.append([])
                layer_starts.append(cursor := token.start())
            elif close_bracket:
                _load_json("".join(layers.pop()) + line[cursor : token.end()])
                start, cursor = layer_starts.pop(), token.end()
                layers[-1].append(
                    json.dumps("" if layer_starts else line[start:cursor])
                )
        depth += bool(open_bracket)
    if layer_starts:
        raise ValueError("a container is not closed")
    return "".join(layers[0]) + line[cursor:]


def _encode(value: object, key_ids: dict[str, int]) -> bytes:
    if isinstance(value, dict):
        # Spark looks up keys by binary search, so they must be sorted in Java string (UTF-16) order.
        sorted_keys = sorted(value, key=lambda key: key.encode("utf-16-be", "replace"))
        ids = [key_ids.setdefault(key, len(key_ids)) for key in sorted_keys]
        return (
            _OBJECT
            + _pack_uint32([len(ids), *ids])
            + _pack_with_offsets([_encode(value[key], key_ids) for key in sorted_keys])
        )
    if isinstance(value, list):
        return (
            _ARRAY
            + _pack_uint32([len(value)])
            + _pack_with_offsets([_encode(element, key_ids) for element in value])
        )
    if isinstance(value, str):
        encoded = _encode_utf8(value)
        return _STRING + _pack_uint32([len(encoded)]) + encoded
    return (
        value
        if isinstance(value, bytes)
        else {None: _NULL, True: _TRUE, False: _FALSE}[value]
    )


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="replace")


def _pack_uint32(numbers: list[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def _pack_with_offsets(items: list[bytes]) -> bytes:
    return _pack_uint32([0, *accumulate(map(len, items))]) + b"".join(items)
