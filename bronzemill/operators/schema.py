"""Schema comparison, enforcement and evolution.

As in Spark, columns are matched by case-insensitive name, regardless of position.
Parquet does not enforce a schema on write, so tables rely on these checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bronzemill.errors import SchemaMismatch
from bronzemill.functions.columns import all_not_null, column, quote_identifiers

# Each type losslessly widens the ones before it, and Spark can read existing files as the wider type.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class ColumnPair:
    """A column's target and source types, with None where the column is absent."""

    name: str
    target: DataType | None
    source: DataType | None

    @property
    def difference(self) -> str:
        if self.target is None:
            return "added"
        if self.source is None:
            return "missing"
        return "same" if _same_type(self.target, self.source) else "retyped"

    @property
    def widened(self) -> DataType | None:
        """The common type that can represent both sides' values, or None if there is none."""
        if self.target is None:
            return self.source
        return (
            self.target if self.source is None else wider_type(self.target, self.source)
        )

    def describe(self) -> str:
        if self.difference != "retyped":
            return self.difference
        return (
            f"retyped from {self.target.simpleString()} to {self.source.simpleString()}"
        )


def to_storage_type(data_type: DataType) -> DataType:
    """Return the type as read back from Parquet: recursively nullable, without connector metadata."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_storage_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_storage_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            to_storage_type(data_type.keyType), to_storage_type(data_type.valueType)
        )
    return data_type


def pair_columns(target: StructType, source: StructType) -> list[ColumnPair]:
    """Pair columns by name, listing target columns in order and then source-only columns."""
    unmatched_fields = {field.name.lower(): field for field in to_storage_type(source)}
    pairs = []
    for field in to_storage_type(target):
        source_field = unmatched_fields.pop(field.name.lower(), None)
        pairs.append(
            ColumnPair(
                field.name,
                field.dataType,
                source_field.dataType if source_field else None,
            )
        )
    return pairs + [
        ColumnPair(field.name, None, field.dataType)
        for field in unmatched_fields.values()
    ]


def common_columns(target: StructType, source: StructType) -> list[str]:
    """Return the column names present in both schemas, using the target's casing."""
    return [
        p.name
        for p in pair_columns(target, source)
        if p.difference in ("same", "retyped")
    ]


def wider_type(target: DataType, source: DataType) -> DataType | None:
    """Return the narrowest type that both types can be widened to without loss, or None."""
    if target == source or isinstance(source, NullType):
        return target
    for chain in _TYPE_WIDENING_CHAINS:
        if target in chain and source in chain:
            return max(target, source, key=chain.index)
    if type(target) is not type(source):
        return None
    if isinstance(target, DecimalType):
        scale = max(target.scale, source.scale)
        precision = scale + max(
            decimal_type.precision - decimal_type.scale
            for decimal_type in (target, source)
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    if isinstance(target, ArrayType):
        element_type = wider_type(target.elementType, source.elementType)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(target, MapType) and target.keyType == source.keyType:
        value_type = wider_type(target.valueType, source.valueType)
        return None if value_type is None else MapType(target.keyType, value_type)
    if isinstance(target, StructType):
        pairs = pair_columns(target, source)
        if all(pair.widened is not None for pair in pairs):
            return StructType([StructField(pair.name, pair.widened) for pair in pairs])
    return None


def require_same_schema(target: StructType, source: StructType, hint: str) -> None:
    """Raise ``SchemaMismatch`` if the source adds, omits or changes the type of any column."""
    _raise_on_mismatch(
        [pair for pair in pair_columns(target, source) if pair.difference != "same"],
        hint,
    )


def merged_schema(
    target: StructType, source: StructType, *, evolve: bool
) -> StructType:
    """Return the table's schema after a merge, or raise ``SchemaMismatch`` if data could be lost.

    Without ``evolve`` the schema is unchanged: extra source columns are ignored, and the source
    must provide every target column with a compatible type. With ``evolve`` columns may be added,
    missing or widened, including inside structs and arrays.
    """
    pairs = pair_columns(target, source)
    if evolve:
        _raise_on_mismatch(
            [pair for pair in pairs if pair.widened is None], "no type holds both"
        )
        return StructType([StructField(pair.name, pair.widened) for pair in pairs])
    incompatible_pairs = [
        pair
        for pair in pairs
        if pair.target is not None
        and (pair.source is None or pair.widened != pair.target)
    ]
    _raise_on_mismatch(incompatible_pairs, "allow schema evolution to merge it")
    return target


def schema_change_report(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per column in either schema, with its change and the number of values at risk.

    Values at risk are source values in an added column, matched target rows' values in a missing
    column, and source values in a retyped column that the target type cannot represent.
    """
    pairs = pair_columns(target.schema, source.schema)
    missing_pairs = [pair for pair in pairs if pair.difference == "missing"]
    report_df = _count_at_risk(
        source, [pair for pair in pairs if pair not in missing_pairs]
    )
    if not missing_pairs:
        return report_df
    source_keys_df = source.select(*quote_identifiers(keys)).distinct()
    matched_df = target.where(all_not_null(keys)).join(
        source_keys_df, list(keys), "left_semi"
    )
    return report_df.unionByName(_count_at_risk(matched_df, missing_pairs))


def _count_at_risk(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    def type_name(data_type: DataType | None) -> Column:
        return lit(None if data_type is None else data_type.simpleString()).cast(
            "string"
        )

    column_stats = [
        struct(
            lit(pair.name).alias("column_name"),
            type_name(pair.target).alias("target_type"),
            type_name(pair.source).alias("source_type"),
            lit(pair.difference).alias("difference"),
            count_if(_is_at_risk(pair)).alias("n_at_risk"),
        )
        for pair in pairs
    ]
    return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def _is_at_risk(pair: ColumnPair) -> Column:
    value = column(pair.name)
    if pair.difference in ("added", "missing"):
        return value.isNotNull()
    if pair.widened == pair.target:
        return lit(False)
    if _is_castable(pair.source, pair.target):
        return value.isNotNull() & value.try_cast(pair.target).isNull()
    return value.isNotNull()


def _is_castable(source: DataType, target: DataType) -> bool:
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    castable_groups = (
        (StringType, NumericType, BooleanType),
        (StringType, *temporal_types),
    )
    return any(
        isinstance(source, group) and isinstance(target, group)
        for group in castable_groups
    )


def _same_type(target: DataType, source: DataType) -> bool:
    return wider_type(target, source) == target and wider_type(source, target) == source


def _raise_on_mismatch(pairs: Sequence[ColumnPair], hint: str) -> None:
    if pairs:
        raise SchemaMismatch({pair.name: pair.describe() for pair in pairs}, hint)
