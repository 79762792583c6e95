"""Profile the fields of a schemaless collection: their paths, JSON types and frequencies.

Input is a DataFrame of raw ``lines`` with JSON in ``text_column``. Field names are case-sensitive,
and lines that are not exactly one JSON object have no fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    row_number,
    schema_of_variant,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampNTZType

from bronzemill.errors import ConfigurationError
from bronzemill.functions.json_values import (
    DOCUMENT_COLUMN,
    flatten_values,
    convert,
    json_kind,
    get_member,
    variant_tag,
    with_parsed_document,
)
from bronzemill.functions.timestamps import YEAR_MONTH, month_number, with_year_month
from bronzemill.scratch import materialize

# Oversampling factor applied when retrying a sample that was too small.
_SAMPLE_MARGIN = 1.2


def count_values(lines: DataFrame, text_column: str) -> DataFrame:
    """Count values (``n``) by document ``shape``, ``path`` and type ``tag``; invalid lines have no tag.

    A shape is a hash of a document's field names and types. Shapes have low cardinality and are
    partially aggregated before the shuffle, and only one example of each is flattened.
    """
    examples = (
        with_parsed_document(lines, text_column, keep_digits=False)
        .groupBy(xxhash64(schema_of_variant(DOCUMENT_COLUMN)).alias("shape"))
        .agg(count("*").alias("n"), any_value(DOCUMENT_COLUMN).alias("example"))
    )
    values = examples.select("shape", "n", inline(flatten_values(col("example"))))
    return values.withColumn("tag", variant_tag(col("value"))).drop("value")


def resolve_field_types(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_values`` by path. Mixed-type and all-null fields are inferred as strings."""
    tag = col("tag")
    json_type = when(tag != "VOID", json_kind(tag))
    has_conflict = coalesce(F.min(json_type) != F.max(json_type), lit(False))
    has_fraction = bool_or(tag.isin("DECIMAL", "DOUBLE"))
    inferred_type = (
        when(has_conflict | F.max(json_type).isNull(), "string")
        .when(F.max(json_type) == "object", "struct")
        .when(
            F.max(json_type) == "number",
            when(has_fraction, "double").otherwise("bigint"),
        )
        .otherwise(F.max(json_type))
    )
    return counts.groupBy("path").agg(
        inferred_type.alias("inferred_type"),
        has_conflict.alias("has_conflict"),
        F.sum("n").alias("n_present"),
        F.sum(when(json_type.isNull(), 0).otherwise(col("n"))).alias("n_values"),
    )


def field_report(lines: DataFrame, text_column: str) -> DataFrame:
    """Report the type and frequency of each dotted field path, traversing objects but not arrays.

    A name containing a dot can collide with a nested path. Each document still counts only once per path.
    """
    is_field = (size("path") > 0) & ~exists("path", lambda name: name.isNull())
    path_counts = (
        count_values(lines, text_column)
        .where(is_field)
        .withColumn("path", array_join("path", "."))
    )
    nulls_last_window = Window.partitionBy("shape", "path").orderBy(
        col("tag") == "VOID"
    )
    deduped_counts = path_counts.withColumn(
        "n", when(row_number().over(nulls_last_window) == 1, col("n")).otherwise(0)
    )
    return resolve_field_types(deduped_counts).withColumnRenamed("path", "field_path")


def monthly_drift(lines: DataFrame, text_column: str, date_field: str) -> DataFrame:
    """Count documents by month, top-level field and type, flagging each field/type pair's first and last month."""
    timestamp = convert(
        get_member(col(DOCUMENT_COLUMN), date_field), TimestampNTZType()
    )
    dated_df = with_year_month(
        _parse_documents(lines, text_column).withColumn("time", timestamp), "time"
    )
    counts = (
        _explode_top_level_fields(dated_df, *YEAR_MONTH)
        .where(col("field_name").isNotNull())
        .groupBy(*YEAR_MONTH, "field_name", "json_kind")
        .agg(count("*").alias("n_docs"))
    )
    month = month_number()
    field_window = Window.partitionBy("field_name", "json_kind")
    return counts.withColumns(
        {
            "is_first": coalesce(month == F.min(month).over(field_window), lit(False)),
            "is_last": coalesce(month == F.max(month).over(field_window), lit(False)),
        }
    )


def estimate_field_frequencies(
    lines: DataFrame,
    text_column: str,
    fraction: float,
    *,
    min_documents: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of documents containing each top-level field, by JSON type.

    Lines are sampled from the whole input before parsing. The sampling fraction increases until
    the sample contains ``min_documents`` documents or every line.
    """
    if not 0 < fraction <= 1:
        raise ConfigurationError(
            f"the sampling share must be above 0 and at most 1, not {fraction}"
        )
    is_document_start = zeroifnull("position") == 0
    while True:
        counts = materialize(
            _explode_top_level_fields(
                _parse_documents(lines.sample(float(fraction), seed), text_column)
            )
            .groupBy("field_name", "json_kind")
            .agg(
                count("*").alias("n"), count_if(is_document_start).alias("n_documents")
            )
        )
        n_documents = counts.agg(F.sum("n_documents")).first()[0] or 0
        if n_documents >= min_documents or fraction == 1:
            break
        fraction = min(
            1, fraction * _SAMPLE_MARGIN * min_documents / max(n_documents, 1)
        )
    approx_share = (col("n") / max(n_documents, 1)).alias("approx_share")
    return counts.dropna(subset="field_name").select(
        "field_name", "json_kind", approx_share
    )


def _parse_documents(lines: DataFrame, text_column: str) -> DataFrame:
    """Parse lines into ``DOCUMENT_COLUMN``, dropping invalid lines and keeping all numbers numeric."""
    parsed_df = with_parsed_document(lines, text_column, keep_digits=False)
    return parsed_df.select(DOCUMENT_COLUMN).where(col(DOCUMENT_COLUMN).isNotNull())


def _explode_top_level_fields(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each document into one row per top-level field, or one row of nulls if it is empty."""
    members_df = df.sparkSession.tvf.variant_explode_outer(col(DOCUMENT_COLUMN).outer())
    fields_df = df.lateralJoin(members_df.toDF("position", "field_name", "value"))
    tagged_df = fields_df.select(
        *keep_columns, "position", "field_name", variant_tag(col("value")).alias("tag")
    )
    return tagged_df.withColumn("json_kind", json_kind(col("tag")))
