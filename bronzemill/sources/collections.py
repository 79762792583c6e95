"""Document collection sources: a document store, a typed dump, or a JSON Lines export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import quote_identifiers
from bronzemill.operators.documents import (
    RAW_LINE_COLUMN,
    REASON_COLUMN,
    DocumentSchema,
    validate_lines,
)
from bronzemill.operators.inference import infer_schema
from bronzemill.sources.base import Extract
from bronzemill.storage import join_path

# Connector option keys for the connection URI and read preference, by format name.
_CONNECTOR_V10_KEYS = ("connection.uri", "readPreference")
_CONNECTOR_V3_KEYS = ("uri", "readPreference.name")
_CONNECTORS = {
    "mongodb": _CONNECTOR_V10_KEYS,
    "mongo": _CONNECTOR_V3_KEYS,
    "com.mongodb.spark.sql.DefaultSource": _CONNECTOR_V3_KEYS,
}
# Formats that contain raw JSON lines, mapped to their file extensions.
_LINE_FORMATS = {"jsonl": "jsonl", "jsonl.gz": "jsonl.gz", "parquet-lines": "parquet"}
# Parquet requires at least one column, so fall back to _id when no fields are inferred.
_ID_ONLY_SCHEMA = "_id string"


@dataclass(frozen=True)
class Collection:
    """A schemaless document collection. If ``schema`` is omitted, it is inferred from the documents.

    ``format`` determines how ``address`` is interpreted:

    - ``mongodb``, or ``mongo`` for the 3.x connector: a connection string. The connector JAR
      must be on Spark's classpath. Reads prefer a secondary to reduce load on the primary.
    - ``jsonl`` or ``jsonl.gz``: a folder containing the export ``<database>/<collection>.<format>``,
      with one document per line.
    - ``parquet-lines``: a folder containing ``<database>/<collection>.parquet``, with one raw line
      per row in ``text_column``. With a declared schema, ``line_columns`` (such as a line number)
      are also loaded.
    - ``parquet`` or any other Spark file format: a folder containing the typed dump
      ``<database>/<collection>.<format>``.

    For file sources, ``database`` may be None. Lines that are not a single JSON object are skipped.
    When the schema is inferred from lines, the dotted paths in ``keep_whole`` are stored as variants.
    """

    format: str
    address: str = field(repr=False)
    database: str | None
    collection: str
    schema: DocumentSchema | None = None
    text_column: str = "doc"
    line_columns: Sequence[str] = ()
    read_preference: str = "secondaryPreferred"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    keep_whole: Sequence[str] = ()

    def __post_init__(self):
        has_field_rules = self.schema and (
            self.schema.paths or self.schema.required or self.schema.extended
        )
        if has_field_rules and self.format not in _LINE_FORMATS:
            raise ConfigurationError(
                "field paths, required fields and type wrappers apply to JSON lines only"
            )

    def extract(
        self, spark: SparkSession, target_schema: StructType | None = None
    ) -> Extract:
        schema = self._declared(target_schema)
        if self.format in _CONNECTORS:
            reader = spark.read.format(self.format).options(**self.connector_options())
            return Extract(
                (reader.schema(schema.struct()) if schema else reader).load()
            )
        if self.format in _LINE_FORMATS:
            return (
                self._read_declared(spark, schema)
                if schema
                else self._read_inferred(spark)
            )
        df = spark.read.format(self.format).options(**self.options).load(self._path)
        return Extract(df.to(schema.struct()) if self.schema else df)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the raw lines of an export.

        Parsing costs far more than a shuffle, so an export with fewer partitions than cores,
        such as a single gzip file, is rebalanced first.
        """
        reader = spark.read.options(**self.options)
        if self.format == "parquet-lines":
            lines_df = reader.parquet(self._path).select(
                *quote_identifiers([*self.line_columns, self.text_column])
            )
        else:
            lines_df = reader.text(self._path).toDF(self.text_column)
        needs_rebalance = (
            lines_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        )
        return lines_df.hint("rebalance") if needs_rebalance else lines_df

    def connector_options(self) -> dict[str, str]:
        uri_key, read_preference_key = _CONNECTORS[self.format]
        options = {uri_key: self.address, "collection": self.collection}
        if self.database:
            options["database"] = self.database
        if _CONNECTORS[self.format] is _CONNECTOR_V3_KEYS:
            options[read_preference_key] = self.read_preference
        elif f"{read_preference_key.lower()}=" not in self.address.lower():
            options[uri_key] = _append_query_param(
                self.address, f"{read_preference_key}={self.read_preference}"
            )
        return {**options, **self.options}

    @property
    def _path(self) -> str:
        file_name = f"{self.collection}.{_LINE_FORMATS.get(self.format, self.format)}"
        return join_path(self.address, *filter(None, [self.database, file_name]))

    def _declared(self, target_schema: StructType | None) -> DocumentSchema | None:
        if target_schema is None or (self.schema and self.schema.columns is not None):
            return self.schema
        document_fields = StructType(
            [f for f in target_schema if f.name not in self.line_columns]
        )
        return replace(self.schema or DocumentSchema(), columns=document_fields)

    def _read_inferred(self, spark: SparkSession) -> Extract:
        lines_df = self.lines(spark)
        inferred = infer_schema(lines_df, self.text_column, self.keep_whole)
        if not inferred.schema.fields:
            inferred = replace(inferred, schema=StructType.fromDDL(_ID_ONLY_SCHEMA))
        return Extract(
            inferred.apply(lines_df, self.text_column), lambda: inferred.n_left_out
        )

    def _read_declared(self, spark: SparkSession, schema: DocumentSchema) -> Extract:
        validated_df = validate_lines(self.lines(spark), self.text_column, schema).drop(
            RAW_LINE_COLUMN
        )
        is_rejected = col(REASON_COLUMN).isNotNull()
        observation = Observation()

        def count_rejected() -> int:
            try:
                return observation.get["n_rejected"]
            except Py4JJavaError:
                # Spark drops observed metrics when the query result is empty, so count directly.
                return validated_df.where(is_rejected).count()

        observed_df = validated_df.observe(
            observation, count_if(is_rejected).alias("n_rejected")
        )
        return Extract(
            observed_df.where(~is_rejected).drop(REASON_COLUMN), count_rejected
        )


def _append_query_param(uri: str, parameter: str) -> str:
    if "?" in uri:
        return f"{uri}&{parameter}"
    has_path = "/" in uri.partition("//")[2]
    return f"{uri}{'' if has_path else '/'}?{parameter}"
