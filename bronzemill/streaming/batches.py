"""File stream sources and exactly-once micro-batch commits.

On restart, Spark replays the batch that was in progress when the stream stopped. Each commit therefore
records its batch ID in the table's progress, and batches that are already recorded are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bronzemill.errors import IngestionError
from bronzemill.tables.layout import Layout
from bronzemill.tables.table import BronzeTable, Version


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. ``stream_id`` and the batch ``number`` are both scoped to the checkpoint."""

    rows: DataFrame
    stream_id: str
    number: int

    def claim(
        self, table: BronzeTable, template_df: DataFrame, layout: Layout | None = None
    ) -> Version | None:
        """Return the base version for this batch's commit, or None if it is already committed."""
        base_version = table.open(template_df, layout)
        writer_id = f"stream-{self.stream_id}"
        if base_version.progress.get(writer_id, -1) >= self.number:
            return None
        return base_version.with_progress(writer_id, self.number)

    def append_once(
        self, table: BronzeTable, df: DataFrame, layout: Layout | None = None
    ) -> None:
        if base_version := self.claim(table, df, layout):
            table.append(df, base_version)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in a landing folder as a stream with a declared schema."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return (
        spark.readStream.format(format).schema(schema).options(**options).load(folder)
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, resuming from ``checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not stream_id:
            raise IngestionError(
                "the stream's id is unknown; PYSPARK_PIN_THREAD must stay on"
            )
        write_batch(MicroBatch(batch_df, stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
