"""Film shop source readers and an isolated, per-job data lake to load the sources into."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from bronzemill.functions.columns import quote_identifier, union_all
from bronzemill.functions.timestamps import YEAR_MONTH
from bronzemill.plans.full_load import load_collection
from bronzemill.scratch import scratch_folder
from bronzemill.storage import join_path, qualify_path
from bronzemill.tables.layout import Layout
from bronzemill.tables.table import LAYER, BronzeTable

TXN_KEY = ("txn_id",)
TXN_TIME = "txn_date"
MONTHLY_LAYOUT = Layout(month_of=TXN_TIME)
ACCOUNT_KEY = ("id",)
ACCOUNT_TIME = "updated_at"
ACCOUNT_VERSION_ORDER = (ACCOUNT_TIME, "change_id")
RUN_TIME = "extracted_at"

_unqualified_names_lock = threading.Lock()


class Lake:
    """A data lake in the shared scratch directory that isolates one job's tables from other jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = qualify_path(spark, data_dir)
        self.root = scratch_folder(spark, "lake").path
        self._suffix = uuid.uuid4().hex[:12]

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def table(self, name: str) -> BronzeTable:
        return BronzeTable.under(self.spark, self.root, name)

    def catalog_name(self, name: str) -> str:
        """Return the qualified table name, suffixed per lake to avoid collisions in the shared catalog."""
        return f"{LAYER}.{name}_{self._suffix}"

    def load(
        self, name: str, layout: Layout = Layout(), *, register: bool = False
    ) -> BronzeTable:
        """Load the source ``name`` into a bronze table and return the table."""
        table = self.table(name)
        catalog_name = self.catalog_name(name) if register else None
        table.overwrite(self.source(name), layout, catalog_name=catalog_name)
        return table

    def load_collection(
        self, collection: str, format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Run a full load of a collection and read the table back by its catalog name."""
        catalog_name = self.catalog_name(options.get("name", collection))
        source_options = {
            "format": format,
            "address": self.data_dir,
            "collection": collection,
        }
        load_collection(
            self.spark,
            **source_options,
            root=self.root,
            register=catalog_name,
            **options,
        )
        return self.spark.table(catalog_name)

    def attach(self, *source_names: str) -> dict[str, str]:
        """Register read-only views over the source files without copying data, and return the view names."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAYER}")
        for name in source_names:
            quoted_path = quote_identifier(_path(self.data_dir, name))
            self.spark.sql(
                f"CREATE VIEW {self.catalog_name(name)} AS SELECT * FROM parquet.{quoted_path}"
            )
        return {name: self.catalog_name(name) for name in source_names}

    @contextmanager
    def plain_names(self, *table_names: str) -> Iterator[None]:
        """Temporarily alias this lake's registered tables as ``bronze.<name>``.

        All lakes share these names, so a lock serializes their use. A query defined inside the
        context remains valid after it exits.
        """
        with _unqualified_names_lock, ExitStack() as cleanup:
            for name in table_names:
                self.spark.sql(
                    f"CREATE VIEW {LAYER}.{name} AS TABLE {self.catalog_name(name)}"
                )
                cleanup.callback(self.spark.sql, f"DROP VIEW {LAYER}.{name}")
            yield


def _path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a film shop source table from Parquet."""
    return spark.read.parquet(_path(data_dir, name))


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column with each DataFrame's label."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def monthly_totals(transactions_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per year and month."""
    return transactions_df.groupBy(*YEAR_MONTH).agg(
        count("*").alias("n_rows"), F.sum("amount").alias("total_amount")
    )


YEAR_MONTH_SQL = "year(txn_date)::INT AS year, month(txn_date)::INT AS month"
MONTHLY_TOTALS_SQL = (
    f"{YEAR_MONTH_SQL}, count(*) AS n_rows, sum(amount)::DECIMAL(22,2) AS total_amount"
)
