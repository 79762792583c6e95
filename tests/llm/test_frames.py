import pytest
from pyspark.sql.functions import spark_partition_id

from bronzemill.llm.frames import rebalance_files
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc_rows, random_text
from tests.support import assert_rows_equal


def parquet_round_trip(df, base_dir):
    df.coalesce(1).write.parquet(str(base_dir / "table"))
    return df.sparkSession.read.parquet(str(base_dir / "table"))


def test_single_row_group_is_rebalanced_across_cores_only_once(
    spark, documents, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    if n_cores == 1:
        pytest.skip("needs several cores")
    docs_df = parquet_round_trip(
        documents(
            make_doc_rows(random_text(seed, 5) for seed in range(500)) + EDGE_CASE_DOCS
        ),
        tmp_path,
    )
    rebalanced_df = rebalance_files(docs_df)
    assert_rows_equal(rebalanced_df, docs_df)
    assert rebalanced_df.select(spark_partition_id()).distinct().count() > n_cores / 2
    assert rebalance_files(rebalanced_df) is rebalanced_df


def test_empty_table_is_not_rebalanced(documents, tmp_path):
    docs_df = parquet_round_trip(documents(), tmp_path)
    assert rebalance_files(docs_df) is docs_df
