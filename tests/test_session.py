from types import SimpleNamespace

import pytest

from bronzemill import ConfigurationError
from bronzemill.scratch import (
    MAX_LOOKUP_ROWS,
    materialize_lookup,
    materialize,
    scratch_folder,
)
from bronzemill.session import broadcast_limit
from bronzemill.storage import UniqueFolder, write_text_atomic, read_text
from tests.support import get_query_plan


def test_custom_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


@pytest.mark.parametrize(
    "text, n_bytes",
    [("-1", -1), ("100", 100), ("100b", 100), ("2K", 2048), ("1MB", 2**20)],
)
def test_broadcast_threshold_is_parsed_from_session_config(
    spark, setting, text, n_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", text)
    assert broadcast_limit(spark) == n_bytes


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = f"file://{spark.conf.get('spark.checkpoint.dir')}/"
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "n_rows, is_broadcast", [(MAX_LOOKUP_ROWS, True), (MAX_LOOKUP_ROWS + 1, False)]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, setting, n_rows, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(10).join(materialize_lookup(spark.range(n_rows)), "id")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


def test_scratch_folder_requires_checkpoint_dir_except_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_folder(make_stub_session("local[2]"), "rows").path.startswith(
        "file:"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "rows")


def test_unique_folder_is_deleted_on_exit_without_affecting_siblings(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with UniqueFolder(spark, str(tmp_path), "work-") as folder:
        write_text_atomic(spark, f"{folder.path}/note", "first")
        with pytest.raises(FileExistsError):
            write_text_atomic(spark, f"{folder.path}/note", "second")
        assert read_text(spark, f"{folder.path}/note") == "first"
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
