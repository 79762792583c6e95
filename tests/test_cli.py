import json
from datetime import datetime

import pytest

from bronzemill import BronzeTable
from bronzemill.cli import main
from tests.support import assert_rows_equal

ROW_SCHEMA = "k int, at timestamp_ntz, v string"
INITIAL_ROWS = [(1, datetime(2024, 1, 31), "old"), (2, datetime(2024, 2, 10), "old")]
INCREMENTAL_ROWS = [
    (2, datetime(2024, 2, 11), "new"),
    (3, datetime(2024, 2, 9), "late"),
]


@pytest.fixture
def run(spark, frame, tmp_path, monkeypatch):
    """Return a CLI runner that replaces HERE with the directory containing the ``first`` and ``later`` dumps."""
    for name, rows in {"first": INITIAL_ROWS, "later": INCREMENTAL_ROWS}.items():
        frame(ROW_SCHEMA, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setenv("DUMPS", str(tmp_path))
    return lambda command, *extra_args: main(
        [*command.replace("HERE", str(tmp_path)).split(), *extra_args], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return (
        lambda: BronzeTable.under(spark, str(tmp_path), "first")
        .read()
        .select("k", "at", "v")
    )


def test_collection_load_upsert_repair_restore_and_backfill(run, stored, capsys):
    table_args = "--path HERE/bronze/first"
    source_args = "--format parquet --address env:DUMPS"
    update_args = f"{table_args} {source_args} --collection later --keys k"

    assert (
        run(
            f"load-collection {source_args} --collection first --root HERE --month-of at --no-register"
        )
        == 0
    )
    assert (
        run(f"upsert {update_args} --watermark-column at --lookback 1d --read-at now")
        == 0
    )
    assert_rows_equal(stored(), [INITIAL_ROWS[0], *INCREMENTAL_ROWS])
    assert run(f"repair {update_args}") == 0
    assert_rows_equal(stored(), INCREMENTAL_ROWS)
    assert run(f"restore {table_args} --version 1") == 0
    assert run(f"backfill {update_args} --first 2024-01 --last 2024-01") == 0
    assert_rows_equal(stored(), INITIAL_ROWS[1:])

    assert run(f"history {table_args}") == 0
    operations = [line.split()[2] for line in capsys.readouterr().out.splitlines()]
    assert operations == ["overwrite", "merge", "merge", "restore", "merge"]


def test_table_load_merge_append_compact_and_query(
    spark, run, stored, tmp_path, capsys
):
    table_args = "--path HERE/bronze/first"
    source_args = "--address HERE --table later"

    assert (
        run(
            "load-table --address HERE --table first --root HERE --split-column k --num-ranges 2"
        )
        == 0
    )
    assert run(f"merge {table_args} {source_args} --keys k") == 0
    assert run(f"append {table_args} {source_args} --watermark-column at") == 0
    assert run(f"compact {table_args} --max-rows-per-file 10") == 0
    assert_rows_equal(stored(), [INITIAL_ROWS[0], *INCREMENTAL_ROWS])
    assert len(stored().inputFiles()) == 1

    assert run(f"unused-files {table_args} --keep-versions 1 --output HERE/unused") == 0
    assert spark.read.csv(str(tmp_path / "unused"), header=True).count() > 0
    assert run(f"register {table_args} --catalog-name shop.from_cli") == 0
    query = "SELECT 1000 + count(*) FROM shop.from_cli JOIN same USING (k)"
    assert run("sql --path-table same=HERE/bronze/first", query) == 0
    assert "1003" in capsys.readouterr().out
    assert run("sql --output HERE/result", "SELECT * FROM shop.from_cli") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), stored())


def test_initial_upsert_creates_table_with_layout_and_reader_options(
    spark, run, tmp_path
):
    (tmp_path / "log.csv").write_text("k;at;v\n1;2024-02-10;x\n")
    source_args = "--format csv --address HERE --collection log --option header=true --option sep=;"
    layout_args = "--month-of at --drop-columns v"
    assert (
        run(
            f"upsert --path HERE/log {source_args} --keys k --watermark-column at --strict {layout_args}"
        )
        == 0
    )
    assert_rows_equal(
        BronzeTable(spark, str(tmp_path / "log")).read(), [("1", "2024-02-10", 2024, 2)]
    )


def test_orc_table_load_erase_and_flatten(spark, run, stored, tmp_path):
    (tmp_path / "ids.txt").write_text("1\n404\n")
    assert (
        run("load-table --address HERE --table first --root HERE --table-format orc")
        == 0
    )
    assert run("erase --path HERE/bronze/first --id-column k --ids HERE/ids.txt") == 0
    assert run("flatten --path HERE/bronze/first --keys k --root HERE --name flat") == 0
    assert_rows_equal(stored(), INITIAL_ROWS[1:])
    assert_rows_equal(
        BronzeTable.under(spark, str(tmp_path), "flat_main").read(), INITIAL_ROWS[1:]
    )


def test_daily_run_continues_after_failed_load_and_exits_nonzero(
    run, stored, tmp_path, log_text
):
    loads = [
        {"kind": "relational", "address": "env:DUMPS", "table": name}
        for name in ("absent", "first")
    ]
    (tmp_path / "loads.json").write_text(json.dumps(loads))
    assert run("daily --loads HERE/loads.json --root HERE --retry-wait 0s") == 1
    assert "absent could not be loaded" in log_text()
    assert_rows_equal(stored(), INITIAL_ROWS)


def test_errors_are_logged_with_password_redacted(run, log_text):
    assert run("load-table --address env:NOT_SET --table first --root HERE") == 1
    assert run("merge --path HERE/t --address HERE --keys k") == 1
    # Embed the dummy password in the address so that an unredacted error would expose it.
    assert (
        run("load-table --address HERE/sesame --table t --root HERE --password sesame")
        == 1
    )
    assert "NOT_SET is not set" in log_text() and "name either a --table" in log_text()
    assert "sesame" not in log_text()


@pytest.mark.parametrize("argument", ["--retry-wait 4", "--conf spark.master"])
def test_malformed_argument_exits_with_usage_message(run, capsys, argument):
    with pytest.raises(SystemExit):
        run(f"daily --loads HERE/loads.json --root HERE {argument}")
    assert "usage:" in capsys.readouterr().err
