from datetime import timedelta

import pytest

from bronzemill import ConfigurationError, run_loads
from bronzemill.plans import daily
from tests.support import assert_rows_equal


@pytest.fixture
def database(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "present.parquet"))
    return {"kind": "relational", "address": str(tmp_path)}


def test_failed_load_is_retried_without_creating_table_or_blocking_other_loads(
    spark, database, tmp_path
):
    loads = [{**database, "table": "absent"}, {**database, "table": "present"}]
    outcomes = run_loads(spark, loads, str(tmp_path), retry_wait=timedelta(0))
    expected = [("absent", "failed", 2, None, None), ("present", "succeeded", 1, 3, 1)]
    assert_rows_equal(daily.outcome_report(spark, outcomes), expected)
    assert [table_dir.name for table_dir in (tmp_path / "bronze").iterdir()] == [
        "present"
    ]


def test_retry_succeeds_when_source_becomes_available(
    spark, database, tmp_path, monkeypatch
):
    retry_delays = []

    def create_source_on_sleep(seconds):
        retry_delays.append(seconds)
        spark.range(2).write.parquet(str(tmp_path / "late.parquet"))

    monkeypatch.setattr(daily, "sleep", create_source_on_sleep)
    (outcome,) = run_loads(spark, [{**database, "table": "late"}], str(tmp_path))
    assert (retry_delays, outcome.attempts, outcome.report.table.read().count()) == (
        [240],
        2,
        2,
    )


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"kind": "queue"}, "needs a kind"),
        ({"address": ""}, "address"),
        ({"colour": "red"}, "unknown parameter colour"),
        ({"name": "present"}, "several loads would write present"),
    ],
)
def test_rejects_invalid_config_before_any_load_starts(
    spark, database, tmp_path, change, complaint
):
    loads = [{**database, "table": "present"}, {**database, "table": "other", **change}]
    with pytest.raises(ConfigurationError, match=complaint):
        run_loads(spark, loads, str(tmp_path))
    assert not (tmp_path / "bronze").exists()


def test_password_is_redacted_from_errors_and_logs(spark, tmp_path, log_text):
    # Embed the dummy password in the address so that an unredacted error would expose it.
    load = {
        "kind": "relational",
        "address": f"{tmp_path}/sesame",
        "table": "t",
        "password": "sesame",
    }
    (outcome,) = run_loads(spark, [load], str(tmp_path), retries=0)
    assert "***" in outcome.error and "sesame" not in outcome.error + log_text()
