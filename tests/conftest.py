"""Shared fixtures for the Spark session, tables and test data directories."""

from __future__ import annotations

import logging

import pytest

from bronzemill import BronzeTable, build_session
from tests.odd_tables import write_tables
from tests.support import make_arrow_table, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has DST and a half-hour offset; neither should affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "bronzemill-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the film shop datasets: a regular sample, edge cases, and empty tables."""
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows=(): spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: BronzeTable.under(spark, str(tmp_path / "lake"), name)


@pytest.fixture
def table(new_table) -> BronzeTable:
    return new_table("target")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def log_text(caplog):
    """Return a function that gets the library's log output captured so far."""
    caplog.set_level(logging.INFO, "bronzemill")
    return lambda: "\n".join(caplog.messages)
