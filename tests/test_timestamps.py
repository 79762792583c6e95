from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from bronzemill import ConfigurationError
from bronzemill.functions.timestamps import (
    in_months,
    in_period,
    parse_iso_timestamp,
    seconds_between,
    with_year_month,
)
from tests.support import assert_rows_equal

VALID_TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "0001-01-01": datetime(1, 1, 1),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30:00.000001Z": datetime(2024, 3, 10, 2, 30, 0, 1),
    "2024-01-01T00:00:00.5+00:01": datetime(2023, 12, 31, 23, 59, 0, 500000),
    "2023-12-31T23:30:00-23:59": datetime(2024, 1, 1, 23, 29),
}
INVALID_TIMESTAMPS = [
    *[None, "", "soon", "1719792000", "2024", "2024-1-1", "20240101", "٢٠٢٤-01-01"],
    *[
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01Z",
    ],
    *[
        "2024-01-01 10:00:00",
        "2024-01-01T10:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
    ],
    *[
        "2024-01-01T10:00:00.",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01T10:00:00+0100",
    ],
]


def test_parses_only_strict_iso_timestamps(frame):
    input_df = frame(
        "text string", [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]]
    )
    parsed_df = input_df.select("text", parse_iso_timestamp(col("text")))
    assert_rows_equal(
        parsed_df,
        [*VALID_TIMESTAMPS.items(), *[(text, None) for text in INVALID_TIMESTAMPS]],
    )


@pytest.mark.parametrize(
    "data_type, new_year",
    [
        ("timestamp_ntz", datetime(2024, 1, 1)),
        ("timestamp", datetime(2024, 1, 1, tzinfo=timezone.utc)),
        ("date", date(2024, 1, 1)),
        ("string", "2023-12-31T23:00:00-01:00"),
    ],
)
def test_year_month_and_period_filter_use_utc(frame, data_type, new_year):
    df = frame(
        f"`changed.at` {data_type}, year string", [(new_year, "1999"), (None, "1999")]
    )
    assert_rows_equal(
        with_year_month(df, "changed.at").drop("changed.at"), [(2024, 1), (None, None)]
    )
    assert (
        df.where(
            in_period(df, "changed.at", date(2024, 1, 1), date(2024, 1, 2))
        ).count()
        == 1
    )
    assert (
        df.where(
            in_period(df, "changed.at", date(2023, 1, 1), date(2024, 1, 1))
        ).count()
        == 0
    )


def test_with_year_month_rejects_numeric_column(frame):
    with pytest.raises(ConfigurationError, match="holds no time"):
        with_year_month(frame("at int"), "at")


def test_seconds_between_rounds_down_and_ignores_dst(frame):
    start = datetime(2024, 3, 10, 2, 30)
    deltas = [
        timedelta(hours=1),
        timedelta(microseconds=999999),
        timedelta(microseconds=-1),
    ]
    df = frame(
        "a timestamp_ntz, b timestamp_ntz", [(start, start + delta) for delta in deltas]
    )
    assert_rows_equal(
        df.select(seconds_between(col("a"), col("b"))), [(3600,), (0,), (-1,)]
    )


@pytest.mark.parametrize("data_type", ["timestamp_ntz", "timestamp"])
def test_in_months_handles_max_datetime(frame, data_type):
    df = frame(f"at {data_type}", [(datetime.max,), (datetime(9999, 9, 30, 23, 59),)])
    assert df.where(in_months(df, "at", date(9999, 10, 1), 3)).count() == 1
