"""Small edge-case versions of the movie store tables. All rows are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table

TRANSACTION_SCHEMA = (
    "txn_id bigint, object_id struct<oid:string>, txn_date timestamp_ntz, account_id bigint,"
    " movie_id bigint, txn_kind string, txn_status string, amount decimal(12,2), currency string,"
    " payment struct<tender:string,last4:string,installments:int>, tags array<string>,"
    " extras array<struct<sku:string,qty:int,price:decimal(8,2)>>, note string"
)
ACCOUNT_SCHEMA = (
    "id bigint, updated_at timestamp_ntz, email string, full_name string, country string, tier string,"
    " points int, balance decimal(12,2), is_active boolean, joined_on date"
)
ACCOUNT_UPDATE_SCHEMA = (
    "change_id bigint, tier string, id bigint, email string, country string, full_name string,"
    " balance decimal(12,2), points int, joined_on date, is_active boolean, updated_at timestamp_ntz"
)
MIGRATED_ACCOUNT_SCHEMA = (
    "id bigint, tier string, full_name string, email string, ui_lang string, points bigint,"
    " balance decimal(12,2), is_active boolean, joined_on date, updated_at timestamp_ntz"
)
MOVIE_SCHEMA = (
    "movie_id bigint, title string, genre string, released_on date, runtime_min int,"
    " budget decimal(14,2), popularity double, overview string"
)
RATING_SCHEMA = (
    "account_id bigint, movie_id bigint, stars decimal(2,1), rated_at timestamp_ntz"
)

LEAST, GREATEST = -(2**63), 2**63 - 1
WATERMARK = datetime(2024, 6, 23, 23, 59, 59, 999999)
ONE_MICROSECOND = timedelta(microseconds=1)
# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
RUN_TIMESTAMPS = [datetime(2024, 7, day, 6, 1) for day in (22, 23, 24, 25)]


def make_transaction(txn_id: int, txn_date: datetime | None, **overrides) -> dict:
    defaults = {
        "object_id": {"oid": f"oid{txn_id}"},
        "account_id": 1,
        "movie_id": 1,
        "currency": "EUR",
    }
    return {
        "txn_id": txn_id,
        "txn_date": txn_date,
        "amount": Decimal("4.50"),
        **defaults,
        **overrides,
    }


MAX_VALUE_EXTRA = {"sku": "X", "qty": 2**31 - 1, "price": Decimal("999999.99")}
UNCHANGED_TRANSACTIONS = [
    make_transaction(
        LEAST,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        account_id=LEAST,
        movie_id=GREATEST,
    ),
    make_transaction(
        1, DST_GAP_TIMESTAMP, amount=Decimal("9999999999.99"), note='"\\\n\U0001f3ac'
    ),
    make_transaction(
        2,
        DST_GAP_TIMESTAMP,
        amount=Decimal("9999999999.99"),
        extras=[MAX_VALUE_EXTRA, MAX_VALUE_EXTRA, None, {}],
    ),
    make_transaction(3, datetime(2023, 11, 15, 12), amount=None, currency=None),
    make_transaction(4, datetime(2024, 2, 10), currency="eur"),
    make_transaction(5, WATERMARK, account_id=None, movie_id=None),
    {"txn_id": 6, "object_id": {}},
]
INITIAL_TRANSACTIONS = [
    *UNCHANGED_TRANSACTIONS,
    make_transaction(10, datetime(2022, 1, 1)),
    make_transaction(11, datetime(2022, 2, 1)),
    make_transaction(12, None),
    make_transaction(13, datetime(2024, 5, 1)),
    make_transaction(14, datetime(2023, 1, 1), tags=[None, "a"]),
    make_transaction(15, datetime(2023, 2, 1), tags=None),
    make_transaction(16, WATERMARK, payment=None),
    make_transaction(17, datetime(2023, 4, 1), txn_kind="a"),
    make_transaction(18, datetime(2023, 5, 1), object_id={"oid": "twice"}),
    make_transaction(19, datetime(2023, 5, 1), object_id={"oid": "twice"}),
]
UPDATED_TRANSACTIONS = [
    *UNCHANGED_TRANSACTIONS,
    make_transaction(11, WATERMARK + ONE_MICROSECOND),
    make_transaction(12, WATERMARK),
    make_transaction(13, None),
    make_transaction(14, datetime(2023, 1, 1), tags=["a", None]),
    make_transaction(15, datetime(2023, 2, 1), tags=[]),
    make_transaction(16, WATERMARK, payment={}),
    make_transaction(17, datetime(2023, 4, 1), txn_status="a"),
    make_transaction(20, WATERMARK - ONE_MICROSECOND, object_id={"oid": "twice"}),
    make_transaction(21, WATERMARK - timedelta(hours=168), object_id={"oid": "twice"}),
    make_transaction(
        22,
        WATERMARK - timedelta(hours=168) - ONE_MICROSECOND,
        object_id={"oid": "TWICE"},
    ),
    make_transaction(GREATEST, datetime(2024, 7, 20), object_id={}, account_id=404),
]
TRANSACTION_FEED = [
    make_transaction(
        1, RUN_TIMESTAMPS[0] - ONE_MICROSECOND, extracted_at=RUN_TIMESTAMPS[0]
    ),
    make_transaction(
        1, RUN_TIMESTAMPS[0] - ONE_MICROSECOND, extracted_at=RUN_TIMESTAMPS[0]
    ),
    make_transaction(1, datetime(2020, 1, 1), extracted_at=RUN_TIMESTAMPS[2]),
    make_transaction(30, datetime(2024, 7, 1), extracted_at=RUN_TIMESTAMPS[0]),
    make_transaction(
        30,
        RUN_TIMESTAMPS[0] - ONE_MICROSECOND,
        extracted_at=RUN_TIMESTAMPS[1],
        txn_status="",
    ),
    make_transaction(
        31, RUN_TIMESTAMPS[1] + ONE_MICROSECOND, extracted_at=RUN_TIMESTAMPS[1]
    ),
    make_transaction(
        31, RUN_TIMESTAMPS[1] + ONE_MICROSECOND, extracted_at=RUN_TIMESTAMPS[2]
    ),
    make_transaction(32, DST_GAP_TIMESTAMP, extracted_at=RUN_TIMESTAMPS[2]),
    make_transaction(33, None, extracted_at=RUN_TIMESTAMPS[3]),
    make_transaction(33, None, extracted_at=RUN_TIMESTAMPS[3]),
]
# Several of these lines are intentionally malformed.
JSON_EXPORT_LINES = [
    '{"_id":{"oid":"a"},"txn_id":5,"Date":"2024-07-01T00:30:00+01:00","amount":1.005,"year":"1999"}',
    '{"_id":{"oid":"a"},"txn_id":"5","Date":"2024-06-30T23:30:00Z","amount":"-1.005","tags":["a",null,3]}',
    ' { "Date" : "2024-12-31T23:30:00.5-00:31" , "txn_id" : 9223372036854775807, "tags": "a" } ',
    '{"txn_id":9223372036854775808,"Date":"2024-07-01","amount":9999999999.995,"payment":"cash"}',
    '{"txn_id":"007","Date":"2024-07-01","payment":{"installments":2147483648,"tender":"\\u00e9\\n"}}',
    '{"txn_id":" 8","Date":"2024-07-01","account_id":-1,"device":{"os":null,"app":{}}}',
    '{"txn_id":"9\\n","Date":"2024-07-01\\n","account_id":"+1"}',
    '{"txn_id":40,"Date":"2023-02-29","note":"","coupon":null}',
    '{"txn_id":41,"Date":1719792000000,"txn_status":true}',
    '{"txn_id":42,"Date":null,"date":"2024-07-01"}',
    '{"TXN_ID":43,"Date":"2024-03-10T02:30:00"}',
    "{}",
    "{}",
    '{"txn_id":44,"Date":"2024-07-01"} trailing',
    '{"txn_id":45}{"txn_id":46}',
    '{"txn_id":47,"Date":"2024-',
    "{'txn_id':48}",
    '[{"txn_id":49}]',
    "null",
    "",
]

ACCOUNTS = [
    {
        "id": 1,
        "updated_at": WATERMARK,
        "country": "DE",
        "tier": "gold",
        "points": 2**31 - 1,
    },
    {
        "id": 2,
        "updated_at": DST_GAP_TIMESTAMP,
        "country": "de",
        "joined_on": date(1969, 12, 31),
    },
    {"id": 3, "updated_at": WATERMARK, "country": ""},
    {"id": 4, "country": " 007 "},
    {"id": LEAST},
]
ACCOUNT_UPDATES = [
    {
        "change_id": 1,
        "id": 1,
        "updated_at": WATERMARK + ONE_MICROSECOND,
        "country": "FR",
        "tier": "gold",
    },
    {
        "change_id": 2,
        "id": 1,
        "updated_at": WATERMARK + ONE_MICROSECOND,
        "country": "a/b",
    },
    {"change_id": 3, "id": 1, "updated_at": None, "country": "US"},
    {
        "change_id": LEAST,
        "id": 1,
        "updated_at": WATERMARK,
        "country": "DE",
        "tier": "Gold",
    },
    {
        "change_id": 4,
        "id": 1,
        "updated_at": DST_GAP_TIMESTAMP,
        "country": "DE",
        "tier": "Gold",
    },
    {"change_id": 5, "id": 2, "updated_at": datetime(2020, 1, 1)},
    *[{"change_id": 6, "id": 3, "updated_at": WATERMARK}] * 2,
    *[
        {
            "change_id": 7,
            "id": 50,
            "updated_at": WATERMARK + ONE_MICROSECOND,
            "country": "",
        }
    ]
    * 2,
    *[{"change_id": 8, "id": None, "updated_at": WATERMARK + ONE_MICROSECOND}] * 2,
    {"change_id": 9},
]
MIGRATED_ACCOUNTS = [
    {"id": 1, "points": 2**31, "ui_lang": ""},
    {"id": 3, "points": -(2**31)},
    {"id": 60, "points": LEAST, "ui_lang": "de"},
]
GENRES = [
    *[None, "", " ", "007", "7", "Drama", "drama ", "NULL", ".."],
    *["a/b=c%20&d+e", "é中", "it's ${x}\\", "*?[{"],
]
MOVIES = [
    {
        "movie_id": movie_id,
        "title": genre,
        "genre": genre,
        "released_on": date(1500, 1, 1),
    }
    for movie_id, genre in enumerate(GENRES, 1)
]
MOVIE_LINKS = [(1, "0001", None), (2, None, 5), (404, "0001", 5)]
RATINGS = [
    *[(1, 1, Decimal("5.0"), datetime(2023, 12, 31))] * 2,
    (1, 1, Decimal("0.5"), datetime(2024, 1, 1)),
    (1, 1, None, datetime(2024, 1, 1)),
    (LEAST, 2, None, None),
    (GREATEST, 404, Decimal("3.0"), datetime(1970, 1, 1)),
    *[(None, 1, Decimal("1.0"), datetime(2023, 1, 1))] * 2,
    *[(None, 1, Decimal("1.0"), DST_GAP_TIMESTAMP)] * 2,
]
UPDATED_RATINGS = [
    *RATINGS[1:],
    (LEAST, 2, None, None),
    (7, 2, None, None),
    (7, 2, None, datetime(2020, 1, 1)),
    (None, 1, Decimal("1.0"), DST_GAP_TIMESTAMP),
    *[(7, 1, Decimal("2.0"), WATERMARK)] * 2,
]
EXTENDED_JSON_EXPORT_LINES = [
    '{"_id":{"$oid":"ab"},"txn_id":{"$numberLong":"9007199254740993"},"amount":{"$numberDecimal":"-1.005"}}',
    '{"Date":{"$date":"2024-12-31T23:30:00.500-01:00"},"amount":{"$numberDecimal":"1.249E+1"},"tags":[null,""]}',
    '{"Date":{"$date":{"$numberLong":"-1"}},"amount":{"$numberDecimal":"NaN"},"payment":{}}',
    '{"Date":{"$date":1710037800000},"extras":[null,{"qty":{"$numberInt":"3"},"price":1.5}]}',
    '{"Date":{"$date":"2023-02-29T00:00:00Z"},"payment":{"installments":{"$numberLong":"2147483648"}}}',
    '{"_id":{"$oid":"cut off',
    "{}",
]

TABLES = {
    "txn_first": (TRANSACTION_SCHEMA, INITIAL_TRANSACTIONS),
    "txn_later": (TRANSACTION_SCHEMA, UPDATED_TRANSACTIONS),
    "txn_feed": (f"{TRANSACTION_SCHEMA}, extracted_at timestamp_ntz", TRANSACTION_FEED),
    "txn_export": ("line_id bigint, doc string", list(enumerate(JSON_EXPORT_LINES))),
    "accounts": (ACCOUNT_SCHEMA, ACCOUNTS),
    "account_updates": (ACCOUNT_UPDATE_SCHEMA, ACCOUNT_UPDATES),
    "accounts_migrated": (MIGRATED_ACCOUNT_SCHEMA, MIGRATED_ACCOUNTS),
    "movies": (MOVIE_SCHEMA, MOVIES),
    "movie_links": (
        "movie_id bigint, catalog_ref string, archive_id bigint",
        MOVIE_LINKS,
    ),
    "ratings": (RATING_SCHEMA, RATINGS),
    "ratings_later": (RATING_SCHEMA, UPDATED_RATINGS),
    "txn_typed_export": (
        "line_id bigint, doc string",
        list(enumerate(EXTENDED_JSON_EXPORT_LINES)),
    ),
}


def write_tables(output_dir: Path, empty: bool = False) -> str:
    for name, (ddl, rows) in TABLES.items():
        pq.write_table(
            make_arrow_table(ddl, [] if empty else rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
