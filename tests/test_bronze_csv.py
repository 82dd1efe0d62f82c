"""Tests for reading and writing bronze CSV. All file content is synthetic."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from leadlake.entities import ACTIVITIES, USERS
from leadlake.functions.times import utc_now
from leadlake.sources import bronze_csv
from tests.support import assert_same, create_df, write_file, collect_sorted_rows

# Characters chosen to exercise CSV quoting, escaping and encoding.
SPECIAL_CHARACTERS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "a",
    "\ufeff",
    "\x00",
    "🙂",
]


def test_round_trip_preserves_arbitrary_text(spark, lake):
    notes = [
        None,
        "NULL",
        "x" * 100_000,
        *sorted(
            {
                "".join(chars)
                for chars in itertools.product(SPECIAL_CHARACTERS, repeat=3)
            }
        ),
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    records = [
        {"activity_type": note, "activity_date": timestamp, "notes": note}
        for note in notes
    ]
    df = create_df(spark, "activities", *records)
    bronze_csv.write_runs(df, lake.bronze("activities"))
    assert_same(lake.raw("activities"), df)


def test_writes_plain_csv_partitioned_by_date(spark, lake):
    df = create_df(
        spark,
        "activities",
        {"activity_id": 1, "activity_type": "", "notes": 'said "no", twice'},
    )
    bronze_csv.write_runs(df, lake.bronze("activities"))
    (file,) = Path(lake.bronze("activities")).glob(
        "year=2024/month=01/day=01/run_id=run/*.csv"
    )
    assert file.read_text().splitlines() == [
        ",".join([*ACTIVITIES.columns, "extracted_at"]),
        '1,,,,"",,"said ""no"", twice",2024-01-01 00:00:00.000000',
    ]


def test_external_csv_columns_are_matched_by_name(spark, lake):
    folder = lake.bronze("users")
    write_file(
        f"{folder}/run_id=007/a.csv", "user_id,city,updated_at\n1.0,Brapur,2024-01-02\n"
    )
    write_file(f"{folder}/run_id=008/a.csv", "")
    write_file(
        f"{folder}/run_id=008/b.csv",
        "\ufeffupdated_at,loyalty.tier,user_id\r\n2024-01-03T04:05:06,gold,2\r\n",
    )
    write_file(f"{folder}/loose.csv", "user_id\n3.5\n")
    df = bronze_csv.read_folder(spark, folder, USERS)
    assert collect_sorted_rows(
        df,
        "user_id",
        bronze_csv.RAW_KEY,
        "city",
        "loyalty.tier",
        "updated_at",
        "run_id",
    ) == [
        (None, "3.5", None, None, None, ""),
        (1, "1.0", "Brapur", None, datetime(2024, 1, 2), "007"),
        (2, "2", None, "gold", datetime(2024, 1, 3, 4, 5, 6), "008"),
    ]
    assert all(
        abs(utc_now() - extracted_at) < timedelta(minutes=10)
        for (extracted_at,) in collect_sorted_rows(df, "extracted_at")
    )


def test_counts_cast_failures(spark, lake):
    # These synthetic values are deliberately malformed.
    write_file(
        f"{lake.bronze('users')}/run_id=1/a.csv",
        'user_id,name,created_at\n1.0,x,soon\n2.5,,""\n3,,later\n',
    )
    write_file(f"{lake.bronze('users')}/run_id=2/a.csv", "unrelated\nx\n")
    assert collect_sorted_rows(
        bronze_csv.profile_cast_failures(spark, lake.bronze("users"), USERS)
    ) == [
        ("1", "created_at", 2, "later"),
        ("1", "user_id", 1, "2.5"),
    ]


def test_mismatched_headers_in_one_folder_raise_instead_of_swapping_values(spark, lake):
    write_file(
        f"{lake.bronze('users')}/run_id=1/a.csv", "user_id,name,city\n1,Jo,Brapur\n"
    )
    write_file(
        f"{lake.bronze('users')}/run_id=1/b.csv", "user_id,city,name\n2,Zarpur,Mo\n"
    )
    with pytest.raises(Exception, match="header"):
        lake.raw("users").collect()
