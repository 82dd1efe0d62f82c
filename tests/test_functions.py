"""Tests for the column functions. All names, addresses and deliberately malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leadlake.functions import parsing, paths, text, times
from leadlake.runtime import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in cases], f"given {input_type}"
        )
        assert dict(input_df.select("given", column_fn("given")).collect()) == cases

    return assert_cases


def test_email_normalization_only_lowercases_and_trims_spaces(check):
    check(
        text.standard_email,
        {" A@B.EXAMPLE ": "a@b.example", "\tÉ@x ": "\té@x", " ": "", None: None},
    )


def test_name_capitalization_splits_words_on_spaces_only(check):
    cases = {
        "  mary-ann o'NEIL md ": "Mary-ann O'neil Md",
        "\tAB жУЛВЕК": "\tab Жулвек",
        "a  b": "A  B",
        "": "",
    }
    check(text.proper_name, cases | {"ǆon 𐐨a": "Ǆon 𐐀a", None: None})


def test_activity_types_match_exactly(check):
    check(
        text.known_activity_type,
        {"EMAIL_SENT": "EMAIL_SENT", "email_sent": "OTHERS", None: "OTHERS"},
    )


def test_unknown_stages_have_null_rank(check):
    check(text.stage_rank, {"NEW": 1, "WON": 4, "won": None, None: None})
    check(text.stage_name, {1: "NEW", 4: "WON", None: None}, "int")


def test_time_functions_ignore_session_time_zone_dst_gap(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 5)
    check(
        times.to_local,
        {datetime(2024, 3, 9, 21, 0, 5): dst_gap_ts, None: None},
        "timestamp_ntz",
    )
    check(times.hour_of, {dst_gap_ts: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    check(times.month_of, {dst_gap_ts: date(2024, 3, 1)}, "timestamp_ntz")
    partition_paths = {dst_gap_ts: "year=2024/month=03/day=10/hour=02"}
    check(
        lambda ts: paths.build_partition_path(
            times.time_partition_values(ts, times.HOUR_PARTITION_COLUMNS)
        ),
        partition_paths,
        "timestamp_ntz",
    )
    start = times.timestamp_ntz_lit(datetime(2024, 3, 10, 1, 0, 0, 1))
    check(
        lambda ts: times.seconds_between(start, ts),
        {datetime(2024, 3, 10, 4): 3 * 3600 - 1},
        "timestamp_ntz",
    )
    check(
        lambda seconds: times.as_utc(F.timestamp_seconds(seconds)),
        {1710037805: dst_gap_ts},
        "bigint",
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {
                "12": 12,
                "12.0": 12,
                "-007": -7,
                "9007199254740993.0": 2**53 + 1,
                str(-(2**63)): -(2**63),
            },
            ["12.5", "12.00", "1e3", "+1", " 1", "1\n", "", "x", str(2**63), "１"],
        ),
        (
            "double",
            {"1.5": 1.5, "-2": -2.0, "1e-3": 0.001},
            ["NaN", "Infinity", "1e999", "1d", ""],
        ),
        (
            "boolean",
            {"1.0": True, "0": False, "True": True, "false": False},
            ["yes", "2", ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 00:00:00", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)},
            [
                "2024-02-30 10:00:00",
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00.1234567",
            ],
        ),
    ],
)
def test_parse_value_parses_strictly_or_returns_null(check, kind, readable, unreadable):
    check(
        lambda value: parsing.parse_value(value, kind),
        readable | dict.fromkeys(unreadable),
    )


def test_json_fields_preserves_original_value_text(check):
    cases = {
        '{"a": 5000000780.0, "b" : -1.50e3, "c": 7}': {
            "a": "5000000780.0",
            "b": "-1.50e3",
            "c": "7",
        },
        ' {"a": null, "b": true, "c": {"a": 1}} ': {
            "a": None,
            "b": "true",
            "c": '{"a":1}',
        },
        r'{"a": "\": 1.5,", "b": ": 2.5,\\", "c": 3.5}': {
            "a": '": 1.5,',
            "b": ": 2.5,\\",
            "c": "3.5",
        },
        '{"a": 1, "A": 2, "a": 3}': {"A": "2", "a": "3"},
        '{"a": "' + r"x\"" * 50_000 + '", "b": 1.0}': {"a": 'x"' * 50_000, "b": "1.0"},
        '{"a": {"lat": 1.5}, "b": [2.5], "c": 0.10}': {
            "a": '{"lat":1.5}',
            "b": "[2.5]",
            "c": "0.10",
        },
        "{}": {},
    }
    check(parsing.json_fields, cases)


def test_json_fields_requires_single_valid_object(check):
    # These synthetic lines are deliberately malformed.
    lines = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "1",
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    check(
        parsing.json_fields,
        dict.fromkeys([*lines, '{"a": 01.5}', '{"a": 1.}', '{"a": 1.5, 2.5: 1}']),
    )
    check(parsing.json_fields, {'{},{"leadlake: end of line":""}]': None})


def test_csv_timestamps_parse_to_utc_or_null(check):
    valid_cases = {
        "2024-01-01T10:00:00+05:30": datetime(2024, 1, 1, 4, 30),
        "2024-03-10 02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-10 02:30:00-0100": datetime(2024, 3, 10, 3, 30),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
    }
    invalid_values = [
        "12345",
        "2024",
        "2024-03",
        "2024-02-30",
        "2024-03-10 02:30:00 IST",
        "2024-03-10 02:30:00+99:00",
    ]
    check(
        lambda value: parsing.parse_csv_value(value, "timestamp_ntz"),
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_key_with_invalid_percent_encoding_is_not_decoded(check):
    malformed_keys = ["a+100%.json", "a+%FF", "a%+1", "%2"]
    check(
        paths.decoded_key,
        {"h%3D1/r%C3%A9+%2B": "h=1/ré +", "%EF%BF%BD": "\ufffd"}
        | {key: key for key in malformed_keys},
    )


def test_keys_are_routed_by_second_path_segment(check):
    cases = {
        "x/payments/a": "payments",
        "x/campaigns": "campaigns",
        "x/Payments/a": None,
        "payments": None,
    }
    check(paths.feed_of, cases)
    check(
        paths.silver_key,
        {"bronze/p/bronze/a.json b.json": "silver/p/silver/a.parquet b.parquet"},
    )


def test_partition_value_is_extracted_from_innermost_directory(check):
    cases = {
        "/run_id=a/t/run_id=007/f": "007",
        "/t/f": "",
        "/t/run_id=a%20b+%253D/f": "a b+=",
    }
    check(lambda uri: paths.extract_partition_value(uri, "run_id"), cases)
