"""Small synthetic test tables with ties, nulls, duplicates and invalid values.

Values are low-cardinality to exercise every tie-breaker, and keys are skewed: id 1 has about a third of each table's rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from leadlake.entities import ACTIVITY_TYPES, ENTITIES, FEEDS, STAGES

IDS = [*range(2, 24), 0, -5, 2**22 + 3, 2**23, 9_000_000_005, 2**53 + 1]
RUNS = [
    ("run-b", datetime(2024, 3, 10, 2, 30)),
    ("run-a", datetime(2024, 7, 1)),
    ("run-e", datetime(2024, 7, 1)),
    ("run d+1=%", datetime(2024, 9, 30, 23, 59, 59, 999_999)),
    ("run-c", datetime(2024, 11, 3, 1, 30)),
]
# Timestamps near a daylight-saving gap and a local month boundary.
BASE_TIMES = [
    datetime(2024, 3, 9, 21),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 18, 30),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(seconds=1.5),
    timedelta(hours=-2),
    timedelta(hours=24),
]
TIMES = [
    base_time + offset
    for base_time in BASE_TIMES
    for offset in (*TIME_OFFSETS, timedelta(days=7), timedelta(days=35))
]
FREE_TEXT = [
    "",
    " ",
    "NULL",
    'said "no", twice',
    "two\nlines",
    "a\r\nb",
    "back\\",
    " é🙂 ",
    "# x",
    "UNKNOWN",
]
CHOICES = {
    "name": ["  mary-ann o'NEIL ", "\tébra öulv", "", "Jo  Lum", "jo  lum"],
    "email": [
        " A@X.example ",
        "a@x.example",
        "",
        " ",
        *[f"user{number}@x.example" for number in range(60)],
    ],
    "stage": [*STAGES, "won", "UNKNOWN", ""],
    "status": [*STAGES, "CONTACTED", "won", "LOST"],
    "activity_type": [*ACTIVITY_TYPES, "email_sent", "NOTE"],
    "call_outcome": ["CONNECTED", "CONNECTED", "NO_ANSWER", "BUSY"],
    "session_type": ["INTERVIEW", "CLOSURE", "interview"],
    "payment_status": ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "success"],
    "payment_mode": ["UPI", "CARD", "UNKNOWN"],
    "failure_reason": ["INSUFFICIENT_FUNDS", "NETWORK_ERROR", "OTHER"],
    "platform": ["facebook", "google", "Google", "UNKNOWN"],
}
EDGE_CASE_VALUES = [
    "n/a",
    "12.0",
    12.0,
    12.5,
    2**70,
    "2024-02-30 10:00:00",
    "2024-03-01",
    None,
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "null",
    "upstream timed out",
    '{"payment_id": 1, "amo',
    ' {"a": 1} tail',
    '[{"a": 1}]',
    "{}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {name: _generate_entity_rows(rng, name) for name in ENTITIES} | {
        "feed_lines": _generate_feed_lines(rng)
    }


def _value(
    rng: random.Random, column: str, data_type: str, ids: list[int] = IDS
) -> object:
    if rng.random() < 0.08:
        return None
    if column == "id" or column.endswith("_id"):
        return 1 if rng.random() < 1 / 3 else rng.choice(ids)
    values_by_type = {
        "bigint": [-10, 0, 7, 40, 100, 1000],
        "string": FREE_TEXT,
        "timestamp_ntz": TIMES,
        "date": [date(2024, 2, 29), date(2024, 3, 10)],
        "boolean": [True, False],
        "double": [0.5, 1e-7, 3.0],
    }
    return rng.choice(CHOICES.get(column, values_by_type[data_type]))


def _generate_entity_rows(rng: random.Random, entity_name: str) -> list[dict]:
    entity, rows = ENTITIES[entity_name], []
    keys = (
        IDS[2:]
        if entity_name in ("users", "counselors", "campaigns")
        else [*IDS[2:], *range(100, 190)]
    )
    for _ in range(220):
        row = {
            column: _value(rng, column, data_type)
            for column, data_type in entity.columns.items()
        }
        row[entity.key] = _value(rng, entity.key, "bigint", keys)
        row["run_id"], row["extracted_at"] = rng.choice(RUNS)
        changed_column = rng.choice(entity.attributes)
        rows += [
            row,
            *rng.choice(
                [
                    [],
                    [],
                    [row],
                    [
                        {
                            **row,
                            changed_column: _value(
                                rng, changed_column, entity.columns[changed_column]
                            ),
                        }
                    ],
                ]
            ),
        ]
    rng.shuffle(rows)
    return rows


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    hour_partition = "year%3D2024/month%3D03/day%3D10/hour%3D02"
    files = [
        ("payments", f"bronze/payments/{hour_partition}/whole.json", ()),
        (
            "payments",
            f"bronze/payments/{hour_partition}/r%C3%A9sum%C3%A9+%2B+1.json",
            (),
        ),
        (
            "payments",
            f"bronze/payments/{hour_partition}/bronze/no-id.json.json",
            ("payment_id",),
        ),
        ("payments", "bronze/payments/no-time-100%.json", ("payment_datetime",)),
        ("campaigns", f"bronze%2Fcampaigns/{hour_partition}/whole.json", ()),
        (
            "campaigns",
            f"bronze/campaigns/{hour_partition}/by-start.json",
            ("updated_at",),
        ),
        (
            "campaigns",
            f"bronze/campaigns/{hour_partition}/undated.json",
            ("updated_at", "start_date"),
        ),
        (
            "campaigns",
            f"bronze/campaigns/{hour_partition}/no-id-%FF.json",
            ("campaign_id",),
        ),
        ("payments", "bronze/Payments/foreign.json", ()),
        ("payments", "short.json", ()),
    ]
    lines_by_key = {
        key: [_generate_line(rng, feed, omitted_fields) for _ in range(40)]
        for feed, key, omitted_fields in files
    }
    lines_by_key["bronze/payments/blank.json"] = ["", "  "]
    lines_by_key["bronze/campaigns/only-bad.json"] = ["{"]
    rows = []
    for key, lines in lines_by_key.items():
        arrived_at = rng.choice(BASE_TIMES)
        file_rows = [
            {
                "object_key": key,
                "line_no": line_no,
                "line": line,
                "arrived_at": arrived_at,
            }
            for line_no, line in enumerate(lines, 1)
        ]
        rows += file_rows * rng.choice([1, 2])
    return rows


def _generate_line(
    rng: random.Random, feed: str, omitted_fields: tuple[str, ...]
) -> str:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_LINES)
    record = {
        name: (
            rng.choice(EDGE_CASE_VALUES)
            if data_type != "string" and rng.random() < 0.1
            else _value(rng, name, data_type)
        )
        for name, data_type in FEEDS[feed].fields.items()
        if name not in omitted_fields and rng.random() < 0.9
    }
    if rng.random() < 0.2:
        record |= {
            "gateway": {"amount": 1.5, "payment_id": 3},
            "debug.trace": '": 1.5, "',
        }
    return json.dumps(dict(rng.sample(list(record.items()), len(record))), default=str)
