"""Schemas, primary keys, version columns and foreign keys of the eleven business entities."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
DATE = "date"
FLAG = "boolean"
REAL = "double"

# Every extracted row carries its run ID and extraction timestamp (UTC).
LINEAGE_COLUMNS = {"run_id": TEXT, "extracted_at": TIME}

# The column that incremental extracts filter on. A table without it is exported in full every time.
WATERMARK_COLUMN = "updated_at"

# Enum values used by the source systems. Stages are in funnel order.
STAGES = ("NEW", "CONTACTED", "QUALIFIED", "WON")
CALL_OUTCOMES = ("CONNECTED", "NO_ANSWER")
SESSION_TYPES = ("INTERVIEW", "CLOSURE")
PLATFORMS = ("facebook", "google")
ACTIVITY_TYPES = ("EMAIL_SENT", "EMAIL_OPENED", "MEETING_SCHEDULED", "MEETING_HELD")
SUCCESS, FAILED = "SUCCESS", "FAILED"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Entity:
    """Metadata for a source table or feed.

    Attributes:
        columns: Column names and types in table order. The first column is the primary key.
        version: The timestamp column used to select the latest row per key.
        origin: The type of source system.
        needs_version: Whether a valid row requires a non-null version as well as a non-null key.
        parents: Maps each foreign key to the entity it references.
    """

    name: str
    columns: Mapping[str, str]
    version: str
    origin: str = "mysql"
    needs_version: bool = False
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return list(self.columns)[1:]

    @property
    def times(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == TIME]

    @property
    def is_feed(self) -> bool:
        return self.origin == "api"

    @property
    def source(self) -> str:
        """The lineage label of this entity's silver rows."""
        return f"{self.origin}_{self.name}"

    @property
    def extracted_columns(self) -> dict[str, str]:
        return {**self.columns, **LINEAGE_COLUMNS}

    def is_usable(self) -> Column:
        """Return whether a row has a non-null key and, if required, a non-null version."""
        has_key = F.col(self.key).isNotNull()
        return (
            has_key & F.col(self.version).isNotNull() if self.needs_version else has_key
        )

    def precedence(self, selected_columns: Iterable[str]) -> list[str]:
        """Return the ordering columns for deduplicating rows by key, where the highest values take precedence.

        Rows are ordered by version, then extraction time, then the remaining columns in table order. Tiebreakers
        after the last selected column cannot change the selected values, so they are omitted to allow
        column pruning.
        """
        selected_columns = set(selected_columns)
        tiebreakers = [
            name
            for name in (*self.columns, "run_id")
            if name not in (self.key, self.version)
        ]
        while tiebreakers and tiebreakers[-1] not in selected_columns:
            tiebreakers.pop()
        return [self.version, "extracted_at", *tiebreakers]


USERS = Entity(
    "users",
    {
        "user_id": INTEGER,
        "name": TEXT,
        "email": TEXT,
        "city": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    version="updated_at",
    needs_version=True,
)
COUNSELORS = Entity(
    "counselors",
    {
        "counselor_id": INTEGER,
        "counselor_name": TEXT,
        "team_name": TEXT,
        "manager_name": TEXT,
        "updated_at": TIME,
    },
    version="updated_at",
)
CAMPAIGNS = Entity(
    "campaigns",
    {
        "campaign_id": INTEGER,
        "platform": TEXT,
        "source": TEXT,
        "daily_spend": INTEGER,
        "clicks": INTEGER,
        "campaign_date": DATE,
        "updated_at": TIME,
        "ad_format": TEXT,
        "conversion_rate": REAL,
        "region": TEXT,
    },
    version="updated_at",
    origin="api",
)
OPPORTUNITIES = Entity(
    "opportunities",
    {
        "opportunity_id": INTEGER,
        "user_id": INTEGER,
        "assigned_counselor_id": INTEGER,
        "campaign_id": INTEGER,
        "stage": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    version="updated_at",
    parents={
        "user_id": "users",
        "assigned_counselor_id": "counselors",
        "campaign_id": "campaigns",
    },
)
LEAD_STATUS_HISTORY = Entity(
    "lead_status_history",
    {"id": INTEGER, "opportunity_id": INTEGER, "status": TEXT, "updated_at": TIME},
    version="updated_at",
    parents={"opportunity_id": "opportunities"},
)
ACTIVITIES = Entity(
    "activities",
    {
        "activity_id": INTEGER,
        "opportunity_id": INTEGER,
        "user_id": INTEGER,
        "campaign_id": INTEGER,
        "activity_type": TEXT,
        "activity_date": TIME,
        "notes": TEXT,
    },
    version="activity_date",
    parents={
        "opportunity_id": "opportunities",
        "user_id": "users",
        "campaign_id": "campaigns",
    },
)
CALLS = Entity(
    "calls",
    {
        "call_id": INTEGER,
        "user_id": INTEGER,
        "counselor_id": INTEGER,
        "opportunity_id": INTEGER,
        "call_datetime": TIME,
        "duration_seconds": INTEGER,
        "call_outcome": TEXT,
        "call_type": TEXT,
    },
    version="call_datetime",
    parents={
        "user_id": "users",
        "counselor_id": "counselors",
        "opportunity_id": "opportunities",
    },
)
SESSIONS = Entity(
    "sessions",
    {
        "session_id": INTEGER,
        "session_type": TEXT,
        "session_datetime": TIME,
        "mentor_id": INTEGER,
    },
    version="session_datetime",
)
SESSION_ATTENDANCE = Entity(
    "session_attendance",
    {
        "attendance_id": INTEGER,
        "session_id": INTEGER,
        "user_id": INTEGER,
        "joined_at": TIME,
        "attended_flag": FLAG,
    },
    version="joined_at",
    parents={"session_id": "sessions", "user_id": "users"},
)
PAYMENTS = Entity(
    "payments",
    {
        "payment_id": INTEGER,
        "user_id": INTEGER,
        "amount": INTEGER,
        "payment_status": TEXT,
        "payment_datetime": TIME,
        "updated_at": TIME,
        "payment_mode": TEXT,
        "failure_reason": TEXT,
        "currency": TEXT,
    },
    version="payment_datetime",
    origin="api",
    parents={"user_id": "users"},
)
REFUNDS = Entity(
    "refunds",
    {
        "refund_id": INTEGER,
        "payment_id": INTEGER,
        "refund_amount": INTEGER,
        "reason": TEXT,
        "refund_datetime": TIME,
    },
    version="refund_datetime",
    parents={"payment_id": "payments"},
)

ENTITIES = {
    entity.name: entity
    for entity in (
        USERS,
        COUNSELORS,
        OPPORTUNITIES,
        LEAD_STATUS_HISTORY,
        ACTIVITIES,
        CALLS,
        SESSIONS,
        SESSION_ATTENDANCE,
        REFUNDS,
        PAYMENTS,
        CAMPAIGNS,
    )
}
DATABASE_TABLES = tuple(name for name, entity in ENTITIES.items() if not entity.is_feed)
INCREMENTAL_TABLES = tuple(
    name for name in DATABASE_TABLES if WATERMARK_COLUMN in ENTITIES[name].columns
)
FULL_TABLES = tuple(name for name in DATABASE_TABLES if name not in INCREMENTAL_TABLES)


@dataclass(frozen=True)
class Feed:
    """Schema and per-file cleaning rules for an entity ingested as JSON records.

    Attributes:
        fields: The known fields and their types.
        money: The monetary field summed in delivery reports.
        recency: Candidate fields for selecting the latest record per key. The first one present in a file is used.
        needs_recency: Whether to skip deduplication for a file that has no recency field.
        defaulted: The fields whose null values default to 'UNKNOWN'.
    """

    entity: Entity
    fields: Mapping[str, str]
    money: str
    recency: tuple[str, ...]
    needs_recency: bool = False
    defaulted: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.entity.name

    @property
    def key(self) -> str:
        return self.entity.key


PAYMENT_FEED = Feed(
    PAYMENTS,
    PAYMENTS.columns,
    money="amount",
    recency=("payment_datetime",),
    needs_recency=True,
    defaulted=("payment_mode", "currency"),
)
CAMPAIGN_FEED = Feed(
    CAMPAIGNS,
    {
        "campaign_id": INTEGER,
        "platform": TEXT,
        "source": TEXT,
        "daily_spend": INTEGER,
        "clicks": INTEGER,
        "campaign_date": DATE,
        "start_date": DATE,
        "updated_at": TIME,
        "ad_format": TEXT,
        "conversion_rate": REAL,
        "region": TEXT,
    },
    money="daily_spend",
    recency=("updated_at", "start_date"),
)
FEEDS = {feed.name: feed for feed in (PAYMENT_FEED, CAMPAIGN_FEED)}
