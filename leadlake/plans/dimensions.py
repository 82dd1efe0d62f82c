"""Gold dimensions: the history of users, counselors, leads and assignments, and the current campaigns."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import CAMPAIGNS, COUNSELORS, OPPORTUNITIES, USERS, Entity
from leadlake.functions.text import or_unknown, standard_email
from leadlake.operators.history import surrogate_key, build_scd2_history
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import latest_per_key
from leadlake.operators.sequence import Neighbor, with_window_measures
from leadlake.operators.slicing import SliceBoundaries, find_slice_boundaries, settled
from leadlake.plans.derived import DerivedTable
from leadlake.plans.silver import Cleaner
from leadlake.runtime import cached
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import Table
from leadlake.sources.tables import Tables, deduplicate_versions, to_local_time


@dataclass(frozen=True)
class Scd2Table:
    """An SCD Type 2 table for an entity: a new version starts whenever a cleaned `tracked` value changes.

    Stored as the gold table `name`. If `surrogate` is set, that column holds each version's surrogate key.
    """

    name: str
    entity: Entity
    tracked: tuple[str, ...]
    cleaners: Mapping[str, Cleaner] = field(default_factory=dict)
    surrogate: str | None = None

    @property
    def key(self) -> str:
        return self.entity.key

    def build(self, tables: Tables) -> DataFrame:
        """Build the full history from all extracted rows, in local time."""
        name = self.entity.name
        return self._intervals(
            tables.versions(name, *self.tracked),
            tables.cuts(self.key, name, versions=[name]),
        )

    def table(self, lake: Lake) -> Table:
        """Return the gold table that `merge` maintains."""
        return lake.gold(self.name, self.key)

    def merge(self, lake: Lake, load: DataFrame) -> None:
        """Rebuild the history of keys with new observations, so the table matches a `build` of all loads so far.

        Stored versions alone cannot handle late-arriving data: once A at times 1 and 3 is collapsed into one version,
        a late B at time 2 could not restore the second A. New observations are therefore also appended to a log.
        The log is written last, so an interrupted load is reprocessed on retry and a fully merged load is a no-op.
        """
        entity, key = self.entity, self.key
        log = lake.state(f"{self.name}_observations", key)
        if log.exists and not self.table(lake).exists:
            self.table(lake).overwrite(self._restated(log.read()))
        incoming = to_local_time(
            entity, deduplicate_versions(entity, load, *self.tracked)
        )
        logged = (
            log.read(log.partitions_of(load.dropna(subset=key)))
            if log.exists
            else incoming.limit(0)
        )
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
            for name in incoming.columns
        ]
        with cached(
            incoming.alias("new").join(logged.alias("old"), join_condition, "left_anti")
        ) as new_rows:
            partitions = log.partitions_of(new_rows)
            keys = new_rows.select(key).distinct()
            existing_rows = salted_join(
                log.read_or_empty(new_rows, partitions), keys, key, "left_semi"
            )
            with cached(existing_rows.union(new_rows)) as affected_rows:
                self.table(lake).replace_keys(keys, self._restated(affected_rows))
            if partitions:
                log.append(new_rows, partitions)

    def _restated(self, observations: DataFrame) -> DataFrame:
        boundaries = find_slice_boundaries(
            observations.select(self.key, self.entity.version)
        )
        return self._intervals(
            deduplicate_versions(self.entity, observations, *self.tracked), boundaries
        )

    def _intervals(
        self, versions: DataFrame, boundaries: SliceBoundaries | None
    ) -> DataFrame:
        cleaned = versions.withColumns(
            {name: clean(name) for name, clean in self.cleaners.items()}
        )
        history = build_scd2_history(
            cleaned, self.key, self.entity.version, self.tracked, boundaries
        )
        return (
            history.select(surrogate_key(self.key).alias(self.surrogate), "*")
            if self.surrogate
            else history
        )


USER_HISTORY = Scd2Table(
    "users_history", USERS, ("name", "email", "city"), {"email": standard_email}
)
COUNSELOR_HISTORY = Scd2Table(
    "counselors_history", COUNSELORS, ("counselor_name", "team_name", "manager_name")
)
LEAD_HISTORY = Scd2Table(
    "opportunities_history", OPPORTUNITIES, ("stage", "assigned_counselor_id")
)

USER_DIMENSION = replace(USER_HISTORY, name="dim_users", surrogate="user_sk")
COUNSELOR_DIMENSION = replace(
    COUNSELOR_HISTORY, name="dim_counselors", surrogate="counselor_sk"
)


def campaign_dimension(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return current campaigns, optionally filtered to the ids in `only`. A missing platform becomes UNKNOWN."""
    campaigns = tables.current("campaigns", *CAMPAIGNS.attributes)
    if only is not None:
        campaigns = campaigns.join(only, CAMPAIGNS.key, "left_semi")
    return campaigns.withColumn("platform", or_unknown("platform")).withColumnRenamed(
        "source", "campaign_source"
    )


CAMPAIGN_DIMENSION = DerivedTable(
    "dim_campaigns",
    "campaigns",
    campaign_dimension,
    {"campaigns": list(CAMPAIGNS.columns)},
)


def with_platform(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the `platform` of each row's `campaign_id`; UNKNOWN if either is null or the campaign is not found."""
    joined = salted_join(df, tables.current("campaigns", "platform"), "campaign_id")
    return joined.withColumn("platform", or_unknown("platform"))


def assignment_events(tables: Tables) -> DataFrame:
    """Return the assigned `counselor_id` per user and `effective_at` timestamp, derived from lead versions.

    A lead's first version takes effect at the lead's creation time. Timestamp ties go to the highest lead id.
    """
    versions = tables.versions(
        "opportunities", "user_id", "assigned_counselor_id", "created_at"
    )
    boundaries = tables.cuts(
        "opportunity_id", "opportunities", versions=["opportunities"]
    )
    lagged = with_window_measures(
        versions,
        "opportunity_id",
        ["updated_at"],
        boundaries,
        earlier=Neighbor("updated_at"),
    )
    effective_at = F.coalesce(
        F.when(F.col("earlier").isNull(), F.col("created_at")), "updated_at"
    )
    events = lagged.filter("user_id IS NOT NULL").withColumn(
        "effective_at", effective_at
    )
    deduplicated = latest_per_key(
        events, ["user_id", "effective_at"], ["opportunity_id", "updated_at"]
    )
    return deduplicated.select(
        "user_id", "effective_at", F.col("assigned_counselor_id").alias("counselor_id")
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold SCD2 user dimension, tracking name, email and city."""
    return USER_DIMENSION.table(Lake.scratch(spark)).overwrite(
        USER_DIMENSION.build(open_tables(spark, data_dir))
    )


def dim_counselors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold SCD2 counselor dimension, tracking name, team and manager."""
    history = COUNSELOR_DIMENSION.build(open_tables(spark, data_dir))
    return COUNSELOR_DIMENSION.table(Lake.scratch(spark)).overwrite(history)


def dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold campaign dimension: one current row per campaign across all API calls."""
    return CAMPAIGN_DIMENSION.table(Lake.scratch(spark)).overwrite(
        campaign_dimension(open_tables(spark, data_dir))
    )


def counselor_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's counselor assignment intervals. A null counselor means the user was unassigned."""
    tables = open_tables(spark, data_dir)
    boundaries = tables.cuts(
        "user_id",
        "opportunities",
        opportunities="created_at",
        versions=["opportunities"],
    )
    return build_scd2_history(
        settled(assignment_events(tables), boundaries),
        "user_id",
        "effective_at",
        ["counselor_id"],
        boundaries,
    )
