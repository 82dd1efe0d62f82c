"""As-of join between events and states that avoids a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.latest import union_by_name
from leadlake.operators.sequence import LastKnown, with_window_measures
from leadlake.operators.slicing import SliceBoundaries


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    *,
    key: str,
    event_time: str,
    event_id: str,
    state_time: str,
    values: Sequence[str],
    cuts: SliceBoundaries | None,
    upcoming: bool = False,
) -> DataFrame:
    """Join each event to the `values` of its key's latest state at or before the event time.

    With `upcoming`, use the earliest state strictly after the event instead. States with the same timestamp
    are ordered by `values`, so the largest counts as latest and the smallest as earliest. Null keys and
    timestamps never match, and every event is returned exactly once. `event_id` must not be null.

    Both sides are unioned and sorted per key, then the state is forward-filled (backward-filled with
    `upcoming`). The cost is that of a sort, regardless of how many events and states a key has.
    """
    states = states.dropna(subset=[key, state_time]).select(
        key, F.col(state_time).alias(event_time), F.struct(*values).alias("_state")
    )
    if cuts:
        # States with the same timestamp cannot be split across slices, so keep only the one that can match.
        states = states.groupBy(key, event_time).agg(
            (F.min if upcoming else F.max)("_state").alias("_state")
        )
    # States have a null event ID, so they sort before events with the same timestamp.
    order_cols = [event_time, event_id, "_state"]
    filled_df = with_window_measures(
        union_by_name([events, states]),
        key,
        order_cols,
        cuts,
        _match=LastKnown("_state", backward=upcoming),
    )
    matched_state = F.when(F.col(event_time).isNotNull(), F.col("_match"))
    state_cols = [matched_state[name].alias(name) for name in values]
    return filled_df.filter(F.col("_state").isNull()).select(
        *events.columns, *state_cols
    )
