"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.ordered import (
    RANGE_COLUMN,
    assign_ranges,
    last_before,
    scan_in_order,
)


def asof_join(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    state_time: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Each event is returned exactly once, with null state columns if there is no match. States must
    be unique per key and time, and states with a null key or time never match.

    Both sides are unioned into one timeline and the latest state is forward-filled. This costs a
    sort rather than a cross product of events and states, and spreads hot keys across many ranges.
    """
    state_columns = [name for name in states.columns if name not in keys]
    tagged_states = states.dropna(subset=[*keys, state_time]).select(
        *keys,
        F.col(state_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*state_columns).alias("_state"),
    )
    tagged_events = events.select(
        *keys,
        F.col(event_time).alias("_time"),
        F.lit(True).alias("_is_event"),
        F.struct(*events.columns).alias("_event"),
    )
    order_by = ["_time", "_is_event"]
    timeline = assign_ranges(
        tagged_states.unionByName(tagged_events, allowMissingColumns=True),
        [*keys, *order_by, F.xxhash64("_event")],
    )
    matched = scan_in_order(
        timeline, keys, order_by, RANGE_COLUMN, _match=last_before("_state")
    )
    return matched.filter("_is_event").select("_event.*", "_match.*")
