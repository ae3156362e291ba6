"""Event bridges and the unified bridge.

Each bridge row gets one column per event, read from the frame the event
names (its own frame by default, an ancestor's for inherited events) with one
left join per distinct source.  The wide row is then unpivoted into one row
per non-null event time, with the UTC date and time of day as the join keys of
the calendar dimensions.  The unified bridge stacks every entity's event rows,
padding the PIT hooks an entity lacks with nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from pitstar.functions.columns import iso_timestamp, time_of_day_text
from pitstar.operators.bridge import PERIPHERAL, dealt, pit_columns
from pitstar.spec import RECORD_COLUMNS, Spec

EVENT = "event"
EVENT_ON = "event_occurred_on"
EVENT_AT = "event_occurred_at"


def _as_time(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return iso_timestamp(c)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return c.cast("timestamp_ntz")
    return c.cast("string").transform(iso_timestamp)


def attach_events(bridge_df: DataFrame, entity_name: str, spec: Spec, frames: Mapping[str, DataFrame], rows: int | None = None) -> tuple[DataFrame, list[str]]:
    """The bridge with one timestamp column per event of the entity.

    The frames' few columns are hashed, so the wide bridge is not sorted.
    ``rows`` is about how many the bridge has.
    """
    entity = spec[entity_name]
    groups: dict[tuple[str, str], list] = {}
    for ev in entity.events:
        source = ev.source or entity_name
        join_on = ev.join_on or spec[source].pit_hook
        groups.setdefault((source, join_on), []).append(ev)
    out = bridge_df
    names: list[str] = []
    for gi, ((source, join_on), evs) in enumerate(groups.items()):
        frame = frames[source]
        types = {f.name: f.dataType for f in frame.schema.fields}
        side = frame.select(
            F.col(join_on).alias(f"__ev{gi}"),
            *[_as_time(F.col(ev.expression), types[ev.expression]).alias(f"__t_{ev.name}") for ev in evs],
        ).hint("shuffle_hash")
        out = dealt(out, join_on, rows)
        out = out.join(side, out[join_on] == side[f"__ev{gi}"], "left").drop(f"__ev{gi}")
        names.extend(ev.name for ev in evs)
    return out, names


def unpivot_events(wide: DataFrame, keep: Sequence[str], events: Sequence[str]) -> DataFrame:
    """One row per non-null event time: ``keep``, ``event``, date and time of day."""
    pairs = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"__t_{n}").alias("t")) for n in events])
    exploded = wide.select(*keep, F.explode(pairs).alias("__e")).where(F.col("__e.t").isNotNull())
    return exploded.select(
        *keep,
        F.col("__e.n").alias(EVENT),
        F.col("__e.t").cast("date").alias(EVENT_ON),
        time_of_day_text(F.col("__e.t")).alias(EVENT_AT),
    )


def event_bridge(bridge_df: DataFrame, entity_name: str, spec: Spec, frames: Mapping[str, DataFrame], rows: int | None = None) -> DataFrame:
    """The bridge unpivoted to one row per business event: the bridge columns,
    ``event``, ``event_occurred_on`` (date) and ``event_occurred_at`` (HH:mm:ss)."""
    wide, names = attach_events(bridge_df, entity_name, spec, frames, rows)
    if not names:
        return bridge_df.select(*bridge_df.columns, F.lit(None).cast("string").alias(EVENT), F.lit(None).cast("date").alias(EVENT_ON), F.lit(None).cast("string").alias(EVENT_AT)).where(F.lit(False))
    return unpivot_events(wide, bridge_df.columns, names)


def unified_bridge(event_bridges: Sequence[DataFrame]) -> DataFrame:
    """Union of event bridges with null padding and no plain hooks.

    Columns: ``peripheral``, every PIT hook A-Z, the four record columns, then
    the rest A-Z (``event``, ``event_occurred_at``, ``event_occurred_on``).
    """
    pits = sorted({c for eb in event_bridges for c in pit_columns(eb)})
    rest = sorted(
        {c for eb in event_bridges for c in eb.columns}
        - set(pits)
        - set(RECORD_COLUMNS)
        - {PERIPHERAL}
        - {c for eb in event_bridges for c in eb.columns if c.startswith("_hook__")}
    )
    order = [PERIPHERAL, *pits, *RECORD_COLUMNS, *rest]

    def pad(eb: DataFrame) -> DataFrame:
        have = set(eb.columns)
        return eb.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in order])

    out = pad(event_bridges[0])
    for eb in event_bridges[1:]:
        out = out.unionByName(pad(eb))
    return out
