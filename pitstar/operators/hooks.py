"""Hook frames and peripherals.

A frame is a history table with its hooks in front: the PIT hook, each simple
hook, each composite hook, then every history column.  A peripheral renames
every column but the PIT hook with the entity's name as a suffix, so any number
of peripherals can be joined to one bridge without clashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.functions.columns import composite_hook, hook, pit_hook
from pitstar.spec import RECORD_VALID_FROM, Entity


def hook_frame(history: DataFrame, entity: Entity) -> DataFrame:
    """PIT hook, simple hooks, composite hooks, then all history columns."""
    primary = entity.primary_hook
    types = {f.name: f.dataType for f in history.schema.fields}
    simple = {h.name: hook(h.keyset, h.expression, types[h.expression]) for h in entity.hooks}
    composite = {c.name: composite_hook([simple[m] for m in c.hooks]) for c in entity.composite_hooks}
    every = {**simple, **composite}
    return history.select(
        pit_hook(every[primary], RECORD_VALID_FROM).alias(entity.pit_hook),
        *[every[name].alias(name) for name in [*simple, *composite]],
        *history.columns,
    )


def peripheral(frame: DataFrame, entity: Entity) -> DataFrame:
    """Every version keyed by the PIT hook; all other columns suffixed ``__<entity>``."""
    pit = entity.pit_hook
    return frame.select(F.col(pit), *[F.col(c).alias(f"{c}__{entity.name}") for c in frame.columns if c != pit])
