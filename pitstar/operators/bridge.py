"""Bridges: every entity version linked to the overlapping versions of its
ancestors through interval joins on hooks.

A child version joins each parent's *bridge* (not its frame), so it inherits
all of that parent's PIT hooks and ancestry is transitive.  Each parent is
tested against the child's own interval; the result's interval is the
intersection, which can be empty when two parents overlap the child in
different stretches.  The joins are equi-joins on the hook with a range
residual, so Spark plans them as hash or sort-merge joins (never nested
loops), and adaptive execution may broadcast a parent bridge that turns out
small at run time or split a skewed hook.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.spec import (
    RECORD_IS_CURRENT,
    RECORD_UPDATED_AT,
    RECORD_VALID_FROM,
    RECORD_VALID_TO,
    Spec,
)

PERIPHERAL = "peripheral"


#: Bridge rows that one task joins at a time, about 100 MB in memory.
TASK_ROWS = 150_000


def dealt(bridge_df: DataFrame, pit: str, rows: int | None) -> DataFrame:
    """The bridge shuffled by a PIT hook for a join on it, ``TASK_ROWS`` to a task if the number of ``rows`` is roughly known.

    Bridge rows repeat the hooks of few versions, so they take up some forty times
    their compressed size.  Partitions sized by the latter would overflow a task's memory.
    """
    return bridge_df if rows is None else bridge_df.repartition(rows // TASK_ROWS + 1, pit)


def pit_columns(bridge: DataFrame) -> list[str]:
    return [c for c in bridge.columns if c.startswith("_pit_hook")]


def overlap_condition(child_from, child_to, parent_from, parent_to):
    """Open intervals overlap; touching ones do not."""
    return (child_from < parent_to) & (child_to > parent_from)


def bridge(frame: DataFrame, entity_name: str, spec: Spec, parent_bridges: Mapping[str, DataFrame], drop_empty: bool = False) -> DataFrame:
    """Bridge of one entity: ``peripheral``, own PIT hook, own primary hook,
    the inherited PIT hooks (per parent, in declaration order: the parent's
    own then its inherited ones) and the four record columns.

    Record columns: greatest ``updated_at`` and ``valid_from``, least
    ``valid_to`` and ``is_current`` over the child and its matched parents
    (nulls of unmatched parents are skipped).  Orphans keep null PIT hooks.
    """
    entity = spec[entity_name]
    parents = spec.parents(entity_name)
    own_pit, own_hook = entity.pit_hook, entity.primary_hook
    fks = [fk for fk, _ in parents]
    b = frame.select(
        F.col(own_pit),
        F.col(own_hook),
        *[F.col(fk).alias(f"__fk{i}") for i, fk in enumerate(fks)],
        F.col(RECORD_UPDATED_AT).alias("__c_upd"),
        F.col(RECORD_VALID_FROM).alias("__c_vf"),
        F.col(RECORD_VALID_TO).alias("__c_vt"),
        F.col(RECORD_IS_CURRENT).alias("__c_cur"),
    )
    inherited: list[str] = []
    for i, (fk, parent_name) in enumerate(parents):
        pb = parent_bridges[parent_name]
        parent_hook = spec[parent_name].primary_hook
        ppits = pit_columns(pb)
        p = pb.select(
            F.col(parent_hook).alias(f"__pk{i}"),
            *ppits,
            F.col(RECORD_UPDATED_AT).alias(f"__p{i}_upd"),
            F.col(RECORD_VALID_FROM).alias(f"__p{i}_vf"),
            F.col(RECORD_VALID_TO).alias(f"__p{i}_vt"),
            F.col(RECORD_IS_CURRENT).alias(f"__p{i}_cur"),
        )
        cond = (F.col(f"__fk{i}") == F.col(f"__pk{i}")) & overlap_condition(
            F.col("__c_vf"), F.col("__c_vt"), F.col(f"__p{i}_vf"), F.col(f"__p{i}_vt")
        )
        b = b.join(p, cond, "left").drop(f"__pk{i}")
        inherited.extend(ppits)

    def over(prefix: str, suffix: str) -> list:
        return [F.col(f"__c_{suffix}")] + [F.col(f"__p{i}_{suffix}") for i in range(len(parents))]

    def pick(fn, suffix):
        cols = over("", suffix)
        return cols[0] if len(cols) == 1 else fn(*cols)

    out = b.select(
        F.lit(entity_name).alias(PERIPHERAL),
        F.col(own_pit),
        F.col(own_hook),
        *[F.col(c) for c in inherited],
        pick(F.greatest, "upd").alias(RECORD_UPDATED_AT),
        pick(F.greatest, "vf").alias(RECORD_VALID_FROM),
        pick(F.least, "vt").alias(RECORD_VALID_TO),
        pick(F.least, "cur").alias(RECORD_IS_CURRENT),
    )
    if drop_empty:
        out = out.where(F.col(RECORD_VALID_FROM) < F.col(RECORD_VALID_TO))
    return out


def star_join(bridge_df: DataFrame, peripherals: Mapping[str, DataFrame]) -> DataFrame:
    """Left joins from a bridge to peripherals on their PIT hooks."""
    out = bridge_df
    for pit, per in peripherals.items():
        out = out.join(per, pit, "left")
    return out
