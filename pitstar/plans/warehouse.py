"""The whole warehouse from landing snapshots, as lazily composed DataFrames.

Raw versions, history, frames, peripherals, bridges (parents first), event
bridges and the unified bridge.  Each layer is a dict keyed by entity name;
nothing runs until a sink or an action asks for rows, so Catalyst prunes what
a query does not read and reuses exchanges shared by several layers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.functions.columns import business_key
from pitstar.operators.bridge import bridge
from pitstar.operators.capture import business_columns, capture_changes, first_seen, with_record_columns
from pitstar.operators.events import event_bridge, unified_bridge
from pitstar.operators.history import scd2_history
from pitstar.operators.hooks import hook_frame, peripheral
from pitstar.plans.shop import shop_spec
from pitstar.sources.landing import read_all_landing
from pitstar.spec import RECORD_HASH, RECORD_LOADED_AT, Spec


def key_text(df: DataFrame, key) -> "F.Column":
    types = {f.name: f.dataType for f in df.schema.fields}
    return business_key([(k, types[k]) for k in key])


@dataclass
class Warehouse:
    """Layers of one warehouse build, computed on first use."""

    spec: Spec
    landing: Mapping[str, DataFrame]
    valid_from: str = "previous_load"
    materialize: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def _stored(self, df: DataFrame) -> DataFrame:
        """With ``materialize``, frames and bridges are computed once and
        checkpointed to the shared folder, so the many plans that reuse them
        start from stored rows."""
        if not self.materialize:
            return df
        from pitstar.sources.sinks import shared_folder

        shared_folder(df.sparkSession)
        return df.checkpoint()

    def _memo(self, kind: str, name: str, make):
        k = (kind, name)
        if k not in self._cache:
            self._cache[k] = make()
        return self._cache[k]

    def raw(self, name: str) -> DataFrame:
        return self._memo("raw", name, lambda: capture_changes(self.landing[name], key=self.spec[name].key))

    def history(self, name: str) -> DataFrame:
        return self._memo("history", name, lambda: scd2_history(self.raw(name), self.spec[name].key, self.valid_from))

    def frame(self, name: str) -> DataFrame:
        return self._memo("frame", name, lambda: self._stored(hook_frame(self.history(name), self.spec[name])))

    def peripheral(self, name: str) -> DataFrame:
        return self._memo("peripheral", name, lambda: peripheral(self.frame(name), self.spec[name]))

    def bridge(self, name: str) -> DataFrame:
        def make():
            parents = {p: self.bridge(p) for _, p in self.spec.parents(name)}
            return self._stored(bridge(self.frame(name), name, self.spec, parents))

        return self._memo("bridge", name, make)

    def bridge_rows(self, name: str) -> int | None:
        """About how many rows the bridge of an entity with parents has: three for each of its landing rows, which are counted from file footers."""
        if name not in self.landing or not self.spec.parents(name):
            return None
        return self._memo("bridge_rows", name, lambda: 3 * self.landing[name].count())

    def event_bridge(self, name: str) -> DataFrame:
        def make():
            sources = {ev.source or name for ev in self.spec[name].events}
            return event_bridge(self.bridge(name), name, self.spec, {s: self.frame(s) for s in sources}, self.bridge_rows(name))

        return self._memo("event_bridge", name, make)

    def unified_bridge(self) -> DataFrame:
        return self._memo("unified", "", lambda: unified_bridge([self.event_bridge(n) for n in self.spec.build_order()]))

    def thin_raw(self) -> DataFrame:
        """Raw versions of every resource in one narrow table: ``resource``,
        ``business_key``, hash, load time, load id and row id.

        All resources share one exchange for the first-seen step and one for
        history, instead of two per resource.
        """

        def make():
            parts = []
            for n in self.spec.names:
                snap = self.landing[n]
                cols = business_columns(snap)
                hashed = with_record_columns(snap.select(*cols, "_load_id", "_row_id"), cols)
                parts.append(
                    hashed.select(
                        F.lit(n).alias("resource"),
                        key_text(hashed, self.spec[n].key).alias("business_key"),
                        RECORD_HASH,
                        RECORD_LOADED_AT,
                        "_load_id",
                        "_row_id",
                    )
                )
            return first_seen(union_all(parts), by=["resource", RECORD_HASH])

        return self._memo("thin_raw", "", make)

    def thin_history(self) -> DataFrame:
        return self._memo("thin_history", "", lambda: scd2_history(self.thin_raw(), ["resource", "business_key"], self.valid_from))

    def versions(self, name: str) -> DataFrame:
        """Thin view of raw versions: resource, business_key, record_hash, loaded_at, load_id."""
        raw = self.raw(name)
        return raw.select(
            F.lit(name).alias("resource"),
            key_text(raw, self.spec[name].key).alias("business_key"),
            F.col(RECORD_HASH).alias("record_hash"),
            F.col(RECORD_LOADED_AT).alias("loaded_at"),
            F.col("_load_id").alias("load_id"),
        )


def open_warehouse(spark: SparkSession, folder: str, valid_from: str = "previous_load", spec: Spec | None = None, materialize: bool = False) -> Warehouse:
    spec = spec or shop_spec()
    return Warehouse(spec, read_all_landing(spark, folder, spec.names), valid_from, materialize)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = ["Warehouse", "open_warehouse", "union_all", "business_columns"]
