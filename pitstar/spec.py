"""Entity spec: the whole configuration of a warehouse.

An entity names a resource, its key columns, its hooks (namespaced business
keys), optional composite hooks and its events.  A hook is a foreign key
exactly when a hook of the same name is the primary hook of another entity;
that rule alone gives the parent graph, so no edge is declared twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter
from typing import Any

RECORD_UPDATED_AT = "_record__updated_at"
RECORD_VALID_FROM = "_record__valid_from"
RECORD_VALID_TO = "_record__valid_to"
RECORD_IS_CURRENT = "_record__is_current"
RECORD_VERSION = "_record__version"
RECORD_HASH = "_record__hash"
RECORD_LOADED_AT = "_record__loaded_at"
LOAD_ID = "_load_id"
ROW_ID = "_row_id"
SYSTEM_COLUMNS = (LOAD_ID, ROW_ID)
RECORD_COLUMNS = (RECORD_UPDATED_AT, RECORD_VALID_FROM, RECORD_VALID_TO, RECORD_IS_CURRENT)


class SpecError(ValueError):
    """The spec cannot produce a warehouse."""


@dataclass(frozen=True)
class Hook:
    name: str
    keyset: str
    expression: str
    primary: bool = False


@dataclass(frozen=True)
class CompositeHook:
    name: str
    hooks: tuple[str, ...]
    primary: bool = False


@dataclass(frozen=True)
class Event:
    """A business time: ``expression`` read from ``source``'s frame, joined on ``join_on``."""

    name: str
    expression: str
    source: str | None = None
    join_on: str | None = None


@dataclass(frozen=True)
class Entity:
    name: str
    key: tuple[str, ...]
    hooks: tuple[Hook, ...]
    composite_hooks: tuple[CompositeHook, ...] = ()
    events: tuple[Event, ...] = ()

    @property
    def primary_hook(self) -> str:
        names = [h.name for h in self.hooks if h.primary] + [c.name for c in self.composite_hooks if c.primary]
        if len(names) != 1:
            raise SpecError(f"entity {self.name!r} needs exactly one primary hook, has {len(names)}")
        return names[0]

    @property
    def pit_hook(self) -> str:
        return "_pit" + self.primary_hook

    @staticmethod
    def from_dict(d: dict[str, Any]) -> Entity:
        return Entity(
            name=d["name"],
            key=tuple(d["key"]),
            hooks=tuple(Hook(**h) for h in d.get("hooks", ())),
            composite_hooks=tuple(
                CompositeHook(name=c["name"], hooks=tuple(c["hooks"]), primary=c.get("primary", False))
                for c in d.get("composite_hooks", ())
            ),
            events=tuple(Event(**e) for e in d.get("events", ())),
        )


@dataclass(frozen=True)
class Spec:
    entities: tuple[Entity, ...]
    _by_name: dict[str, Entity] = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        for e in self.entities:
            if not isinstance(e.name, str) or not e.name:
                raise SpecError("entity names must be non-empty strings")
            if e.name in self._by_name:
                raise SpecError(f"entity {e.name!r} declared twice")
            self._by_name[e.name] = e

    def __getitem__(self, name: str) -> Entity:
        return self._by_name[name]

    @property
    def names(self) -> list[str]:
        return [e.name for e in self.entities]

    def owner_of(self, hook_name: str) -> str | None:
        """The entity whose primary hook has this name."""
        for e in self.entities:
            if e.primary_hook == hook_name:
                return e.name
        return None

    def parents(self, name: str) -> list[tuple[str, str]]:
        """``(foreign hook, parent entity)`` pairs in hook declaration order."""
        e = self[name]
        out = []
        for h in e.hooks:
            if h.name == e.primary_hook:
                continue
            owner = self.owner_of(h.name)
            if owner is not None and owner != name:
                out.append((h.name, owner))
        return out

    def ancestors(self, name: str) -> list[str]:
        seen: list[str] = []
        for _, p in self.parents(name):
            for a in [p, *self.ancestors(p)]:
                seen.append(a)
        return seen

    def validate(self) -> Spec:
        """Exactly one primary hook each, no cycles and no diamonds."""
        for e in self.entities:
            _ = e.primary_hook
        try:
            order = self.build_order()
        except CycleError as exc:
            raise SpecError(f"entity graph has a cycle: {exc.args[1]}") from exc
        for name in order:
            anc = self.ancestors(name)
            if len(anc) != len(set(anc)):
                dup = sorted({a for a in anc if anc.count(a) > 1})
                raise SpecError(f"entity {name!r} reaches {dup} by more than one path; declare one entity per role")
        return self

    def build_order(self) -> list[str]:
        """Parents before children."""
        ts = TopologicalSorter({e.name: [p for _, p in self.parents(e.name)] for e in self.entities})
        return list(ts.static_order())

    def descendants(self, name: str) -> list[str]:
        return [e.name for e in self.entities if name in self.ancestors(e.name)]

    @staticmethod
    def from_dicts(items: list[dict[str, Any]]) -> Spec:
        return Spec(tuple(Entity.from_dict(d) for d in items))
