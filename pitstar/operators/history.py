"""Slowly changing history (type 2) from raw versions.

All history columns come from one window per business key ordered by load
time, so the job needs one exchange and one sort: ``lead``/``lag`` give the
neighbours, and the version number is ``count - row_number + 1`` over the same
ordering rather than a second, descending sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstar.functions.columns import end_of_time, epoch, ntz_literal
from pitstar.spec import (
    RECORD_HASH,
    RECORD_IS_CURRENT,
    RECORD_LOADED_AT,
    RECORD_UPDATED_AT,
    RECORD_VALID_FROM,
    RECORD_VALID_TO,
    RECORD_VERSION,
)

HISTORY_COLUMNS = (RECORD_UPDATED_AT, RECORD_VALID_FROM, RECORD_VALID_TO, RECORD_VERSION, RECORD_IS_CURRENT)


def _ordered(key: Sequence[str]) -> Window:
    # Versions sharing a load time are ordered by hash, so reruns agree.
    return Window.partitionBy(*key).orderBy(F.col(RECORD_LOADED_AT), F.col(RECORD_HASH))


def scd2_history(raw: DataFrame, key: Sequence[str], valid_from: str = "previous_load") -> DataFrame:
    """The five history columns for every version of every key.

    ``valid_from="previous_load"`` starts a version at its predecessor's load
    time, so consecutive versions overlap; ``"own_load"`` starts it at its own
    load time and gives disjoint intervals.  The first version starts in 1970
    either way.  Keys missing from later snapshots stay current.
    """
    w = _ordered(key)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nxt = F.lead(RECORD_LOADED_AT).over(w)
    prev = F.lag(RECORD_LOADED_AT).over(w)
    rn = F.row_number().over(w)
    if valid_from == "previous_load":
        start: Column = F.coalesce(prev, epoch())
    elif valid_from == "own_load":
        start = F.when(rn == 1, epoch()).otherwise(F.col(RECORD_LOADED_AT))
    else:
        raise ValueError(f"unknown valid_from mode {valid_from!r}")
    return raw.select(
        *raw.columns,
        F.coalesce(nxt, F.col(RECORD_LOADED_AT)).alias(RECORD_UPDATED_AT),
        start.alias(RECORD_VALID_FROM),
        F.coalesce(nxt, end_of_time()).alias(RECORD_VALID_TO),
        (F.count(F.lit(1)).over(whole) - rn + 1).cast("long").alias(RECORD_VERSION),
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).alias(RECORD_IS_CURRENT),
    )


def current_rows(df: DataFrame) -> DataFrame:
    """Rows of current versions (``_record__is_current = 1``)."""
    return df.where(F.col(RECORD_IS_CURRENT) == 1)


def rows_as_of(history: DataFrame, ts) -> DataFrame:
    """Rows valid at ``ts``: ``valid_from <= ts < valid_to``."""
    t = ntz_literal(ts)
    return history.where((F.col(RECORD_VALID_FROM) <= t) & (F.col(RECORD_VALID_TO) > t))


def time_slice(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``col`` in ``[start, end]``, both ends inclusive."""
    return df.where(F.col(col).between(ntz_literal(start), ntz_literal(end)))


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def changed_keys(raw: DataFrame, key: Sequence[str], start, end) -> DataFrame:
    """Distinct keys with a version loaded in ``[start, end]``."""
    return time_slice(raw, RECORD_LOADED_AT, start, end).select(*key).distinct()


def changed_history(raw: DataFrame, key: Sequence[str], start, end) -> DataFrame:
    """Every version of each key that changed in the window (semi join)."""
    keys = changed_keys(raw, key, start, end)
    return raw.join(keys, _null_safe_on(raw, keys, key), "left_semi")


def _mark_positions(raw: DataFrame, key: Sequence[str], start, end) -> DataFrame:
    s = ntz_literal(start)
    e = ntz_literal(end)
    w = _ordered(key)
    t = F.col(RECORD_LOADED_AT)
    nxt = F.lead(RECORD_LOADED_AT).over(w)
    prev = F.lag(RECORD_LOADED_AT).over(w)
    position = (
        F.when(t.between(s, e), F.lit("inside"))
        .when((t < s) & (nxt.isNull() | (nxt >= s)), F.lit("before"))
        .when((t > e) & (prev.isNull() | (prev <= e)), F.lit("after"))
    )
    return raw.select(*raw.columns, position.alias("position")).where(F.col("position").isNotNull())


def last_before(raw: DataFrame, key: Sequence[str], ts) -> DataFrame:
    """Latest version per key loaded strictly before ``ts``."""
    t = ntz_literal(ts)
    w = Window.partitionBy(*key).orderBy(F.col(RECORD_LOADED_AT).desc(), F.col(RECORD_HASH).desc())
    return raw.where(F.col(RECORD_LOADED_AT) < t).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_after(raw: DataFrame, key: Sequence[str], ts) -> DataFrame:
    """Earliest version per key loaded strictly after ``ts``."""
    t = ntz_literal(ts)
    w = _ordered(key)
    return raw.where(F.col(RECORD_LOADED_AT) > t).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def window_context(raw: DataFrame, key: Sequence[str], start, end) -> DataFrame:
    """For keys changed in the window: the version just before it, those
    inside it and the one just after, tagged by ``position``.

    One window pass over the changed keys' versions marks all three, instead
    of a union of three separately sorted slices.
    """
    return _mark_positions(changed_history(raw, key, start, end), key, start, end)


def scd2_increment(raw: DataFrame, key: Sequence[str], start, end, context: str = "full") -> DataFrame:
    """History rows to upsert after one window of loads.

    ``"full"`` recomputes every version of each changed key, so the rows equal
    a full rebuild's.  ``"neighbours"`` runs the history rules on the window
    slice alone and keeps rows updated in the window: the older row loses its
    own predecessor, so its ``valid_from`` falls back to 1970.
    """
    if context == "full":
        return scd2_history(changed_history(raw, key, start, end), key)
    if context == "neighbours":
        sliced = window_context(raw, key, start, end).drop("position")
        return time_slice(scd2_history(sliced, key), RECORD_UPDATED_AT, start, end)
    raise ValueError(f"unknown context {context!r}")
