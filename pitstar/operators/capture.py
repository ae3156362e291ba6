"""Change capture: stacked snapshots -> append-only raw versions.

A version is a distinct tuple of business columns, identified by its content
hash.  Its load time is the earliest load it occurs in.  The grouping runs as a
partial (map-side) aggregate first, so unchanged copies of a record across many
loads collapse before the shuffle; a hot group of copies never reaches one task
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from pitstar.functions.columns import load_timestamp, record_hash
from pitstar.spec import LOAD_ID, RECORD_HASH, RECORD_LOADED_AT, ROW_ID, SYSTEM_COLUMNS


def business_columns(df: DataFrame, exclude: Sequence[str] = SYSTEM_COLUMNS) -> list[str]:
    """Every column but the system ones, in table order (the hash order)."""
    return [c for c in df.columns if c not in exclude and not c.startswith("_record__")]


def cast_to_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """The contract's columns in order, each cast to its type; a missing column is null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in contract.fields
        ]
    )


def with_record_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Adds ``_record__hash`` over the business columns and ``_record__loaded_at``."""
    cols = list(columns) if columns is not None else business_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn(RECORD_HASH, record_hash([(c, types[c]) for c in cols])).withColumn(
        RECORD_LOADED_AT, load_timestamp(LOAD_ID)
    )


def first_seen(df: DataFrame, by: Sequence[str] = (RECORD_HASH,)) -> DataFrame:
    """Earliest-loaded row per hash (ties: smallest row id).

    Written as ``row_number() == 1``, which Spark plans with a partial
    group limit before the exchange: each map task keeps one row per hash, so
    copies of unchanged records across loads never reach the shuffle.  Columns
    a later step does not read are pruned through the window.
    """
    w = Window.partitionBy(*by).orderBy(F.col(RECORD_LOADED_AT), F.col(ROW_ID))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def new_records(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows whose hash is not stored yet.  Content seen before, even after a
    change (A, B, A), adds nothing."""
    return batch.join(raw.select(RECORD_HASH), RECORD_HASH, "left_anti")


def _hash_tells_key(df: DataFrame, columns: Sequence[str], key: Sequence[str]) -> bool:
    """Whether rows with equal hashes surely have equal keys: whole numbers that
    lead the hashed text can't run into what follows them."""
    return bool(key) and list(columns[: len(key)]) == list(key) and all(isinstance(df.schema[k].dataType, IntegralType) for k in key)


def capture_changes(snapshot: DataFrame, raw: DataFrame | None = None, columns: Sequence[str] | None = None, key: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows -> new raw versions: business columns, load id, row id,
    ``_record__hash`` and ``_record__loaded_at``.

    With a ``key`` of whole numbers, the rows are shuffled by key before they are
    hashed.  The history of the versions needs no further shuffle then, and all
    plans that start from this snapshot share the one.
    """
    cols = list(columns) if columns is not None else business_columns(snapshot)
    rows, same = snapshot.select(*cols, LOAD_ID, ROW_ID), [RECORD_HASH]
    if _hash_tells_key(rows, cols, key):
        rows, same = rows.repartition(*key), [*key, RECORD_HASH]
    versions = first_seen(with_record_columns(rows, cols), same)
    return versions if raw is None else new_records(versions, raw)


def stamp_load(df: DataFrame, load_id: str, identity: Sequence[str]) -> DataFrame:
    """Adds a non-null load id and a 14-character row id.

    The row id is derived from the load id and the columns that identify the
    row, so a retried task writes the same ids.
    """
    basis = F.concat_ws("\u0001", F.lit(load_id), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in identity])
    return df.withColumn(LOAD_ID, F.lit(load_id)).withColumn(ROW_ID, F.substring(F.sha2(basis, 256), 1, 14))
