"""Sinks on plain Parquet.

Without a transactional table format, a job must never overwrite a path it
reads.  Results therefore go to fresh locations under the session's shared
checkpoint folder, and replacements are computed as pure DataFrames first.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.functions.columns import ntz_literal


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none (as in tests) gets a private folder.  On a
    cluster executors would each write to their own disk there, so a missing
    setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="pitstar-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path for one run's output."""
    return f"{shared_folder(spark)}/pitstar/{name}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Replaces the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_new(df: DataFrame, path: str) -> str:
    """Appends rows to an append-only store; stored rows are never restated."""
    df.write.mode("append").parquet(path)
    return path


def upsert_by_key(target: DataFrame, delta: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key has no delta row, plus every delta row.

    Keys compare null-safely.  Applying the same delta twice gives the same
    result, since the delta replaces its keys wholesale.
    """
    keys = delta.select(*key).distinct()
    cond = None
    for k in key:
        c = target[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    return target.join(keys, cond, "left_anti").unionByName(delta)


def replace_time_range(target: DataFrame, delta: DataFrame, col: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end]`` plus the delta's rows inside it."""
    s, e = ntz_literal(start), ntz_literal(end)
    inside = F.col(col).between(s, e)
    return target.where(~inside | F.col(col).isNull()).unionByName(delta.where(inside))


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = (), mode: str = "overwrite", gathered: bool = False) -> str:
    """Partitioned layout with rows sorted inside each file.

    With ``gathered``, the rows of a task already belong to one or few partition
    values (as in a union of one table per value) and stay where they are.
    Otherwise rows are shuffled by the partition columns first, so each task writes few
    directories, then sorted within the task by the partition columns and
    ``sort_by``.  Adaptive execution splits a partition value with much data over
    several tasks, each of which writes a sorted file.
    """
    parts = list(partition_by)
    out = df.hint("rebalance", *parts) if parts and not gathered else df
    out = out.sortWithinPartitions(*parts, *sort_by)
    w = out.write.mode(mode)
    if parts:
        w = w.partitionBy(*parts)
    w.parquet(path)
    return path


def rewrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> str:
    """Rewrites only the partitions present in ``df`` (dynamic overwrite).

    ``df`` must not read ``path``: materialise it elsewhere first.
    """
    parts = list(partition_by)
    (
        df.hint("rebalance", *parts)
        .sortWithinPartitions(*parts, *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    return path


def publish_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Registers each DataFrame as a temporary view; publishing again replaces it."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
