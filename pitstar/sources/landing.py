"""Landing tables: one stacked Parquet table of full snapshots per resource.

Each ``landing_<resource>`` table holds one full copy of the resource per load,
tagged by ``_load_id`` (epoch seconds as text) and a unique ``_row_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.functions.columns import load_timestamp, ntz_literal
from pitstar.spec import LOAD_ID, RECORD_LOADED_AT


def landing_path(folder: str, resource: str) -> str:
    return f"{folder.rstrip('/')}/landing_{resource}.parquet"


def read_landing(spark: SparkSession, folder: str, resource: str) -> DataFrame:
    return spark.read.parquet(landing_path(folder, resource))


def read_all_landing(spark: SparkSession, folder: str, resources: Iterable[str]) -> dict[str, DataFrame]:
    return {r: read_landing(spark, folder, r) for r in resources}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_times(landing: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(load_id, loaded_at)`` over all landing tables."""
    parts = [df.select(LOAD_ID).distinct() for df in landing.values()]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.union(p)
    return ids.distinct().select(F.col(LOAD_ID), load_timestamp(LOAD_ID).alias(RECORD_LOADED_AT))


def nth_load_times(landing: dict[str, DataFrame], *positions: int) -> list:
    """Load times at 1-based positions in time order.

    Only the distinct load times reach the driver: one value per load, a
    count bounded by the load schedule, not by the data.
    """
    times = sorted(r[0] for r in load_times(landing).select(RECORD_LOADED_AT).distinct().collect())
    return [times[p - 1] if p > 0 else times[p] for p in positions]


def until_load(df: DataFrame, last_time) -> DataFrame:
    """Landing rows of loads up to and including ``last_time``."""
    return df.where(load_timestamp(LOAD_ID) <= ntz_literal(last_time))


def loads_between(landing: dict[str, DataFrame], start, end) -> dict[str, DataFrame]:
    """Landing rows of the loads in ``[start, end]``.

    The load ids themselves are listed (one value per load), so the filter
    reaches the scan and other loads are skipped there.
    """
    ids = [r[LOAD_ID] for r in load_times(landing).where(F.col(RECORD_LOADED_AT).between(ntz_literal(start), ntz_literal(end))).collect()]
    return {name: df.where(F.col(LOAD_ID).isin(ids)) for name, df in landing.items()}


def latest_load(df: DataFrame) -> DataFrame:
    """Rows of the table's latest load (largest load id read as a number)."""
    t = load_timestamp(LOAD_ID)
    latest = df.agg(F.max(t).alias("__latest"))
    return df.join(F.broadcast(latest), t == F.col("__latest"), "left_semi")
