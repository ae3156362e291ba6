"""Intermediate tables and connected components, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.sources.sinks import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    The table replaces the plan behind it, so later steps neither repeat the
    work nor depend on an executor that may be lost.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that may be sent to every executor (about 50 MB).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else as it is, so that joins shuffle.

    ``df`` should be a stored table, which is counted from its footers.
    """
    return F.broadcast(df) if df.count() <= rows else df


def components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``edges (a, b)``: the smallest id it reaches.

    Alternates two steps until every id points at its component's smallest one:
    every id points its larger neighbours at the smallest id it sees, then its
    smaller ones.  Each step is one grouped minimum and one join, so no task
    holds a whole component and the number of steps grows with the logarithm of
    its size.  Duplicate edges, loops and an empty table are fine.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = larger.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(low, "a")
        small = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hung.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` of the distinct ``edges`` has one ``b``, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
