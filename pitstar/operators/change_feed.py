"""Changes between stacked snapshots, as a feed that keeps a copy in step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_feed(states: DataFrame, loads: DataFrame) -> DataFrame:
    """What each load inserted, updated and deleted.

    ``states (business_key, loaded_at, record_hash)`` holds the rows of every
    snapshot, ``loads (loaded_at)`` each load once.  A key that repeats within a
    load counts with its largest hash.  Each state is compared with its key's
    neighbours in time only, so no two snapshots are joined.
    """
    in_time = Window.orderBy("loaded_at")
    # One row per load, so a single window and a broadcast hold them.
    loads = loads.select("loaded_at", F.lag("loaded_at").over(in_time).alias("load_before"), F.lead("loaded_at").over(in_time).alias("load_after"))
    states = states.groupBy("business_key", "loaded_at").agg(F.max("record_hash").alias("record_hash")).join(F.broadcast(loads), "loaded_at")
    own = Window.partitionBy("business_key").orderBy("loaded_at")
    states = states.select("*", F.lag("loaded_at").over(own).alias("seen_before"), F.lag("record_hash").over(own).alias("old_hash"), F.lead("loaded_at").over(own).alias("seen_after"))

    def change(operation: str, at: str, new: Column, old: Column) -> Column:
        return F.struct(F.col(at).alias("loaded_at"), F.lit(operation).alias("operation"), new.alias("record_hash"), old.alias("previous_hash"))

    none, new, old = F.lit(None).cast("string"), F.col("record_hash"), F.col("old_hash")
    came = F.when(F.expr("seen_before is null or seen_before < load_before"), change("insert", "loaded_at", new, none)).when(new != old, change("update", "loaded_at", new, old))
    left = F.when(F.expr("load_after is not null and (seen_after is null or seen_after > load_after)"), change("delete", "load_after", none, new))
    return states.select("business_key", F.explode(F.array_compact(F.array(came, left))).alias("c")).select("business_key", "c.*")
