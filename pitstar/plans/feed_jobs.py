"""The change feed of every resource, stored by load for an outside copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.functions.columns import load_timestamp
from pitstar.operators.capture import business_columns, with_record_columns
from pitstar.operators.change_feed import change_feed
from pitstar.plans.incremental import in_parallel
from pitstar.plans.shop import shop_spec
from pitstar.plans.warehouse import key_text, open_warehouse, union_all
from pitstar.sources.sinks import fresh_location
from pitstar.sources.tables import PIECE, StoredTables
from pitstar.spec import LOAD_ID, RECORD_HASH, RECORD_LOADED_AT

FEED_COLUMNS = ["loaded_at", "business_key", "operation", "record_hash", "previous_hash"]


def export_change_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores what each load inserted, updated and deleted as ``changes__<resource>`` under ``root``.

    Changes are found on keys and hashes alone; inserted and updated records then
    take their business columns from the distinct versions.
    """
    wh = open_warehouse(spark, folder)
    tables = StoredTables(spark, root or fresh_location(spark, "change-feed"))

    def export(name: str) -> None:
        landed = wh.landing[name]
        rows = with_record_columns(landed)
        states = rows.select(key_text(rows, wh.spec[name].key).alias("business_key"), F.col(RECORD_LOADED_AT).alias("loaded_at"), F.col(RECORD_HASH).alias("record_hash"))
        feed = change_feed(states, landed.select(load_timestamp(LOAD_ID).alias("loaded_at")).distinct())
        versions = wh.raw(name).select(F.col(RECORD_HASH).alias("record_hash"), *business_columns(landed))
        feed = feed.join(versions, "record_hash", "left").select(*FEED_COLUMNS, *business_columns(landed))
        tables.replace(f"changes__{name}", "feed", feed.withColumn(PIECE, F.date_format("loaded_at", "yyyyMMdd-HHmmss-SSSSSS")))

    in_parallel(export, shop_spec().names)
    tables.publish()
    return union_all([tables.read(f"changes__{n}").select(F.lit(n).alias("resource"), *FEED_COLUMNS) for n in wh.spec.names])
