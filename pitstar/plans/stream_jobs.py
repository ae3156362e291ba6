"""Streaming jobs run to completion over a folder of landing tables.

Each function starts its stream with ``availableNow`` (process what is there,
then stop) and a fresh checkpoint, waits for it, and reads the stored state
back.  In production the same streams run on a five-minute trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.plans.page_jobs import land_pages
from pitstar.plans.shop import shop_spec
from pitstar.plans.warehouse import union_all
from pitstar.sources.landing import read_landing
from pitstar.sources.sinks import fresh_location
from pitstar.sources.tables import StoredTables
from pitstar.spec import LOAD_ID, RECORD_HASH, RECORD_LOADED_AT
from pitstar.streaming.jobs import (
    ARRIVED_LATE,
    HISTORY,
    VERSION_COLUMNS,
    capture_stream,
    history_stream,
    landing_stream,
    latest_table,
    lifetime_value_stream,
    order_day_counts,
    order_day_stream,
    packed_versions,
    pages_stream,
    table_stream,
    validation_stream,
)

LIFETIME_VALUE_RESOURCES = ["order_details", "orders", "products", "customers", "employees", "shippers", "suppliers", "categories"]


def packed_landing_stream(spark: SparkSession, folder: str, resources=None, max_files: int | None = None) -> DataFrame:
    spec = shop_spec()
    names = resources or spec.names
    return union_all([packed_versions(landing_stream(spark, folder, n, max_files), n, spec[n].key) for n in names])


def run_capture_stream(spark: SparkSession, folder: str, raw_root: str, max_files: int | None = None) -> None:
    q = capture_stream(packed_landing_stream(spark, folder, max_files=max_files), raw_root, fresh_location(spark, "capture-checkpoint"))
    q.awaitTermination()


def stream_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Raw versions captured by the stream: equal to a batch capture."""
    raw_root = fresh_location(spark, "stream-raw")
    run_capture_stream(spark, folder, raw_root)
    raw = spark.read.parquet(raw_root)
    return raw.select("resource", "business_key", F.col(RECORD_HASH).alias("record_hash"), F.col(RECORD_LOADED_AT).alias("loaded_at"), F.col(LOAD_ID).alias("load_id"))


def streamed_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that a stream keeps under ``root``."""
    return StoredTables(spark, root).read(HISTORY).select(
        "resource", "business_key", F.col(RECORD_HASH).alias("record_hash"), F.col(RECORD_LOADED_AT).alias("loaded_at"),
        F.col("_record__updated_at").alias("updated_at"), F.col("_record__valid_from").alias("valid_from"),
        F.col("_record__valid_to").alias("valid_to"), F.col("_record__version").alias("version"), F.col("_record__is_current").alias("is_current"),
        F.col(ARRIVED_LATE).alias("arrived_late"),
    )


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """History kept current by a stream over the raw store."""
    raw_root = fresh_location(spark, "stream-raw")
    run_capture_stream(spark, folder, raw_root)
    schema = spark.read.parquet(raw_root).schema
    root = fresh_location(spark, "stream-history")
    history_stream(spark.readStream.schema(schema).parquet(raw_root), root, fresh_location(spark, "history-checkpoint")).awaitTermination()
    return streamed_history(spark, root).drop("arrived_late")


def history_of_deliveries(spark: SparkSession, deliveries: list[DataFrame]) -> DataFrame:
    """History of raw versions that come in several deliveries; the stream stops after each and resumes from its checkpoint."""
    source, root, checkpoint = (fresh_location(spark, f"late-{name}") for name in ("versions", "history", "checkpoint"))
    for number, versions in enumerate(deliveries, 1):
        versions.select(*VERSION_COLUMNS).write.mode("append").parquet(source)
        history_stream(spark.readStream.schema(spark.read.parquet(source).schema).parquet(source), root, checkpoint, number).awaitTermination()
    return streamed_history(spark, root)


def stream_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined order lines, with the first failing check of each."""
    out = fresh_location(spark, "validation")
    products = read_landing(spark, folder, "products")
    validation_stream(landing_stream(spark, folder, "order_details"), products, out, fresh_location(spark, "validation-checkpoint")).awaitTermination()
    return spark.read.parquet(f"{out}/quarantine").select("_row_id", "_load_id", "order_id", "product_id", "reason")


def stream_order_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and rows per order day, counted as order snapshots stream in."""
    state = fresh_location(spark, "order-days")
    order_day_stream(landing_stream(spark, folder, "orders"), state, fresh_location(spark, "order-days-checkpoint")).awaitTermination()
    return order_day_counts(spark, state)


def stream_ingest_pages(spark: SparkSession, folder: str, load_id: str = "1776000000.0") -> DataFrame:
    """Pages landed as fetches stream in; the per-resource summary of the landed load."""
    state = fresh_location(spark, "pages-state")
    pages_stream(table_stream(spark, folder, "api_pages"), state, fresh_location(spark, "pages-checkpoint")).awaitTermination()
    _, summary = land_pages(spark, spark.read.parquet(f"{state}/fetches"), folder, load_id)
    return summary


def stream_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value kept current from streamed landing loads."""
    spec = shop_spec()
    schemas = {n: read_landing(spark, folder, n).schema for n in LIFETIME_VALUE_RESOURCES}
    stream = packed_landing_stream(spark, folder, LIFETIME_VALUE_RESOURCES)
    raw_root, out = fresh_location(spark, "clv-raw"), fresh_location(spark, "clv-stream")
    lifetime_value_stream(stream, spec, schemas, raw_root, out, fresh_location(spark, "clv-checkpoint")).awaitTermination()
    return latest_table(spark, f"{out}/clv")
