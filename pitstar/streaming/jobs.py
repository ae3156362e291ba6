"""Structured Streaming jobs: the batch layers kept current as files arrive.

Every job is ``readStream`` -> ``foreachBatch`` with a checkpoint.  The stored
tables are the state, and each batch body is safe to replay: appends are
anti-joined against what is stored, and derived tables are written to a
directory named after the batch id, which a re-run overwrites.  History needs
every hash ever seen (content can return), so no watermark could bound its
state; the stored tables play that part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitstar.functions.columns import iso_timestamp
from pitstar.operators.capture import business_columns, first_seen, with_record_columns
from pitstar.operators.history import scd2_history
from pitstar.plans.warehouse import key_text
from pitstar.sources.landing import read_table
from pitstar.sources.tables import PIECE, StoredTables, key_bucket
from pitstar.spec import LOAD_ID, RECORD_HASH, RECORD_LOADED_AT, ROW_ID, Spec

THIN_KEY = ["resource", "business_key"]
ARRIVED_LATE = "_record__arrived_late"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a file stream, be it one file or a folder of files."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def landing_stream(spark: SparkSession, folder: str, resource: str, max_files: int | None = None) -> DataFrame:
    """A landing table of ``folder`` read as a file stream."""
    return table_stream(spark, folder, f"landing_{resource}", max_files)


def packed_versions(snapshot: DataFrame, resource: str, key: Sequence[str]) -> DataFrame:
    """Landing rows of one resource in a resource-independent shape: the
    business columns travel as one JSON ``record``."""
    cols = business_columns(snapshot)
    hashed = with_record_columns(snapshot.select(*cols, LOAD_ID, ROW_ID), cols)
    return hashed.select(
        F.lit(resource).alias("resource"),
        key_text(hashed, key).alias("business_key"),
        RECORD_HASH,
        RECORD_LOADED_AT,
        LOAD_ID,
        ROW_ID,
        F.to_json(F.struct(*cols)).alias("record"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.parquet(path) if _exists(spark, path) else spark.createDataFrame([], like.schema)


def _latest_epoch_dir(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest ``epoch=<n>`` directory under ``root`` (a handful of names, listed on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    epochs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if before is None or n < before:
                epochs.append(n)
    return f"{root}/epoch={max(epochs)}" if epochs else None


def _start(df: DataFrame, body: Callable, checkpoint: str, trigger: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=trigger)
    return w.start()


def capture_stream(stream: DataFrame, raw_root: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Appends each batch's new versions to the raw store, partitioned by resource.

    Within a batch the earliest copy of each content wins; content already
    stored is dropped by an anti join, so replaying a load or a batch adds
    nothing.  Loads must arrive in load-time order.
    """
    spark = stream.sparkSession

    def body(batch: DataFrame, epoch: int) -> None:
        versions = first_seen(batch, by=["resource", RECORD_HASH])
        if _exists(spark, raw_root):
            stored = spark.read.parquet(raw_root).select("resource", RECORD_HASH)
            versions = versions.join(stored, ["resource", RECORD_HASH], "left_anti")
        versions.write.mode("append").partitionBy("resource").parquet(raw_root)

    return _start(stream, body, checkpoint, trigger)


HISTORY = "history"
VERSION_COLUMNS = [*THIN_KEY, RECORD_HASH, RECORD_LOADED_AT]


def slotted_history(versions: DataFrame) -> DataFrame:
    """History of ``versions``, with ``_record__arrived_late`` for those that came in a later delivery than a newer version of their key."""
    earlier = Window.partitionBy(*THIN_KEY).orderBy("delivery").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.max(RECORD_LOADED_AT).over(earlier)
    late = F.coalesce(newest > F.col(RECORD_LOADED_AT), F.lit(False))
    return scd2_history(versions.withColumn(ARRIVED_LATE, late), THIN_KEY)


def history_stream(raw_stream: DataFrame, history_root: str, checkpoint: str, delivery: int = 1, trigger: str = "availableNow", buckets: int = 8) -> StreamingQuery:
    """Keeps SCD2 history current as raw versions arrive, in any order.

    The stored history is the state.  It lies in buckets by key, and a batch reads
    and rewrites only those that its keys fall into: a late version is slotted
    between its neighbours, and its key renumbered.  Versions that are stored
    already are dropped, so a batch that is run again after a stop, or delivered
    again, changes nothing.  ``delivery`` numbers the runs of the stream.
    """
    spark = raw_stream.sparkSession

    def body(batch: DataFrame, epoch: int) -> None:
        tables = StoredTables(spark, history_root)
        new = batch.groupBy(*THIN_KEY, RECORD_HASH).agg(F.min(RECORD_LOADED_AT).alias(RECORD_LOADED_AT)).withColumn("delivery", F.lit(delivery)).persist()
        touched = [r[0] for r in new.select(key_bucket(THIN_KEY, buckets)).distinct().collect()]
        if touched:
            versions = new
            if HISTORY in tables:
                stored = tables.read(HISTORY, touched).select(*VERSION_COLUMNS, "delivery")
                versions = stored.unionByName(new.join(stored.select("resource", RECORD_HASH), ["resource", RECORD_HASH], "left_anti"))
            tables.replace(HISTORY, "das", slotted_history(versions).withColumn(PIECE, key_bucket(THIN_KEY, buckets)), touched)
            tables.publish()
        new.unpersist()

    return _start(raw_stream, body, checkpoint, trigger)


def latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    d = _latest_epoch_dir(spark, root)
    return spark.read.parquet(d) if d else None


# Quarantine reasons, first match wins.
QUARANTINE_REASONS = ("duplicate_key", "unknown_product", "null_unit_price", "null_quantity", "no_discount")


def order_line_reasons(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its first failing check, or null when it passes.

    A duplicate is an ``(order_id, product_id)`` on several rows of one load,
    so a load must arrive within one batch.
    """
    from pyspark.sql import Window

    dup = F.count(F.lit(1)).over(Window.partitionBy(LOAD_ID, "order_id", "product_id")) > 1
    known = products.select("product_id").distinct().withColumn("__known", F.lit(True))
    checked = lines.join(known, "product_id", "left")
    reason = (
        F.when(dup, F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("__known").isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(F.col("unit_price").isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when(F.col("quantity").isNull(), F.lit(QUARANTINE_REASONS[3]))
        .when(F.col("discount").isNull() & F.col("discount__v_double").isNull(), F.lit(QUARANTINE_REASONS[4]))
    )
    return checked.select(*lines.columns, reason.alias("reason"))


def validation_stream(lines: DataFrame, products: DataFrame, out_root: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Splits streamed order lines into ``quarantine`` and ``validated`` tables."""

    def body(batch: DataFrame, epoch: int) -> None:
        marked = order_line_reasons(batch, products)
        marked.where(F.col("reason").isNotNull()).select(ROW_ID, LOAD_ID, "order_id", "product_id", "reason").write.mode("overwrite").parquet(
            f"{out_root}/quarantine/epoch={epoch}"
        )
        marked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_root}/validated/epoch={epoch}")

    return _start(lines, body, checkpoint, trigger)


def order_day_stream(orders: DataFrame, state_root: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Per-batch row counts by order day and the distinct (day, order) pairs seen so far."""
    spark = orders.sparkSession

    def body(batch: DataFrame, epoch: int) -> None:
        day = iso_timestamp("order_date").cast("date").alias("order_day")
        rows = batch.select(day, "order_id")
        rows.groupBy("order_day").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{state_root}/rows/epoch={epoch}")
        pairs = rows.distinct()
        path = f"{state_root}/pairs"
        if _exists(spark, path):
            stored = spark.read.parquet(path)
            pairs = pairs.join(stored, [pairs.order_day.eqNullSafe(stored.order_day) & (pairs.order_id == stored.order_id)], "left_anti")
        pairs.write.mode("append").parquet(path)

    return _start(orders, body, checkpoint, trigger)


def order_day_counts(spark: SparkSession, state_root: str) -> DataFrame:
    rows = spark.read.parquet(f"{state_root}/rows").groupBy("order_day").agg(F.sum("rows").cast("long").alias("rows"))
    orders = spark.read.parquet(f"{state_root}/pairs").groupBy("order_day").agg(F.count(F.lit(1)).alias("orders"))
    return rows.join(orders, rows.order_day.eqNullSafe(orders.order_day), "left").select(rows.order_day, F.coalesce("orders", F.lit(0)).alias("orders"), "rows")


def pages_stream(pages: DataFrame, state_root: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Stores every fetch once (by page id) and keeps the landed records of each
    url from its latest usable fetch, replacing earlier ones by url."""
    from pyspark.sql import Window

    from pitstar.sources.pages import page_records, parsed_pages

    spark = pages.sparkSession

    def body(batch: DataFrame, epoch: int) -> None:
        fetches = f"{state_root}/fetches"
        new = batch
        if _exists(spark, fetches):
            new = batch.join(spark.read.parquet(fetches).select("page_id"), "page_id", "left_anti")
        new.write.mode("append").parquet(fetches)
        w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
        latest = parsed_pages(batch).where("usable").withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
        recs = page_records(latest)
        prev_dir = _latest_epoch_dir(spark, f"{state_root}/landed", before=epoch)
        if prev_dir:
            prev = spark.read.parquet(prev_dir)
            # A newer fetch replaces the page's records even if it holds none.
            newer = latest.select("url", F.col("fetched_at").alias("__t"))
            keep_old = prev.join(newer, "url", "left").where(F.col("__t").isNull() | (F.col("__t") < F.col("fetched_at"))).drop("__t")
            stale = keep_old.select("url").distinct()
            recs = keep_old.unionByName(recs.join(stale, "url", "left_anti"))
        recs.write.mode("overwrite").parquet(f"{state_root}/landed/epoch={epoch}")

    return _start(pages, body, checkpoint, trigger)


def unpack_raw(raw: DataFrame, resource: str, schema) -> DataFrame:
    """Raw versions of one resource with its business columns unpacked."""
    cols = [f for f in schema.fields if f.name not in (LOAD_ID, ROW_ID)]
    from pyspark.sql.types import StructType

    s = StructType(cols)
    r = raw.where(F.col("resource") == resource)
    return r.select(F.from_json("record", s).alias("__r"), LOAD_ID, ROW_ID, RECORD_HASH, RECORD_LOADED_AT).select(
        *[F.col(f"__r.{f.name}").alias(f.name) for f in cols], LOAD_ID, ROW_ID, RECORD_HASH, RECORD_LOADED_AT
    )


def lifetime_value_stream(stream: DataFrame, spec: Spec, schemas: dict, raw_root: str, out_root: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Captures each batch into the raw store, then rebuilds history, bridges
    and lifetime value from the stored versions into ``epoch=<batch id>``."""
    from pitstar.plans.warehouse import Warehouse
    from pitstar.plans.star_jobs import lifetime_value_table

    spark = stream.sparkSession

    class StoredRaw(Warehouse):
        def raw(self, name: str) -> DataFrame:
            return self._memo("raw", name, lambda: unpack_raw(spark.read.parquet(raw_root), name, schemas[name]))

    def body(batch: DataFrame, epoch: int) -> None:
        versions = first_seen(batch, by=["resource", RECORD_HASH])
        if _exists(spark, raw_root):
            versions = versions.join(spark.read.parquet(raw_root).select("resource", RECORD_HASH), ["resource", RECORD_HASH], "left_anti")
        versions.write.mode("append").partitionBy("resource").parquet(raw_root)
        wh = StoredRaw(spec, {})
        for n in schemas:
            wh.history(n).write.mode("overwrite").parquet(f"{out_root}/history__{n}/epoch={epoch}")
        lifetime_value_table(wh).write.mode("overwrite").parquet(f"{out_root}/clv/epoch={epoch}")

    return _start(stream, body, checkpoint, trigger)


