"""Jobs over the star schema: frames, peripherals, bridges, event bridges,
the unified bridge and the calendar, plus lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstar.functions.columns import hour_part_of_day, line_revenue
from pitstar.operators.bridge import PERIPHERAL, pit_columns
from pitstar.operators.dimensions import calendar_join, date_dimension, fiscal_calendar, time_dimension
from pitstar.operators.history import current_rows
from pitstar.operators.value import customer_activity, lifetime_value, order_revenue, valued_lines
from pitstar.plans.warehouse import Warehouse, open_warehouse, union_all
from pitstar.spec import RECORD_IS_CURRENT, RECORD_VALID_FROM, RECORD_VALID_TO, RECORD_VERSION

LINES = "order_details"


def hook_frames(spark: SparkSession, folder: str) -> DataFrame:
    """PIT and primary hook of every history row of every entity."""
    wh = open_warehouse(spark, folder)
    parts = []
    for n in wh.spec.names:
        e = wh.spec[n]
        f = wh.frame(n)
        parts.append(
            f.select(
                F.lit(n).alias("entity"),
                F.col("_record__hash").alias("record_hash"),
                F.col(e.pit_hook).alias("pit_hook"),
                F.col(e.primary_hook).alias("primary_hook"),
                F.col(RECORD_VALID_FROM).alias("valid_from"),
                F.col(RECORD_VALID_TO).alias("valid_to"),
                F.col(RECORD_IS_CURRENT).alias("is_current"),
            )
        )
    return union_all(parts)


def customer_peripheral(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer version keyed by its PIT hook, other columns suffixed."""
    return open_warehouse(spark, folder).peripheral("customers")


def order_line_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line versions linked to overlapping order and product ancestry."""
    return open_warehouse(spark, folder).bridge(LINES)


def bridge_empty_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity bridge: rows, rows with an empty interval, current rows."""
    wh = open_warehouse(spark, folder)
    parts = []
    for n in wh.spec.names:
        b = wh.bridge(n)
        parts.append(
            b.agg(
                F.count(F.lit(1)).alias("bridge_rows"),
                F.count(F.when(F.col(RECORD_VALID_FROM) >= F.col(RECORD_VALID_TO), 1)).alias("empty_rows"),
                F.count(F.when(F.col(RECORD_IS_CURRENT) == 1, 1)).alias("current_rows"),
            ).select(F.lit(n).alias(PERIPHERAL), "*")
        )
    return union_all(parts)


def orphan_bridge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity bridge and inherited PIT column: rows without a matching parent."""
    wh = open_warehouse(spark, folder)
    parts = []
    for n in wh.spec.names:
        b = wh.bridge(n)
        own = wh.spec[n].pit_hook
        inherited = [c for c in pit_columns(b) if c != own]
        if not inherited:
            continue
        aggs = []
        for c in inherited:
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{len(aggs)}"))
            aggs.append(F.count(F.when(F.col(c).isNull() & (F.col(RECORD_IS_CURRENT) == 1), 1)).alias(f"n{len(aggs)}"))
        wide = b.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"n{2 * i}").alias("a"), F.col(f"n{2 * i + 1}").alias("b")) for i, c in enumerate(inherited)])
        parts.append(
            wide.select(F.explode(pairs).alias("p")).select(
                F.lit(n).alias(PERIPHERAL),
                F.col("p.c").alias("pit_column"),
                F.col("p.a").alias("null_rows"),
                F.col("p.b").alias("null_current_rows"),
            )
        )
    return union_all(parts)


def order_event_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """One row per business event of each order version's bridge row."""
    return open_warehouse(spark, folder).event_bridge("orders")


def unified_bridge_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity's event rows stacked: the fact backbone, all versions."""
    return open_warehouse(spark, folder).unified_bridge()


def unified_bridge_as_is(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows whose bridge row is current."""
    return current_rows(open_warehouse(spark, folder).unified_bridge())


def pit_hook_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """PIT hooks shared by several frame rows of one entity."""
    wh = open_warehouse(spark, folder)
    parts = []
    for n in wh.spec.names:
        pit = wh.spec[n].pit_hook
        f = wh.frame(n)
        parts.append(
            f.groupBy(F.col(pit).alias("pit_hook"))
            .agg(F.count(F.lit(1)).alias("rows"), F.array_join(F.sort_array(F.collect_list(F.col(RECORD_VERSION).cast("string"))), ",").alias("v"))
            .where(F.col("rows") > 1)
            .select(F.lit(n).alias("entity"), "pit_hook", "rows", F.col("v").alias("versions"))
        )
    return union_all(parts)


def calendar_join_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current order placements with calendar and clock attributes."""
    ub = current_rows(open_warehouse(spark, folder).unified_bridge())
    placed = ub.where((F.col(PERIPHERAL) == "orders") & (F.col("event") == "order_placed_at"))
    dates = date_dimension(spark).select("event_occurred_on", "fiscal_year", "fiscal_quarter", "day_name", "is_weekend")
    times = time_dimension(spark).select("event_occurred_at", "part_of_day", "business_hours")
    return calendar_join(placed, dates, times).select(
        "_pit_hook__order__id", "_pit_hook__customer__id", "event_occurred_on", "event_occurred_at",
        "fiscal_year", "fiscal_quarter", "day_name", "is_weekend", "part_of_day", "business_hours",
    )


def revenue_by_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of current order lines by fiscal year and quarter of the order date."""
    wh = open_warehouse(spark, folder)
    ub = current_rows(wh.unified_bridge())
    ordered = ub.where((F.col(PERIPHERAL) == LINES) & (F.col("event") == "product_ordered_at"))
    lines = wh.frame(LINES).select("_pit_hook__order__product", line_revenue().alias("revenue"))
    valued = ordered.select("_pit_hook__order__product", "_pit_hook__order__id", "event_occurred_on").join(lines, "_pit_hook__order__product", "left")
    fiscal = fiscal_calendar(valued.withColumn("date", F.col("event_occurred_on")), "date")
    return fiscal.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_pit_hook__order__id").alias("orders"),
    )


def events_by_part_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Current events by entity, event and part of the day."""
    ub = current_rows(open_warehouse(spark, folder).unified_bridge())
    hour = F.substring("event_occurred_at", 1, 2).cast("int")
    return ub.groupBy(PERIPHERAL, "event", hour_part_of_day(hour).alias("part_of_day")).agg(F.count(F.lit(1)).alias("events"))


def event_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Current events per entity, event and month, with distinct own PIT hooks."""
    wh = open_warehouse(spark, folder)
    ub = current_rows(wh.unified_bridge())
    own = None
    for n in wh.spec.names:
        branch = F.col(wh.spec[n].pit_hook)
        own = F.when(F.col(PERIPHERAL) == n, branch) if own is None else own.when(F.col(PERIPHERAL) == n, branch)
    return ub.groupBy(PERIPHERAL, "event", F.date_format("event_occurred_on", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(own).alias("distinct_pits")
    )


def _valued_lines(wh: Warehouse) -> DataFrame:
    return valued_lines(wh.bridge(LINES), wh.frame(LINES), wh.frame("orders"), wh.bridge_rows(LINES))


def order_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each order per customer, order version and bridge state."""
    wh = open_warehouse(spark, folder)
    return order_revenue(_valued_lines(wh)).select(
        "_pit_hook__customer__id", "_pit_hook__order__id", "order_date", "revenue",
        "_record__updated_at", "_record__valid_from", "_record__valid_to", "_record__is_current",
    )


def customer_activity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day, active months and largest order per customer state."""
    wh = open_warehouse(spark, folder)
    return customer_activity(order_revenue(_valued_lines(wh))).select(
        "_pit_hook__customer__id", "first_order_date", "last_order_date", "active_months", "historical_revenue",
        "_record__updated_at", "_record__valid_from", "_record__valid_to", "_record__is_current",
    )


def lifetime_value_table(wh: Warehouse) -> DataFrame:
    return lifetime_value(customer_activity(order_revenue(_valued_lines(wh))))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Largest order revenue times a multiplier set by active months."""
    return lifetime_value_table(open_warehouse(spark, folder))


def customer_lifetime_value_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value per customer over current data, with revenue summed."""
    wh = open_warehouse(spark, folder)
    orders = order_revenue(_valued_lines(wh), per_customer=True)
    return lifetime_value(customer_activity(orders, revenue="sum", per_customer=True), per_customer=True)
