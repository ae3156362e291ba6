"""Which customers will order again soon, learned from what earlier ones did."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.sources.sinks import shared_folder

HABITS = ["log_orders", "log_recent", "log_days_since", "log_days_known", "log_pace"]


def order_habits(orders: DataFrame, days: list[date], ahead: int) -> DataFrame:
    """Each customer's orders up to each of the ``days``, and whether another follows within ``ahead`` days.

    One pass over ``orders (customer_id, order_day)`` sums up all days; no column
    but ``ordered_again`` depends on orders after ``as_of``.
    """
    as_of = F.explode(F.array(*[F.lit(d) for d in days]))
    dated = orders.where("customer_id is not null and order_day is not null").groupBy("customer_id", "order_day").agg(F.count(F.lit(1)).alias("n")).withColumn("as_of", as_of)
    past, age = F.col("order_day") <= F.col("as_of"), F.date_diff("as_of", "order_day")
    habits = dated.where(age >= -ahead).groupBy("customer_id", "as_of").agg(
        F.sum(F.when(past, F.col("n"))).alias("orders_before"),
        F.coalesce(F.sum(F.when(past & (age < ahead), F.col("n"))), F.lit(0)).alias("recent"),
        F.min(F.when(past, age)).alias("days_since"),
        F.max(F.when(past, age)).alias("days_known"),
        F.max(~past).alias("ordered_again"),
    ).where("orders_before is not null")
    return habits.select(
        "customer_id", "as_of", "orders_before", "ordered_again",
        F.log1p("orders_before").alias("log_orders"), F.log1p("recent").alias("log_recent"), F.log1p("days_since").alias("log_days_since"), F.log1p("days_known").alias("log_days_known"),
        F.log1p(F.col("orders_before") * ahead / (F.col("days_known") + ahead)).alias("log_pace"),
    )


def predict_repeat_orders(orders: DataFrame, today: date, ahead: int = 30) -> DataFrame:
    """The probability that each customer orders again within ``ahead`` days, as of ``today`` and as of ``ahead`` days before.

    The prediction of a day is learned from the customers of ``ahead`` days before
    it, whose next orders were known by then.  Where all of those did the same, or
    there were none, everyone gets their smoothed share.
    """
    shared_folder(orders.sparkSession)
    days = [today - timedelta(ahead * k) for k in range(3)]
    habits = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(order_habits(orders, days, ahead)).checkpoint()
    seen = {r.as_of: (r.again, r.n) for r in habits.groupBy("as_of").agg(F.count_if("ordered_again").alias("again"), F.count(F.lit(1)).alias("n")).collect()}
    parts = []
    for day, learned_from in zip(days, days[1:]):
        rows = habits.where(F.col("as_of") == F.lit(day))
        again, n = seen.get(learned_from, (0, 0))
        if 0 < again < n:
            known = habits.where(F.col("as_of") == F.lit(learned_from)).select("habits", F.col("ordered_again").cast("double").alias("label"))
            rows = LogisticRegression(featuresCol="habits", regParam=0.001).fit(known).transform(rows).withColumn("chance", vector_to_array("probability")[1])
        else:
            rows = rows.withColumn("chance", F.lit((again + 1) / (n + 2)))
        outcome = F.when(F.col("as_of") < F.lit(today), F.col("ordered_again"))
        parts.append(rows.select("customer_id", "as_of", "orders_before", outcome.alias("ordered_again"), F.col("chance").alias("probability")))
    return parts[0].union(parts[1])
