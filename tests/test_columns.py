import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitstar.functions.columns import (
    composite_hook,
    double_text,
    hook,
    iso_timestamp,
    load_timestamp,
    pit_hook,
    snake_case,
    snake_case_text,
)


def test_hooks_and_pit(spark):
    df = spark.createDataFrame([(1, 7), (None, 7)], "order_id bigint, product_id bigint")
    o = hook("shop.order.id", "order_id", LongType())
    p = hook("shop.product.id", "product_id", LongType())
    rows = df.select(
        o.alias("o"),
        composite_hook([o, p]).alias("c"),
        pit_hook(composite_hook([o, p]), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("pit"),
    ).collect()
    assert rows[0]["o"] == "shop.order.id|1"
    assert rows[1]["o"] == "shop.order.id|"
    assert rows[0]["c"] == "shop.order.id|1~shop.product.id|7"
    assert rows[0]["pit"] == "shop.order.id|1~shop.product.id|7~epoch__valid_from|1970-01-01 00:00:00.000000"


def test_load_timestamp_keeps_microseconds(spark):
    row = spark.createDataFrame([("1772433601.920796",)], "l string").select(load_timestamp("l").alias("t")).first()
    assert row["t"] == dt.datetime(2026, 3, 2, 6, 40, 1, 920796)


def test_iso_timestamp_converts_zones(spark):
    df = spark.createDataFrame([("2024-05-01T13:02:11Z",), ("2024-05-01T15:02:11+02:00",), ("2024-05-01",), ("not a date",), (None,)], "s string")
    got = [r["t"] for r in df.select(iso_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 5, 1, 13, 2, 11), dt.datetime(2024, 5, 1, 13, 2, 11), dt.datetime(2024, 5, 1), None, None]


def test_iso_timestamp_takes_any_precision(spark):
    texts = ["2024-05-01T13:02Z", "2024-05-01T13:02:11.1234567Z", "2024-05-01T13:02:11.5+01:00", "2024-05-01T13:02", "2024-05-01T13:02:11.123456789"]
    got = [r["t"] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(iso_timestamp("s").alias("t")).collect()]
    day = dt.datetime(2024, 5, 1)
    assert got == [day.replace(hour=h, minute=2, second=s, microsecond=m) for h, s, m in [(13, 0, 0), (13, 11, 123456), (12, 11, 500000), (13, 0, 0), (13, 11, 123456)]]


def test_double_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(24.01,), (4.0,), (1e7,), (12345678.5,), (0.00012,), (0.0,)], "x double")
    got = [r["t"] for r in df.select(double_text("x").alias("t")).collect()]
    assert got == ["24.01", "4.0", "10000000.0", "12345678.5", "0.00012", "0.0"]


def test_snake_case(spark):
    names = ["CategoryId", "OrderID", "ShipVia", "Address2Line", "already_snake"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["s"] for r in df.select(snake_case("n").alias("s")).collect()]
    assert got == ["category_id", "order_id", "ship_via", "address2_line", "already_snake"]
    assert [snake_case_text(n) for n in names] == got
