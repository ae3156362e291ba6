"""Sales reports on random rows made up for the test, against plain loops."""

import datetime as dt
import random

import pytest
from pitstar.operators.repeat_orders import predict_repeat_orders

DAY = dt.date(2026, 1, 1)


def day(offset):
    return None if offset is None else DAY + dt.timedelta(offset)


def test_predictions_rank_regular_customers_first_and_never_look_ahead(spark):
    rng = random.Random(5)
    today = day(200)
    # Made up for the test: customer k orders every k + 3 days or so.
    orders = [(f"c{k}", day(d)) for k in range(60) for d in range(rng.randrange(k + 3), 201, k + 3)] + [(None, today), ("c1", None)]
    schema = "customer_id string, order_day date"
    rows = predict_repeat_orders(spark.createDataFrame(orders, schema), today).collect()
    before = {r.customer_id: r for r in rows if r.as_of == day(170)}
    assert len(rows) == len({(r.customer_id, r.as_of) for r in rows}) and all(0 <= r.probability <= 1 for r in rows)
    assert all(r.ordered_again is None for r in rows if r.as_of == today)
    for c, r in before.items():
        own = [d for k, d in orders if k == c and d]
        assert r.orders_before == sum(d <= day(170) for d in own) and r.ordered_again == any(day(170) < d <= today for d in own)
    again, not_again = ([r.probability for r in before.values() if r.ordered_again is x] for x in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in again for b in not_again) >= 0.6 * len(again) * len(not_again) > 0
    cut = predict_repeat_orders(spark.createDataFrame([o for o in orders if o[1] is None or o[1] <= day(170)], schema), today).collect()
    assert {r.customer_id: pytest.approx(r.probability) for r in cut if r.as_of == day(170)} == {c: r.probability for c, r in before.items()}
    assert predict_repeat_orders(spark.createDataFrame([], schema), today).count() == 0
