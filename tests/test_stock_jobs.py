"""Product orders, transfers and stock-outs, and the replay of the restocking rule, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import NormalDist, mean, stdev

import pytest

from demandflow.plans import product_stock, restock_policy
from demandflow.sources.schemas import PRODUCT_DAYS

D = dt.date


def test_orders_and_stock_outs(spark):
    rows = [(D(2024, 1, d), "p", "a", sold, stock) for d, (sold, stock) in enumerate(
        [(4, 10), (None, 6), (8, 5), (1, 0), (None, -2), (9, 0), (3, None), (2, 0), (6, 7)], 1)]
    rows += [(D(2024, 1, 3), "p", "", 5, 0), (D(2024, 1, 9), "q", "a", None, 3), (D(2024, 1, 9), "r", "a", 0, 0)]
    days = spark.createDataFrame(rows, PRODUCT_DAYS)
    plan = {(r.product_id, r.location_id): (r.days_old, r.daily_demand, r.reorder_qty)
            for r in product_stock.reorder_plan(days).collect()}
    assert plan == {("p", "a"): (0, 4.0, 1.8), ("p", ""): (6, 5.0, 11.0), ("q", "a"): (0, None, None), ("r", "a"): (0, 0.0, 0.0)}
    outs = {(r.product_id, r.location_id, r.start_date.day, r.end_date.day, r.days, r.daily_demand, r.lost_units)
            for r in product_stock.stock_outs(days).collect()}
    assert outs == {("p", "a", 4, 6, 3, 8.0, 7.0), ("p", "a", 8, 8, 1, 8.0, 6.0), ("p", "", 3, 3, 1, None, None),
                    ("r", "a", 9, 9, 1, None, None)}
    assert product_stock.reorder_plan(days.limit(0)).count() == product_stock.stock_outs(days.limit(0)).count() == 0


def test_transfers_equal_serving_one_after_the_other(spark):
    rng = random.Random(2)
    rows = [(f"p{p}", f"l{i:02}", 0, rng.randrange(40), float(rng.randrange(4)), float(max(0, rng.randrange(-20, 20))))
            for p in range(12) for i in range(rng.randrange(1, 15))]
    plan = spark.createDataFrame(rows, "product_id string, location_id string, days_old int, inventory_level int, "
                                       "daily_demand double, reorder_qty double")
    sides = defaultdict(lambda: ([], []))
    for product, location, _, stock, demand, order in rows:
        units = int(order) if order > 0 else int((stock - 2.2 * demand + 1e-9) // 1)
        if units > 0:
            sides[product][order > 0].append([-units, location])
    expected = set()
    for product, (givers, takers) in sides.items():
        givers, takers = sorted(givers), sorted(takers)
        while givers and takers:
            units = min(-givers[0][0], -takers[0][0])
            expected.add((product, givers[0][1], takers[0][1], units))
            for side in (givers, takers):
                side[0][0] += units
                if side[0][0] == 0:
                    side.pop(0)
    found = product_stock.stock_transfers(product_stock.stock_shares(plan)).collect()
    assert len(found) > 20 and {tuple(r) for r in found} == expected


def test_replayed_restocking(spark):
    rng = random.Random(4)
    sales = {store: [rng.randrange(1, 200) for _ in range(n)] for store, n in ((1, 60), (2, 41), (3, 40), (4, 1))}
    first = D(2015, 4, 22)  # 40 days before the replay
    rows = [(s, first + dt.timedelta(i), x) for s, own in sales.items() for i, x in enumerate(own)]
    rows += [(5, D(2015, 6, 2), 7)]
    days = spark.createDataFrame(rows, "Store long, Date date, Sales long").repartition(3)
    found = {(r.Store, r.service_level): tuple(r)[2:] for r in restock_policy.replayed_policy(days, "2015-06-01").collect()}
    assert set(found) == {(s, p) for s in (1, 2) for p in restock_policy.SERVICE_LEVELS}
    for (store, level), result in found.items():
        own = sales[store]
        safety = NormalDist().inv_cdf(level) * stdev(own[:40]) * 3 ** 0.5
        stock, orders, lacks, held = mean(own[37:40]) * 3 + safety, [], [], []
        for i in range(40, len(own)):
            stock += orders[-3] if len(orders) > 2 else 0
            lacks.append(max(0, own[i] - stock))
            stock = max(0, stock - own[i])
            held.append(stock)
            orders.append(max(0, mean(own[i - 2:i + 1]) * 3 + safety - stock - sum(orders[-2:])))
        assert result == pytest.approx((len(held), sum(x > 0 for x in lacks), sum(lacks), sum(orders), mean(held)))
    assert restock_policy.replayed_policy(days.limit(0), "2015-06-01").count() == 0
