"""Stock positions: current rows, checks and the as-of lookup against brute force."""

from __future__ import annotations

import datetime as dt
import random

D, T = dt.date, dt.datetime


def _pos(pid, store, as_of, updated, inv=100.0, lead=2, rate=None, buf=0.1, sd=10.0, level=0.95):
    return (pid, store, as_of, updated, inv, lead, rate, buf, sd, level)


def test_store_restock_plan_matches_plain_python(spark, sf001):
    import math
    from statistics import NormalDist, stdev

    from demandflow.plans import inputs, positions
    from demandflow.sources.tables import read_table

    days = sorted((r.Store, r.Date, r.Sales) for r in inputs.clean_trading_days(spark, sf001).collect())
    snaps = [tuple(r) for r in read_table(spark, sf001, "stock_positions").collect()]
    got = {r.Store: r for r in positions.store_restock_plan(spark, sf001).collect()}
    stores = sorted({d[0] for d in days})
    assert sorted(got) == stores
    for store in stores:
        sales = [s for st, _, s in days if st == store]
        forecast = sum(sales[-3:]) / len(sales[-3:])
        sd = stdev(sales) if len(sales) > 1 else None
        row = got[store]
        assert row.forecast == __import__("pytest").approx(forecast)
        mine = [p for p in snaps if p[1] == store]
        if not mine:
            assert row.position_id is None
            continue
        best = max(mine, key=lambda p: (p[2], p[3], p[0]))
        assert row.position_id == best[0]
        inv, lead, level = best[4], best[5], best[9]
        if inv is None or lead is None or lead < 0 or sd is None or level is None or not 0 < level < 1:
            assert row.restock_qty is None
        else:
            safety = NormalDist().inv_cdf(level) * sd * math.sqrt(lead)
            want = math.floor(100 * max(0.0, forecast * lead + safety - inv) + 0.5) / 100
            assert row.restock_qty == __import__("pytest").approx(want, abs=0.011)
