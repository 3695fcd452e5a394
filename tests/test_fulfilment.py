"""The order backlog against a count of every order on every day."""

import datetime as dt
from decimal import Decimal

from tidemart.operators.fulfilment import order_backlog_by_day


def test_backlog_matches_counting_each_day(spark):
    first = dt.date(2025, 3, 1)

    def day(n):
        return None if n is None else first + dt.timedelta(days=n)

    # order day, due day, ship day, territory: shipped late, early, the same day, before the order, or never
    plans = [(0, 5, 3, 1), (0, 2, 6, 1), (1, 1, None, 1), (2, 9, 2, None), (4, 6, 1, None), (4, 3, 8, 2), (9, 12, 30, 2),
             (9, 4, None, None), (3, 3, 4, 1), (3, 3, 4, 1)]
    rows = [(i, day(o), day(d), day(s), t, Decimal(i + 1)) for i, (o, d, s, t) in enumerate(plans)]
    orders = spark.createDataFrame(rows, "sales_order_id long, order_date date, due_date date, ship_date date, "
                                         "territory_id int, sub_total decimal(19,4)")
    expected = set()
    for today in map(day, range(10)):
        for territory in (1, 2, None):
            own = [r for r in rows if r[4] == territory]
            held = [r for r in own if r[1] <= today and (r[3] is None or r[3] > today)]
            expected.add((today, territory, sum(r[1] == today for r in own), sum(r[3] == today for r in own), len(held),
                          sum((r[5] for r in held), Decimal(0)), sum(r[2] < today for r in held)))
    got = [tuple(r) for r in order_backlog_by_day(orders).collect()]
    assert len(got) == 30 and set(got) == expected
    assert order_backlog_by_day(orders.limit(0)).count() == 0
