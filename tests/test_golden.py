"""Golden results: the sample shop (five users, ten products, 33 orders, 16 lines).

Names, prices, dates and amounts are the shop's published sample data, which the
expected results need; emails and descriptions are made up for the test.  Ids follow
insertion order from 1.  The expected results are the recorded
report outputs for that data, compared as ordered, typed values.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ordercraft.plans import reports

from .fixtures import items, orders, products, users

USERS = [
    (1, "john_doe", "user1@shop.example", "2026-01-10 10:00:00", "New York"),
    (2, "jane_smith", "user2@shop.example", "2026-01-11 14:30:00", "Los Angeles"),
    (3, "mike_wilson", "user3@shop.example", "2026-01-12 09:15:00", "New York"),
    (4, "sarah_jones", "user4@shop.example", "2026-01-13 16:45:00", "Chicago"),
    (5, "david_brown", "user5@shop.example", "2026-01-14 11:20:00", "Los Angeles"),
]

PRODUCTS = [
    (1, "Wireless Bluetooth Headphones", "89.99", "Wireless over-ear headset for trains and offices"),
    (2, "Smartphone Case Premium", "29.99", "Slim cover that guards against drops"),
    (3, "USB-C Fast Charger", "24.99", "Wall plug for phones and tablets"),
    (4, "Laptop Backpack", "59.99", "Day pack with a sleeve for a computer"),
    (5, "Wireless Mouse", "34.99", "Small wireless pointer for either hand"),
    (6, "Mechanical Keyboard", "129.99", "Loud keys for people who type a lot"),
    (7, "Portable Power Bank", "49.99", "Spare energy for a weekend away"),
    (8, "Webcam HD 1080p", "79.99", "Camera for calls and lessons"),
    (9, "Desk Lamp LED", "39.99", "Warm or cold light for a table"),
    (10, "Cable Management Kit", "19.99", "Clips and ties against tangles"),
]

# (user_id, order_date, status, amount): the first eight orders, then the 25 appended later
ORDERS = [
    (1, "2026-01-14 10:30:00", "completed", "154.98"), (2, "2026-01-14 11:45:00", "pending", "89.99"),
    (3, "2026-01-14 12:00:00", "shipped", "24.99"), (1, "2026-01-14 13:15:00", "processing", "219.97"),
    (4, "2026-01-14 14:30:00", "completed", "49.99"), (5, "2026-01-14 15:00:00", "pending", "129.99"),
    (2, "2026-01-14 16:20:00", "completed", "94.98"), (3, "2026-01-14 17:00:00", "processing", "154.98"),
    (1, "2026-01-01 09:30:00", "completed", "159.99"), (2, "2026-01-02 14:20:00", "completed", "89.99"),
    (3, "2026-01-03 10:15:00", "completed", "124.99"), (4, "2026-01-04 16:45:00", "completed", "249.98"),
    (5, "2026-01-05 11:30:00", "completed", "79.99"), (1, "2026-01-06 13:20:00", "completed", "199.99"),
    (2, "2026-01-07 15:10:00", "pending", "54.99"), (3, "2026-01-08 09:45:00", "completed", "179.99"),
    (4, "2026-01-09 14:00:00", "shipped", "129.99"), (5, "2026-01-10 10:30:00", "completed", "99.99"),
    (1, "2026-02-01 11:20:00", "completed", "239.98"), (2, "2026-02-02 16:40:00", "completed", "149.99"),
    (3, "2026-02-03 08:55:00", "completed", "189.99"), (4, "2026-02-04 12:30:00", "completed", "269.98"),
    (5, "2026-02-05 15:15:00", "completed", "119.99"), (1, "2026-01-15 10:00:00", "completed", "154.98"),
    (2, "2026-01-18 14:30:00", "completed", "94.98"), (3, "2026-01-20 09:00:00", "completed", "134.99"),
    (4, "2026-01-22 13:15:00", "completed", "289.98"), (5, "2026-01-25 16:45:00", "completed", "109.99"),
    (1, "2026-01-28 11:20:00", "completed", "174.99"), (2, "2026-01-30 14:00:00", "completed", "124.99"),
    (3, "2026-02-10 09:30:00", "completed", "199.99"), (4, "2026-02-12 15:20:00", "completed", "309.98"),
    (5, "2026-02-15 12:10:00", "completed", "139.99"),
]

# (order_id, product_id, quantity, unit_price)
LINES = [
    (1, 1, 1, "89.99"), (1, 5, 1, "34.99"), (1, 10, 3, "19.99"), (2, 6, 1, "129.99"),
    (3, 3, 1, "24.99"), (4, 2, 2, "29.99"), (4, 4, 1, "59.99"), (4, 9, 1, "39.99"),
    (4, 10, 2, "19.99"), (5, 7, 1, "49.99"), (6, 6, 1, "129.99"), (7, 8, 1, "79.99"),
    (7, 10, 1, "19.99"), (8, 1, 1, "89.99"), (8, 5, 1, "34.99"), (8, 3, 1, "24.99"),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    return {
        "users": users(spark, [(i, n, e, ts(c), city) for i, n, e, c, city in USERS]),
        "products": products(spark, [(i, n, D(p), d) for i, n, p, d in PRODUCTS]),
        "orders": orders(spark, [(i, u, ts(d), s, D(a)) for i, (u, d, s, a) in enumerate(ORDERS, 1)]),
        "items": items(spark, [(i, o, p, q, D(u)) for i, (o, p, q, u) in enumerate(LINES, 1)]),
    }


def test_top_products(shop):
    got = [tuple(r) for r in reports.top_products(shop["products"], shop["items"]).collect()]
    want = [(6, 2, "259.98"), (1, 2, "179.98"), (10, 6, "119.94"), (8, 1, "79.99"), (5, 2, "69.98"),
            (4, 1, "59.99"), (2, 2, "59.98"), (7, 1, "49.99"), (3, 2, "49.98"), (9, 1, "39.99")]
    assert [(r[0], r[3], r[4]) for r in got] == [(p, q, D(v)) for p, q, v in want]
    assert got[0][1:3] == ("Mechanical Keyboard", D("129.99"))


def test_top_spenders_per_city(shop):
    got = [tuple(r) for r in reports.top_spenders_per_city(shop["users"], shop["orders"]).collect()]
    assert got == [("Chicago", "sarah_jones", D("1169.91"), 1),
                   ("Los Angeles", "jane_smith", D("554.93"), 1),
                   ("Los Angeles", "david_brown", D("549.95"), 2),
                   ("New York", "john_doe", D("1084.91"), 1),
                   ("New York", "mike_wilson", D("829.95"), 2)]


def test_daily_sales_kpi(shop):
    got = [tuple(r) for r in reports.daily_sales_kpi(shop["orders"]).collect()]
    assert len(got) == 24
    assert got[0] == (dt.date(2026, 1, 1), 1, D("159.99"), D("159.990000"))
    assert got[8] == (dt.date(2026, 1, 14), 3, D("299.95"), D("99.983333"))
    assert got[-1] == (dt.date(2026, 2, 15), 1, D("139.99"), D("139.990000"))
    assert dt.date(2026, 1, 7) not in {r[0] for r in got}


def test_repeat_purchases(shop):
    got = [tuple(r) for r in reports.repeat_purchases(shop["orders"]).collect()]
    assert len(got) == 21
    user1 = [(r[1], r[2], r[3], r[4], r[5]) for r in got if r[0] == 1]
    assert user1 == [
        (ts("2026-01-06 13:20:00"), D("199.99"), None, None, None),
        (ts("2026-01-14 10:30:00"), D("154.98"), D("199.99"), ts("2026-01-06 13:20:00"), 8),
        (ts("2026-01-15 10:00:00"), D("154.98"), D("154.98"), ts("2026-01-14 10:30:00"), 1),
        (ts("2026-01-28 11:20:00"), D("174.99"), D("154.98"), ts("2026-01-15 10:00:00"), 13),
        (ts("2026-02-01 11:20:00"), D("239.98"), D("174.99"), ts("2026-01-28 11:20:00"), 4)]
    assert [r[5] for r in got if r[0] == 5] == [None, 15, 11, 10]


def test_other_reports_on_the_sample(shop):
    s = shop
    assert [tuple(r) for r in reports.year_revenue(s["orders"], 2026).collect()] == [(26, D("4189.65"))]
    summary = reports.summary_statistics(s["users"], s["products"], s["orders"]).collect()[0]
    assert tuple(summary) == ("shop", 5, 10, 33, 3, D("4189.65"), D("161.140385"))
    ma = {r.report_date: r.moving_avg_7day for r in reports.moving_average_revenue(s["orders"]).collect()}
    assert ma[dt.date(2026, 1, 1)] == D("159.990000") and ma[dt.date(2026, 1, 8)] == D("154.988571")
    assert ma[dt.date(2026, 2, 15)] == D("197.130000")
    yoy = [tuple(r) for r in reports.year_over_year(s["orders"]).collect()]
    assert yoy == [(1, D("2569.76"), None, None), (2, D("1619.89"), None, None)]
    pct = {r.username: (r.percentile_rank, r.quartile) for r in
           reports.spend_percentiles(s["users"], s["orders"]).collect()}
    assert pct == {"john_doe": (1.0, 2), "jane_smith": (1.0, 2), "mike_wilson": (0.0, 1),
                   "sarah_jones": (0.0, 1), "david_brown": (0.0, 1)}


def test_first_state_reports(spark, shop):
    from ordercraft.plans import search
    first = shop["orders"].filter("order_id <= 8")
    listed = [r.order_id for r in reports.orders_with_users(first, shop["users"]).collect()]
    assert listed == [8, 7, 6, 5, 4, 3, 2, 1]
    lines = reports.order_item_details(shop["items"], first, shop["users"], shop["products"]).collect()
    assert len(lines) == 16
    assert [r.subtotal for r in lines if r.order_id == 1] == [D("89.99"), D("34.99"), D("59.97")]
    hits = [r.product_id for r in search.product_search(shop["products"], "wireless").collect()]
    assert sorted(hits) == [1, 5]
    sales = [(r.user_id, r.total_orders, r.total_spent) for r in
             reports.sales_by_user(shop["users"], first).collect()]
    assert sales == [(1, 2, D("374.95")), (2, 2, D("184.97")), (3, 2, D("179.97")),
                     (5, 1, D("129.99")), (4, 1, D("49.99"))]
    counts = {r.metric: r["count"] for r in reports.integrity_counts(
        shop["users"], shop["products"], first, shop["items"]).collect()}
    assert counts == {"Total Users": 5, "Total Products": 10, "Total Orders": 8,
                      "Total Order Items": 16, "Orders with Users": 5, "Order Items with Products": 10}
