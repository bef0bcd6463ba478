"""Edge cases of the sales reports on small invented tables."""

import datetime as dt

from ordercraft.plans import analytics, reports

from .fixtures import D, items, orders, products, ts, users


def test_top_spenders_keeps_ties_and_collates_cities(spark):
    u = users(spark, [(1, "a", "a@x", None, "Eastmere"), (2, "b", "b@x", None, "EASTMERE "),
                      (3, "c", "c@x", None, "Eastmere"), (4, "d", "d@x", None, "eastmere"),
                      (5, "e", "e@x", None, " Eastmere")])
    o = orders(spark, [(1, 1, ts("2026-01-01 10:00:00"), "completed", D("90.00")),
                       (2, 2, ts("2026-01-01 10:00:00"), "COMPLETED", D("90.00")),
                       (3, 3, ts("2026-01-01 10:00:00"), "completed ", D("70.00")),
                       (4, 4, ts("2026-01-01 10:00:00"), "completed", D("50.00")),
                       (5, 5, ts("2026-01-01 10:00:00"), " completed", D("99.00"))])
    got = {(r.username, r.spend_rank) for r in reports.top_spenders_per_city(u, o).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 2)}


def test_sales_by_user_includes_users_without_orders(spark):
    u = users(spark, [(1, "a", "a@x", None, "X"), (2, "b", "b@x", None, "X")])
    o = orders(spark, [(10, 1, None, "pending", D("5.00")), (10, 1, None, "pending", D("5.00")),
                       (11, 1, None, None, None)])
    got = {r.user_id: (r.total_orders, r.total_spent) for r in reports.sales_by_user(u, o).collect()}
    assert got == {1: (2, D("10.00")), 2: (0, D("0.00"))}


def test_top_products_omits_unsold(spark):
    p = products(spark, [(1, "p", D("1.00"), None), (2, "q", D("2.00"), None)])
    i = items(spark, [(1, 5, 1, 3, D("1.50")), (2, 99, 1, 1, D("0.50"))])
    got = [tuple(r) for r in reports.top_products(p, i).collect()]
    assert got == [(1, "p", D("1.00"), 4, D("5.00"))]


def test_year_revenue_forms_agree_at_year_edges(spark):
    o = orders(spark, [(1, 1, ts("2026-12-31 23:59:59"), "completed", D("1.00")),
                       (2, 1, ts("2027-01-01 00:00:00"), "completed", D("2.00")),
                       (3, 1, None, "completed", D("4.00")),
                       (4, 1, ts("2026-01-01 00:00:00"), "Completed", None)])
    by_range = reports.year_revenue(o, 2026, "range").collect()[0]
    by_year = reports.year_revenue(o, 2026, "year").collect()[0]
    assert tuple(by_range) == tuple(by_year) == (2, D("1.00"))
    empty = reports.year_revenue(o.limit(0), 2026).collect()[0]
    assert tuple(empty) == (0, None)


def test_daily_kpi_mean_ignores_null_amounts_and_rounds_half_up(spark):
    o = orders(spark, [(1, 1, ts("2026-01-14 09:00:00"), "completed", D("100.00")),
                       (2, 1, ts("2026-01-14 10:00:00"), "completed", D("99.99")),
                       (3, 1, ts("2026-01-14 11:00:00"), "completed", D("99.96")),
                       (4, 1, ts("2026-01-14 12:00:00"), "completed", None),
                       (5, 1, None, "completed", None)])
    got = {r.report_date: tuple(r)[1:] for r in reports.daily_sales_kpi(o).collect()}
    assert got[dt.date(2026, 1, 14)] == (4, D("299.95"), D("99.983333"))
    assert got[None] == (1, None, None)


def test_moving_average_uses_sales_days_not_calendar_days(spark):
    days = [1, 3, 5, 9, 12, 20, 25, 28]
    o = orders(spark, [(i, 1, dt.datetime(2026, 3, d), "completed", D(str(10 * (i + 1))))
                       for i, d in enumerate(days)])
    rows = reports.moving_average_revenue(o).collect()
    assert len(rows) == 8
    assert rows[-1].moving_avg_7day == D("50.000000")  # mean of 20..80


def test_year_over_year_compares_latest_two_years_with_data(spark):
    o = orders(spark, [(1, 1, ts("2023-03-05 00:00:00"), "completed", D("10.00")),
                       (2, 1, ts("2026-03-05 00:00:00"), "completed", D("25.00"))])
    row = reports.year_over_year(o).collect()[0]
    assert (row.month, row.current_year, row.previous_year, row.revenue_growth) == \
        (3, D("25.00"), D("10.00"), D("15.00"))


def test_repeat_purchases_drop_first_before_linking(spark):
    o = orders(spark, [
        (1, 1, ts("2026-01-01 10:00:00"), "completed", D("1.00")),
        (2, 2, ts("2026-01-01 10:00:00"), "completed", D("1.00")),
        (3, 2, ts("2026-01-02 23:59:00"), "completed", D("2.00")),
        (4, 3, ts("2026-01-01 10:00:00"), "completed", D("1.00")),
        (6, 3, ts("2026-01-02 23:59:00"), "completed", D("2.00")),
        (5, 3, ts("2026-01-02 23:59:00"), "completed", D("3.00")),
        (7, 3, ts("2026-01-03 00:01:00"), "completed", D("4.00"))])
    later = [(r.user_id, r.current_order_amount, r.previous_order_amount, r.days_since_last_order)
             for r in reports.repeat_purchases(o).collect()]
    # user 1: no rows; user 2: one row without predecessor; user 3: order 5 then 6 then 7
    assert later == [(2, D("2.00"), None, None), (3, D("3.00"), None, None),
                     (3, D("2.00"), D("3.00"), 0), (3, D("4.00"), D("2.00"), 1)]
    gaps = sorted((r.user_id, r.current_order_amount, r.previous_order_amount)
                  for r in reports.repeat_purchases_all_gaps(o).collect())
    assert gaps == [(2, D("2.00"), D("1.00")), (3, D("2.00"), D("3.00")),
                    (3, D("3.00"), D("1.00")), (3, D("4.00"), D("2.00"))]


def test_spend_percentiles_ties_share_rank_and_username_breaks_quartile(spark):
    u = users(spark, [(i, n, "e", None, "X") for i, n in enumerate(["d", "c", "b", "a", "e"], 1)])
    spends = [D("10.00"), D("10.00"), D("20.00"), D("30.00"), D("30.00")]
    o = orders(spark, [(i, i, None, "completed", s) for i, s in enumerate(spends, 1)])
    got = {r.username: (r.percentile_rank, r.quartile) for r in reports.spend_percentiles(u, o).collect()}
    assert got == {"c": (0.0, 1), "d": (0.0, 1), "b": (0.5, 2), "a": (0.75, 3), "e": (0.75, 4)}


def test_status_counts_merge_collated_spellings(spark):
    o = orders(spark, [(1, 1, None, s, D("1.00")) for s in
                       ["Completed", "completed ", " completed", "complete", "Cömpleted", None]])
    got = {r.status_key: r.order_rows for r in analytics.order_status_counts(o).collect()}
    assert got == {"completed": 3, " completed": 1, "complete": 1, None: 1}


def test_latest_order_prefers_dated_then_larger_id(spark):
    o = orders(spark, [(1, 1, None, "a", None), (2, 1, ts("2026-01-01 00:00:00"), "b", None),
                       (3, 1, ts("2026-01-01 00:00:00"), "c", None), (4, 2, None, "d", None)])
    got = {r.user_id: r.order_id for r in analytics.latest_order_per_user(o).collect()}
    assert got == {1: 3, 2: 4}
