"""Refreshing maintained tables after a load: touched keys only, reruns converge."""

from ordercraft.plans import refresh, reports
from ordercraft.plans.intake import appended_orders, load_order_intake, orders_after_load
from ordercraft.sources.tables import Shop
from ordercraft.streaming.sinks import UpsertLog

from .compare import rows_of, sf_dir


def test_sales_refresh_writes_touched_users_and_reruns_converge(spark, scratch):
    root = sf_dir("sf0.001")
    first = rows_of(refresh.run_refresh_sales_by_user_after_load(spark, root, scratch))
    s = Shop(spark, root)
    want = rows_of(reports.sales_by_user(s.users, orders_after_load(s.orders, scratch)))
    assert first == want
    log = UpsertLog(f"{scratch}/sales_by_user", ["user_id"])
    touched = appended_orders(spark, scratch).select("user_id").distinct().count()
    assert spark.read.parquet(*_batch_paths(spark, log, 1)).count() <= touched
    # running the whole job again (as after a stop) gives the same table
    assert rows_of(refresh.run_refresh_sales_by_user_after_load(spark, root, scratch)) == first
    # the second load had nothing new, so its batch holds no rows
    assert spark.read.parquet(*_batch_paths(spark, log, 2)).count() == 0


def test_daily_kpi_refresh_matches_recomputation(spark, scratch):
    root = sf_dir("sf0.001")
    got = rows_of(refresh.run_refresh_daily_kpi_after_load(spark, root, scratch))
    s = Shop(spark, root)
    assert got == rows_of(reports.daily_sales_kpi(orders_after_load(s.orders, scratch)))


def test_loads_missed_by_a_stop_are_covered_by_the_next_refresh(spark, scratch):
    """The feed arrives in two halves; no refresh runs between the first two loads."""
    root, s = sf_dir("sf0.01"), Shop(spark, sf_dir("sf0.01"))
    half = s.table("order_intake").where("batch_id % 2 = 0")
    UpsertLog(f"{scratch}/sales_by_user", ["user_id"]).write_batch(reports.sales_by_user(s.users, s.orders), 0)
    load_order_intake(half, s.users, s.orders, scratch)
    got = rows_of(refresh.run_refresh_sales_by_user_after_load(spark, root, scratch))
    assert got == rows_of(reports.sales_by_user(s.users, orders_after_load(s.orders, scratch)))


def _batch_paths(spark, log, batch_id):
    from ordercraft.sources.snapshots import latest_attempts
    return [p for n, p in latest_attempts(spark, f"{log.path}/batches").items() if int(n[1:]) == batch_id]
