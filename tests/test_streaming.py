"""Streaming jobs: multi-file arrival, restart from checkpoint, same result as batch."""

import os
import time
import shutil

import pyarrow.parquet as pq

from ordercraft.plans import intake, maintenance, reports
from ordercraft.sources.tables import Shop
from ordercraft.streaming import jobs

from .compare import rows_of, sf_dir


def _split(src_root, dst_root, name, parts, sort_by=None, reverse=False):
    """Write ``name`` as a folder of ``parts`` files; return the file paths in order."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _copy_tables(src_root, dst_root, names):
    for n in names:
        shutil.copy(os.path.join(src_root, f"{n}.parquet"), os.path.join(dst_root, f"{n}.parquet"))


def test_daily_kpi_stream_resumes_without_double_counting(spark, scratch):
    src = sf_dir("sf0.01")
    staged = os.path.join(scratch, "incoming")
    full = os.path.join(scratch, "full")
    os.makedirs(full)
    paths = _split(src, full, "shop_orders", 4)
    # first run sees two files, the restart sees all four
    os.makedirs(os.path.join(staged, "shop_orders.parquet"))
    for p in paths[:2]:
        shutil.copy(p, os.path.join(staged, "shop_orders.parquet"))
    base = os.path.join(scratch, "state")
    jobs.stream_daily_kpi(spark, staged, base, max_files_per_trigger=1)
    for p in paths[2:]:
        shutil.copy(p, os.path.join(staged, "shop_orders.parquet"))
    got = jobs.stream_daily_kpi(spark, staged, base, max_files_per_trigger=1)
    again = jobs.stream_daily_kpi(spark, staged, base, max_files_per_trigger=1)
    want = reports.daily_sales_kpi(Shop(spark, src).orders)
    assert rows_of(got) == rows_of(want)
    assert rows_of(again) == rows_of(want)


def test_city_updates_stream_is_order_independent(spark, scratch):
    src = sf_dir("sf0.01")
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    _split(src, root, "city_updates", 5, sort_by="updated_at", reverse=True)
    _copy_tables(src, root, ["shop_users"])
    got = jobs.stream_city_updates_merge(spark, root, os.path.join(scratch, "s"), max_files_per_trigger=1)
    s = Shop(spark, src)
    assert rows_of(got) == rows_of(maintenance.upsert_user_cities(s.users, s.table("city_updates")))


def test_intake_stream_holds_batches_until_complete(spark, scratch):
    src = sf_dir("sf0.01")
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    # seven files cut at arbitrary rows, so batches straddle micro-batches
    _split(src, root, "order_intake", 7, sort_by="intake_id")
    _copy_tables(src, root, ["shop_users", "shop_orders"])
    base = os.path.join(scratch, "s")
    got = jobs.stream_intake_loader(spark, root, base, max_files_per_trigger=1)
    s = Shop(spark, src)
    want = intake.load_order_intake(s.table("order_intake"), s.users, s.orders,
                                    os.path.join(scratch, "batch"))
    assert rows_of(got) == rows_of(want)
    # a second run over the same feed appends nothing
    assert rows_of(jobs.stream_intake_loader(spark, root, base, max_files_per_trigger=1)) == rows_of(want)


def test_product_and_user_streams_match_batch(spark, scratch):
    src = sf_dir("sf0.01")
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    _split(src, root, "shop_order_items", 3)
    _split(src, root, "shop_orders", 3)
    products = jobs.stream_product_sales(spark, root, os.path.join(scratch, "p"), max_files_per_trigger=1)
    assert rows_of(products) == rows_of(reports.product_sales(Shop(spark, src).items))
    spend = jobs.stream_user_spend(spark, root, os.path.join(scratch, "u"), max_files_per_trigger=2)
    want = (reports.completed_orders(Shop(spark, src).orders).groupBy("user_id")
            .agg({"*": "count", "amount": "sum"}))
    assert rows_of(spend) == rows_of(want.select("user_id", "count(1)", "sum(amount)"))


def test_upsert_log_compaction_keeps_the_table(spark, scratch):
    from ordercraft.streaming.sinks import UpsertLog
    log = UpsertLog(os.path.join(scratch, "log"), ["k"])
    log.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0)
    log.write_batch(spark.createDataFrame([(2, "c")], "k long, v string"), 1)
    before = rows_of(log.current(spark))
    assert before == [(1, "a"), (2, "c")]
    log.compact(spark)
    batch = spark.createDataFrame([(1, "d"), (3, "e")], "k long, v string")
    log.write_batch(batch, 2)
    log.write_batch(batch, 2)  # the same micro-batch replayed after a failure
    log.write_batch(spark.createDataFrame([(3, "f")], "k long, v string"), 3)
    assert rows_of(log.current(spark)) == [(1, "d"), (2, "c"), (3, "f")]
    log.compact(spark)
    assert rows_of(log.current(spark)) == [(1, "d"), (2, "c"), (3, "f")]


def test_continuous_trigger_then_stop(spark, scratch):
    src = sf_dir("sf0.001")
    query = jobs.start_product_sales(spark, src, scratch, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    query.stop()
    assert rows_of(jobs.product_sales_table(spark, scratch)) == \
        rows_of(reports.product_sales(Shop(spark, src).items))


def test_stream_with_frequent_compaction_keeps_totals(spark, scratch, monkeypatch):
    src = sf_dir("sf0.01")
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    _split(src, root, "shop_order_items", 5)
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    got = jobs.stream_product_sales(spark, root, os.path.join(scratch, "p"), max_files_per_trigger=1)
    assert rows_of(got) == rows_of(reports.product_sales(Shop(spark, src).items))
    assert os.listdir(os.path.join(scratch, "p", "product_sales", "compacted"))


def test_intake_stream_resumes_inside_a_batch(spark, scratch):
    """A stop in the middle of a batch loses none of its later rows."""
    src, full, root = sf_dir("sf0.01"), os.path.join(scratch, "full"), os.path.join(scratch, "root")
    os.makedirs(full)
    feed = os.path.join(root, "order_intake.parquet")
    os.makedirs(feed)
    _split(src, full, "order_intake", 7, sort_by="intake_id")
    _copy_tables(src, root, ["shop_users", "shop_orders"])
    files = sorted(f for f in os.listdir(os.path.join(full, "order_intake.parquet")) if f.endswith(".parquet"))
    base = os.path.join(scratch, "s")
    for part in (files[:2], files[2:]):
        for name in part:
            shutil.copy(os.path.join(full, "order_intake.parquet", name), feed)
            time.sleep(0.02)
        got = jobs.stream_intake_loader(spark, root, base, max_files_per_trigger=1)
    s = Shop(spark, src)
    want = intake.load_order_intake(s.table("order_intake"), s.users, s.orders, os.path.join(scratch, "batch"))
    assert rows_of(got) == rows_of(want)


def test_batch_completeness_ignores_arrival_order_and_stops(spark, scratch):
    """Announcements and rows arrive in reverse, a file at a time, with a stop in between."""
    src, root, late = sf_dir("sf0.01"), os.path.join(scratch, "root"), os.path.join(scratch, "late")
    want = rows_of(jobs.stream_batch_completeness(spark, src, os.path.join(scratch, "whole")))
    os.makedirs(root)
    os.makedirs(late)
    for name, parts in (("order_intake", 6), ("intake_manifests", 3)):
        paths = _split(src, root, name, parts, sort_by="received_at", reverse=True)
        for path in paths[parts // 2:]:
            shutil.move(path, os.path.join(late, f"{name}-{os.path.basename(path)}"))
    base = os.path.join(scratch, "s")
    early = {r[0]: r[3] for r in rows_of(jobs.stream_batch_completeness(spark, root, base, max_files_per_trigger=1))}
    assert "unannounced" in early.values() or "short" in early.values()
    for name in sorted(os.listdir(late)):
        table, _, file = name.partition("-")
        shutil.copy(os.path.join(late, name), os.path.join(root, f"{table}.parquet", file))
    assert rows_of(jobs.stream_batch_completeness(spark, root, base, max_files_per_trigger=1)) == want
    assert {r[3] for r in want} >= {"complete", "short"}
