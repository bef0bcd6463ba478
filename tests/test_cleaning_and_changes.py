"""Loading valid rows and applying all changes: rules hold after it, and all tables switch together."""

import pyarrow.parquet as pq
import pytest

from ordercraft.plans import changes, cleaning
from ordercraft.plans.integrity import audit_integrity
from ordercraft.sources import snapshots
from ordercraft.sources.schemas import DECLARED, PRIMARY_KEY, SHOP_TABLES
from ordercraft.sources.snapshots import read_latest
from ordercraft.sources.tables import Shop

from .compare import rows_of, sf_dir
from .fixtures import D, items, orders, products, users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_tables_keep_every_rule(spark, scratch, scale):
    shop = Shop(spark, sf_dir(scale))
    aside = cleaning.run_load_valid_rows(spark, sf_dir(scale), scratch)
    loaded = {t: read_latest(spark, scratch, t) for t in SHOP_TABLES}
    assert audit_integrity(loaded).count() == 0
    file = loaded["shop_order_items"].inputFiles()[0].removeprefix("file://")
    assert not pq.read_schema(file).field("quantity").nullable
    for t in SHOP_TABLES:
        kept = read_latest(spark, scratch, cleaning.QUARANTINE + t)
        assert kept.columns == [*DECLARED[t].fieldNames(), "reason"]
        assert loaded[t].count() + kept.count() == shop.table(t).select(PRIMARY_KEY[t]).distinct().count()
    assert aside.count() == aside.distinct().count()


def test_rejection_passes_on_to_orders_and_lines(spark, scratch):
    tables = {
        "shop_users": users(spark, [(1, "Ann", "a", None, None), (2, "ánn ", "b", None, None), (3, "x" * 51, "c", None, None),
                                    (4, "x" * 51, "c", None, None), (5, "Bo", "d", None, "y" * 51)]),
        "shop_products": products(spark, [(1, "p", D("1.00"), None), (2, "q", D("0.00"), None)]),
        "shop_orders": orders(spark, [(1, 1, None, None, None), (1, 1, None, None, None), (2, 2, None, None, None),
                                      (3, 77, None, "s" * 21, None)]),
        "shop_order_items": items(spark, [(1, 1, 1, 1, D("1.00")), (2, 2, 1, 1, D("1.00")), (3, 1, 2, 1, D("1.00")),
                                          (4, 2, 1, 0, D("1.00")), (5, 9, 1, 1, D("1.00"))])}
    assert rows_of(cleaning.load_valid_rows(tables, scratch)) == sorted([
        *(("shop_users", u, "rule") for u in (2, 3, 4, 5)), ("shop_products", 2, "rule"), ("shop_orders", 2, "parent"),
        ("shop_orders", 3, "rule"), *(("shop_order_items", i, "parent") for i in (2, 3, 5)), ("shop_order_items", 4, "rule")])
    assert rows_of(read_latest(spark, scratch, "shop_order_items").select("order_item_id")) == [(1,)]


def test_missing_keys_repeated_rows_and_empty_tables(spark, scratch):
    line = D("1.00")
    tables = {
        "shop_users": users(spark, [(1, "Ann", "a", None, None), (1, "Ann", "a", None, None), (None, "Bo", "b", None, None)]),
        "shop_products": products(spark, [(1, "p", line, None), (None, "q", line, None)]),
        "shop_orders": orders(spark, [(1, 1, None, None, None), (2, None, None, None, None), (None, 1, None, None, None)] * 2),
        "shop_order_items": items(spark, [(1, 1, 1, 1, line), (2, None, 1, 1, line), (3, 1, None, 1, line),
                                          (4, 2, 1, 1, line), (None, 1, 1, 1, line)] * 2)}
    aside = cleaning.load_valid_rows(tables, f"{scratch}/some")
    assert {tuple(r) for r in aside.collect()} == {
        ("shop_users", None, "rule"), ("shop_products", None, "rule"), ("shop_orders", 2, "rule"), ("shop_orders", None, "rule"),
        ("shop_order_items", 2, "rule"), ("shop_order_items", 3, "rule"), ("shop_order_items", 4, "parent")}
    assert aside.count() == 7
    assert cleaning.load_valid_rows({t: df.limit(0) for t, df in tables.items()}, f"{scratch}/none").count() == 0


def test_rows_set_aside_are_listed_from_the_quarantine(spark, scratch):
    """The list is short, so it must not cost another read of all rows."""
    files = cleaning.run_load_valid_rows(spark, sf_dir("sf0.001"), scratch).inputFiles()
    assert files and all(f"/{cleaning.QUARANTINE}" in file for file in files)


def test_a_stop_at_any_step_leaves_the_old_tables(spark, scratch, monkeypatch):
    """The run is stopped after each table in turn; only the last run gets through."""
    root, write, written = sf_dir("sf0.001"), snapshots.write_snapshot, []

    def stopping(df, base, table, *args, **kwargs):
        if len(written) == stop:
            raise RuntimeError("stopped")
        written.append(table)
        return write(df, base, table, *args, **kwargs)

    monkeypatch.setattr(snapshots, "write_snapshot", stopping)
    for stop in range(6):
        written.clear()
        with pytest.raises(RuntimeError, match="stopped"):
            changes.run_apply_shop_changes(spark, root, scratch)
        assert all(read_latest(spark, scratch, t) is None for t in [*SHOP_TABLES, changes.LOG])
    stop = None
    log = rows_of(changes.run_apply_shop_changes(spark, root, scratch))
    first = {t: rows_of(read_latest(spark, scratch, t)) for t in SHOP_TABLES}
    assert rows_of(changes.run_apply_shop_changes(spark, root, scratch)) == log
    assert {t: rows_of(read_latest(spark, scratch, t)) for t in SHOP_TABLES} == first
    assert log == compared(spark, root, scratch)


def compared(spark, root, base):
    """The change log by comparing every row of both versions of the tables."""
    found = []
    for t in SHOP_TABLES:
        old, new = ({r[0]: tuple(r) for r in df.collect()} for df in (Shop(spark, root).table(t), read_latest(spark, base, t)))
        found += [(t, k, "added" if k not in old else "deleted" if k not in new else "changed")
                  for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
    return sorted(found)
