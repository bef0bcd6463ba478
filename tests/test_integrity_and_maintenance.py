"""Integrity audit finds exactly injected faults; deletes, upserts and key changes."""

from decimal import Decimal as D

import pytest

from ordercraft.operators.keymap import resolve_key_changes
from ordercraft.plans import integrity, maintenance

from .fixtures import frame, items, orders, products, ts, users


def _tables(spark):
    return {
        # invented rows with one fault of each kind
        "shop_users": users(spark, [(1, "Zoë", "z@x", None, "X"), (2, "zoe ", "z@x", None, "X"),
                                    (3, "u" * 51, None, None, "Y"), (3, "dup", "d@x", None, "Y"),
                                    (4, "plain", "p@x", None, None)]),
        "shop_products": products(spark, [(1, "p", D("0.00"), None), (2, "q", None, "d"),
                                          (3, "r", D("1.00"), None)]),
        "shop_orders": orders(spark, [(10, 1, ts("2026-01-01 00:00:00"), "completed", D("-5.00")),
                                      (11, 99, None, "x" * 21, D("100000000.00") / 10)]),
        "shop_order_items": items(spark, [(100, 10, 1, 0, D("1.00")), (101, 77, 3, 1, D("0.00")),
                                          (102, 10, 55, 2, D("1.00"))]),
    }


def test_audit_reports_exactly_the_injected_faults(spark):
    got = {tuple(r) for r in integrity.audit_integrity(_tables(spark)).collect()}
    assert got == {
        ("shop_users", "unique", "username", 1), ("shop_users", "unique", "username", 2),
        ("shop_users", "domain", "username", 3), ("shop_users", "not_null", "email", 3),
        ("shop_users", "primary_key", "user_id", 3),
        ("shop_products", "check", "price", 1), ("shop_products", "not_null", "price", 2),
        ("shop_orders", "domain", "status", 11), ("shop_orders", "foreign_key", "user_id", 11),
        ("shop_order_items", "check", "quantity", 100), ("shop_order_items", "check", "unit_price", 101),
        ("shop_order_items", "foreign_key", "order_id", 101),
        ("shop_order_items", "foreign_key", "product_id", 102),
    }


def test_typed_tables_write_only_clean_tables(spark, scratch):
    t = _tables(spark)
    t["shop_products"] = products(spark, [(1, "p", D("1.00"), None)])
    got = {r.table_name: (r.violation_count == 0, r.written) for r in
           integrity.create_typed_tables(t, scratch).collect()}
    assert got["shop_products"] == (True, True) and got["shop_users"] == (False, False)
    import glob
    import os

    import pyarrow.parquet as pq
    assert sorted(os.listdir(scratch)) == ["shop_products"]
    stored = pq.read_schema(glob.glob(f"{scratch}/shop_products/*/*.parquet")[0])
    assert [f.nullable for f in stored] == [False, False, False, True]


def test_writing_jobs_stop_on_a_wrong_column_type(spark, scratch):
    for name, df in _tables(spark).items():
        if name == "shop_products":
            df = df.withColumn("price", df.price.cast("double"))
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(integrity.SchemaMismatch, match="price"):
        integrity.run_create_typed_tables(spark, scratch, f"{scratch}/out")


def test_tables_written_together_appear_together(spark, scratch):
    from ordercraft.sources.snapshots import read_latest, write_together
    one, two = spark.range(1), spark.range(2)
    write_together({"a": one, "b": one}, scratch)

    def stop(paths):
        raise InterruptedError("stopped after the tables were written")
    with pytest.raises(InterruptedError):
        write_together({"a": two, "b": two}, scratch, stop)
    assert [read_latest(spark, scratch, t).count() for t in "ab"] == [1, 1]
    write_together({"a": two, "b": two}, scratch)
    assert [read_latest(spark, scratch, t).count() for t in "ab"] == [2, 2]


def test_delete_requests_restrict_and_cascade(spark, scratch):
    t = {
        "shop_users": users(spark, [(1, "a", "e", None, "X"), (2, "b", "e", None, "X")]),
        "shop_products": products(spark, [(1, "p", D("1.00"), None), (2, "q", D("1.00"), None)]),
        "shop_orders": orders(spark, [(10, 1, None, "pending", None)]),
        "shop_order_items": items(spark, [(100, 10, 1, 1, D("1.00")), (101, 10, 1, 1, D("1.00"))]),
    }
    req = frame(spark, "delete_requests", [(1, "shop_users", 1, ts("2026-01-01 00:00:00")),
                                            (2, "shop_users", 2, ts("2026-01-01 00:00:00")),
                                            (3, "shop_orders", 10, ts("2026-01-01 00:00:00")),
                                            (4, "shop_products", 1, ts("2026-01-01 00:00:00")),
                                            (5, "shop_products", 9, ts("2026-01-01 00:00:00")),
                                            (6, "shop_orders", 10, ts("2026-01-01 00:00:00"))])
    got = {r.request_id: (r.outcome, r.lines_deleted) for r in
           maintenance.apply_delete_requests(req, t, scratch).collect()}
    assert got == {1: ("refused", 0), 2: ("deleted", 0), 3: ("deleted", 2), 4: ("refused", 0),
                   5: ("missing", 0), 6: ("deleted", 2)}
    from ordercraft.sources.snapshots import read_latest
    assert read_latest(spark, scratch, "shop_order_items").count() == 0
    assert [r.user_id for r in read_latest(spark, scratch, "shop_users").collect()] == [1]


def test_city_upsert_latest_wins_and_null_is_stored(spark):
    u = users(spark, [(1, "a", "e", None, "Old"), (2, "b", "e", None, "Keep")])
    up = frame(spark, "city_updates", [(1, 1, "First", ts("2026-01-01 00:00:00")),
                                        (3, 1, None, ts("2026-01-02 00:00:00")),
                                        (2, 1, "Tie-loser", ts("2026-01-02 00:00:00")),
                                        (4, 9, "Nobody", ts("2026-01-03 00:00:00"))])
    got = {r.user_id: r.city for r in maintenance.upsert_user_cities(u, up).collect()}
    assert got == {1: None, 2: "Keep"}
    twice = maintenance.upsert_user_cities(maintenance.upsert_user_cities(u, up), up)
    assert {r.user_id: r.city for r in twice.collect()} == got


def test_add_column_is_idempotent(spark):
    u = users(spark, [(1, "a", "e", None, None)])
    assert maintenance.add_city_column(u).collect() == u.collect()
    added = maintenance.add_city_column(u.drop("city")).collect()
    assert added[0].city == "Unknown"


def test_key_changes_apply_in_sequence_with_chains_and_collisions(spark):
    ch = frame(spark, "key_changes", [
        (1, "shop_users", 1, 5, ts("2026-01-01 00:00:00")),   # 1 -> 5
        (2, "shop_users", 5, 6, ts("2026-01-01 00:00:00")),   # chain 5 -> 6
        (3, "shop_users", 2, 3, ts("2026-01-01 00:00:00")),   # 3 is in use: skipped
        (4, "shop_users", 9, 10, ts("2026-01-01 00:00:00")),  # 9 does not exist: skipped
        (5, "shop_users", 3, 1, ts("2026-01-01 00:00:00")),   # 1 was freed: applies
        (6, "shop_users", 2, 3, ts("2026-01-01 00:00:00")),   # 3 now free: applies
        (7, "shop_products", 1, 2, ts("2026-01-01 00:00:00")),
    ])
    keys = {"shop_users": spark.createDataFrame([(k,) for k in (1, 2, 3, 4)], "key long"),
            "shop_products": spark.createDataFrame([(1,)], "key long")}
    got = {tuple(r) for r in resolve_key_changes(ch, keys).collect()}
    assert got == {("shop_users", 1, 6, 2), ("shop_users", 3, 1, 1), ("shop_users", 2, 3, 1),
                   ("shop_products", 1, 2, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_changes_match_sequential_replay(spark, scratch, scale):
    """The component-parallel resolution equals a plain sequential replay of all changes."""
    import duckdb

    from ordercraft.sources.snapshots import read_latest

    from .compare import sf_dir
    from .jobs import job
    root = sf_dir(scale)
    got = sorted(tuple(r) for r in job("remap_keys_cascade")(spark, root, scratch).collect())
    changes = duckdb.sql(f"select table_name, old_key, new_key from '{root}/key_changes.parquet' "
                         "order by change_id").fetchall()
    live = {t: {r[0] for r in duckdb.sql(f"select {k} from '{root}/{t}.parquet'").fetchall()}
            for t, k in [("shop_users", "user_id"), ("shop_products", "product_id"),
                         ("shop_orders", "order_id")]}
    origin, hops = {t: {} for t in live}, {t: {} for t in live}
    for t, old, new in changes:
        if t in live and old in live[t] and new not in live[t]:
            live[t].discard(old)
            live[t].add(new)
            origin[t][new] = origin[t].pop(old, old)
            hops[t][new] = hops[t].pop(old, 0) + 1
    want = sorted((t, o, k, hops[t][k]) for t in live for k, o in origin[t].items() if o != k)
    assert got == want
    # references follow their keys: no order line points at a renamed order id
    renamed_orders = {o for t, o, k, _ in want if t == "shop_orders"} - \
        {k for t, o, k, _ in want if t == "shop_orders"}
    lines = read_latest(spark, scratch, "shop_order_items")
    assert lines.filter(lines.order_id.isin(list(renamed_orders) or [-1])).count() == 0
