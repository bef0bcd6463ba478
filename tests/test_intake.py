"""Intake validation, defaults, batch rejection and resumable loading."""

import datetime as dt
from decimal import Decimal as D

from ordercraft.plans import intake
from ordercraft.sources.schemas import DECLARED

from .fixtures import orders, users

ALL = ["user_id", "order_date", "status", "amount"]
T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _intake(spark, rows):
    """Feed rows made up for the tests, some deliberately malformed."""
    return spark.createDataFrame(
        [(i, b, u, d, s, a, p, T0) for i, b, u, d, s, a, p in rows], DECLARED["order_intake"])


def _world(spark):
    u = users(spark, [(1, "a", "a@x", None, "X"), (2, "b", "b@x", None, "X")])
    o = orders(spark, [(40, 1, None, "completed", D("1.00"))])
    return u, o


def test_rules_defaults_and_numbering(spark, scratch):
    u, o = _world(spark)
    feed = _intake(spark, [
        (1, 1, 1, "2026-10-01 10:00:00", "completed", " 45.10 ", ALL),
        (2, 1, 2, "2026-10-01", None, "76.2", ALL),                      # present NULL status
        (3, 1, 1, None, None, None, ["user_id"]),                        # omitted fields
        (4, 2, 1, "2026-02-30", "completed", "1.00", ALL),               # impossible date
        (5, 2, None, "2026-10-01T08:00:00", "x" * 21, "12,50", ALL),     # three violations
        (6, 3, 9, "2026-10-01 10:00:00", "pending", "-3.00", ALL),       # unknown user
        (7, 4, 2, "2026-10-02T01:02:03", "shipped", "99999999.99", ALL),
    ])
    checked = intake.check_intake(feed, u)
    found = {(r.intake_id, r.rule, r.column_name) for r in intake.intake_violations(checked).collect()}
    assert found == {(4, "domain", "order_date"), (5, "not_null", "user_id"),
                     (5, "domain", "status"), (5, "domain", "amount"), (6, "foreign_key", "user_id")}
    loaded = {r.intake_id: tuple(r) for r in intake.load_order_intake(feed, u, o, scratch).collect()}
    assert loaded == {
        1: (41, 1, 1, 1, dt.datetime(2026, 10, 1, 10), "completed", D("45.10")),
        2: (42, 2, 1, 2, dt.datetime(2026, 10, 1), None, D("76.20")),
        3: (43, 3, 1, 1, T0, "pending", None),
        7: (44, 7, 4, 2, dt.datetime(2026, 10, 2, 1, 2, 3), "shipped", D("99999999.99")),
    }
    quarantine = {(r.batch_id, r.intake_id) for r in intake.quarantined(spark, scratch).collect()}
    assert quarantine == {(2, 4), (2, 5), (3, 6)}


def test_rerun_appends_nothing_twice(spark, scratch):
    u, o = _world(spark)
    first = _intake(spark, [(1, 1, 1, "2026-10-01", "completed", "1.00", ALL)])
    intake.load_order_intake(first, u, o, scratch)
    both = _intake(spark, [(1, 1, 1, "2026-10-01", "completed", "1.00", ALL),
                           (2, 2, 2, "2026-10-02", "completed", "2.00", ALL)])
    rows = sorted(tuple(r)[:3] for r in intake.load_order_intake(both, u, o, scratch).collect())
    assert rows == [(41, 1, 1), (42, 2, 2)]
    rows = intake.load_order_intake(both, u, o, scratch).count()
    assert rows == 2


def test_batch_outcomes(spark):
    u, o = _world(spark)
    feed = _intake(spark, [(1, 5, 1, None, None, "1.00", ALL), (2, 5, 1, None, None, "x", ALL),
                           (3, 6, 2, None, None, "2.00", ALL), (4, 6, 2, None, None, "3.00", ALL)])
    got = {r.batch_id: tuple(r)[1:] for r in intake.intake_batch_outcomes(feed, u, o).collect()}
    assert got == {5: (2, 1, False, None, None), 6: (2, 0, True, 41, 42)}


def test_run_without_committed_ledger_is_invisible_and_redone(spark, scratch):
    from ordercraft.sources.snapshots import write_snapshot
    u, o = _world(spark)
    feed = _intake(spark, [(1, 1, 1, "2026-10-01", "completed", "1.00", ALL)])
    # a run that stopped after writing its appended rows but before its ledger
    stray = spark.createDataFrame([(41, 1, 1, 1, None, "completed", D("1.00"))], intake.APPENDED_SCHEMA)
    write_snapshot(stray, scratch, "appended_orders", "00000000T000000000000-stray")
    assert intake.appended_orders(spark, scratch).count() == 0
    loaded = [tuple(r)[:3] for r in intake.load_order_intake(feed, u, o, scratch).collect()]
    assert loaded == [(41, 1, 1)]
    assert [tuple(r) for r in intake.decided_batches(spark, scratch).collect()] == [(1, 1, 0, True)]


def test_ids_continue_after_a_given_last_id(spark, scratch):
    u, o = _world(spark)
    feed = _intake(spark, [(1, 1, 1, "2026-10-01", "completed", "1.00", ALL)])
    loaded = [r.order_id for r in intake.load_order_intake(feed, u, o, scratch, last_id=500).collect()]
    assert loaded == [501]


def test_dates_and_amounts_are_strict(spark):
    """Second 60 and trailing newlines are not valid (values made up for the test)."""
    from pyspark.sql import functions as F
    from ordercraft.plans.intake import AMOUNT_PATTERN, parse_order_time
    rows = spark.createDataFrame([("2026-01-02 10:00:60",), ("2026-01-02\n",), ("2026-01-02 10:00:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_order_time(F.col("t"))).collect()] == [True, True, False]
    amounts = spark.createDataFrame([("12.50\n",), ("12.50",)], "a string")
    assert [r[0] for r in amounts.select(F.col("a").rlike(AMOUNT_PATTERN)).collect()] == [False, True]
