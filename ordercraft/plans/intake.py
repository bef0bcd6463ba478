"""Loading the raw order intake feed into the orders table.

Each ``batch_id`` is one all-or-nothing load statement.  A row violates

* ``not_null`` (user_id) when user_id is NULL,
* ``foreign_key`` (user_id) when user_id matches no user,
* ``domain`` (order_date) when a present, non-NULL date is not a valid
  ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` value,
* ``domain`` (status) when a present status has more than 20 characters,
* ``domain`` (amount) when a present amount, trimmed of spaces, is not an
  optionally negative decimal with at most 8 integer and 2 fraction digits.

A batch with any violation is rejected whole.  Accepted rows take defaults
for omitted fields (order_date = received_at, status = 'pending', amount =
NULL; a present NULL stays NULL) and are numbered as new orders after the
current maximum order_id, in (batch_id, intake_id) order.

Loads are resumable.  Every run writes its quarantine rows, its appended
rows and finally a ledger of the batches it decided, each into a folder named
by the run.  The ledger is the commit marker: a run counts only once its
ledger is committed, so a run interrupted earlier is invisible and is simply
done again by the next run, and a rerun skips every batch in a committed
ledger.  The ledger has one row per batch, so finding pending batches stays
cheap however many orders were appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import dense_index
from ..session import new_workspace
from ..sources.schemas import DECLARED, DEFAULT_STATUS, MONEY
from ..sources.snapshots import committed_snapshots, new_snapshot_id, write_snapshot
from ..sources.tables import Shop
from .integrity import require_table_schemas

DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?\z"
AMOUNT_PATTERN = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
MAX_STATUS = 20

ORDER_COLUMNS = ("order_id", "intake_id", "batch_id", "user_id", "order_date", "status", "amount")


def parse_order_time(text: Column) -> Column:
    """Zone-less timestamp of a valid intake date text, else NULL (no exception)."""
    def part(i):
        return F.nullif(F.regexp_extract(text, DATE_PATTERN, i), F.lit("")).try_cast("int")
    return F.when(text.rlike(DATE_PATTERN), F.try_make_timestamp_ntz(
        years=part(1), months=part(2), days=part(3),
        hours=F.coalesce(part(4), F.lit(0)), mins=F.coalesce(part(5), F.lit(0)),
        secs=F.coalesce(part(6), F.lit(0)).cast(T.DecimalType(8, 6))))


def _present(field: str) -> Column:
    return F.array_contains(F.col("present_fields"), F.lit(field))


def check_intake(intake: DataFrame, users: DataFrame) -> DataFrame:
    """Intake rows with ``_violations`` (array of (rule, column)) and parsed values."""
    # only the feed's user ids are looked up: the users table is streamed
    # against that (small) set instead of being de-duplicated whole
    wanted = intake.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    known = (users.select("user_id").join(wanted, "user_id").distinct()
             .withColumn("_known", F.lit(True)))
    rows = intake.join(known, "user_id", "left")
    parsed_date = parse_order_time(F.col("order_date"))
    trimmed = F.trim(F.col("amount"))

    def rule(cond, name, col):
        return F.when(cond, F.struct(F.lit(name).alias("rule"), F.lit(col).alias("column_name")))

    checks = F.array(
        rule(F.col("user_id").isNull(), "not_null", "user_id"),
        rule(F.col("user_id").isNotNull() & F.col("_known").isNull(), "foreign_key", "user_id"),
        rule(_present("order_date") & F.col("order_date").isNotNull() & parsed_date.isNull(),
             "domain", "order_date"),
        rule(_present("status") & (F.char_length("status") > MAX_STATUS), "domain", "status"),
        rule(_present("amount") & F.col("amount").isNotNull() & ~trimmed.rlike(AMOUNT_PATTERN),
             "domain", "amount"))
    return (rows
            .withColumn("_violations", F.filter(checks, lambda x: x.isNotNull()))
            .withColumn("_order_date", F.when(_present("order_date"), parsed_date)
                        .otherwise(F.col("received_at")))
            .withColumn("_status", F.when(_present("status"), F.col("status"))
                        .otherwise(F.lit(DEFAULT_STATUS)))
            .withColumn("_amount", F.when(_present("amount"), trimmed.try_cast(MONEY)))
            .drop("_known"))


def intake_default_audit(intake: DataFrame) -> DataFrame:
    """Rows per batch that leave out their date, status or amount and so take the default."""
    def left_out(field):
        listed = F.exists("present_fields", lambda name: name.eqNullSafe(F.lit(field)))
        return F.count_if(~F.coalesce(listed, F.lit(False)))

    return intake.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), left_out("order_date").alias("default_dates"),
        left_out("status").alias("default_statuses"), left_out("amount").alias("default_amounts"))


def intake_violations(checked: DataFrame) -> DataFrame:
    """One row per (intake_id, rule, column_name) that fails."""
    return (checked.select("batch_id", "intake_id", F.explode("_violations").alias("v"))
            .select("batch_id", "intake_id", "v.rule", "v.column_name"))


def batch_decisions(checked: DataFrame) -> DataFrame:
    """(batch_id, rows, bad_rows, accepted) per batch."""
    return (checked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.size("_violations") > 0, F.lit(1))).alias("bad_rows"))
            .withColumn("accepted", F.col("bad_rows") == 0))


def number_accepted(checked: DataFrame, decisions: DataFrame, first_id) -> DataFrame:
    """Rows of accepted batches as new orders numbered from ``first_id``."""
    accepted = checked.join(decisions.filter("accepted").select("batch_id"), "batch_id", "left_semi")
    numbered = dense_index(accepted, ["batch_id", "intake_id"], first_id, "order_id")
    return numbered.select("order_id", "intake_id", "batch_id", "user_id",
                           F.col("_order_date").alias("order_date"),
                           F.col("_status").alias("status"),
                           F.col("_amount").alias("amount"))


def max_order_id(orders: DataFrame) -> int:
    value = orders.agg(F.max("order_id")).first()[0]
    return int(value or 0)


def intake_batch_outcomes(intake: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Size, bad rows, decision and assigned order id range of every batch."""
    checked = check_intake(intake, users)
    decisions = batch_decisions(checked)
    loaded = number_accepted(checked, decisions, max_order_id(orders) + 1)
    ranges = loaded.groupBy("batch_id").agg(F.min("order_id").alias("first_order_id"),
                                            F.max("order_id").alias("last_order_id"))
    return (decisions.join(ranges, "batch_id", "left")
            .select("batch_id", "rows", "bad_rows", "accepted", "first_order_id", "last_order_id"))


# ---------------------------------------------------------------- resumable load

APPENDED_SCHEMA = ("order_id bigint, intake_id bigint, batch_id bigint, user_id bigint, "
                   "order_date timestamp_ntz, status string, amount decimal(10,2)")
QUARANTINE_SCHEMA = "batch_id bigint, intake_id bigint, rule string, column_name string"
LEDGER_SCHEMA = "batch_id bigint, rows bigint, bad_rows bigint, accepted boolean"


def committed_runs(spark: SparkSession, base: str) -> list[str]:
    """Run ids whose batch ledger is committed, oldest first."""
    return [p.rstrip("/").rsplit("/", 1)[1] for p in committed_snapshots(spark, base, "intake_batches")]


def _read_runs(spark: SparkSession, base: str, table: str, schema: str,
               runs: list[str] | None = None) -> DataFrame:
    runs = committed_runs(spark, base) if runs is None else runs
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{base.rstrip('/')}/{table}/{r}" for r in runs])


def appended_orders(spark: SparkSession, base: str, runs: list[str] | None = None) -> DataFrame:
    """Rows appended by committed loads under ``base`` (by default all; empty if none)."""
    return _read_runs(spark, base, "appended_orders", APPENDED_SCHEMA, runs)


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Violations of every batch rejected by a committed load."""
    return _read_runs(spark, base, "intake_quarantine", QUARANTINE_SCHEMA)


def decided_batches(spark: SparkSession, base: str) -> DataFrame:
    """(batch_id, rows, bad_rows, accepted) of every batch a committed load decided."""
    return _read_runs(spark, base, "intake_batches", LEDGER_SCHEMA)


def orders_after_load(orders: DataFrame, base: str) -> DataFrame:
    """The orders table as of now: the stored rows plus every committed append."""
    extra = appended_orders(orders.sparkSession, base).select(*DECLARED["shop_orders"].fieldNames())
    return orders.select(*DECLARED["shop_orders"].fieldNames()).unionByName(extra)


def load_order_intake(intake: DataFrame, users: DataFrame, orders: DataFrame, base: str,
                      last_id: int | None = None) -> DataFrame:
    """Validate pending batches, quarantine rejected ones and append accepted rows.

    Batches already appended or quarantined by an earlier committed run are
    skipped, so a rerun after a stop neither appends a batch twice nor skips
    one.  Every pending batch is validated (and the result checkpointed)
    before anything is written.  New ids continue after the largest stored or
    appended order_id, or after ``last_id`` when that is larger (so ids of
    deleted orders are never issued again).  Returns all rows appended under
    ``base``.
    """
    spark = intake.sparkSession
    done = decided_batches(spark, base).select("batch_id")
    pending = intake.join(done, "batch_id", "left_anti")
    checked = check_intake(pending, users).checkpoint(eager=True)
    decisions = batch_decisions(checked).checkpoint(eager=True)
    run = new_snapshot_id()
    rejected = decisions.filter(~F.col("accepted")).select("batch_id")
    write_snapshot(intake_violations(checked).join(rejected, "batch_id", "left_semi"),
                   base, "intake_quarantine", run)
    first_id = max(max_order_id(orders_after_load(orders, base)), last_id or 0) + 1
    write_snapshot(number_accepted(checked, decisions, first_id), base, "appended_orders", run)
    # the ledger goes last: once it is committed, the whole run counts
    write_snapshot(decisions.select("batch_id", "rows", "bad_rows", "accepted"),
                   base, "intake_batches", run)
    return appended_orders(spark, base)


# ---------------------------------------------------------------- entry points

def run_intake_violations(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """All violations, written as a quarantine table and read back."""
    s = Shop(spark, root)
    found = intake_violations(check_intake(s.table("order_intake"), s.users))
    path = write_snapshot(found, base or new_workspace(spark, "intake_violations"),
                          "intake_violations")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def run_load_order_intake(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return load_order_intake(s.table("order_intake"), s.users, s.orders,
                             base or new_workspace(spark, "order_intake"))


def run_intake_batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return intake_batch_outcomes(s.table("order_intake"), s.users, s.orders)


def run_intake_default_audit(spark: SparkSession, root: str) -> DataFrame:
    return intake_default_audit(Shop(spark, root).table("order_intake"))
