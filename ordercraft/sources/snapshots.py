"""Immutable table snapshots.

Parquet files cannot be updated in place, so every mutating job writes a new
snapshot folder ``<base>/<table>/<snapshot_id>`` and readers take the newest
folder that carries Spark's ``_SUCCESS`` marker.  A failed or interrupted
write therefore never replaces the previous snapshot.  Tables that must change
together are written as a set, which counts only once all of it is there.  Folders are listed via
the Hadoop FileSystem API, so the same code works on HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


_IN_SET = "-set"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def new_snapshot_id() -> str:
    """Sortable, unique snapshot name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def _set_marker(base: str, snapshot_id: str) -> str:
    return f"{base.rstrip('/')}/_sets/{snapshot_id}"


def committed_snapshots(spark: SparkSession, base: str, table: str) -> list[str]:
    """Snapshot folders of ``table`` whose write completed, oldest first."""
    fs, root = _fs_and_path(spark, f"{base.rstrip('/')}/{table}")
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            p = status.getPath()
            whole = not p.getName().endswith(_IN_SET) or path_exists(spark, _set_marker(base, p.getName()))
            if whole and fs.exists(p.suffix("/_SUCCESS")):
                done.append(p.toString())
    return sorted(done)


def write_snapshot(df: DataFrame, base: str, table: str, snapshot_id: str | None = None,
                   partition_by=None) -> str:
    """Write ``df`` as a new snapshot of ``table`` and return its folder.

    The folder must not exist yet: snapshots are never overwritten.
    """
    path = f"{base.rstrip('/')}/{table}/{snapshot_id or new_snapshot_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_together(tables: dict[str, DataFrame], base: str, check=None) -> dict[str, str]:
    """Write one snapshot of every table; readers see all of them or none.

    ``check`` gets the written folders by table name and may raise to reject the set.
    """
    snapshot_id = new_snapshot_id() + _IN_SET
    paths = {name: write_snapshot(df, base, name, snapshot_id) for name, df in tables.items()}
    if check is not None:
        check(paths)
    fs, marker = _fs_and_path(next(iter(tables.values())).sparkSession, _set_marker(base, snapshot_id))
    fs.create(marker, False).close()
    return paths


def read_latest(spark: SparkSession, base: str, table: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot of ``table``, or None when there is none."""
    snaps = committed_snapshots(spark, base, table)
    if not snaps:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snaps[-1])


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return fs.exists(p)


def write_attempt(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` into a new folder ``<root>/<name>.<attempt>`` and return it.

    Retrying a step (for example a replayed micro-batch) writes another
    attempt instead of replacing files; readers take the newest committed
    attempt of each name (see ``latest_attempts``).
    """
    path = f"{root.rstrip('/')}/{name}.{new_snapshot_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """Newest committed attempt folder per name under ``root``."""
    fs, jroot = _fs_and_path(spark, root)
    if not fs.exists(jroot):
        return {}
    best: dict[str, str] = {}
    for status in fs.listStatus(jroot):
        p = status.getPath()
        name, dot, attempt = p.getName().partition(".")
        if not (status.isDirectory() and dot and fs.exists(p.suffix("/_SUCCESS"))):
            continue
        if name not in best or attempt > best[name][0]:
            best[name] = (attempt, p.toString())
    return {name: path for name, (_, path) in best.items()}
