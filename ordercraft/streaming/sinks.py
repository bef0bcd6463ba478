"""An idempotent upsert log for maintained tables.

Each batch of changed rows (a micro-batch, or one refresh) is written with
its batch id as a data column into a new attempt folder; a replayed batch
writes another attempt of the same batch, and readers take the newest
committed attempt of each batch, so a replay never double-counts.  The
current table is, per key, the row from the highest batch id.  ``compact``
writes the current table as a snapshot covering every batch so far; later
reads start from the newest snapshot and only read newer batches.  Nothing
is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.snapshots import latest_attempts, write_attempt

_WIDTH = 12
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class UpsertLog:
    def __init__(self, path: str, key_cols, compact_every: int | None = None):
        """``compact_every``: write a compacted snapshot after every that many batches."""
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)
        self.compact_every = compact_every

    @property
    def _batches(self) -> str:
        return f"{self.path}/batches"

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/compacted"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Record the changed rows of batch ``batch_id`` (replays are harmless)."""
        write_attempt(changed.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")),
                      self._batches, f"b{int(batch_id):0{_WIDTH}d}")
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(changed.sparkSession)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(name[1:]) for name in latest_attempts(spark, self._batches))

    def next_batch_id(self, spark: SparkSession) -> int:
        ids = self.batch_ids(spark)
        return ids[-1] + 1 if ids else 0

    def _log_rows(self, spark: SparkSession) -> DataFrame | None:
        snaps = latest_attempts(spark, self._snapshots)
        upto, snapshot = -1, None
        if snaps:
            name = max(snaps)
            upto, snapshot = int(name[4:]), spark.read.parquet(snaps[name])
        batches = {int(n[1:]): p for n, p in latest_attempts(spark, self._batches).items()}
        newer = [p for b, p in sorted(batches.items()) if b > upto]
        rows = spark.read.parquet(*newer) if newer else None
        if snapshot is not None:
            rows = snapshot if rows is None else snapshot.unionByName(rows)
        return rows

    def _latest(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.key_cols and c != "_batch"]
        latest = log.groupBy(*self.key_cols).agg(
            F.max(F.struct(F.col("_batch"), *[F.col(c) for c in values])).alias("_row"))
        return latest.select(*self.key_cols, *[F.col(f"_row.{c}").alias(c) for c in values],
                             F.col("_row._batch").alias("_batch"))

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Latest row per key (empty with ``schema`` when nothing was written)."""
        log = self._log_rows(spark)
        if log is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        return self._latest(log).drop("_batch")

    def compact(self, spark: SparkSession) -> str | None:
        """Write the current table as a snapshot covering all batches written so far."""
        log = self._log_rows(spark)
        if log is None:
            return None
        upto = log.agg(F.max("_batch")).first()[0]
        return write_attempt(self._latest(log), self._snapshots, f"upto{int(upto):0{_WIDTH}d}")


def start_stream(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update",
                 trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` into a foreachBatch ``sink`` with a checkpoint.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, for example
    ``{"processingTime": "1 minute"}``; by default everything available is
    processed and the query stops.  State is kept in RocksDB, outside the executors'
    heap, where the session has Spark's default store.
    """
    conf = stream.sparkSession.conf
    if "HDFSBackedStateStoreProvider" in conf.get(_STATE_STORE):
        conf.set(_STATE_STORE, _ROCKSDB)
    return (stream.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
