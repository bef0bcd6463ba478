"""Streaming reads of the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import DECLARED
from ..sources.snapshots import _fs_and_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as an append-only stream, files in arrival order.

    A table stored as a folder of files is streamed as such; a table stored
    as one file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, jpath = _fs_and_path(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
