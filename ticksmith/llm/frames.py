"""Small helpers shared by the operators: scratch tables, row streams with whole groups."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20


_local: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names, which all executors share.

    Only a local session without that setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or _local.get(context.applicationId)
    if folder is None:
        if not context.master.startswith("local") or "cluster" in context.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _local[context.applicationId] = tempfile.mkdtemp(prefix="checkpoints-")
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared folder and go on from there."""
    context = frame.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def map_arrow(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """mapInArrow with record batches of a few megabytes, whatever the rows' size.

    Spark's default fills a batch with 10,000 rows, which takes too much memory for long texts. Python
    workers live on after a task, so each gives back the memory that it no longer uses.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return frame.mapInArrow(run, schema)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup a stream sorted by key into tables that never cut a key's rows."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut == 0:
            continue
        held[-1] = batch.slice(0, cut)
        yield pa.Table.from_batches(held).combine_chunks()
        held, rows = [batch.slice(cut)], batch.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
