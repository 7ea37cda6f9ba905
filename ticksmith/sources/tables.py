"""Batch and stream readers for the captured tables.

Every reader takes the folder that holds the tables and uses a fixed schema,
so nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import ensure_utc, table_path

MESSAGE_ID = ("topic", "partition", "offset")
DEFAULT_TOPICS = ("ticks", "ticks_traced")


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick topics as captured rows; captured copies are still present."""
    return _read(spark, data_dir, "tick_messages", schemas.MESSAGE)


def quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "quote_responses", schemas.QUOTE_RESPONSE)


def tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "tick_store", schemas.STORED_TICK)


def trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "trace_spans", schemas.SPAN)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Hadoop's FileSystem (works on HDFS and object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream from its first row.

    A table stored as a folder of Parquet files is streamed from that folder.
    A file stream cannot be pointed at a single file, so a table stored as one
    file is streamed from its parent folder with a glob filter on its name.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def tick_messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The captured topics as a stream, read from the first retained row."""
    return stream(spark, data_dir, "tick_messages", schemas.MESSAGE, max_files_per_trigger)


def dealt_out(messages: DataFrame) -> DataFrame:
    """Messages spread over all cores, if fewer tasks than cores would read and decode them.

    That is so for captures of few row groups. They are dealt by message id, so a later ``distinct`` on
    columns that include the id needs no further shuffle. Bodies of larger captures are never shuffled.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(cores, *MESSAGE_ID) if messages.rdd.getNumPartitions() < cores else messages


def one_per_message(df: DataFrame, keys: Iterable[str] = MESSAGE_ID) -> DataFrame:
    """Keep one row per message id.

    The capture wrote some messages twice as whole-row copies, so any copy is
    the message. Call this after projecting to the columns a job needs, so the
    shuffle moves narrow rows; the partial aggregate drops copies map-side.
    """
    return df.dropDuplicates(list(keys))


def select_topics(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    return df.where(F.col("topic").isin(list(topics)))
