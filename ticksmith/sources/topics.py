"""Topic sinks: keyed messages to Kafka or to a file topic with the same columns.

A file topic is a Parquet folder of ``key, value, partition`` rows. Messages
are placed in a topic partition by a hash of their key, as Kafka's default
partitioner does, so all messages of one symbol share a partition and keep
their order there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def keyed(messages: DataFrame, key_col: str = "symbol", value_col: str = "value") -> DataFrame:
    """``key`` (UTF-8 bytes of the key column) and ``value`` (UTF-8 bytes) of each message."""
    return messages.select(F.encode(F.col(key_col), "UTF-8").alias("key"),
                           F.encode(F.col(value_col), "UTF-8").alias("value"))


def with_topic_partition(messages: DataFrame, partitions: int) -> DataFrame:
    return messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))


def write_file_topic(messages: DataFrame, target: str, partitions: int = 8, mode: str = "append",
                     headers: tuple[str, ...] = (), order: tuple[str, ...] = ()) -> None:
    """Append keyed messages to a file topic, one folder per topic partition.

    ``headers`` names extra columns stored beside each message, as Kafka
    record headers would carry them. ``order`` names columns that put the
    messages of a partition in order; a large partition is cut by them into
    files that follow each other, so no task takes a whole partition.
    """
    columns = ["key", "value", *headers, *(c for c in order if c not in headers)]
    placed = with_topic_partition(messages.select(*columns), partitions)
    (placed.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
     .select("key", "value", *headers, "partition")
     .write.mode(mode).partitionBy("partition").parquet(target))


def write_numbered_topic(messages: DataFrame, target: str, batch_id: int, order: tuple[str, ...], partitions: int = 8,
                         headers: tuple[str, ...] = ()) -> None:
    """Write a micro-batch to a file topic whose messages have offsets, as a broker would number them.

    ``order`` puts the messages of a topic partition in order; its first column is the message time and
    is stored as ``timestamp``. Messages are numbered within each hour, and hours by their sizes, so no
    task sorts a whole partition. The next offset of each partition is kept beside the topic; a redone
    batch starts from the same ones and replaces its earlier attempt.
    """
    spark = messages.sparkSession
    ends = lambda batch: f"{target}-offsets/batch_id={batch}"
    hour = F.coalesce(F.date_trunc("hour", order[0]), F.timestamp_seconds(F.lit(0)))
    placed = with_topic_partition(messages, partitions).withColumn("_hour", hour)
    earlier = Window.partitionBy("partition").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (placed.groupBy("partition", "_hour").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    known = spark.read.schema("partition int, next long").parquet(ends(batch_id - 1)) if batch_id else \
        spark.createDataFrame([], "partition int, next long")
    hours = hours.join(known, "partition", "left").withColumn("_start", F.col("_start") + F.coalesce("next", F.lit(0)))
    within = Window.partitionBy("partition", "_hour").orderBy(*order)
    numbered = (placed.join(hours.select("partition", "_hour", "_start"), ["partition", "_hour"])
                .withColumn("offset", F.col("_start") + F.row_number().over(within) - 1))
    (numbered.select("key", "value", *headers, "offset", F.col(order[0]).alias("timestamp"), "partition")
     .repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").partitionBy("partition").parquet(f"{target}/batch_id={batch_id}"))
    (hours.select("partition", (F.col("_start") + F.col("_n")).alias("next")).unionByName(known)
     .groupBy("partition").agg(F.max("next").alias("next")).coalesce(1).write.mode("overwrite").parquet(ends(batch_id)))


def numbered_topic_stream(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A file topic with offsets as a stream with the columns of captured messages."""
    layout = "key binary, value binary, partition int, offset long, timestamp timestamp"
    return spark.readStream.schema(layout).parquet(target).select(
        "key", "value", F.lit(name).alias("topic"), "partition", "offset", "timestamp", F.lit(0).alias("timestamp_type"))


def kafka_sink_options(topic: str, bootstrap_servers: str) -> dict[str, str]:
    """Options of Spark's Kafka sink; the idempotent producer keeps each key's messages in order."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
            "kafka.acks": "all", "kafka.enable.idempotence": "true"}


def kafka_sink(topic: str, bootstrap_servers: str) -> Callable[[DataFrame], None]:
    """A sink for the publishing jobs: sends ``key`` and ``value``, and fails the batch if a send fails."""
    def send(messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(topic, bootstrap_servers)).save()

    return send


def read_file_topic(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("key binary, value binary, partition int").parquet(target)


def kafka_options(bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for reading whole tick topics from the first retained offset."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The tick topics as a Kafka stream with the columns of the captured topic rows.

    Needs Spark's Kafka connector on the classpath. The result can be passed as
    the source of any job in :mod:`ticksmith.streaming.jobs`.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"))
