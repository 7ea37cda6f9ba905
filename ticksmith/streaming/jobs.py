"""Continuous jobs: storage, averages, running counts, latest prices and trace assembly.

Every job reads a streaming DataFrame of raw topic messages (Spark's Kafka
source in deployment, or a file stream of captured rows), keeps its progress
in a checkpoint, and writes each micro-batch so that a replayed batch changes
nothing: per-batch outputs overwrite their own ``batch_id`` folder, and tick
table appends are absorbed by the last-write-wins read.

A capture can hold messages twice. The storage and averages jobs absorb such copies, and
the publishing job does within a micro-batch. For the others a capture first goes
through :func:`clean_topic_job`, whose output they read instead.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from .. import schemas
from ..functions import messages as M
from ..operators import aggregates, lineage, quotes, store
from ..sources import tick_table, topics
from ..sources.tables import MESSAGE_ID, dealt_out

log = logging.getLogger(__name__)

HEARTBEAT = "heartbeat"

# A storage batch with more valid ticks than this is a backlog and is written like a bulk load.
BACKLOG_TICKS = 1_000_000

# Checked messages take about three times the room of their Parquet files, so they are kept in more parts than were read.
PARTS_PER_READ = 4

# Sends a batch of messages with ``key`` and ``value`` on, see topics.kafka_sink.
Sink = Callable[[DataFrame], None]

# Columns a storage batch keeps after checking, and those that it also keeps to write spans; cached per batch.
_STORAGE_COLUMNS = (*MESSAGE_ID, "message_time", "key", "value", "reject_reason", "symbol", "price", "trade_time")
_SPAN_COLUMNS = ("json_ok", "trace_id", "parent_span_id", "sampled")


def _start(frame: DataFrame, checkpoint: str, handler=None, output_mode: str = "append",
           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    w = frame.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if handler is not None:
        w = w.foreachBatch(handler)
    return w.start()


def _start_by_own_watermark(spark: SparkSession, windows: DataFrame, checkpoint: str, handler,
                            trigger: dict | None) -> StreamingQuery:
    """Start a windowed aggregate that drops late rows by the watermark now in force.

    By default Spark allows several stateful steps in a query, and then filters late rows by the
    watermark of the batch before. The setting is read when a query starts.
    """
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "false")
    try:
        return _start(windows, checkpoint, handler, output_mode="append", trigger=trigger)
    finally:
        spark.conf.set(setting, before) if before is not None else spark.conf.unset(setting)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def clean_topic_job(source: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy a captured topic to a folder that holds each message once.

    The state keeps every message id, without a watermark, so a copy is dropped however late it
    comes and no message is lost. Use RocksDB state for captures larger than memory.
    """
    return (source.dropDuplicates(list(MESSAGE_ID)).writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).format("parquet").start(target))


def quarantine_job(source: DataFrame, target: str, checkpoint: str, require: tuple[str, ...] = M.ALL_FIELDS,
                   trigger: dict | None = None, tz: str = "UTC") -> StreamingQuery:
    """Write rejected messages with reason and raw value, beside a job that aggregates the valid ones."""
    checked = M.check(source.withColumnRenamed("timestamp", "message_time"), require=require, tz=tz)
    rejects = M.keep(checked, F.col("reject_reason").isNotNull(), [*MESSAGE_ID, "message_time", "reject_reason", "value"])
    return (rejects.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).format("parquet").start(target))


def storage_job(spark: SparkSession, source: DataFrame, location: str, quarantine: str,
                checkpoint: str, spans: str | None = None, trigger: dict | None = None,
                tz: str = "UTC", table: str | None = None) -> StreamingQuery:
    """Consume raw messages into the keyed tick table.

    Each batch is decoded with the fixed body schema and checked with all
    fields required. Rejects go to ``quarantine`` with reason and raw value;
    valid ticks are appended as storage rows (six decimals, 32 bits), and
    readers keep the last write per key. With ``spans``, one ``save_data``
    span per sampled traced message is written as well. With the name of the
    ``table``, new trade dates are registered in the catalog. Valid and rejected
    counts of each batch are logged. A failed write fails the batch, which is
    redone from the checkpoint on restart. Keys and bodies of valid ticks are not kept after checking, nor
    are trace ids of unsampled ones; without ``spans``, no trace fields are. What is kept is dealt out by
    message id, and a backlog then by date and key, so that tasks stay small however much a batch reads.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spread = dealt_out(batch)
        checked = M.check(spread.withColumnRenamed("timestamp", "message_time"), tz=tz)
        rejected, sampled = F.col("reject_reason").isNotNull(), F.col("sampled")
        needed = {"message_time": rejected, "key": rejected, "value": rejected, "trace_id": sampled, "parent_span_id": sampled}
        columns = _STORAGE_COLUMNS if spans is None else _STORAGE_COLUMNS + _SPAN_COLUMNS
        checked = checked.select(*[F.when(needed[c], F.col(c)).alias(c) if c in needed else c for c in columns])
        parts = max(batch.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
        if spread is batch:  # a few tasks may have read all rows, as a row group is never split
            checked = checked.repartition(PARTS_PER_READ * parts, *MESSAGE_ID)
        checked = checked.persist()
        try:
            counts = checked.agg(F.count_if(F.col("reject_reason").isNull()).alias("valid"),
                                 F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")).first().asDict()
            log.info("storage batch %s: %s", batch_id, counts)
            (checked.where(F.col("reject_reason").isNotNull())
             .select(*MESSAGE_ID, "message_time", "reject_reason", "key", "value")
             .repartition(*MESSAGE_ID).dropDuplicates(list(MESSAGE_ID))  # rejects are few, and so are their files
             .write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id)))
            valid = checked.where(F.col("reject_reason").isNull())
            backlog = counts["valid"] > BACKLOG_TICKS
            tick_table.append(store.message_versions(store.storage_rows(valid if backlog else valid.coalesce(parts))),
                              location, table=table, bulk=backlog)
            if spans is not None:
                (lineage.storage_spans(checked).distinct()
                 .write.mode("overwrite").parquet(_batch_folder(spans, batch_id)))
        finally:
            checked.unpersist()

    return _start(source, checkpoint, write_batch, trigger=trigger, name=None)


def write_rejects(checked: DataFrame, quarantine: str | None, batch_id: int) -> None:
    """Keep a micro-batch's rejected messages in its own folder; a heartbeat is not one of them."""
    if quarantine is not None:
        (checked.where("reject_reason IS NOT NULL").where(F.col("topic") != HEARTBEAT)
         .select(*MESSAGE_ID, "message_time", "reject_reason", "value").write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id)))


def arrival_averages_job(spark: SparkSession, source: DataFrame, target: str, checkpoint: str, width_ms: int = 5000,
                         trigger: dict | None = None, sink: Sink | None = None, quarantine: str | None = None) -> StreamingQuery:
    """Publish the mean price per symbol of each arrival batch to the averages topic.

    Arrival batches are ``width_ms`` slices of broker time. Messages must come in order of broker time;
    within a slice any order will do. Each micro-batch leaves the messages of the slice that is still open
    in its own folder beside the checkpoint, and the next one takes them up. So a slice spread over several
    micro-batches is published once, when a message past its end has been read, and a message captured twice
    counts once. Copies that come after their slice was published are too late to count. After a capture's
    last message, a :func:`heartbeat` closes the last slice. Only a valid price is required; the others go
    to ``quarantine``, if given.
    """
    state = f"{checkpoint}-open"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = M.check(dealt_out(batch).withColumnRenamed("timestamp", "message_time"), require=("price",))
        rows = checked.select(*MESSAGE_ID, "message_time", aggregates.window_start_ms(F.col("message_time"), width_ms).alias("slice"),
                              "reject_reason", F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"), "symbol", "price")
        before = None
        if batch_id > 0:
            carried = spark.read.schema(rows.schema).parquet(_batch_folder(state, batch_id - 1))
            before = carried.agg(F.max("slice")).first()[0]
            if before is not None:
                rows = rows.where(F.col("slice") >= before).unionByName(carried)
        rows = rows.distinct().persist()
        try:
            newest = rows.agg(F.max("slice")).first()[0]
            is_open = F.col("slice") == F.lit(newest)
            write_rejects(rows.where(~is_open) if newest is not None else rows, quarantine, batch_id)
            seconds = (F.col("slice") + width_ms) / F.lit(1000.0)
            average = F.col("price_sum") / F.col("n")
            closed = (rows.where(~is_open).where("price IS NOT NULL").groupBy("slice", "symbol")
                      .agg(F.sum("price").alias("price_sum"), F.count("price").alias("n")))
            out = closed.select(
                F.timestamp_millis("slice").alias("batch_start"), "symbol", average.alias("average"), "n", seconds.alias("timestamps"),
                F.encode("symbol", "UTF-8").alias("key"), M.encode_average(F.col("symbol"), average, seconds).alias("value"))
            if sink is not None:
                sink(out)
            out.write.mode("overwrite").parquet(_batch_folder(target, batch_id))
            rows.where(is_open).write.mode("overwrite").parquet(_batch_folder(state, batch_id))
        finally:
            rows.unpersist()

    return _start(source, checkpoint, write_batch, trigger=trigger)


def heartbeat(messages: DataFrame, after_ms: int = 5000) -> DataFrame:
    """One message without a body, ``after_ms`` after the last one, which tells a job that time has passed."""
    at = F.timestamp_millis(F.max(M.epoch_ms(F.col("timestamp"))) + after_ms)
    row = {"topic": F.lit(HEARTBEAT), "partition": F.lit(0), "offset": F.lit(0), "timestamp": at}
    return messages.agg(at.alias("_at")).where("_at IS NOT NULL").select(
        *[(F.col("_at") if f.name == "timestamp" else row.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name) for f in schemas.MESSAGE])


def publish_job(spark: SparkSession, source: DataFrame, target: str, quarantine: str, checkpoint: str,
                partitions: int = 8, trigger: dict | None = None, tz: str = "UTC",
                sink: Sink | None = None) -> StreamingQuery:
    """Republish valid ticks to a target topic as keyed JSON messages, in offset order.

    The target is a file topic, or with ``sink`` a live one.

    Each micro-batch overwrites its own folder of the target, so a batch that
    is redone after a failure replaces its earlier attempt and a restart
    resumes after the last committed batch. Rejects are quarantined.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = M.check(dealt_out(batch).withColumnRenamed("timestamp", "message_time"), tz=tz)
        rejected = F.col("reject_reason").isNotNull()
        checked = checked.select(*MESSAGE_ID, "message_time", "reject_reason", F.when(rejected, F.col("value")).alias("value"), "symbol",
                                 F.when(~rejected, M.encode_ticks(checked)).alias("message")).distinct().persist()
        try:
            (checked.where(F.col("reject_reason").isNotNull())
             .select(*MESSAGE_ID, "message_time", "reject_reason", "value")
             .write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id)))
            valid = checked.where(F.col("reject_reason").isNull())
            out = valid.select(F.encode("symbol", "UTF-8").alias("key"), F.encode("message", "UTF-8").alias("value"),
                               "message_time", "offset")
            if sink is not None:
                sink(out.repartition("key").sortWithinPartitions("message_time", "offset"))
            else:
                topics.write_file_topic(out, _batch_folder(target, batch_id), partitions, mode="overwrite",
                                        order=("message_time", "offset"))
        finally:
            checked.unpersist()

    return _start(source, checkpoint, write_batch, trigger=trigger)


def quote_publish_job(spark: SparkSession, responses: DataFrame, target: str, checkpoint: str,
                      spans: str | None = None, sample_rate: float = 100.0, partitions: int = 8,
                      trigger: dict | None = None, sink: Sink | None = None) -> StreamingQuery:
    """Turn captured quote responses into tick messages on the tick topic.

    Failed, empty and priceless responses are skipped and counted. With
    ``spans``, each tick starts a trace (ids hashed from the request id, so a
    rerun gives the same ids), the message carries the trace fields, and the
    producer tree of each sampled tick (root, ``fetch_price``,
    ``send_to_kafka``) goes to the span table. Messages are published in the
    order of the responses' time, then request id. Each micro-batch overwrites its
    own folders, so a redone batch sends nothing twice.
    """
    traced = spans is not None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        responses_seen = Observation(f"quote_batch_{batch_id}")
        one = batch.dropDuplicates(["request_id"]).observe(
            responses_seen, F.count(F.lit(1)).alias("responses"))
        ticks = quotes.ingest(one, also=("fetched_at",))
        if traced:
            ticks = quotes.attach_trace(ticks, sample_rate)
        ticks = ticks.persist()
        try:
            sent = ticks.count()
            msgs = ticks.select("request_id", "fetched_at", F.encode("symbol", "UTF-8").alias("key"),
                                F.encode(quotes.tick_message_value(ticks, traced), "UTF-8").alias("value"))
            if sink is not None:
                sink(msgs)
            else:
                topics.write_numbered_topic(msgs, target, batch_id, ("fetched_at", "request_id"), partitions, headers=("request_id",))
            log.info("quote batch %s: %s published, %s skipped", batch_id, sent, responses_seen.get.get("responses", 0) - sent)
            if traced:
                (lineage.producer_spans_for_ticks(ticks)
                 .write.mode("overwrite").parquet(_batch_folder(spans, batch_id)))
        finally:
            ticks.unpersist()

    return _start(responses, checkpoint, write_batch, trigger=trigger)


def event_window_averages_job(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                              width: str = "5 seconds", watermark: str = "10 seconds",
                              trigger: dict | None = None, tz: str = "UTC", sink: Sink | None = None) -> StreamingQuery:
    """Append each closed 5-second trade-time window's mean price per symbol.

    The watermark bounds window state and drops late ticks (Spark reports the
    count as ``numRowsDroppedByWatermark``); a window is appended once, when
    the watermark passes its end. :func:`quarantine_job` keeps the rejects.
    """
    ticks = M.check(source.withColumnRenamed("timestamp", "message_time"), require=("price", "time"), tz=tz)
    windows = (ticks.where(F.col("reject_reason").isNull())
               .select(*MESSAGE_ID, "symbol", "price", "trade_time")
               .withWatermark("trade_time", watermark)
               # judges lateness by a tick's own time; the windowed sum alone would go by its window's end
               .dropDuplicates([*MESSAGE_ID, "trade_time"])
               .groupBy("symbol", F.window("trade_time", width))
               .agg(F.sum("price").alias("price_sum"), F.count("price").alias("n")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start_ms = M.epoch_ms(F.col("window.start"))
        out = batch.select(
            "symbol", start_ms.alias("window_start_ms"),
            (F.col("price_sum") / F.col("n")).alias("average"), "n",
            (F.unix_micros("window.end") / F.lit(1e6)).alias("timestamps"))
        out = out.withColumn("value", M.encode_average(F.col("symbol"), F.col("average"), F.col("timestamps")))
        if sink is not None:
            sink(out.withColumn("key", F.encode("symbol", "UTF-8")))
        out.write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    return _start_by_own_watermark(spark, windows, checkpoint, write_batch, trigger)


def reject_counts_job(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running count of messages per validation outcome.

    The state holds one count per outcome; each micro-batch writes the updated
    counts to its own folder, and the latest batch of each outcome is current.
    """
    counts = (M.check(source.withColumnRenamed("timestamp", "message_time")).select(*MESSAGE_ID, "message_time", "reject_reason")
              .groupBy(F.coalesce("reject_reason", F.lit("ok")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("messages")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(target, batch_id))

    return _start(counts, checkpoint, write_batch, output_mode="update", trigger=trigger)


def last_price_job(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Latest valid tick per symbol, kept as one state row per symbol.

    The latest tick has the greatest trade time; ties go to the greatest
    offset, then partition, then topic name, so arrival order does not matter.
    """
    valid = M.check(source.withColumnRenamed("timestamp", "message_time")).where(F.col("reject_reason").isNull()).select(
        *MESSAGE_ID, "message_time", "symbol", "trade_time", "price")
    order = F.struct("trade_time", "offset", "partition", "topic")
    latest = (valid
              .groupBy("symbol")
              .agg(F.max_by(F.struct("trade_time", "price"), order).alias("_l"),
                   F.count(F.lit(1)).alias("ticks"))
              .select("symbol", F.col("_l.trade_time").alias("last_trade_time"),
                      F.col("_l.price").alias("price"), "ticks"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(target, batch_id))

    return _start(latest, checkpoint, write_batch, output_mode="update", trigger=trigger)


def trace_assembly_job(spark: SparkSession, spans: DataFrame, target: str, checkpoint: str,
                       gap: str = "6 hours", watermark: str = "6 hours",
                       trigger: dict | None = None) -> StreamingQuery:
    """Emit each trace once it is judged complete.

    Spans are grouped by lower-case trace id into session windows of start
    time: a trace is complete when no span of it started within ``gap`` of its
    last one and the watermark has passed. Storage spans of late ticks start up
    to three hours after their producer's, so the gap is twice that. Repeated reports of a span are
    dropped first. Each completed trace is appended once. After the last span,
    :func:`emit_open_traces` writes the traces that still wait.
    """
    lowered = spans.select(
        F.lower("trace_id").alias("trace_id"), F.lower("span_id").alias("span_id"),
        F.lower("parent_id").alias("parent_id"), "service_name", "span_name", "start_time", "duration_us")
    distinct = (lowered.withWatermark("start_time", watermark)
                .dropDuplicates(["trace_id", "span_id", "start_time"]))
    end = F.timestamp_micros(F.unix_micros("start_time") + F.coalesce("duration_us", F.lit(0)))
    traces = (distinct.groupBy("trace_id", F.session_window("start_time", gap).alias("session"))
              .agg(F.count(F.lit(1)).alias("n_spans"),
                   F.max(F.col("parent_id").isNull()).alias("has_root"),
                   F.max((F.col("span_name") == lineage.STORE_SPAN)
                         & (F.col("service_name") == lineage.STORAGE)).alias("reached_storage"),
                   F.min("start_time").alias("first_start"), F.max(end).alias("last_end"))
              .select("trace_id", "n_spans", "has_root",
                      F.coalesce("reached_storage", F.lit(False)).alias("reached_storage"),
                      "first_start", "last_end", F.col("session.end").alias("closed_at")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    return _start(traces, checkpoint, write_batch, output_mode="append", trigger=trigger)


def emit_open_traces(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Write the traces that the assembly job still held when the input ended, from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    # the state names its sums by function, several alike, so they are renamed by position
    trace = F.col("value").cast(
        "struct<trace_id: string, session: struct<start: timestamp, end: timestamp>, n_spans: bigint, has_root: boolean, "
        "reached_storage: boolean, first_start: timestamp, last_end: timestamp>")
    (state.select(trace.alias("trace"))
     .select("trace.trace_id", "trace.n_spans", "trace.has_root",
             F.coalesce("trace.reached_storage", F.lit(False)).alias("reached_storage"),
             "trace.first_start", "trace.last_end", F.col("trace.session.end").alias("closed_at"))
     .write.mode("overwrite").parquet(_batch_folder(target, -1)))


class LateRows(StreamingQueryListener):
    """Counts the rows that each query drops as late over its whole life, by query id.

    Register it with ``spark.streams.addListener`` before starting the query.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        pass


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows over the progress reports that a short run retains; a live job counts with LateRows."""
    return sum(op.numRowsDroppedByWatermark for progress in query.recentProgress for op in progress.stateOperators)


def latest_by_batch(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Current rows of an update-mode job's output: the latest batch of each key."""
    rows = spark.read.parquet(folder)
    return (rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), "batch_id").alias("_r"))
            .select(key, "_r.*").drop("batch_id"))
