"""Streaming jobs run over the captured topics from the first retained row.

Each job runs with an ``availableNow`` trigger into a new folder under the
shared checkpoint root, then its output is read back as a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import messages as M
from ..operators import aggregates, replay, store
from ..session import ensure_utc, run_path
from ..sources import tables, tick_table
from ..streaming import jobs, slices, watch
from . import common

REPLAY_READS = 4


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish, release its checkpoint, and raise its failure."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def clean_topic(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The captured topics as a stream that holds each message once."""
    target = root + "-messages"
    run_to_end(jobs.clean_topic_job(tables.tick_messages_stream(spark, data_dir), target, target + "-checkpoint"))
    return spark.readStream.schema(schemas.MESSAGE).parquet(target)


def run_storage(spark: SparkSession, data_dir: str, label: str, traced: bool = False) -> dict:
    """Run the storage job over the whole captured topic into a table holding the snapshot."""
    location = common.new_tick_table(spark, data_dir, label)
    paths = {"table": location, "quarantine": location + "-quarantine",
             "checkpoint": location + "-checkpoint", "spans": location + "-spans" if traced else None}
    source = tables.tick_messages_stream(spark, data_dir)
    run_to_end(jobs.storage_job(spark, source, location, paths["quarantine"], paths["checkpoint"],
                                spans=paths["spans"], table=common.table_name(location)))
    return paths


def store_ticks_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage job over both topics into the existing table; the table as read afterwards."""
    return tick_table.read(spark, run_storage(spark, data_dir, "store-stream")["table"])


def resume_store_after_stop(spark: SparkSession, data_dir: str, stop: str = "2026-02-05 12:00:00") -> DataFrame:
    """Storage job that is stopped at a time of the feed and restarted from its checkpoint; the table as read afterwards.

    Every micro-batch is committed after it was written. One that was written but not committed when the
    job died is redone, which changes nothing that readers of the table see.
    """
    location = common.new_tick_table(spark, data_dir, "store-resume")
    messages = tables.tick_messages(spark, data_dir)
    before = F.col("timestamp") < F.lit(stop).cast("timestamp")
    for part in (messages.where(before), messages.where(~before)):
        add_to_feed(part, location + "-feed", tables.MESSAGE_ID)
        source = spark.readStream.schema(schemas.MESSAGE).parquet(location + "-feed")
        run_to_end(jobs.storage_job(spark, source, location, location + "-quarantine", location + "-checkpoint"))
    return tick_table.read(spark, location)


def store_traced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traced storage job: stores ticks and logs a storage span per sampled traced message."""
    paths = run_storage(spark, data_dir, "store-traced", traced=True)
    return spark.read.parquet(paths["spans"]).drop("batch_id")


def arrival_batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averages job: per-symbol mean of each 5-second arrival batch, published and read back."""
    return arrival_averages(spark, [tables.tick_messages(spark, data_dir)])


def arrival_averages_across_batches(spark: SparkSession, data_dir: str, reads: int = REPLAY_READS) -> DataFrame:
    """Averages job over many reads: slices cut by the end of a read are still published once, in full."""
    return arrival_averages(spark, in_reads(tables.tick_messages(spark, data_dir), reads))


def arrival_averages(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Run the arrival averages job over parts of a capture and read the averages topic back."""
    root = run_path(spark, "averages")
    feed_in_parts(spark, parts, root, lambda source: jobs.arrival_averages_job(
        spark, source, root + "/topic", root + "/checkpoint", quarantine=root + "/quarantine"))
    # parsed in a step of its own: fields taken directly from from_json are parsed one by one
    message = F.from_json(F.col("value"), "symbol string, average double, timestamps double").alias("message")
    published = spark.read.parquet(root + "/topic").select("batch_start", "n", message)
    return published.select("batch_start", "message.symbol", "message.average", "n", "message.timestamps")


def event_window_averages_stream(spark: SparkSession, data_dir: str, reads: int = REPLAY_READS, slice_ms: int = 5000) -> DataFrame:
    """Event-time averages job over many reads: every closed window once, and the number of late ticks."""
    return window_averages(spark, in_reads(tables.tick_messages(spark, data_dir), reads), slice_ms)


def window_averages(spark: SparkSession, parts: Iterable[DataFrame], slice_ms: int = 5000) -> DataFrame:
    """Run the event-time averages job over parts of a capture and read the averages topic back."""
    root = run_path(spark, "window-averages")
    feed_in_parts(spark, parts, root, lambda source: slices.window_averages_job(
        spark, source, root + "/topic", root + "/state", root + "/checkpoint", slice_ms=slice_ms, quarantine=root + "/quarantine"))
    published = spark.read.parquet(root + "/topic").select("symbol", "window_start_ms", "average", "n", "timestamps")
    return aggregates.with_total(published, slices.dropped(spark, root + "/state"))


def in_reads(messages: DataFrame, reads: int, time: str = "timestamp") -> Iterator[DataFrame]:
    """A capture cut at even steps of broker time, also inside a slice; bounds are pushed to the scan."""
    low, high = messages.agg(F.min(time), F.max(time)).first()
    if low is None:
        yield messages
        return
    cuts = [low + (high - low) * i / reads for i in range(1, reads)]
    for begin, end in zip([None, *cuts], [*cuts, None]):
        part = messages if begin is None else messages.where(F.col(time) >= F.lit(begin))
        yield part if end is None else part.where(F.col(time) < F.lit(end))


def add_to_feed(part: DataFrame, feed: str, keys: tuple[str, ...]) -> None:
    """Append a part of a capture to a job's feed, in files of like size.

    Files of a capture follow time, so a part may lie in few of them, which few tasks would then decode.
    """
    part.repartition(*keys).write.mode("append").parquet(feed)


def feed_in_parts(spark: SparkSession, parts: Iterable[DataFrame], root: str, start) -> None:
    """Give a job one part of a capture after the other, restarting it each time; a heartbeat follows the last part."""
    feed = root + "/feed"
    source = lambda: spark.readStream.schema(schemas.MESSAGE).parquet(feed)
    for part in parts:
        add_to_feed(part, feed, tables.MESSAGE_ID)
        run_to_end(start(source()))
    jobs.heartbeat(spark.read.schema(schemas.MESSAGE).parquet(feed)).write.mode("append").parquet(feed)
    run_to_end(start(source()))


def topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid ticks to a keyed target topic and read the topic back."""
    root = run_path(spark, "publish")
    source = tables.tick_messages_stream(spark, data_dir)
    run_to_end(jobs.publish_job(spark, source, root + "/topic", root + "/quarantine", root + "/checkpoint"))
    return (spark.read.schema("key binary, value binary").parquet(root + "/topic")
            .select("key", F.col("value").cast("string").alias("value")))


def average_pipeline(spark: SparkSession, data_dir: str, mode: str = "event") -> DataFrame:
    """Continuous averages job from the tick topic to the averages topic, read back.

    ``mode="event"`` runs the event-time streaming job itself (5-second
    windows of trade time, 10-second watermark, each closed window appended
    once) over the captured topic; ``mode="arrival"`` runs the arrival-batch
    job of :func:`arrival_batch_averages`.
    """
    if mode == "arrival":
        return arrival_batch_averages(spark, data_dir)
    if mode != "event":
        raise ValueError(f"unknown mode {mode!r}")
    root = run_path(spark, "event-averages")
    source = tables.tick_messages_stream(spark, data_dir)
    run_to_end(jobs.quarantine_job(source, root + "/quarantine", root + "/quarantine-checkpoint", ("price", "time")))
    run_to_end(jobs.event_window_averages_job(spark, source, root + "/topic", root + "/checkpoint"))
    return spark.read.schema(
        "symbol string, window_start_ms bigint, average double, n bigint, timestamps double"
    ).parquet(root + "/topic").drop("batch_id")


def storage_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traced storage job over the whole topic: writes the table, quarantine and spans; the table as read."""
    return tick_table.read(spark, run_storage(spark, data_dir, "storage-pipeline", traced=True)["table"])


def repair_rejected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the storage job's quarantine, store the recovered ticks and keep the rest in a new quarantine.

    Recovered ticks keep their message's offset, so they never replace a later write, and a second
    repair of the same quarantine changes nothing that readers of the table see.
    """
    paths = run_storage(spark, data_dir, "store-repair")
    repaired = paths["table"] + "-repaired"
    M.repair(spark.read.parquet(paths["quarantine"]).drop("batch_id")).write.parquet(repaired)
    rows = spark.read.parquet(repaired)
    recovered = store.storage_rows(rows.where("remaining_reason IS NULL"))
    tick_table.append(store.message_versions(recovered), paths["table"], bulk=True, table=common.table_name(paths["table"]))
    (rows.where("remaining_reason IS NOT NULL")
     .select(*tables.MESSAGE_ID, "message_time", F.col("remaining_reason").alias("reject_reason"), "key", "value")
     .write.parquet(paths["quarantine"] + "-remaining"))
    return rows.select(*tables.MESSAGE_ID, "reject_reason", "remaining_reason", "symbol", "price", "trade_time")


def _time_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.valid(spark, data_dir, ["symbol", "price", "trade_time", "message_time"],
                        require=("price", "time"))


def event_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-second windows the event-time job appends under its 10-second watermark."""
    ensure_utc(spark)
    return replay.emitted_windows(_time_ticks(spark, data_dir))


def stream_late_drop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, ticks the event-time job drops as late under its 10-second watermark."""
    ensure_utc(spark)
    return replay.late_drops(_time_ticks(spark, data_dir))


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct messages per validation outcome, after the whole topic."""
    root = run_path(spark, "reject-counts")
    source = clean_topic(spark, data_dir, root)
    run_to_end(jobs.reject_counts_job(spark, source, root + "/counts", root + "/checkpoint"))
    return jobs.latest_by_batch(spark, root + "/counts", "outcome")


def stream_last_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously kept latest price per symbol, after the whole topic."""
    root = run_path(spark, "last-price")
    source = clean_topic(spark, data_dir, root)
    run_to_end(jobs.last_price_job(spark, source, root + "/latest", root + "/checkpoint"))
    return jobs.latest_by_batch(spark, root + "/latest", "symbol")


def live_trace_completion(spark: SparkSession, data_dir: str, reads: int = REPLAY_READS) -> DataFrame:
    """Whether each tick's trace was complete in time, reported live over many reads and amended by late spans."""
    return watched_traces(spark, in_reads(tables.trace_spans(spark, data_dir), reads, "start_time"))


def watched_traces(spark: SparkSession, parts: Iterable[DataFrame], timeout_ms: int = 300_000) -> DataFrame:
    """Give the trace watch one part of the spans after the other, restarting it each time; the reports that stand."""
    root = run_path(spark, "trace-watch")
    for part in parts:
        add_to_feed(part, root + "/spans", ("trace_id", "span_id"))
        source = spark.readStream.schema(schemas.SPAN).parquet(root + "/spans")
        run_to_end(watch.trace_watch_job(source, root + "/reports", root + "/checkpoint", timeout_ms))
    return jobs.latest_by_batch(spark, root + "/reports", "trace_id")


def stream_trace_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace of the capture, by the continuous assembly job; those still open at the end come last."""
    ensure_utc(spark)
    root = run_path(spark, "trace-assembly")
    spans = tables.stream(spark, data_dir, "trace_spans", schemas.SPAN)
    run_to_end(jobs.trace_assembly_job(spark, spans, root + "/traces", root + "/checkpoint"))
    jobs.emit_open_traces(spark, root + "/traces", root + "/checkpoint")
    return spark.read.schema(
        "trace_id string, n_spans bigint, has_root boolean, reached_storage boolean, "
        "first_start timestamp, last_end timestamp, closed_at timestamp").parquet(root + "/traces").drop("batch_id")


# DuckDB statement of stream_last_price_per_symbol.
STREAM_LAST_PRICE_PER_SYMBOL_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT symbol, max(trade_time) AS last_trade_time,
       arg_max(price, (trade_time, "offset", "partition", topic)) AS price, count(*) AS ticks
FROM checked WHERE reject_reason IS NULL GROUP BY symbol
"""

# DuckDB statement of arrival_batch_averages.
ARRIVAL_BATCH_AVERAGES_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT make_timestamp(message_ms // 5000 * 5000 * 1000) AS batch_start, symbol,
       sum(price) / count(*) AS average, count(*) AS n, (message_ms // 5000 * 5000 + 5000) / 1000.0 AS timestamps
FROM checked WHERE json_ok AND price IS NOT NULL GROUP BY ALL
"""

_WATERMARKED_SQL = common.CHECKED_MESSAGES_SQL + """
, ticks AS (SELECT symbol, price, trade_ms, message_ms // 5000 AS batch FROM checked
            WHERE json_ok AND price IS NOT NULL AND trade_time IS NOT NULL),
marks AS (SELECT batch, max(max(trade_ms)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - 10000 AS watermark
          FROM ticks GROUP BY batch),
judged AS (SELECT t.*, m.watermark, coalesce(t.trade_ms <= m.watermark, false) AS late
           FROM ticks t JOIN marks m USING (batch))
"""

# DuckDB statement of event_window_averages (5-second windows, 10-second watermark).
EVENT_WINDOW_AVERAGES_SQL = _WATERMARKED_SQL + """
, kept AS (SELECT symbol, price, trade_ms // 5000 * 5000 AS window_start_ms FROM judged WHERE NOT late)
SELECT symbol, window_start_ms, sum(price) / count(*) AS average, count(*) AS n,
       (window_start_ms + 5000) / 1000.0 AS timestamps
FROM kept WHERE window_start_ms + 5000 <= (SELECT max(trade_ms) FROM ticks) - 10000
GROUP BY symbol, window_start_ms
"""

# DuckDB statement of stream_late_drop_count.
STREAM_LATE_DROP_COUNT_SQL = _WATERMARKED_SQL + """
SELECT symbol, count(*) AS dropped, max(watermark - trade_ms) AS max_behind_ms FROM judged WHERE late GROUP BY symbol
"""

# DuckDB statement of average_pipeline in event mode: one micro-batch, so nothing is late.
AVERAGE_PIPELINE_SQL = common.CHECKED_MESSAGES_SQL + """
, ticks AS (SELECT symbol, price, trade_ms, trade_ms // 5000 * 5000 AS window_start_ms FROM checked
            WHERE json_ok AND price IS NOT NULL AND trade_time IS NOT NULL)
SELECT symbol, window_start_ms, sum(price) / count(*) AS average, count(*) AS n,
       (window_start_ms + 5000) / 1000.0 AS timestamps
FROM ticks WHERE window_start_ms + 5000 <= (SELECT max(trade_ms) FROM ticks) - 10000
GROUP BY symbol, window_start_ms
"""
