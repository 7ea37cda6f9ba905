"""Jobs over the tick topics: decoding, validation, averages, activity and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import messages as M
from ..operators import aggregates as agg
from ..operators import approx, audits, store
from ..sources import tables
from ..sources.tables import MESSAGE_ID
from . import common


def topic_read(spark: SparkSession, data_dir: str, topics=tables.DEFAULT_TOPICS) -> DataFrame:
    """Raw messages of the chosen topics, one row per message id, bytes unchanged."""
    raw = tables.select_topics(tables.tick_messages(spark, data_dir), topics)
    return tables.one_per_message(raw.select("key", "value", "topic", "partition", "offset", "timestamp"))


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's body fields as text, with ``json_ok`` for well-formed bodies."""
    d = M.decode(common.captured(spark, data_dir))
    return d.select(*MESSAGE_ID, "message_time", "json_ok", "symbol", "last_trade_time", "price",
                    "trace_id", "parent_span_id", "is_sampled").distinct()


def tick_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed symbol and price of every well-formed message."""
    p = M.project(M.decode(common.captured(spark, data_dir)))
    return M.keep(p, F.col("json_ok"), [*MESSAGE_ID, "symbol", "price"]).distinct()


def trade_time_normalize(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Trade timestamp of every well-formed message, from epoch ms or local text in ``tz``."""
    p = M.project(M.decode(common.captured(spark, data_dir)), tz)
    return M.keep(p, F.col("json_ok"), [*MESSAGE_ID, "trade_time"]).distinct()


def tick_quarantine(spark: SparkSession, data_dir: str, require=M.ALL_FIELDS, tz: str = "UTC") -> DataFrame:
    """Every message with its first failing check (null when valid) and typed fields.

    Rejected messages are written to a quarantine table, with their reason and raw value.
    """
    valid, rejected = common.sorted_out(spark, data_dir, "quarantine", require, tz)
    return valid.unionByName(rejected.drop("key", "value")).drop("message_time")


def tick_stamp(spark: SparkSession, data_dir: str, tz: str = "UTC", clock: Column | None = None) -> DataFrame:
    """Each message stamped with a clock, by default its broker time, as epoch ms and as local text in ``tz``."""
    clock = F.col("message_time") if clock is None else clock
    m = common.messages(spark, data_dir)
    return (m.select(
        *MESSAGE_ID, M.stamp_ms(clock).alias("stamp_ms"),
        M.stamp_text(clock, tz).alias("stamp_text")))


def tick_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages encoded as JSON tick messages, trace fields kept when present."""
    c = M.check(common.captured(spark, data_dir))
    c = c.withColumn("value", M.encode_ticks(c))
    return M.keep(c, F.col("reject_reason").isNull(), [*MESSAGE_ID, "value"]).distinct()


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct symbols per topic and validation outcome."""
    c = common.distinct_checked(spark, data_dir, ["symbol"])
    return (c.withColumn("outcome", F.coalesce("reject_reason", F.lit("ok")))
            .groupBy("topic", "outcome")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("symbol").alias("symbols")))


def symbol_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol price sum and count over messages with a valid price."""
    return agg.sum_count(common.valid(spark, data_dir, ["symbol", "price"], require=("price",)))


def symbol_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean price per symbol over messages with a valid price."""
    return agg.average(common.valid(spark, data_dir, ["symbol", "price"], require=("price",)))


def window_average(spark: SparkSession, data_dir: str, width_ms: int = 5000) -> DataFrame:
    """Mean price per symbol in epoch-aligned tumbling windows of trade time."""
    v = common.valid(spark, data_dir, ["symbol", "price", "trade_time"], require=("price", "time"))
    return agg.window_average(v, width_ms)


def microbatch_average(spark: SparkSession, data_dir: str, width_ms: int = 5000) -> DataFrame:
    """Mean price per symbol of each 5-second arrival batch of broker time."""
    v = common.valid(spark, data_dir, ["symbol", "price", "message_time"], require=("price",))
    return agg.arrival_batch_average(v, width_ms).select("batch_start", "symbol", "average", "n")


def average_encode(spark: SparkSession, data_dir: str, width_ms: int = 5000) -> DataFrame:
    """Window averages as averages-topic messages stamped with the window end in seconds."""
    w = window_average(spark, data_dir, width_ms)
    ends = (F.col("window_start_ms") + F.lit(width_ms)) / F.lit(1000.0)
    return w.select("symbol", "window_start_ms",
                    M.encode_average(F.col("symbol"), F.col("average"), ends).alias("value"))


def daily_symbol_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest price and count per symbol and UTC trade date."""
    return agg.daily_summary(common.valid(spark, data_dir, ["symbol", "price", "trade_time"]))


def ticks_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks and distinct trade times per symbol and minute."""
    return agg.per_minute(common.valid(spark, data_dir, ["symbol", "trade_time"]))


def delivery_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count and lowest, mean and highest delivery delay per symbol and arrival hour."""
    return agg.latency_stats(common.valid(spark, data_dir, ["symbol", "trade_time", "message_time"]))


def delivery_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile delivery delay per topic and UTC day."""
    v = common.valid(spark, data_dir, ["trade_time", "message_time"])
    d = v.withColumns({"day": F.to_date("message_time"),
                       "delay": M.epoch_ms(F.col("message_time")) - M.epoch_ms(F.col("trade_time"))})
    return approx.quantiles(d, ["topic", "day"], "delay", [0.5, 0.95, 0.99],
                            ["p50_ms", "p95_ms", "p99_ms"], cast="long")


def top_active_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the most valid ticks per UTC trade date."""
    return agg.top_symbols_per_date(common.valid(spark, data_dir, ["symbol", "trade_time"]), k)


def stale_symbols(spark: SparkSession, data_dir: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Symbols whose latest tick is more than ``limit_ms`` older than the feed's latest."""
    return agg.stale(common.valid(spark, data_dir, ["symbol", "trade_time"]), limit_ms)


def producer_silence_gaps(spark: SparkSession, data_dir: str, threshold_ms: int = 15 * 60_000) -> DataFrame:
    """Gaps longer than ``threshold_ms`` between a symbol's consecutive trade times."""
    return agg.silence_gaps(common.valid(spark, data_dir, ["symbol", "trade_time"]), threshold_ms)


def distinct_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols and exact tick count per UTC trade date."""
    v = common.valid(spark, data_dir, ["symbol", "trade_time"]).withColumn("trade_date", F.to_date("trade_time"))
    return approx.distinct_estimate(v, ["trade_date"], "symbol")


def heavy_hitter_symbols_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all valid ticks."""
    return approx.heavy_hitters(common.valid(spark, data_dir, ["symbol"]), "symbol", share)


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of valid prices per symbol."""
    v = common.valid(spark, data_dir, ["symbol", "price"])
    return approx.quantiles(v, ["symbol"], "price", [0.01, 0.5, 0.99], ["p01", "p50", "p99"])


def late_ticks(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Valid ticks that reached the broker more than ``delay_ms`` after trade time."""
    v = common.valid(spark, data_dir, ["symbol", "trade_time", "message_time"])
    return audits.late(v, delay_ms)


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, trade_time, price) repeated across distinct valid messages."""
    return audits.repeated_ticks(common.valid(spark, data_dir, ["symbol", "trade_time", "price"]))


def recaptured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids the capture wrote more than once, and whether the copies agree."""
    return audits.recaptured(tables.tick_messages(spark, data_dir))


def retried_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical well-formed bodies sent more than once to a topic."""
    d = M.decode(common.captured(spark, data_dir)).withColumn("body_hash", F.sha2("value", 256))
    return audits.retried_sends(M.keep(d, F.col("json_ok"), [*MESSAGE_ID, "message_time", "body_hash"]).distinct())


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, count, missing offsets, time range and disorder per topic partition."""
    return audits.offset_gaps(common.messages(spark, data_dir))


def oversized_messages(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Messages with bodies over ``limit`` bytes, with size and validation outcome."""
    large = common.captured(spark, data_dir).where(F.octet_length("value") > F.lit(limit))
    return audits.oversized(M.check(large), limit).distinct()


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols sent in several spellings that differ only in case, spaces or invisible characters."""
    return audits.spelling_variants(common.valid(spark, data_dir, ["symbol"]))


def price_narrowing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how many prices change when stored as six-decimal 32-bit values, and how much."""
    v = common.valid(spark, data_dir, ["symbol", "price"])
    stored = store.stored_price(F.col("price")).cast("double")
    err = F.abs(stored - F.col("price"))
    rel = F.when(F.col("price") != 0, F.try_divide(err, F.abs(F.col("price"))))
    return (v.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(stored != F.col("price")).alias("changed"),
                 F.coalesce(F.max(err), F.lit(0.0)).alias("max_abs_error"),
                 F.coalesce(F.max(rel), F.lit(0.0)).alias("max_rel_error")))


# DuckDB statement of partition_offset_gaps over a view named tick_messages.
PARTITION_OFFSET_GAPS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tick_messages),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM m)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "timestamp" < prev) AS out_of_order
FROM o GROUP BY topic, "partition"
"""

# DuckDB statement of recaptured_messages over a view named tick_messages.
RECAPTURED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT hash(key, value, "timestamp", timestamp_type, key IS NULL, value IS NULL)) = 1 AS identical
FROM tick_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

# DuckDB statement of tick_stamp over a view named tick_messages, in a UTC session.
TICK_STAMP_SQL = """
SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS stamp_ms,
       strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS stamp_text
FROM tick_messages
"""

_VALID = "(reject_reason IS NULL)"
_PRICED = "(json_ok AND price IS NOT NULL)"
_PRICED_TIMED = "(json_ok AND price IS NOT NULL AND trade_time IS NOT NULL)"

# DuckDB statement of symbol_sum_count.
SYMBOL_SUM_COUNT_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, sum(price) AS price_sum, count(*) AS n FROM checked WHERE {_PRICED} GROUP BY symbol
"""

# DuckDB statement of symbol_average.
SYMBOL_AVERAGE_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, sum(price) / count(*) AS average, count(*) AS n FROM checked WHERE {_PRICED} GROUP BY symbol
"""

# DuckDB statement of window_average with 5-second windows.
WINDOW_AVERAGE_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, trade_ms // 5000 * 5000 AS window_start_ms, sum(price) / count(*) AS average, count(*) AS n
FROM checked WHERE {_PRICED_TIMED} GROUP BY ALL
"""

# DuckDB statement of microbatch_average with 5-second arrival batches.
MICROBATCH_AVERAGE_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT make_timestamp(message_ms // 5000 * 5000 * 1000) AS batch_start, symbol,
       sum(price) / count(*) AS average, count(*) AS n
FROM checked WHERE {_PRICED} GROUP BY ALL
"""

# DuckDB statement of daily_symbol_average.
DAILY_SYMBOL_AVERAGE_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, CAST(trade_time AS DATE) AS trade_date, sum(price) / count(*) AS average,
       min(price) AS min_price, max(price) AS max_price, count(*) AS n
FROM checked WHERE {_VALID} GROUP BY ALL
"""

# DuckDB statement of ticks_per_minute.
TICKS_PER_MINUTE_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute, count(*) AS n, count(DISTINCT trade_time) AS distinct_times
FROM checked WHERE {_VALID} GROUP BY ALL
"""

# DuckDB statement of delivery_latency_stats.
DELIVERY_LATENCY_STATS_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, date_trunc('hour', message_time) AS hour, count(*) AS n,
       min(message_ms - trade_ms) AS min_delay_ms, avg(message_ms - trade_ms) AS avg_delay_ms,
       max(message_ms - trade_ms) AS max_delay_ms
FROM checked WHERE {_VALID} GROUP BY ALL
"""

# DuckDB statement of top_active_symbols with k = 10.
TOP_ACTIVE_SYMBOLS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, counts AS (SELECT CAST(trade_time AS DATE) AS trade_date, symbol, count(*) AS n
             FROM checked WHERE {_VALID} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY n DESC, symbol) AS rank FROM counts)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, n FROM ranked WHERE rank <= 10
"""

# DuckDB statement of stale_symbols with a one-hour limit.
STALE_SYMBOLS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, per AS (SELECT symbol, max(trade_time) AS last_trade_time, max(trade_ms) AS last_ms, count(*) AS ticks
          FROM checked WHERE {_VALID} GROUP BY symbol)
SELECT symbol, last_trade_time, ticks, (SELECT max(last_ms) FROM per) - last_ms AS stale_ms
FROM per WHERE (SELECT max(last_ms) FROM per) - last_ms > 3600000
"""

# DuckDB statement of late_ticks with a 10-second delay.
LATE_TICKS_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT topic, "partition", "offset", symbol, trade_time, message_time, message_ms - trade_ms AS delay_ms
FROM checked WHERE {_VALID} AND message_ms - trade_ms > 10000
"""

# DuckDB statement of duplicate_ticks.
DUPLICATE_TICKS_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, trade_time, price, count(*) AS copies, count(DISTINCT topic) AS topics
FROM checked WHERE {_VALID} GROUP BY ALL HAVING count(*) > 1
"""

# DuckDB statement of producer_silence_gaps with a 15-minute threshold.
PRODUCER_SILENCE_GAPS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, times AS (SELECT DISTINCT symbol, trade_time, trade_ms FROM checked WHERE {_VALID}),
gaps AS (SELECT symbol, lag(trade_time) OVER w AS gap_start, trade_time AS gap_end,
                trade_ms - lag(trade_ms) OVER w AS gap_ms
         FROM times WINDOW w AS (PARTITION BY symbol ORDER BY trade_time))
SELECT symbol, gap_start, gap_end, gap_ms FROM gaps WHERE gap_ms > 900000
"""

# DuckDB statement of heavy_hitter_symbols_approx with a 1 % share (counts are exact).
HEAVY_HITTER_SYMBOLS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, counts AS (SELECT symbol, count(*) AS n_est FROM checked WHERE {_VALID} GROUP BY symbol)
SELECT symbol, n_est FROM counts WHERE n_est >= 0.01 * (SELECT sum(n_est) FROM counts)
"""


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and tick count per symbol and minute of trade time."""
    return agg.minute_bars(common.valid(spark, data_dir, ["symbol", "price", "trade_time"]))


def price_jumps(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Valid ticks whose price moved more than ``threshold`` from the symbol's previous tick."""
    return agg.price_jumps(common.valid(spark, data_dir, ["symbol", "price", "trade_time"]), threshold)

# DuckDB statement of topic_read over a view named tick_messages.
TOPIC_READ_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM tick_messages
"""

# DuckDB statement of minute_bars.
MINUTE_BARS_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute,
       arg_min(price, (trade_time, "offset", "partition", topic)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, "offset", "partition", topic)) AS close, count(*) AS ticks
FROM checked WHERE {_VALID} GROUP BY ALL
"""

# DuckDB statement of price_jumps with a 10 % threshold.
PRICE_JUMPS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, pairs AS (
  SELECT topic, "partition", "offset", symbol, trade_time, price,
         lag(trade_time) OVER w AS prev_trade_time, lag(price) OVER w AS prev_price
  FROM checked WHERE {_VALID}
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_time, "offset", "partition", topic))
SELECT *, (price - prev_price) / abs(prev_price) AS change FROM pairs
WHERE prev_price IS NOT NULL AND prev_price <> 0 AND abs((price - prev_price) / abs(prev_price)) > 0.1
"""

# DuckDB statement of price_narrowing_audit.
PRICE_NARROWING_AUDIT_SQL = common.CHECKED_MESSAGES_SQL + f"""
, s AS (SELECT symbol, price, CAST(CAST(round_even(price, 6) AS FLOAT) AS DOUBLE) AS stored
        FROM checked WHERE {_VALID})
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE stored <> price) AS changed,
       coalesce(max(abs(stored - price)), 0.0) AS max_abs_error,
       coalesce(max(CASE WHEN price <> 0 THEN abs(stored - price) / abs(price) END), 0.0) AS max_rel_error
FROM s GROUP BY symbol
"""

# DuckDB statement of storage_rows.
STORAGE_ROWS_SQL = common.CHECKED_MESSAGES_SQL + f"""
SELECT topic, "partition", "offset", symbol, trade_time, CAST(round_even(price, 6) AS FLOAT) AS price,
       CAST(trade_time AS DATE) AS trade_date, {{'offset': "offset", 'partition': "partition"}} AS seq
FROM checked WHERE {_VALID}
"""

# DuckDB statement of symbol_spelling_variants.
SYMBOL_SPELLING_VARIANTS_SQL = common.CHECKED_MESSAGES_SQL + f"""
, spellings AS (
  SELECT upper(regexp_replace(symbol, '^[\\s\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]+|[\\s\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]+$', '', 'g')) AS canonical,
         symbol AS spelling, count(*) AS messages
  FROM checked WHERE {_VALID} GROUP BY symbol)
SELECT canonical, spelling, messages FROM spellings
WHERE canonical IN (SELECT canonical FROM spellings GROUP BY canonical HAVING count(*) >= 2)
"""

# DuckDB statement of tick_quarantine (all fields required, UTC).
TICK_QUARANTINE_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", reject_reason, symbol, price, trade_time FROM checked
"""

# DuckDB statement of tick_project.
TICK_PROJECT_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", symbol, price FROM checked WHERE json_ok
"""

# DuckDB statement of trade_time_normalize (UTC).
TRADE_TIME_NORMALIZE_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", trade_time FROM checked WHERE json_ok
"""

# DuckDB statement of reject_summary.
REJECT_SUMMARY_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, coalesce(reject_reason, 'ok') AS outcome, count(*) AS messages, count(DISTINCT symbol) AS symbols
FROM checked GROUP BY ALL
"""

# DuckDB statement of the final counts of stream_reject_counts.
STREAM_REJECT_COUNTS_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT coalesce(reject_reason, 'ok') AS outcome, count(*) AS messages FROM checked GROUP BY ALL
"""

# DuckDB statement of oversized_messages with a 1024-byte limit.
OVERSIZED_MESSAGES_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", CAST(octet_length(value) AS INTEGER) AS bytes,
       coalesce(reject_reason, 'ok') AS outcome
FROM checked WHERE octet_length(value) > 1024
"""

# DuckDB statement of retried_sends.
RETRIED_SENDS_SQL = common.CHECKED_MESSAGES_SQL + """
SELECT topic, arg_min("partition", (message_time, "partition", "offset")) AS first_partition,
       arg_min("offset", (message_time, "partition", "offset")) AS first_offset, count(*) AS copies,
       (epoch_us(max(message_time)) - epoch_us(min(message_time))) // 1000 AS span_ms
FROM checked WHERE json_ok GROUP BY topic, value HAVING count(*) > 1
"""
