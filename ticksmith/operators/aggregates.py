"""Per-symbol averages and feed activity aggregates.

All of these are hash aggregates with a partial (map-side) step, so a symbol
holding a large share of the ticks is reduced inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.messages import epoch_ms


def sum_count(ticks: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mergeable partial aggregate: ``price_sum`` and ``n`` per group."""
    return ticks.groupBy(*by).agg(F.sum("price").alias("price_sum"), F.count("price").alias("n"))


def merge_sum_count(partials: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Merge partial aggregates over any split of the ticks."""
    return partials.groupBy(*by).agg(F.sum("price_sum").alias("price_sum"), F.sum("n").cast("long").alias("n"))


def average(ticks: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Unweighted, unrounded mean price (sum / count) and count per group."""
    return (sum_count(ticks, by)
            .select(*by, (F.col("price_sum") / F.col("n")).alias("average"), "n"))


def window_start_ms(ts: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` that holds ``ts``."""
    return (F.floor(epoch_ms(ts) / F.lit(width_ms)) * F.lit(width_ms)).cast("long")


def window_average(ticks: DataFrame, width_ms: int = 5000) -> DataFrame:
    """Mean price per symbol in tumbling windows ``[start, start + width)`` of trade time."""
    keyed = ticks.withColumn("window_start_ms", window_start_ms(F.col("trade_time"), width_ms))
    return average(keyed, ("symbol", "window_start_ms"))


def arrival_batch_average(ticks: DataFrame, width_ms: int = 5000) -> DataFrame:
    """Mean price per symbol of each arrival batch: ``width_ms`` slices of message time."""
    keyed = ticks.withColumn(
        "batch_start", F.timestamp_millis(window_start_ms(F.col("message_time"), width_ms)))
    return average(keyed, ("batch_start", "symbol"))


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Mean, lowest and highest price and tick count per symbol and UTC trade date."""
    return (ticks.withColumn("trade_date", F.to_date("trade_time"))
            .groupBy("symbol", "trade_date")
            .agg((F.sum("price") / F.count("price")).alias("average"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.count("price").alias("n")))


def per_minute(ticks: DataFrame) -> DataFrame:
    """Tick count and distinct trade times per symbol and minute of trade time."""
    return (ticks.withColumn("minute", F.date_trunc("minute", "trade_time"))
            .groupBy("symbol", "minute")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("trade_time").alias("distinct_times")))


def delay_ms(ticks: DataFrame) -> Column:
    """Broker time minus trade time in milliseconds (may be negative)."""
    return epoch_ms(F.col("message_time")) - epoch_ms(F.col("trade_time"))


def latency_stats(ticks: DataFrame) -> DataFrame:
    """Count and lowest, mean and highest delivery delay per symbol and arrival hour."""
    return (ticks.withColumns({"hour": F.date_trunc("hour", "message_time"), "delay": delay_ms(ticks)})
            .groupBy("symbol", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.min("delay").alias("min_delay_ms"),
                 F.avg("delay").alias("avg_delay_ms"), F.max("delay").alias("max_delay_ms")))


def top_symbols_per_date(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with most ticks per UTC trade date.

    Ranked by count descending, ties by symbol in code-point order. The rank
    window sorts the per-date symbol counts, not the ticks.
    """
    counts = (ticks.withColumn("trade_date", F.to_date("trade_time"))
              .groupBy("trade_date", "symbol").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("trade_date").orderBy(F.desc("n"), F.asc("symbol"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "n"))


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row.

    The one-row side is broadcast; its size is fixed at one row.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def stale(ticks: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Symbols whose latest tick is older than ``limit_ms`` before the feed's latest tick."""
    per_symbol = ticks.groupBy("symbol").agg(
        F.max("trade_time").alias("last_trade_time"), F.count(F.lit(1)).alias("ticks"))
    feed_end = per_symbol.agg(F.max("last_trade_time").alias("feed_end"))
    joined = with_total(per_symbol, feed_end)
    stale_ms = epoch_ms(F.col("feed_end")) - epoch_ms(F.col("last_trade_time"))
    return (joined.withColumn("stale_ms", stale_ms)
            .where(F.col("stale_ms") > F.lit(limit_ms))
            .select("symbol", "last_trade_time", "ticks", "stale_ms"))


def silence_gaps(ticks: DataFrame, threshold_ms: int = 15 * 60_000, bucket: str = "hour") -> DataFrame:
    """Gaps longer than ``threshold_ms`` between a symbol's consecutive distinct trade times.

    A symbol's ticks are split into time buckets so that a very active symbol
    is spread over many tasks: gaps inside a bucket come from a ``lag`` window
    per (symbol, bucket), and gaps across buckets from each bucket's first time
    and the previous bucket's last, a window over one row per bucket.
    """
    times = (ticks.select("symbol", "trade_time").distinct()
             .withColumn("_bucket", F.date_trunc(bucket, "trade_time")))
    inner_w = Window.partitionBy("symbol", "_bucket").orderBy("trade_time")
    inner = (times.withColumn("gap_start", F.lag("trade_time").over(inner_w))
             .select("symbol", "gap_start", F.col("trade_time").alias("gap_end")))
    edges = times.groupBy("symbol", "_bucket").agg(
        F.min("trade_time").alias("first_t"), F.max("trade_time").alias("last_t"))
    edge_w = Window.partitionBy("symbol").orderBy("_bucket")
    across = (edges.withColumn("gap_start", F.lag("last_t").over(edge_w))
              .select("symbol", "gap_start", F.col("first_t").alias("gap_end")))
    gap_ms = epoch_ms(F.col("gap_end")) - epoch_ms(F.col("gap_start"))
    return (inner.unionByName(across)
            .where(F.col("gap_start").isNotNull())
            .withColumn("gap_ms", gap_ms)
            .where(F.col("gap_ms") > F.lit(threshold_ms))
            .select("symbol", "gap_start", "gap_end", "gap_ms"))


def _tick_order() -> Column:
    """Order of ticks within a symbol: trade time, then write sequence."""
    return F.struct("trade_time", "offset", "partition", "topic")


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close price and tick count per symbol and minute of trade time.

    Open and close are the prices of the first and last tick in trade-time
    order (ties by offset, partition, topic, so a later correction closes the
    bar). All parts are partial aggregates.
    """
    order = _tick_order()
    return (ticks.withColumn("minute", F.date_trunc("minute", "trade_time"))
            .groupBy("symbol", "minute")
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("ticks")))


def price_jumps(ticks: DataFrame, threshold: float = 0.1, bucket: str = "hour") -> DataFrame:
    """Ticks whose price moved more than ``threshold`` (relative) from the symbol's previous tick.

    Ticks are ordered by trade time, then offset, partition and topic. As in
    :func:`silence_gaps`, a symbol's ticks are cut into time buckets: the
    previous tick inside a bucket comes from a ``lag`` window per (symbol,
    bucket), and for a bucket's first tick from the last tick of the
    symbol's previous bucket, taken from one row per bucket.
    """
    keyed = ticks.select("symbol", "trade_time", "offset", "partition", "topic", "price").withColumn(
        "_bucket", F.date_trunc(bucket, "trade_time"))
    w = Window.partitionBy("symbol", "_bucket").orderBy("trade_time", "offset", "partition", "topic")
    inner = keyed.withColumns({"prev_trade_time": F.lag("trade_time").over(w),
                               "prev_price": F.lag("price").over(w)})
    last = F.max_by(F.struct("trade_time", "price"), _tick_order())
    edges = keyed.groupBy("symbol", "_bucket").agg(last.alias("_last"))
    ew = Window.partitionBy("symbol").orderBy("_bucket")
    prev_edge = (edges.withColumn("_prev", F.lag("_last").over(ew))
                 .select("symbol", "_bucket", F.col("_prev.trade_time").alias("_edge_time"),
                         F.col("_prev.price").alias("_edge_price")))
    first_in_bucket = F.col("prev_trade_time").isNull()
    pairs = (inner.join(prev_edge, ["symbol", "_bucket"], "left")
             .withColumns({
                 "prev_trade_time": F.when(first_in_bucket, F.col("_edge_time")).otherwise(F.col("prev_trade_time")),
                 "prev_price": F.when(first_in_bucket, F.col("_edge_price")).otherwise(F.col("prev_price")),
             }))
    change = F.try_divide(F.col("price") - F.col("prev_price"), F.abs(F.col("prev_price")))
    return (pairs.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != 0))
            .withColumn("change", change)
            .where(F.abs(F.col("change")) > F.lit(threshold))
            .select("topic", "partition", "offset", "symbol", "trade_time", "price",
                    "prev_trade_time", "prev_price", "change"))
