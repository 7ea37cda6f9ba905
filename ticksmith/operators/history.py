"""What the keyed tick table held at any moment, and the averages that its changes revise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import store
from .aggregates import window_start_ms


def price_periods(versions: DataFrame) -> DataFrame:
    """symbol, trade_time, price, known_from, known_to: unbroken periods in which a key has one price.

    ``versions`` are the table's versions with ``known_from``, the moment from which readers could see
    them; snapshot rows have none and come first. At any moment the greatest version so far holds, so one
    that arrives after a write that outranks it starts no period, and neither does one with the same price.
    """
    key = Window.partitionBy(*store.KEY).orderBy(F.asc_nulls_first("known_from"))
    moments = versions.groupBy(*store.KEY, "known_from").agg(F.max(F.struct(store.version_order().alias("order"), "price")).alias("_best"))
    held = moments.withColumn("price", F.max("_best").over(key.rowsBetween(Window.unboundedPreceding, 0))["price"])
    starts = held.withColumn("_new", (F.row_number().over(key) == 1) | ~F.col("price").eqNullSafe(F.lag("price").over(key))).where("_new")
    return starts.select(*store.KEY, "price", "known_from", F.lead("known_from").over(key).alias("known_to"))


def as_of(periods: DataFrame, moment) -> DataFrame:
    """The tick table as readers saw it at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    held = (F.coalesce("known_from", at) <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return periods.where(held).select("symbol", "trade_time", "price")


def revised_averages(periods: DataFrame, width_ms: int = 5000) -> DataFrame:
    """Each publication of a window's mean: the first, and one after every change of its prices.

    ``published_at`` is the moment of the change. Prices that are null, NaN or infinite do not count, nor do
    keys without a symbol or time. Windows with a price from the snapshot count as published once before.
    """
    counts = F.abs("price") < float("inf")
    window = ["symbol", "window_start_ms"]
    key = Window.partitionBy(*store.KEY).orderBy(F.asc_nulls_first("known_from"))
    whole = Window.partitionBy(*window)
    held = (periods.where("symbol IS NOT NULL AND trade_time IS NOT NULL")
            .withColumns({"window_start_ms": window_start_ms(F.col("trade_time"), width_ms),
                          "price": F.when(F.coalesce(counts, F.lit(False)), F.col("price").cast("double"))}))
    changed = F.col("known_from").isNotNull() & ~F.col("price").eqNullSafe(F.lag("price").over(key))
    known = F.col("known_from").isNull() & F.col("price").isNotNull()
    # a window spans seconds, so it has few keys, and each can look at all moments at which one of them changed
    moments = (held.withColumn("_changed", F.when(changed, F.col("known_from")))
               .withColumns({"_moments": F.array_sort(F.collect_set("_changed").over(whole)), "_known": F.max(known.cast("int")).over(whole)})
               .select(*window, "price", "known_from", "known_to", "_known", F.posexplode("_moments").alias("_place", "published_at")))
    at = F.col("published_at")
    standing = (F.coalesce("known_from", at) <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return (moments.where(standing).groupBy(*window, "published_at", (F.col("_place") + F.col("_known")).alias("revision"))
            .agg(F.avg("price").alias("average"), F.count("price").alias("n"))
            .select(*window, "published_at", "average", "n", "revision"))


def hour_end(moment: Column) -> Column:
    return F.date_trunc("hour", moment) + F.expr("INTERVAL 1 HOUR")
