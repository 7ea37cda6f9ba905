"""Summaries that are stored and merged later, so that questions need no ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_SIZE = 800  # a rank error of about 0.4 %
DISTINCT_BITS = 14  # a standard error of about 0.8 %


def daily(ticks: DataFrame) -> DataFrame:
    """trade_date, symbol, n, and sketches of the prices and of the symbol, which merge over dates."""
    return (ticks.groupBy(F.to_date("trade_time").alias("trade_date"), "symbol")
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", QUANTILE_SIZE).alias("prices")))


def daily_symbols(summaries: DataFrame) -> DataFrame:
    """trade_date and a sketch of the distinct symbols of each date."""
    return summaries.groupBy("trade_date").agg(F.hll_sketch_agg("symbol", DISTINCT_BITS).alias("symbols"))


def trailing_bands(summaries: DataFrame, symbols: DataFrame, days: int = 7) -> DataFrame:
    """Per date and symbol: count, and 5th, 50th and 95th percentile of prices over the last ``days`` dates.

    Answered from :func:`daily` and :func:`daily_symbols` alone. Dates without any tick have no rows.
    """
    dates = symbols.select("trade_date")
    counted_for = F.explode(F.sequence("trade_date", F.date_add("trade_date", days - 1))).alias("trade_date")
    distinct = (symbols.select(counted_for, "symbols").join(dates, "trade_date", "left_semi")
                .groupBy("trade_date").agg(F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbols_est")))
    merged = (summaries.select(counted_for, "symbol", "n", "prices").join(dates, "trade_date", "left_semi")
              .groupBy("trade_date", "symbol").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("prices", QUANTILE_SIZE).alias("prices")))
    bands = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return merged.select("trade_date", "symbol", "n", *bands).join(distinct, "trade_date")
