"""Symbols whose hourly returns move together.

Comparing all pairs of symbols row by row would join every hour with itself. Instead each symbol's
returns are one packed row, symbols are dealt into blocks, and a pair of blocks is compared by matrix
products over hours, with a second matrix that marks the hours in which a symbol has a return. Only the
best few partners of each symbol leave a pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root

BLOCK_SYMBOLS = 512
BLOCK_CELLS = 1 << 22
_HOURS_AT_ONCE = 2048


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """symbol, hour (since 1970) and the change from the close of the hour directly before.

    The close is the price with the latest trade time in an hour. Prices that are null, NaN, infinite,
    zero or negative do not count.
    """
    closes = (ticks.where("price > 0 AND price < double('infinity')")
              .groupBy("symbol", F.floor(F.unix_seconds("trade_time") / 3600).cast("int").alias("hour"))
              .agg(F.max_by("price", "trade_time").cast("double").alias("close")))
    before = Window.partitionBy("symbol").orderBy("hour")  # one row per symbol and hour
    return (closes.withColumns({"_hour": F.lag("hour").over(before), "_close": F.lag("close").over(before)})
            .where("_hour = hour - 1").select("symbol", "hour", (F.col("close") / F.col("_close") - 1).alias("change")))


def most_correlated(returns: DataFrame, k: int = 5, least_hours: int = 24, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """symbol, rank, other_symbol, correlation, hours: each symbol's ``k`` partners of highest correlation.

    ``returns`` has one row per symbol and hour. Pearson's correlation is taken over the hours in which
    both symbols have a return. Pairs with fewer than ``least_hours`` of them are left out, and so are
    pairs in which a symbol's returns are all equal. Ties go to the symbol first in code-point order.
    """
    shared_root(returns.sparkSession)
    series = (returns.groupBy("symbol").agg(F.collect_list("hour").alias("hours"), F.collect_list("change").alias("changes"))
              .where((F.size("hours") >= least_hours) & (F.array_min("changes") < F.array_max("changes"))).checkpoint())
    symbols, cells = series.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("hours")), F.lit(0))).first()
    parts = max(1, -(-symbols // block_symbols), -(-cells // BLOCK_CELLS))
    placed = (series.withColumn("part", F.pmod(F.xxhash64("symbol"), F.lit(parts)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
              .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("symbol", ignore_index=True)
        sides = [block[block.part == block[side].iloc[0]] for side in ("first", "second")]
        return best_partners(*sides, k, least_hours)

    found = placed.groupBy("first", "second").applyInPandas(
        compare, "symbol string, other_symbol string, correlation double, hours long")
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("symbol", "rank", "other_symbol", "correlation", "hours"))


def best_partners(a: pd.DataFrame, b: pd.DataFrame, k: int, least_hours: int) -> pd.DataFrame:
    """The best partners in ``b`` of each symbol of ``a``, and the other way round if they differ."""
    same = a.part.iloc[:1].equals(b.part.iloc[:1])
    correlation, hours = correlations(a, b, least_hours)
    names = [side.symbol.to_numpy() for side in (a, b)]
    if same:
        np.fill_diagonal(correlation, np.nan)
    views = [(names[0], names[1], correlation, hours)] + ([] if same else [(names[1], names[0], correlation.T, hours.T)])
    rows = []
    for own, others, table, shared in views:
        # stable, so equal values stay in code-point order; left-out pairs (NaN) come last
        best = np.argsort(-table, axis=1, kind="stable")[:, :k]
        at = np.repeat(np.arange(len(own)), best.shape[1]), best.ravel()
        rows.append(pd.DataFrame({"symbol": own[at[0]], "other_symbol": others[at[1]], "correlation": table[at], "hours": shared[at]}))
    return pd.concat(rows).dropna(subset="correlation")


def correlations(a: pd.DataFrame, b: pd.DataFrame, least_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """(correlation, number of shared hours) of all pairs of two blocks; NaN for pairs that are left out."""
    hours = np.unique(np.concatenate([*a.hours, *b.hours]))
    sums = np.zeros((6, len(a), len(b)))
    for low in range(0, len(hours), _HOURS_AT_ONCE):
        some = hours[low:low + _HOURS_AT_ONCE]
        (x, in_x), (y, in_y) = (_dense(side, some) for side in (a, b))
        for total, left, right in zip(sums, (in_x, x, in_x, x * x, in_x, x), (in_y, in_y, y, in_y, y * y, y)):
            total += left @ right.T
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = sum_xx - sum_x ** 2 / n, sum_yy - sum_y ** 2 / n
        correlation = np.clip((sum_xy - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -1, 1)
    # sums that cancel almost fully: look at the returns themselves
    close = (n >= least_hours) & ~((spread_x > 1e-9 * sum_xx) & (spread_y > 1e-9 * sum_yy))
    for i, j in zip(*np.nonzero(close)):
        _, at_x, at_y = np.intersect1d(a.hours.iloc[i], b.hours.iloc[j], assume_unique=True, return_indices=True)
        x, y = a.changes.iloc[i][at_x], b.changes.iloc[j][at_y]
        correlation[i, j] = np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
    correlation[n < least_hours] = np.nan
    if a.part.iloc[:1].equals(b.part.iloc[:1]):
        correlation = (correlation + correlation.T) / 2
    return correlation, n.astype(np.int64)


def _dense(side: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns as a matrix of symbols and hours, 0 where there is none, and a matrix of where there is one."""
    values, present = np.zeros((2, len(side), len(hours)))
    for row, (own, changes) in enumerate(zip(side.hours, side.changes)):
        within = (own >= hours[0]) & (own <= hours[-1])
        at = np.searchsorted(hours, own[within])
        values[row, at], present[row, at] = changes[within], 1
    return values, present
