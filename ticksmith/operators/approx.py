"""Sketch-based summaries: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's mergeable ``percentile_approx`` sketch, which returns
values that occur in the group and is built partially on each task, so a hot
group is never sorted in one task. Accuracy 10000 bounds the rank error by
0.01 % of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .aggregates import with_total

QUANTILE_ACCURACY = 10_000


def quantiles(df: DataFrame, by: Sequence[str], value: Column | str,
              probs: Sequence[float], names: Sequence[str], count_name: str = "n",
              cast: str | None = None) -> DataFrame:
    """Exact row count and approximate quantiles of non-null ``value`` per group."""
    v = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(v, list(probs), QUANTILE_ACCURACY).alias("_q")
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), q)
    cols = [F.col("_q")[i] for i in range(len(probs))]
    if cast:
        cols = [c.cast(cast) for c in cols]
    return out.select(*by, count_name, *[c.alias(n) for c, n in zip(cols, names)])


def distinct_estimate(df: DataFrame, by: Sequence[str], what: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``what`` per group, plus the exact row count.

    At 1 % the sketch has 2^14 registers (about 12 KB per group) and a
    standard error of about 0.8 %, so a 3 % error is beyond 3.5 deviations.
    Halving ``rsd`` quadruples the registers and their merge cost.
    """
    return df.groupBy(*by).agg(
        F.approx_count_distinct(what, rsd).alias(f"{what}s_est"), F.count(F.lit(1)).alias("n"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting per key is a partially aggregated group-by, so its shuffle is one
    row per key and task; counts are therefore exact, well inside any
    heavy-hitter error bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("_total"))
    return (with_total(counts, total)
            .where(F.col("n_est") >= F.lit(share) * F.col("_total"))
            .select(key, "n_est"))
