"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join, so it is composed from a union, windows and an
equi-join. Left and right rows are unioned and cut into time buckets per key.
Inside a (key, bucket) a running ``last(..., ignorenulls)`` window finds the
latest right row at or before each left row, right rows sorting before left
rows at equal times. A left row with no right row earlier in its bucket
takes the last right row of the key's previous non-empty bucket, found
through one row per (key, bucket). A key holding a large share of the rows
is therefore spread over its buckets, and no window sorts a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_at_or_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                      right_order: Sequence[str] = (), right_cols: Sequence[str] = (),
                      bucket: str = "hour") -> DataFrame:
    """Left rows with ``match``: a struct of the matched right row's time and ``right_cols``, or null.

    Among right rows at the same time, the greatest ``right_order`` wins.
    """
    payload = F.struct(F.col(right_time).alias("time"), *[F.col(c) for c in right_cols])
    order_fields = [F.col(c) for c in right_order]
    r = right.select(F.col(key).alias("_key"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     F.struct(*order_fields).alias("_ord") if order_fields else F.lit(None).alias("_ord"),
                     payload.alias("_payload"), F.lit(None).alias("_left"))
    lcols = left.columns
    l_ = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                     F.lit(None).cast(r.schema["_ord"].dataType).alias("_ord"),
                     F.lit(None).cast(r.schema["_payload"].dataType).alias("_payload"),
                     F.struct(*[F.col(c) for c in lcols]).alias("_left"))
    rows = r.unionByName(l_).withColumn("_bucket", F.date_trunc(bucket, "_t"))
    w = (Window.partitionBy("_key", "_bucket").orderBy("_t", "_side", "_ord")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = rows.withColumn("_match", F.last("_payload", ignorenulls=True).over(w))
    # One row per (key, bucket) with any row: the bucket's latest right row,
    # or null, carried forward to later buckets of the key.
    latest_right = F.max(F.when(F.col("_side") == 0, F.struct("_t", "_ord", "_payload")))
    per_bucket = rows.groupBy("_key", "_bucket").agg(latest_right.alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_bucket.withColumn("_carry", F.last("_last._payload", ignorenulls=True).over(earlier))
               .select("_key", "_bucket", "_carry"))
    left_rows = inner.where(F.col("_side") == 1)
    return (left_rows.join(carried, ["_key", "_bucket"], "left")
            .select("_left.*", F.coalesce("_match", "_carry").alias("match")))
