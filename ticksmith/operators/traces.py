"""Root and depth of every span by pointer jumping over parent links.

Each round joins the span table with itself on ``(trace_id, ancestor)`` and
either resolves a span (its ancestor already knows its root), marks it dead
(the ancestor is missing from the trace) or doubles its jump. A chain of any
length resolves in about log2(length) rounds; spans caught in a cycle never
resolve and come out with null root and depth. Each round's state is
checkpointed to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root


def resolve_roots(spark: SparkSession, spans: DataFrame) -> DataFrame:
    """``trace_id, span_id, root_span_id, depth`` for spans with ``parent_id``.

    ``spans`` holds one row per ``(trace_id, span_id)``.
    """
    shared_root(spark)
    nodes = spans.select("trace_id", "span_id", "parent_id")
    is_root = F.col("parent_id").isNull()
    state = nodes.select(
        "trace_id", "span_id",
        F.when(is_root, F.col("span_id")).alias("root"),
        F.when(is_root, F.lit(0)).alias("depth"),
        F.col("parent_id").alias("anc"),
        F.lit(1).alias("dist"),
    ).checkpoint()
    largest = nodes.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 1
    rounds = math.ceil(math.log2(max(largest, 2))) + 2
    for _ in range(rounds):
        if state.where(F.col("root").isNull() & F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        look = state.select(
            "trace_id", F.col("span_id").alias("anc"), F.col("root").alias("a_root"),
            F.col("depth").alias("a_depth"), F.col("anc").alias("a_anc"),
            F.col("dist").alias("a_dist"), F.lit(True).alias("found"))
        open_ = F.col("root").isNull() & F.col("anc").isNotNull()
        resolved_now = open_ & F.col("a_root").isNotNull()
        state = (state.join(look, ["trace_id", "anc"], "left")
                 .select(
                     "trace_id", "span_id",
                     F.when(resolved_now, F.col("a_root")).otherwise(F.col("root")).alias("root"),
                     F.when(resolved_now, F.col("dist") + F.col("a_depth")).otherwise(F.col("depth")).alias("depth"),
                     F.when(~open_ | resolved_now | F.col("found").isNull(), F.lit(None))
                     .otherwise(F.col("a_anc")).alias("anc"),
                     F.when(open_ & ~resolved_now & F.col("found").isNotNull(), F.col("dist") + F.col("a_dist"))
                     .otherwise(F.col("dist")).alias("dist"),
                 )).checkpoint()
    return state.select("trace_id", "span_id", F.col("root").alias("root_span_id"),
                        F.col("depth").cast("int").alias("depth"))
