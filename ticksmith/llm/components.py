"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.frames import checkpoint


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    `links` has columns a and b, in any order and with repeats; links to null are ignored. Each
    round ties every node to the smallest of its neighbours, first among larger nodes and then
    among smaller ones, until all nodes hang on their component's smallest node. Rounds grow with
    the logarithm of the longest path. Links stay distributed and go to the checkpoint folder.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("a is not null and b is not null"))
    edges, state = _settled(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = _tidy(both.join(nearest, "high").where("low > high")
                       .select(F.col("low").alias("high"), F.least("high", "least").alias("low")))
        nearest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = _tidy(larger.join(nearest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                        .unionByName(nearest.withColumnRenamed("least", "low")))
        edges, new = _settled(smaller)
        if new == state:
            break
        state = new
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("high <> low").distinct()


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = checkpoint(edges)
    hashed = F.xxhash64("high", "low").cast("decimal(38, 0)")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())
